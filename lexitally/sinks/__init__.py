"""Writers for count tables, text frequency tables and reports. All fail if the path exists."""
