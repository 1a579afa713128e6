"""Predefined queries over a text collection, each a function of ``(spark, data_dir)``.

``data_dir`` is a directory containing the Parquet tables of :mod:`lexitally.sources.tables`. A
query that writes files takes an ``output`` directory, which defaults to the scratch space.

Most queries have a matching ``*_SQL`` constant with the equivalent query in DuckDB SQL. It is
written for clarity rather than scale, and the tests compare the two results.
"""
