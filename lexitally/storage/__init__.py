"""Storage for intermediate and final data: paths, scratch space, outputs and updatable tables."""
