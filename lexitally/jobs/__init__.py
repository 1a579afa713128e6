"""Multi-step batch jobs that read DataFrames and publish files or update stored tables."""
