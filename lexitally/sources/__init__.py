"""Readers for text directories, word lists, Parquet tables, saved counts and frequency tables."""
