"""Structured Streaming jobs that incrementally update counts, rankings and alerts."""
