"""Text preparation for language-model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame with a text column. Those that score or flag documents add their result
columns, overwriting input columns of the same name; all other columns pass through unchanged.
"""
