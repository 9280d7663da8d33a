"""Spark session utilities: shared scratch space, file system access and literal DataFrames."""
