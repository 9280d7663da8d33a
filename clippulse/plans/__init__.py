"""Predefined plans that run jobs and reports on an archive, as functions of ``(spark, data_dir)``.

Plans never modify the archive; they write to a new directory in the shared scratch space. If a
plan's result can be expressed in SQL, an adjacent ``*_SQL`` constant holds the equivalent DuckDB
query, and the tests compare the two results.
"""
