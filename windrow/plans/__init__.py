"""Predefined queries over a directory of recorded tables, each a function of `(spark, data_dir)`.

Queries that wrap a job run the actual job on the recorded data, write its output to a new directory
under `spark.checkpoint.dir`, and return that output. The `_sql` modules define equivalent DuckDB
queries as an independent check.
"""
