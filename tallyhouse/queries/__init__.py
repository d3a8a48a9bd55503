"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that store tables write them under `target`, which defaults to a new directory in `spark.checkpoint.dir`.
The `sql` directory contains DuckDB reference implementations of most queries, which the tests compare against.
"""
