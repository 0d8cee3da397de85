"""Read-only reports on a store. Each takes a SparkSession and the store's path and returns a DataFrame.

The files in ``sql/`` contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
