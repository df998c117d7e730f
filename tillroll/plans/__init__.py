"""Predefined queries. Each takes a SparkSession and a directory of Parquet datasets and returns a DataFrame.

Queries that write tables use a new scratch directory and never modify their input.
The ``*_SQL`` constant next to each query is its DuckDB SQL equivalent; the tests compare their results.
"""
