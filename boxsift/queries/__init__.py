"""Predefined queries: each takes a SparkSession and a data directory and runs one job with its defaults.

The directory holds the tables described by `boxsift.sources.tables.Tables`. Queries that write
output use a new scratch directory. Each module has a matching ``*_sql`` module with simple
reference implementations in DuckDB SQL; the tests compare the two.
"""
