"""Predefined queries over a directory of fleet Parquet tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run a job write
its output to scratch space and read it back; call the job in `plans` or `streaming` directly to choose the paths.
The `*_sql` modules provide equivalent DuckDB SQL, which the tests use as an independent reference.
"""
