"""Predefined analytical queries, each a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` is a warehouse or a directory of `<table>.parquet` inputs and is treated as read-only. A query that
runs a job with writes does so on a temporary copy, so it shows the job's output without modifying anything.

Each `*_sql` module is a brute-force DuckDB SQL reference implementation of the matching query module. The
tests compare the results of the two.
"""
