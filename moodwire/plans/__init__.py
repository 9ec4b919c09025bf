"""Job entry points. Each takes a SparkSession and an input directory and returns its result.

Jobs that write tables or models take an optional ``out_dir``. Rerunning a job with the same
``out_dir`` syncs its output with the input. The default is a new directory on shared storage.

Each job module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""
