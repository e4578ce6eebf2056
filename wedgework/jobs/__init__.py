"""Built-in jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module
with equivalent DuckDB queries, which the tests use as reference implementations.
"""
