"""Predefined jobs that run on a folder of Parquet extracts.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new lake under ``spark.checkpoint.dir``. The ``sql`` folder holds DuckDB reference implementations
of the exact (non-approximate) queries, which the tests compare against.
"""
