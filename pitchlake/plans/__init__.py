"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of ``<table>.parquet`` tables.

Plans never modify ``data_dir``. Plans that run a job write its output to a new directory under
``spark.checkpoint.dir``, then read it back and return the result.

Each module has a matching ``*_sql`` module with equivalent DuckDB queries, used as the reference in tests.
"""
