"""Predefined pipelines over a data directory. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

A plan connects the directory's tables to operators and jobs using the shop's default settings. Any files it
writes go to a new directory under ``spark.checkpoint.dir``. Where a plan can be expressed in plain SQL, the
matching ``*_sql`` module provides a DuckDB reference query, and the tests compare the two results.
"""
