"""Predefined plans that run each job and report against a directory of exported Parquet tables.

A plan is a function ``(spark, data_dir) -> DataFrame``. It never writes to ``data_dir``: a job that
modifies a lake runs on a scratch lake populated from the tables, and the plan returns that lake's
resulting contents. Where a plan can be expressed in SQL, an equivalent DuckDB query is defined next
to it, and the tests compare their results.
"""
