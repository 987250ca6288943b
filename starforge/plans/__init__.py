"""Runnable queries and jobs.

Every query is a function ``(spark, root, ...) -> DataFrame`` that reads the
raw tables stored under ``root`` (``<root>/<name>.parquet``) and returns a lazy
DataFrame; jobs additionally write tables and return a small report.
"""
