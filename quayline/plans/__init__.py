"""Runnable jobs that read raw tables, transform them and return a result.

Each job is a function that takes a Spark session and ``data_dir``, the raw table directory. Most
also take ``output``, the warehouse root, where they write their tables and read the silver lines
and corrections published by upstream jobs. If those are missing, they are derived from the raw
tables. If ``output`` is omitted, jobs write to a new directory in the cluster's shared directory.

``sql/`` reimplements the jobs that have exact results in DuckDB SQL, as a cross-check.
"""
