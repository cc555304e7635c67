"""Runnable jobs.

A job is a function of ``(spark, data_dir)`` that reads its tables from ``data_dir`` and returns a
DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Each job module has a matching ``*_sql`` module with reference queries in plain DuckDB SQL, which
use brute force wherever the job is optimised. The tests compare their results.
"""
