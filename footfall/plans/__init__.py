"""Batch jobs, grouped by topic, that read input tables, apply operators and persist results.

Every function in a ``jobs`` module takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables,
and returns a DataFrame. Jobs that write output also accept an ``output_dir`` and return the stored rows. If
it is omitted, they write to a new directory under ``spark.checkpoint.dir``. The SQL definitions are located
alongside the jobs.
"""
