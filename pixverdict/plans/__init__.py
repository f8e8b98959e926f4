"""Batch jobs.

A job takes a Spark session and the directory of the input tables, and returns its report as a DataFrame. Jobs that
write also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
