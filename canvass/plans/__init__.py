"""Predefined jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that publish results also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` package
holds plain SQL reference implementations of the jobs with exact results, and the tests compare the two.
"""
