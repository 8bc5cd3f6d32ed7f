"""Predefined queries. Each takes ``(spark, data_dir)``, reads the tables in ``data_dir`` and returns a DataFrame.

Queries that write output use a new deployment under ``spark.checkpoint.dir`` and never write to ``data_dir``.
"""
