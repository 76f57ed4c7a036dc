"""Predefined jobs that run on a folder of crawl tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take
``output``, which defaults to a new folder in the cluster's shared workspace. The ``*_SQL``
constants are DuckDB reference queries that the tests compare with each job's result.
"""
