"""Predefined plans that run each operator and job on a dataset directory.

Each plan takes ``(spark, sf_dir)`` and returns a DataFrame. Plans that write data use a new directory under
``spark.checkpoint.dir`` and return the stored result. Each module has a matching ``*_sql.py`` with DuckDB
reference queries, and the tests compare the two.
"""
