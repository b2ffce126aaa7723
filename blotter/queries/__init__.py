"""Predefined queries over a directory of tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
data use a new directory under ``spark.checkpoint.dir``. Companion ``*_sql`` modules provide the
DuckDB reference SQL that the tests compare results against.
"""
