"""Runnable jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
table per name (``raw_trace.parquet``, ``positions.parquet``, ...), runs one
report or pipeline over the whole tables, and returns its result DataFrame.
Jobs that store tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return the stored result read back.
"""
