"""Parquet table scans with declared column types.

Columns bind by name, never by position, and come out in the declared order.
Projections and filters applied afterwards reach the Parquet scan
(``ReadSchema`` / ``PushedFilters``), so a report over two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schema


def read_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Scan Parquet at ``path`` with the declared schema, columns in declared order."""
    return spark.read.schema(declared).parquet(path).select(*[f.name for f in declared.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw_trace(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema.RAW_SCHEMA)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema.CLEANED_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema.ZONES_SCHEMA)


def read_report_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema.REPORT_REQUESTS_SCHEMA)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema.CSV_LINES_SCHEMA)
