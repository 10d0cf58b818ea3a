"""Loading the named tables of a tables folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema
from ..sources import tables as t


def raw_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_raw_trace(spark, t.table_path(tables_dir, "raw_trace"))


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_positions(spark, t.table_path(tables_dir, "positions"))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_zones(spark, t.table_path(tables_dir, "zones"))


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_report_requests(spark, t.table_path(tables_dir, "report_requests"))


def raw_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_csv_lines(spark, t.table_path(tables_dir, "raw_csv_lines"))


def position_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_table(spark, t.table_path(tables_dir, "position_feed"), schema.FEED_SCHEMA)


def junction_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_table(spark, t.table_path(tables_dir, "junction_positions"), schema.JUNCTION_SCHEMA)


def path_of(tables_dir: str, name: str) -> str:
    return t.table_path(tables_dir, name)
