"""Jobs that write and read files: CSV round trips, JSON export, landed CSV ingestion.

The ``*_SQL`` constants state each job's result in plain SQL over the tables
registered as views under their names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..operators.selection import samples_above_threshold
from ..plans import ingest
from ..plans.cleaning import clean_csv_files
from ..sources import files, landed_csv
from . import tables

POSITIONS_AS_STORED_SQL = "SELECT * FROM positions"
SAMPLES_ABOVE_80_SQL = "SELECT * FROM positions WHERE speed_kmh > 80"


def write_cleaned_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the positions as CSV files with a header, then read them back by header name."""
    target = f"{storage.new_job_dir(spark, 'cleaned_csv')}/positions"
    files.write_cleaned_csv(tables.positions(spark, tables_dir), target)
    return files.read_cleaned_csv(spark, target)


def export_fast_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export samples above 80 km/h as JSON records, then read the records back."""
    target = f"{storage.new_job_dir(spark, 'fast_samples')}/records"
    files.export_records(samples_above_threshold(tables.positions(spark, tables_dir), "speed_kmh", 80), target)
    return files.read_records(spark, target)


def ingest_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed CSV lines into the raw trace table."""
    table = storage.new_job_dir(spark, "ingested_raw_trace")
    lines = tables.raw_csv_lines(spark, tables_dir)
    ingest.ingest_landed_lines(lines, table)
    return ingest.read_ingested(spark, table)


def clean_landed_files(spark: SparkSession, root: str, partition_column: str | None = None) -> DataFrame:
    """Turn a folder of landed raw CSV files into the cleaned CSV trace, and read it back.

    The run's figures are stored beside the trace.
    """
    target = storage.new_job_dir(spark, "cleaned_csv_files")
    result = clean_csv_files(landed_csv.landed_files(spark.read, root, partition_column), f"{target}/trace")
    figures = {"rows_before": result.rows_before, "rows_after": result.rows_after, "mean_samples": result.mean_samples}
    storage.write_text_atomically(spark, f"{target}/figures.json", json.dumps(figures))
    return result.read(spark)


def quarantine_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed data lines that cannot become raw rows, with the first reason."""
    return landed_csv.quarantine_landed_lines(tables.raw_csv_lines(spark, tables_dir))
