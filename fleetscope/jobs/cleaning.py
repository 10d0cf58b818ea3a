"""Jobs over the raw trace: conversion, the sample cutoff and stored cleaning.

The ``*_SQL`` constants state each job's result in plain SQL over the tables
registered as views under their names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators import cleaning as ops
from ..operators import ordering, quality
from ..params import TimeSpan
from ..plans import cleaning as plans
from ..plans.quarantine import store_checked
from ..plans.reports import speed_report
from . import tables

# Every raw row converted to the cleaned columns.
CONVERTED_RAW_SQL = """
SELECT id,
       to_timestamp(1676102400 + trunc(timestep)::BIGINT) AS timestamp,
       CASE type WHEN 'bus_bus' THEN 'bus' WHEN 'veh_passenger' THEN 'car' ELSE type END AS type,
       y AS latitude, x AS longitude, round(speed * 3.6, 2) AS speed_kmh,
       acceleration, distance, odometer, pos, lane
FROM raw_trace
"""

# Converted rows of vehicles with at least 120 raw rows.
CLEANED_TRACE_SQL = f"""
SELECT * FROM ({CONVERTED_RAW_SQL}) s
WHERE id IN (SELECT id FROM raw_trace WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 120)
"""

RAW_TRACE_AS_STORED_SQL = "SELECT * FROM raw_trace"

RAW_POSITIONS_RENAMED_SQL = "SELECT id, odometer, x AS longitude, y AS latitude FROM raw_trace"

RAW_USED_COLUMNS_SQL = (
    "SELECT timestep, id, type, x, y, speed, acceleration, distance, odometer, pos, lane FROM raw_trace"
)

SPEEDS_IN_KMH_SQL = "SELECT odometer, round(speed * 3.6, 2) AS speed_kmh FROM raw_trace"

ABSOLUTE_TIMESTAMPS_SQL = (
    "SELECT odometer, to_timestamp(1676102400 + trunc(timestep)::BIGINT) AS timestamp FROM raw_trace"
)

SHORT_VEHICLE_TYPES_SQL = """
SELECT odometer, CASE type WHEN 'bus_bus' THEN 'bus' WHEN 'veh_passenger' THEN 'car' ELSE type END AS type
FROM raw_trace
"""

SAMPLES_PER_VEHICLE_SQL = "SELECT id, count(id) AS n_samples FROM raw_trace GROUP BY id"

WELL_SAMPLED_IDS_SQL = "SELECT id FROM raw_trace WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 120"

MEAN_SAMPLES_PER_VEHICLE_SQL = """
SELECT avg(n)::DOUBLE AS mean_samples FROM (SELECT count(id) AS n FROM raw_trace GROUP BY id) t
"""

ROWS_BEFORE_AND_AFTER_CUTOFF_SQL = """
SELECT (SELECT count(*) FROM raw_trace) AS rows_before,
       (SELECT count(*) FROM raw_trace WHERE id IN
          (SELECT id FROM raw_trace WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 120)) AS rows_after
"""

PREVIEW_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM (SELECT * FROM raw_trace LIMIT 20) t"

EXAMPLE_HOUR_REPORT_FROM_RAW_SQL = f"""
SELECT avg(speed_kmh) AS mean_value, max(speed_kmh) AS max_value, min(speed_kmh) AS min_value,
       stddev_samp(speed_kmh) AS stddev_value,
       count(DISTINCT CASE WHEN speed_kmh > 50 THEN id END) AS n_vehicles
FROM ({CLEANED_TRACE_SQL}) c
WHERE timestamp BETWEEN TIMESTAMPTZ '2023-02-11 09:30:00+00' AND TIMESTAMPTZ '2023-02-11 10:30:00+00'
"""

RAW_TYPE_COUNTS_SQL = """
SELECT type AS raw_type,
       CASE type WHEN 'bus_bus' THEN 'bus' WHEN 'veh_passenger' THEN 'car' ELSE type END AS clean_type,
       count(*) AS n_rows, count(DISTINCT id) AS n_vehicles
FROM raw_trace GROUP BY type
"""

WELL_SAMPLED_VEHICLES_BY_TYPE_SQL = f"""
WITH c AS ({CONVERTED_RAW_SQL}),
     totals AS (SELECT id, count(*) AS n FROM raw_trace WHERE id IS NOT NULL GROUP BY id)
SELECT c.type, count(DISTINCT c.id) AS n_vehicles,
       count(DISTINCT CASE WHEN totals.n >= 120 THEN c.id END) AS n_kept
FROM c JOIN totals ON c.id = totals.id
GROUP BY c.type
"""

RAW_DEFECT_TOTALS_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(*) FILTER (WHERE timestep < 0) AS n_negative_timestep,
       count(*) FILTER (WHERE speed IS NULL OR isnan(speed) OR speed < 0) AS n_bad_speed,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_trace) d) AS n_repeated,
       count(DISTINCT id) AS n_vehicles
FROM raw_trace
"""

RAW_ROWS_WITH_FIRST_DEFECT_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN id IS NULL THEN 'null_id'
      WHEN timestep IS NULL THEN 'null_timestep'
      WHEN timestep < 0 THEN 'negative_timestep'
      WHEN x IS NULL OR y IS NULL THEN 'null_position'
      WHEN speed IS NULL OR isnan(speed) OR speed < 0 THEN 'bad_speed'
    END AS reason
  FROM raw_trace) t
WHERE reason IS NOT NULL
"""


def scan_raw_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trace with its 15 declared columns, bound by name."""
    return tables.raw_trace(spark, tables_dir)


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rename_columns(tables.raw_trace(spark, tables_dir)).select("id", "odometer", "longitude", "latitude")


def drop_unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_unused_columns(tables.raw_trace(spark, tables_dir))


def project_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.project_samples(tables.raw_trace(spark, tables_dir))


def speed_to_kmh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.project_samples(tables.raw_trace(spark, tables_dir)).select("odometer", "speed_kmh")


def timestep_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.project_samples(tables.raw_trace(spark, tables_dir)).select("odometer", "timestamp")


def normalize_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.project_samples(tables.raw_trace(spark, tables_dir)).select("odometer", "type")


def samples_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.samples_per_vehicle(ops.project_samples(tables.raw_trace(spark, tables_dir)))


def well_sampled_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.well_sampled_ids(ops.project_samples(tables.raw_trace(spark, tables_dir)))


def keep_well_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keep_well_sampled(ops.project_samples(tables.raw_trace(spark, tables_dir)))


def mean_samples_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mean_samples_per_vehicle(ops.project_samples(tables.raw_trace(spark, tables_dir)))


def cleaning_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cleaning_row_counts(ops.project_samples(tables.raw_trace(spark, tables_dir)))


def preview_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows a 20-row preview of the converted trace shows."""
    preview = ordering.preview_samples(ops.project_samples(tables.raw_trace(spark, tables_dir)))
    return preview.agg(F.count(F.lit(1)).alias("n_rows"))


def raw_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.raw_type_counts(tables.raw_trace(spark, tables_dir))


def well_sampled_vehicles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.well_sampled_vehicles_by_type(ops.project_samples(tables.raw_trace(spark, tables_dir)))


def trace_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trace_quality_summary(tables.raw_trace(spark, tables_dir))


def validate_raw_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store valid rows for cleaning and defective ones in quarantine; returns the latter."""
    checked = quality.with_raw_defect(tables.raw_trace(spark, tables_dir))
    return store_checked(checked, storage.new_job_dir(spark, "validate_raw_trace")).quarantined


def clean_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw trace into a new stored table and return the table read back.

    The run's figures (rows before and after the cutoff, mean samples) are stored beside it.
    """
    target = storage.new_job_dir(spark, "clean_trace")
    result = plans.clean_trace(tables.raw_trace(spark, tables_dir), f"{target}/trace")
    figures = json.dumps({k: v for k, v in asdict(result).items() if k != "path"})
    storage.write_text_atomically(spark, f"{target}/figures.json", figures)
    return result.read(spark)


def clean_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and store the trace, then report the example hour from the stored table."""
    result = plans.clean_trace(tables.raw_trace(spark, tables_dir), storage.new_job_dir(spark, "clean_and_report"))
    return speed_report(result.read(spark), span=TimeSpan.example()).summary


def publish_cleaned_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a fresh cleaned trace to a shared target and read the current one."""
    from ..sources.files import read_published

    target = storage.new_job_dir(spark, "published_cleaned_trace")
    raw = tables.raw_trace(spark, tables_dir)
    plans.publish_cleaned_trace(raw, target)
    return read_published(spark, target)


def clean_trace_from_batches(spark: SparkSession, batches: list[DataFrame]) -> DataFrame:
    """Clean a trace that arrives in batches, one incremental run per batch."""
    table = storage.new_job_dir(spark, "clean_trace_incremental")
    for run, batch in enumerate(batches, start=1):
        plans.clean_incrementally(batch, table, run)
    return plans.read_incremental(spark, table)



CLEANING_DIAGNOSTICS_SQL = """
SELECT (SELECT count(*) FROM raw_trace) AS rows_before,
       (SELECT count(*) FROM raw_trace WHERE id IN
          (SELECT id FROM raw_trace WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 120)) AS rows_after,
       (SELECT avg(n)::DOUBLE FROM (SELECT count(id) AS n FROM raw_trace GROUP BY id) t) AS mean_samples
"""


def cleaning_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures a cleaning run reports: rows before and after the cutoff, mean samples per vehicle."""
    return ops.cleaning_diagnostics(ops.project_samples(tables.raw_trace(spark, tables_dir)))
