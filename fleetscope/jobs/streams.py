"""Streaming jobs: each reads a table as a stream, runs until its input is drained, and
returns the result the stream has committed.

A job uses a fresh output and checkpoint folder under the shared folder;
restarting the same query on the same checkpoint continues where it stopped.

The ``*_SQL`` constants state each job's final result in plain SQL over the
tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema, storage
from ..params import TimeSpan
from ..streaming import queries as sq
from ..streaming.sinks import table_stream, wait
from . import tables
from .cleaning import CLEANED_TRACE_SQL
from .positions import DISTINCT_POSITIONS_SQL, EXAMPLE_HOUR_REPORT_SQL, VEHICLES_SEEN_ABOVE_50_SQL
from .zones import ZONE_COUNTS_SQL

STREAM_CLEANED_TRACE_SQL = CLEANED_TRACE_SQL
STREAM_EXAMPLE_HOUR_REPORT_SQL = EXAMPLE_HOUR_REPORT_SQL
SPEED_STATS_PER_MINUTE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS minute_start,
       avg(speed_kmh) AS mean_value, max(speed_kmh) AS max_value, min(speed_kmh) AS min_value,
       stddev_samp(speed_kmh) AS stddev_value, count(*) AS n_samples
FROM positions WHERE timestamp IS NOT NULL GROUP BY 1
"""

LATEST_POSITIONS_SQL = """
SELECT id, timestamp, record_no, type, latitude, longitude, speed_kmh, lane FROM position_feed
WHERE id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, record_no DESC) = 1
"""

__all__ = [
    "DISTINCT_POSITIONS_SQL",
    "LATEST_POSITIONS_SQL",
    "SPEED_STATS_PER_MINUTE_SQL",
    "STREAM_CLEANED_TRACE_SQL",
    "STREAM_EXAMPLE_HOUR_REPORT_SQL",
    "VEHICLES_SEEN_ABOVE_50_SQL",
    "ZONE_COUNTS_SQL",
]


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    base = storage.new_job_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def _positions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables.path_of(tables_dir, "positions"), schema.CLEANED_SCHEMA)


def stream_clean_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_clean_trace")
    raw = table_stream(spark, tables.path_of(tables_dir, "raw_trace"), schema.RAW_SCHEMA)
    wait(sq.start_clean_trace(raw, out, checkpoint))
    return sq.read_clean_trace(spark, out)


def stream_speed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_speed_report")
    wait(sq.start_speed_report(_positions_stream(spark, tables_dir), out, checkpoint, TimeSpan.example()))
    return sq.read_speed_report(spark, out)


def stream_minute_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_minute_speed_stats")
    wait(sq.start_minute_speed_stats(_positions_stream(spark, tables_dir), out, checkpoint))
    return sq.read_minute_speed_stats(spark, out)


def stream_vehicles_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_vehicles_above_threshold")
    wait(sq.start_vehicles_above(_positions_stream(spark, tables_dir), out, checkpoint))
    return sq.read_vehicles_above(spark, out)


def stream_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_zone_counts")
    zones = tables.zones(spark, tables_dir)
    wait(sq.start_zone_counts(_positions_stream(spark, tables_dir), zones, out, checkpoint))
    return sq.read_zone_counts(spark, out)


def stream_dedup_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, checkpoint = _folders(spark, "stream_dedup_positions")
    wait(sq.start_dedup_positions(_positions_stream(spark, tables_dir), out, checkpoint))
    return sq.read_distinct_positions(spark, out)


def stream_latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every vehicle is once all records have arrived."""
    out, checkpoint = _folders(spark, "stream_latest_positions")
    feed = table_stream(spark, tables.path_of(tables_dir, "position_feed"), schema.FEED_SCHEMA)
    wait(sq.start_latest_positions(feed, out, checkpoint))
    return sq.read_latest_positions(spark, out)


def late_rows_of(spark: SparkSession, arriving_positions_dir: str) -> DataFrame:
    """Flag late rows of positions files arriving under a folder, one file per micro-batch."""
    out, checkpoint = _folders(spark, "stream_late_rows")
    stream = table_stream(spark, arriving_positions_dir, schema.CLEANED_SCHEMA, max_files_per_trigger=1)
    wait(sq.start_late_rows(stream, out, checkpoint))
    return sq.read_late_rows(spark, out)


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag late rows of the positions table read as a stream."""
    return late_rows_of(spark, tables.path_of(tables_dir, "positions"))


def ingested_files_of(spark: SparkSession, landing_root: str, partition_column: str | None = None) -> DataFrame:
    """Ingest CSV files landing under a folder, each file once; returns the valid rows."""
    out, checkpoint = _folders(spark, "stream_ingest_csv_files")
    files = sq.landed_files_stream(spark, landing_root, partition_column=partition_column)
    wait(sq.start_ingest_files(files, out, checkpoint))
    return sq.read_ingested_files(spark, out)
