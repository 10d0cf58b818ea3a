"""Streaming queries fed in several micro-batches, stopped and restarted midway,
must end with the same result as the batch query over all the input."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetscope import schema
from fleetscope.jobs.streams import LATEST_POSITIONS_SQL
from fleetscope.operators import cleaning, metrics, quality, zones
from fleetscope.params import TimeSpan
from fleetscope.plans.reports import speed_report
from fleetscope.sources.landed_csv import parse_landed_lines
from fleetscope.streaming import queries as sq
from fleetscope.streaming.sinks import table_stream, wait

from .compare import assert_same_bag, rows_of
from .conftest import duck_for, tables_root

N_ARRIVALS = 3


def arrivals(spark, table, declared, root):
    """The table cut in stored order into files landing one after another."""
    stored = spark.read.schema(declared).parquet(table).select("*", F.col("_metadata.row_index").alias("_row"))
    total = stored.count()
    paths = []
    for i in range(N_ARRIVALS):
        lo, hi = total * i // N_ARRIVALS, total * (i + 1) // N_ARRIVALS
        path = os.path.join(root, f"arrival-{i}")
        stored.where((F.col("_row") >= lo) & (F.col("_row") < hi)).drop("_row").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run_in_two_goes(spark, declared, root, start):
    """Run on the first arrivals, stop, let the last one land, restart on the same checkpoint."""
    staged = os.path.join(root, "staged")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for name in sorted(os.listdir(staged))[:-1]:
        os.rename(os.path.join(staged, name), os.path.join(landing, name))
    wait(start(table_stream(spark, f"{landing}/*/*.parquet", declared)))
    last = sorted(os.listdir(staged))[-1]
    os.rename(os.path.join(staged, last), os.path.join(landing, last))
    wait(start(table_stream(spark, f"{landing}/*/*.parquet", declared)))


@pytest.fixture(scope="module")
def small_positions(spark):
    path = os.path.join(tables_root(), "sf0.001", "positions.parquet")
    return path, spark.read.schema(schema.CLEANED_SCHEMA).parquet(path)


def staged_positions(spark, path, scratch_dir):
    arrivals(spark, path, schema.CLEANED_SCHEMA, os.path.join(scratch_dir, "staged"))


def test_speed_report_stream(spark, small_positions, scratch_dir):
    path, batch = small_positions
    staged_positions(spark, path, scratch_dir)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_in_two_goes(spark, schema.CLEANED_SCHEMA, scratch_dir, lambda s: sq.start_speed_report(s, out, cp, TimeSpan.example()))
    expected = speed_report(batch, span=TimeSpan.example()).summary
    assert_same_bag(rows_of(sq.read_speed_report(spark, out)), rows_of(expected), rel=1e-9)


def test_minute_stats_stream(spark, small_positions, scratch_dir):
    path, batch = small_positions
    staged_positions(spark, path, scratch_dir)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_in_two_goes(spark, schema.CLEANED_SCHEMA, scratch_dir, lambda s: sq.start_minute_speed_stats(s, out, cp))
    expected = metrics.grouped_speed_stats(
        batch.where(F.col("timestamp").isNotNull()).withColumn("minute_start", F.date_trunc("minute", "timestamp")),
        "minute_start",
        threshold=None,
    )
    assert_same_bag(rows_of(sq.read_minute_speed_stats(spark, out)), rows_of(expected))


def test_vehicles_above_stream(spark, small_positions, scratch_dir):
    path, batch = small_positions
    staged_positions(spark, path, scratch_dir)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_in_two_goes(spark, schema.CLEANED_SCHEMA, scratch_dir, lambda s: sq.start_vehicles_above(s, out, cp))
    assert_same_bag(rows_of(sq.read_vehicles_above(spark, out)), rows_of(metrics.vehicles_seen_above(batch)))


def test_compacted_upsert_table_reads_the_same(spark, small_positions, scratch_dir):
    path, batch = small_positions
    staged_positions(spark, path, scratch_dir)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    covered = []

    def compact_then_start(stream):
        covered.append(sq.compact_stream_table(spark, out, "vehicles_above"))
        return sq.start_vehicles_above(stream, out, cp)

    run_in_two_goes(spark, schema.CLEANED_SCHEMA, scratch_dir, compact_then_start)
    expected = rows_of(metrics.vehicles_seen_above(batch))
    assert covered[0] is None and covered[1] is not None
    assert_same_bag(rows_of(sq.read_vehicles_above(spark, out)), expected)
    last = sq.compact_stream_table(spark, out, "vehicles_above")
    assert last > covered[1]
    assert sq.compact_stream_table(spark, out, "vehicles_above") == last
    assert_same_bag(rows_of(sq.read_vehicles_above(spark, out)), expected)


def test_zone_counts_stream(spark, small_positions, scratch_dir):
    path, batch = small_positions
    zone_table = spark.read.schema(schema.ZONES_SCHEMA).parquet(os.path.join(tables_root(), "sf0.001", "zones.parquet"))
    staged_positions(spark, path, scratch_dir)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_in_two_goes(spark, schema.CLEANED_SCHEMA, scratch_dir, lambda s: sq.start_zone_counts(s, zone_table, out, cp))
    assert_same_bag(rows_of(sq.read_zone_counts(spark, out)), rows_of(zones.zone_counts(batch, zone_table)))


def test_dedup_stream(spark, small_positions, scratch_dir):
    path, batch = small_positions
    staged_positions(spark, path, scratch_dir)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_in_two_goes(spark, schema.CLEANED_SCHEMA, scratch_dir, lambda s: sq.start_dedup_positions(s, out, cp))
    assert_same_bag(rows_of(sq.read_distinct_positions(spark, out)), rows_of(quality.deduplicate(batch)))


def test_clean_trace_stream(spark, scratch_dir):
    path = os.path.join(tables_root(), "sf0.001", "raw_trace.parquet")
    arrivals(spark, path, schema.RAW_SCHEMA, os.path.join(scratch_dir, "staged"))
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_in_two_goes(spark, schema.RAW_SCHEMA, scratch_dir, lambda s: sq.start_clean_trace(s, out, cp))
    expected = cleaning.clean(spark.read.schema(schema.RAW_SCHEMA).parquet(path))
    assert_same_bag(rows_of(sq.read_clean_trace(spark, out)), rows_of(expected))


def test_final_minutes_are_those_that_late_rows_can_not_reach(spark, scratch_dir):
    """Made-up rows at 08:00, 08:10 and 08:20."""
    rows = spark.sql("SELECT 'a' AS id, timestamp('2023-02-11 08:00:00') + make_dt_interval(0, 0, id * 10) AS timestamp, 5D AS speed_kmh FROM range(3)")
    rows.write.parquet(f"{scratch_dir}/rows")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    wait(sq.start_minute_speed_stats(table_stream(spark, f"{scratch_dir}/rows", rows.schema), out, cp))
    assert [r.minute_start.minute for r in sq.read_final_minutes(spark, out).collect()] == [0]
    assert sq.read_minute_speed_stats(spark, out).count() == 3


@pytest.mark.parametrize("order", ["record_no", "timestamp", "lane"])
def test_latest_positions_in_any_order(spark, scratch_dir, order):
    path = os.path.join(tables_root(), "sf0.001", "position_feed.parquet")
    feed = spark.read.schema(schema.FEED_SCHEMA).parquet(path)
    feed.orderBy(F.desc(order)).coalesce(1).write.parquet(f"{scratch_dir}/ordered")
    arrivals(spark, f"{scratch_dir}/ordered", schema.FEED_SCHEMA, os.path.join(scratch_dir, "staged"))
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_in_two_goes(spark, schema.FEED_SCHEMA, scratch_dir, lambda s: sq.start_latest_positions(s, out, cp))
    expected = duck_for(os.path.dirname(path)).execute(LATEST_POSITIONS_SQL).fetchall()
    assert_same_bag(rows_of(sq.read_latest_positions(spark, out)), expected)


def test_late_rows_match_a_replay(spark, small_positions, scratch_dir):
    path, _ = small_positions
    staged_positions(spark, path, scratch_dir)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    run_in_two_goes(spark, schema.CLEANED_SCHEMA, scratch_dir, lambda s: sq.start_late_rows(s, out, cp))
    flagged = sq.read_late_rows(spark, out).collect()
    by_batch = {}
    for r in flagged:
        by_batch.setdefault(r["batch_id"], []).append(r)
    seen = None
    delay = dt.timedelta(minutes=15)
    for batch_id in sorted(by_batch):
        rows = by_batch[batch_id]
        for r in rows:
            late = seen is not None and r["timestamp"] is not None and r["timestamp"] < seen - delay
            assert r["is_late"] == late
        times = [r["timestamp"] for r in rows if r["timestamp"] is not None]
        if times:
            seen = max([seen] + times) if seen is not None else max(times)
    assert len(flagged) == spark.read.parquet(path).count()


def test_landed_files_stream(spark, scratch_dir):
    lines_path = os.path.join(tables_root(), "sf0.001", "raw_csv_lines.parquet")
    lines = spark.read.schema(schema.CSV_LINES_SCHEMA).parquet(lines_path)
    root = os.path.join(scratch_dir, "landing")
    lines.repartition("file").sortWithinPartitions("file", "line_no").select("line", "file").write.partitionBy("file").text(root)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    wait(sq.start_ingest_files(sq.landed_files_stream(spark, root, partition_column="file"), out, cp))
    wait(sq.start_ingest_files(sq.landed_files_stream(spark, root, partition_column="file"), out, cp))
    assert_same_bag(rows_of(sq.read_ingested_files(spark, out)), rows_of(parse_landed_lines(lines)))
