"""Results stay whole: files in any order, any clock zone, exact round trips, no lost defects."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from fleetscope import schema, storage
from fleetscope.functions.conversions import timestep_to_timestamp
from fleetscope.jobs import cleaning as jc
from fleetscope.jobs import positions as jp
from fleetscope.operators import quality
from fleetscope.operators.cleaning import keep_well_sampled
from fleetscope.plans.reports import selections
from fleetscope.sources import files
from fleetscope.streaming import queries as sq
from fleetscope.streaming.sinks import table_stream, wait

from .compare import assert_same_bag, rows_of


@pytest.mark.parametrize("files_a_batch", [None, 1])
def test_streams_take_files_in_reverse_time_order(spark, sf001, scratch_dir, files_a_batch):
    whole = spark.read.schema(schema.CLEANED_SCHEMA).parquet(f"{sf001}/positions.parquet")
    folder = os.path.join(scratch_dir, "arrived")
    hour = F.coalesce(F.hour("timestamp"), F.lit(0))
    for h in (11, 10, 9, 8, 12, 0):
        whole.where(hour == h).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)
    positions = table_stream(spark, folder, schema.CLEANED_SCHEMA, files_a_batch)
    at = lambda name: os.path.join(scratch_dir, name)
    wait(sq.start_dedup_positions(positions, at("d"), at("dc")))
    wait(sq.start_dedup_positions(positions, at("d"), at("dc")))
    assert_same_bag(rows_of(sq.read_distinct_positions(spark, at("d"))), rows_of(quality.deduplicate(whole)))
    wait(sq.start_minute_speed_stats(positions, at("m"), at("mc")))
    total = sq.read_minute_speed_stats(spark, at("m")).agg(F.sum("n_samples")).first()[0]
    assert total == whole.where("timestamp is not null").count()


def test_request_times_ignore_the_local_clock(spark, sf001, monkeypatch):
    requests = spark.read.parquet(f"{sf001}/report_requests.parquet")
    expected = selections(requests).collect()
    monkeypatch.setenv("TZ", "America/Denver")
    time.tzset()
    try:
        assert selections(requests).collect() == expected
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_far_timestep_gives_null(spark):
    steps = spark.createDataFrame([(1e15,), (-1e15,), (float("nan"),), (60.0,)], "timestep double")
    assert [r[0] is None for r in steps.select(timestep_to_timestamp()).collect()] == [True, True, True, False]


def test_files_return_equal_values(spark, scratch_dir):
    # Made-up rows: an empty text, a line break, a quote, and microseconds.
    when = dt.datetime(2023, 2, 11, 9, 30, 0, 123456)
    rows = [("", when, None, 1.5), ("a\nb", when, 'say "x", ok', None), (None, None, " car ", float("nan"))]
    few = spark.createDataFrame(rows, "id string, timestamp timestamp, type string, latitude double")
    table = few.select(*[F.col(f.name) if f.name in few.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.CLEANED_SCHEMA.fields])
    files.write_cleaned_csv(table, f"{scratch_dir}/csv")
    assert_same_bag(rows_of(files.read_cleaned_csv(spark, f"{scratch_dir}/csv")), rows_of(table))
    files.export_records(table, f"{scratch_dir}/json")
    assert_same_bag(rows_of(files.read_records(spark, f"{scratch_dir}/json")), rows_of(table))


def test_checked_tables_hold_every_row_once(spark, sf001):
    found = jp.validate_positions(spark, sf001)
    folder = os.path.dirname(os.path.dirname(found.inputFiles()[0].removeprefix("file:")))
    whole = spark.read.parquet(f"{sf001}/positions.parquet")
    stored = spark.read.parquet(folder)
    assert_same_bag(rows_of(stored.select(*whole.columns)), rows_of(whole))
    assert stored.where("defective = 'true'").count() == found.count() > 0


def test_reports_leave_their_listing_and_figures(spark, sf001):
    shared = storage.shared_dir(spark).removeprefix("file:")
    assert jp.speed_report(spark, sf001).count() == 1
    newest = max(glob.glob(f"{shared}/speed_report/*"), key=os.path.getmtime)
    assert spark.read.json(f"{newest}/listing").count() == jp.samples_above_threshold(spark, sf001).count()
    kept = jc.clean_trace(spark, sf001).count()
    newest = max(glob.glob(f"{shared}/clean_trace/*"), key=os.path.getmtime)
    with open(f"{newest}/figures.json") as file:
        assert json.load(file)["rows_after"] == kept


def test_a_dominant_vehicle_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        vehicle = F.when(F.col("id") % 10 < 7, "veh0").otherwise(F.concat(F.lit("veh"), F.col("id") % 200))
        samples = spark.range(200_000, numPartitions=8).select(vehicle.alias("id"), F.rand(1).alias("speed"))
        kept = keep_well_sampled(samples)
        assert len(kept.collect()) == 200_000
        assert "skew" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
