"""Sequences of a dominant vehicle, plans of the joins, and stored vehicle sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.jobs import movements as jobs
from fleetscope.jobs import tables
from fleetscope.operators import movements
from fleetscope.operators.zones import assign_zones, zone_cells
from fleetscope.plans.vehicle_sketches import read_hourly_sketches, store_hourly_sketches, vehicles_during

from .compare import assert_same_bag, rows_of

START = dt.datetime(2023, 2, 11, 8)


def one_vehicle(spark, hours: int):
    """A made-up vehicle that reports every 10 seconds, pauses for 6 minutes every 2 hours, and speeds in every second hour."""
    seconds = F.col("id") * 10 + F.floor(F.col("id") / 720) * 360
    return spark.range(hours * 360).select(
        F.lit("veh0").alias("id"),
        F.timestamp_seconds(F.unix_seconds(F.lit(START)) + seconds).alias("timestamp"),
        F.lit(39.7).alias("latitude"),
        F.lit(-105.0).alias("longitude"),
        F.when(F.floor(F.col("id") / 540) % 2 == 1, 60.0).otherwise(10.0).alias("speed_kmh"),
        F.col("id").cast("double").alias("odometer"),
        F.col("id").alias("record_no"),
    )


def test_sequences_of_a_vehicle_cross_the_hours(spark):
    rows = one_vehicle(spark, 24)
    trips = movements.vehicle_trips(rows).orderBy("start_time").collect()
    assert [t.n_samples for t in trips] == [720] * 12
    assert all(t.duration_s == 7_190 and t.distance_m == 719 for t in trips)
    episodes = movements.speeding_episodes(rows).collect()
    assert [e.n_moments for e in episodes] == [540] * 8


def test_rows_of_one_vehicle_are_windowed_by_hour(spark):
    plan = movements.vehicle_trips(one_vehicle(spark, 2))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # Windows by vehicle alone run over one row an hour.
    assert windows and all("_hour" in line for line in windows)


def test_positions_at_moments_need_no_nested_loop(spark, sf001):
    plan = jobs.vehicle_positions_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_no_requests_and_no_records(spark, sf001):
    feed = tables.position_feed(spark, sf001)
    none = spark.createDataFrame([], "start_time timestamp")
    assert movements.positions_at(feed, none).count() == 0
    assert movements.positions_at(feed.limit(0), none).count() == 0
    assert movements.vehicle_trips(feed.limit(0)).count() == 0


def test_stored_sketches_answer_any_span(spark, sf01, scratch_dir):
    positions = tables.positions(spark, sf01)
    sketches = read_hourly_sketches(spark, store_hourly_sketches(positions, f"{scratch_dir}/hourly"))
    long_ago, far = dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1)
    at = [START + dt.timedelta(minutes=m) for m in (0, 59, 60, 150)]
    spans = [(1, at[0], at[1]), (2, at[1], at[2]), (3, at[0], at[3]), (4, long_ago, far), (5, at[3], at[0]), (6, None, at[0]), (7, long_ago, long_ago)]
    found = {r.request_id: r for r in vehicles_during(spark.createDataFrame(spans, "request_id long, start_time timestamp, end_time timestamp"), sketches).collect()}
    assert sorted(found) == [1, 2, 3, 4, 7] and found[7].n_vehicles == 0
    for number in (1, 2, 3, 4):
        end = found[number].last_hour + dt.timedelta(hours=1)
        seen = positions.where(F.col("timestamp").between(found[number].first_hour, end - dt.timedelta(microseconds=1)))
        exact = seen.select("id").where("id is not null").distinct().count()
        assert abs(found[number].n_vehicles - exact) <= 0.05 * exact
        # One summary made over all those hours gives the same estimate.
        whole = seen.agg(F.hll_sketch_agg("id", 14).alias("s")).agg(F.hll_sketch_estimate(F.hll_union_agg("s")))
        assert found[number].n_vehicles == whole.first()[0]


def test_requested_spans_without_ends_are_left_out(spark, odd):
    requests = tables.report_requests(spark, odd).where("start_time <= end_time")
    assert_same_bag(rows_of(jobs.stored_vehicle_sketches(spark, odd).select("request_id")), rows_of(requests.select("request_id")))


def test_large_zones_have_few_cells_and_the_same_samples(spark, sf001):
    positions = tables.positions(spark, sf001)
    bounds = [(1, 35.0, -110.0, 45.0, -100.0), (2, 39.70, -105.02, 39.76, -104.94), (3, -90.0, -180.0, 90.0, 180.0), (4, 39.7, -105.0, 39.7, -105.0)]
    zones = spark.createDataFrame(bounds, "zone_id long, south double, west double, north double, east double")
    assert zone_cells(zones).count() < 1_000
    found = {r.zone_id: r["count"] for r in assign_zones(positions, zones).groupBy("zone_id").count().collect()}
    for zone, south, west, north, east in bounds:
        inside = F.col("latitude").between(south, north) & F.col("longitude").between(west, east)
        assert found.get(zone, 0) == positions.where(inside).count()
