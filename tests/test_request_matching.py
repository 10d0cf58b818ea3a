"""Matching report requests to samples: broadcast and shuffled joins against a filter per request."""

from __future__ import annotations

import functools
import os

import pytest
from pyspark.sql import functions as F

from fleetscope import schema
from fleetscope.plans import reports

from .compare import assert_same_bag, rows_of
from .conftest import tables_root


@pytest.fixture(params=["broadcast", "shuffled"])
def join_plan(spark, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if request.param == "shuffled":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _table(spark, name, declared):
    return spark.read.schema(declared).parquet(os.path.join(tables_root(), "sf0.001", f"{name}.parquet"))


def _filter_per_request(positions, requests):
    parts = []
    for r in requests.collect():
        rows = positions
        if r.vehicle_type is not None:
            rows = rows.where(F.col("type") == F.lit(r.vehicle_type))
        if r.start_us is not None:
            rows = rows.where(F.unix_micros("timestamp").between(r.start_us, r.end_us))
        if r.south is not None:
            rows = rows.where(F.col("latitude").between(r.south, r.north) & F.col("longitude").between(r.west, r.east))
        value = F.col(schema.MEASURES[r.measure_no - 1]).alias("value")
        parts.append(rows.select(F.lit(r.request_id).cast("long").alias("request_id"), "id", value, F.lit(r.threshold).alias("threshold")))
    return functools.reduce(lambda a, b: a.unionByName(b), parts)


def test_matches_equal_a_filter_per_request(spark, join_plan):
    positions = _table(spark, "positions", schema.CLEANED_SCHEMA)
    start = positions.agg(F.min("timestamp")).first()[0]
    # Made-up requests: a type holding a quote, a reversed span, half a span, and half a box.
    odd = spark.sql(
        """select * from values
        (9001L, "car's", 0, 1, null, null), (9002L, null, 1, 0, null, null),
        (9003L, 'car', 0, null, 39.7D, null), (9004L, 'car', 0, 2, null, 39.7D)
        as t(request_id, vehicle_type, first, last, south, north)"""
    ).select(
        "request_id",
        "vehicle_type",
        (F.lit(start) + F.make_dt_interval(hours=F.col("first"))).alias("start_time"),
        (F.lit(start) + F.make_dt_interval(hours=F.col("last"))).alias("end_time"),
        "south",
        "north",
        F.lit("speed_kmh").alias("measure"),
        F.lit(50.0).alias("threshold"),
    )
    given = _table(spark, "report_requests", schema.REPORT_REQUESTS_SCHEMA)
    requests = reports.selections(given.unionByName(odd, allowMissingColumns=True))
    matched = reports.matched_requests(positions, requests)
    assert "NestedLoop" not in matched._jdf.queryExecution().executedPlan().toString()
    assert_same_bag(rows_of(matched), rows_of(_filter_per_request(positions, requests)))


def test_twenty_thousand_requests(spark):
    positions = _table(spark, "positions", schema.CLEANED_SCHEMA)
    one = _table(spark, "report_requests", schema.REPORT_REQUESTS_SCHEMA).where("start_time is not null").limit(1)
    many = one.drop("request_id").crossJoin(spark.range(20_000).toDF("request_id"))
    found = reports.request_selection_sizes(positions, many)
    assert found.agg(F.count("*"), F.count_distinct("n_samples")).first()[:] == (20_000, 1)


def test_an_unknown_measure_fails(spark):
    requests = _table(spark, "report_requests", schema.REPORT_REQUESTS_SCHEMA).withColumn("measure", F.lit("height"))
    with pytest.raises(Exception, match="unknown measure: height"):
        reports.selections(requests).collect()


def test_long_spans_take_few_buckets_and_select_the_same(spark, join_plan):
    """Made-up spans from a minute to 200 years around the positions."""
    positions = _table(spark, "positions", schema.CLEANED_SCHEMA)
    spans = [("08:30:00", "08:31:00", 0), ("08:00:00", "09:00:00", 3), ("08:00:00", "09:00:00", 400), ("08:00:00", "09:00:00", 9_000), ("08:00:00", "09:00:00", 36_500)]
    rows = [(i, None, first, last, days) for i, (first, last, days) in enumerate(spans)]
    table = spark.createDataFrame(rows, "request_id long, vehicle_type string, first string, last string, days int").selectExpr(
        "request_id",
        "vehicle_type",
        "timestamp('2023-02-11 ' || first || '+00') - make_dt_interval(days) AS start_time",
        "timestamp('2023-02-11 ' || last || '+00') + make_dt_interval(days) AS end_time",
        *[f"cast(null as double) AS {side}" for side in ("south", "west", "north", "east")],
        "'speed_kmh' AS measure",
        "50D AS threshold",
    )
    requests = reports.selections(table)
    assert reports._request_buckets(requests).groupBy("request_id").count().agg(F.max("count")).first()[0] <= 50
    found = reports.matched_requests(positions, requests)
    assert_same_bag(rows_of(found), rows_of(_filter_per_request(positions, requests)))
