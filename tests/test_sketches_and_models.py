"""Approximate answers against exact ones, and the models against brute force or a baseline."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope import schema
from fleetscope.operators import approx, models, zones

from .conftest import tables_root


def load(spark, folder, table="positions", declared=schema.CLEANED_SCHEMA):
    return spark.read.schema(declared).parquet(os.path.join(tables_root(), folder, f"{table}.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    df = load(spark, folder)
    got = approx.approx_distinct_vehicles(df).first()
    exact = df.agg(
        F.count_distinct("id").alias("all"),
        F.count_distinct(F.when(F.col("speed_kmh") > 50, F.col("id"))).alias("fast"),
    ).first()
    assert abs(got["n_vehicles"] - exact["all"]) <= 0.05 * exact["all"]
    assert abs(got["n_vehicles_above"] - exact["fast"]) <= 0.05 * exact["fast"]


def _rank_ok(values: list[float], q: float, p: float) -> bool:
    values = sorted(values)
    n = len(values)
    lo = sum(v < q for v in values)
    hi = sum(v <= q for v in values)
    target = p * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, folder):
    df = load(spark, folder)
    values = [r[0] for r in df.select("speed_kmh").collect() if r[0] is not None and not math.isnan(r[0])]
    got = approx.approx_speed_quantiles(df).first()
    for name, p in (("p50", 0.5), ("p85", 0.85), ("p95", 0.95)):
        assert _rank_ok(values, got[name], p), name


def test_approx_quantiles_by_type(spark):
    df = load(spark, "sf0.01")
    rows = df.select("type", "speed_kmh").collect()
    by_type = {}
    for t, v in rows:
        if v is not None and not math.isnan(v):
            by_type.setdefault(t, []).append(v)
    got = {r["type"]: r for r in approx.approx_speed_quantiles_by_type(df).collect()}
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        assert _rank_ok(values, got[t]["p50"], 0.5) and _rank_ok(values, got[t]["p85"], 0.85)


def test_approx_zone_vehicles(spark):
    df = load(spark, "sf0.01")
    zone_table = load(spark, "sf0.01", "zones", schema.ZONES_SCHEMA)
    exact = {r["zone_id"]: r["n_vehicles"] for r in zones.zone_counts(df, zone_table).collect()}
    got = {r["zone_id"]: r["n_vehicles"] for r in zones.approx_zone_vehicles(df, zone_table).collect()}
    assert set(got) == set(exact)
    for z, n in exact.items():
        assert abs(got[z] - n) <= 0.05 * n


def test_slow_location_clusters_assign_nearest_centre(spark):
    df = load(spark, "sf0.01")
    clusters = models.cluster_slow_locations(df).collect()
    centres = {r["cluster_id"]: (r["centre_latitude"], r["centre_longitude"]) for r in clusters}
    scale = [1.0, models.longitude_scale(models.slow_locations(df))]
    points = np.array([(r[1], r[2]) for r in models.slow_locations(df).collect()]) * scale
    ids = sorted(centres)
    c = np.array([centres[i] for i in ids]) * scale
    nearest = np.argmin(((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
    counts = np.bincount(nearest, minlength=len(ids))
    assert sum(r["n_samples"] for r in clusters) == len(points)
    assert {ids[i]: int(counts[i]) for i in range(len(ids))} == {r["cluster_id"]: r["n_samples"] for r in clusters}


def test_vehicle_type_prediction_beats_majority_class(spark):
    scored = models.predict_vehicle_type(load(spark, "sf0.1")).cache()
    n = scored.count()
    accuracy = scored.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    majority = scored.groupBy("type").count().agg(F.max("count")).first()[0] / n
    assert n > 50
    assert accuracy > majority + 0.03
    train_ids = models.vehicle_profiles(load(spark, "sf0.1")).where(~models.held_out("id"))
    assert scored.join(train_ids, "id", "left_semi").count() == 0
