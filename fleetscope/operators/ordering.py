"""Orderings and top-k reports.

A global sort range-partitions on the full tie-broken key, so even a speed
value shared by a third of the rows spreads over many tasks. ``limit`` right
after ``orderBy`` plans as a per-partition top-k (TakeOrderedAndProject), and
a per-group top-k with ``row_number() <= k`` plans a partial window group
limit before its shuffle, so at most k rows per group leave each map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema


def speed_order(columns=schema.SPEED_ORDER) -> list[Column]:
    """Ascending, NULL first; NaN sorts after every number."""
    return [F.col(c).asc_nulls_first() for c in columns]


def sort_by_speed(df: DataFrame) -> DataFrame:
    """Every row ordered by speed_kmh, then id, timestamp, odometer."""
    return df.orderBy(*speed_order())


def slowest_samples(df: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of ``sort_by_speed``."""
    return df.orderBy(*speed_order()).limit(int(k))


def preview_samples(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows (all when fewer); which rows is left to the engine."""
    return df.limit(int(n))


def slowest_samples_by_type(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` slowest rows of each exact type (NULL its own group) with rank 1..k."""
    w = Window.partitionBy("type").orderBy(*speed_order())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))


def fastest_vehicles(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the highest top speed (NULL and NaN speeds ignored), ties by id."""
    speed = F.col("speed_kmh")
    tops = (
        df.where(F.col("id").isNotNull() & speed.isNotNull() & ~F.isnan(speed))
        .groupBy("id")
        .agg(F.max("speed_kmh").alias("max_speed_kmh"))
    )
    best = tops.orderBy(F.col("max_speed_kmh").desc(), F.col("id").asc()).limit(int(k))
    w = Window.orderBy(F.col("max_speed_kmh").desc(), F.col("id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "id", "max_speed_kmh")
