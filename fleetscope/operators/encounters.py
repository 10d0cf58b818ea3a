"""Vehicles that come close to each other at the same moment.

The earth is cut into cubes twice as wide as the radius, in which every place has three
coordinates; unlike degrees, they need no care near the poles or the date line. One
vehicle of a pair is looked up in its own cube, the other in every cube that a ball around
it touches. The join is on moment and cube, so vehicles are compared only with neighbours,
and adaptive execution splits a jammed junction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
RADIUS = 50.0


def distance_m(a: str, b: str) -> Column:
    """Great-circle distance in metres between the places of the structs ``a`` and ``b``."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half_lon = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) / 2
    root = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.sqrt(F.least(root, F.lit(1.0))))


def vehicle_encounters(samples: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Every pair of vehicles that came within ``radius`` metres at one timestamp: when, how often, how close.

    A vehicle with several places at a moment is at each. Rows without an id, a timestamp or
    a place are left out, and repeated rows count once.
    """
    place = F.nanvl("latitude", F.lit(None)) + F.nanvl("longitude", F.lit(None))
    known = samples.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull() & place.isNotNull())
    known = known.select("id", "timestamp", "latitude", "longitude").distinct()
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # A little wider than the radius, so that rounding loses no pair.
    reach = radius * 1.001

    def cube(axis: str, off: float) -> Column:
        return F.floor((axes[axis] * EARTH_RADIUS + off) / (2 * reach))

    cubes = ["timestamp", "x", "y", "z"]
    own = known.select("timestamp", F.struct("id", "latitude", "longitude").alias("a"), *[cube(k, 0).alias(k) for k in axes])
    near = known.select("timestamp", F.struct("id", "latitude", "longitude").alias("b"), *[F.sequence(cube(k, -reach), cube(k, reach)).alias(k) for k in axes])
    for axis in axes:
        near = near.withColumn(axis, F.explode(axis))
    met = own.join(near, cubes).where(F.col("a.id") < F.col("b.id")).withColumn("distance", distance_m("a", "b")).where(F.col("distance") <= radius)
    return met.groupBy(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_distinct("timestamp").alias("n_moments"),
        F.min("distance").alias("min_distance_m"),
    )
