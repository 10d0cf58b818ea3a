"""Jobs relating positions to the named zones.

The ``*_SQL`` constants state each job's result in plain SQL over the tables
registered as views under their names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import zones as ops
from ..params import TimeSpan
from . import tables

# Zones whose bounds are all present and not reversed, joined to the rows inside them.
_IN_ZONE = """
FROM positions p JOIN zones z
  ON z.south IS NOT NULL AND z.west IS NOT NULL AND z.north IS NOT NULL AND z.east IS NOT NULL
 AND z.south <= z.north AND z.west <= z.east
 AND p.latitude BETWEEN z.south AND z.north AND p.longitude BETWEEN z.west AND z.east
"""
ZONE_SPEED_STATS_SQL = f"""
SELECT z.zone_id, z.name, s.mean_value, s.max_value, s.min_value, s.stddev_value,
       coalesce(s.n_samples, 0) AS n_samples, coalesce(s.n_vehicles, 0) AS n_vehicles
FROM zones z LEFT JOIN (
  SELECT z.zone_id, avg(p.speed_kmh) AS mean_value, max(p.speed_kmh) AS max_value, min(p.speed_kmh) AS min_value,
         stddev_samp(p.speed_kmh) AS stddev_value, count(*) AS n_samples,
         count(DISTINCT CASE WHEN p.speed_kmh > 50 THEN coalesce(p.id, chr(0)) END) AS n_vehicles
  {_IN_ZONE}
  GROUP BY z.zone_id) s ON s.zone_id = z.zone_id
"""
ZONE_TYPE_COUNTS_SQL = f"""
SELECT z.zone_id, p.type, count(*) AS n_samples, count(DISTINCT p.id) AS n_vehicles
{_IN_ZONE}
GROUP BY z.zone_id, p.type
"""
ZONE_HOUR_VEHICLE_COUNTS_SQL = f"""
SELECT z.zone_id, time_bucket(INTERVAL 1 HOUR, p.timestamp) AS hour_start, count(*) AS n_samples,
       count(DISTINCT p.id) AS n_vehicles
{_IN_ZONE}
WHERE p.timestamp IS NOT NULL
GROUP BY 1, 2
"""
ZONE_COUNTS_SQL = f"""
SELECT z.zone_id, count(*) AS n_samples, count(DISTINCT p.id) AS n_vehicles
{_IN_ZONE}
GROUP BY z.zone_id
"""
VEHICLES_IN_ZONE_DURING_EXAMPLE_HOUR_SQL = f"""
SELECT z.zone_id, p.id, count(*) AS n_samples, min(p.timestamp) AS first_seen, max(p.timestamp) AS last_seen
{_IN_ZONE}
WHERE p.id IS NOT NULL
  AND p.timestamp BETWEEN TIMESTAMPTZ '2023-02-11 09:30:00+00' AND TIMESTAMPTZ '2023-02-11 10:30:00+00'
GROUP BY z.zone_id, p.id
"""


def zone_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zone_speed_stats(tables.positions(spark, tables_dir), tables.zones(spark, tables_dir))


def zone_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zone_type_counts(tables.positions(spark, tables_dir), tables.zones(spark, tables_dir))


def zone_hour_vehicle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zone_hour_vehicle_counts(tables.positions(spark, tables_dir), tables.zones(spark, tables_dir))


def zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zone_counts(tables.positions(spark, tables_dir), tables.zones(spark, tables_dir))


def vehicles_in_zone_during_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.vehicles_in_zone_during_span(
        tables.positions(spark, tables_dir), tables.zones(spark, tables_dir), TimeSpan.example()
    )


def approx_zone_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_zone_vehicles(tables.positions(spark, tables_dir), tables.zones(spark, tables_dir))


def zone_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zone_name_lookup(tables.zones(spark, tables_dir))


ZONE_NAME_LOOKUP_SQL = "SELECT zone_id, lower(trim(name)) AS norm_name FROM zones"
