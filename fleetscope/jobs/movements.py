"""Jobs on what vehicles do over time and on roads.

The ``*_SQL`` constants state each job's result in plain SQL over the tables
registered as views under their names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..operators import cubes, encounters, movements, roads
from ..operators.cleaning import keep_well_sampled, project_samples
from ..plans import vehicle_sketches
from . import tables
from .cleaning import CLEANED_TRACE_SQL, CONVERTED_RAW_SQL

# Every timed record with the number of its vehicle's trip.
_TRIPS = """
WITH gaps AS (
  SELECT *, CASE WHEN epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp)) <= 300000000 THEN 0 ELSE 1 END AS begins
  FROM position_feed WHERE id IS NOT NULL AND timestamp IS NOT NULL),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY timestamp, begins DESC ROWS UNBOUNDED PRECEDING) AS trip FROM gaps)
"""
VEHICLE_TRIPS_SQL = f"""
{_TRIPS}
SELECT id, min(timestamp) AS start_time, max(timestamp) AS end_time,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS duration_s,
       max(odometer) FILTER (NOT isnan(odometer)) - min(odometer) FILTER (NOT isnan(odometer)) AS distance_m, count(*) AS n_samples
FROM numbered GROUP BY id, trip
"""
_ZONE_HOLDS = "z.south <= {0}.latitude AND {0}.latitude <= z.north AND z.west <= {0}.longitude AND {0}.longitude <= z.east AND z.south <= z.north AND z.west <= z.east"
TRIPS_BETWEEN_ZONES_SQL = f"""
{_TRIPS},
durations AS (SELECT id, trip, (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS duration_s FROM numbered GROUP BY id, trip),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY id, trip ORDER BY timestamp, record_no) AS from_start,
         row_number() OVER (PARTITION BY id, trip ORDER BY timestamp DESC, record_no DESC) AS from_end
  FROM numbered WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT o.zone_id AS origin_zone_id, d.zone_id AS destination_zone_id, count(*) AS n_trips, count(DISTINCT id) AS n_vehicles,
       avg(duration_s) AS mean_duration_s
FROM durations
JOIN (SELECT id, trip, z.zone_id FROM placed p JOIN zones z ON {_ZONE_HOLDS.format("p")} WHERE from_start = 1) o USING (id, trip)
JOIN (SELECT id, trip, z.zone_id FROM placed p JOIN zones z ON {_ZONE_HOLDS.format("p")} WHERE from_end = 1) d USING (id, trip)
GROUP BY ALL
"""
SPEEDING_EPISODES_SQL = """
WITH moments AS (
  SELECT id, timestamp, max(speed_kmh) AS speed FROM positions
  WHERE id IS NOT NULL AND timestamp IS NOT NULL AND speed_kmh IS NOT NULL GROUP BY id, timestamp),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp)
            - row_number() OVER (PARTITION BY id, speed > 50 ORDER BY timestamp) AS episode FROM moments)
SELECT id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS n_moments, max(speed) AS max_speed_kmh
FROM placed WHERE speed > 50 GROUP BY id, episode
"""
_ROAD = "regexp_replace(lane, '_[^_]*$', '', 's')"
TURNING_COUNTS_SQL = f"""
WITH seen AS (
  SELECT id, {_ROAD} AS road,
         lag({_ROAD}) OVER (PARTITION BY id ORDER BY timestamp, odometer NULLS FIRST, lane) AS before
  FROM positions WHERE id IS NOT NULL AND timestamp IS NOT NULL AND lane IS NOT NULL AND NOT starts_with(lane, ':'))
SELECT before AS from_road, road AS to_road, count(*) AS n_turns, count(DISTINCT id) AS n_vehicles
FROM seen WHERE before <> road GROUP BY ALL
"""
VEHICLE_POSITIONS_AT_SQL = """
SELECT moment, id, r.record_no, r.timestamp, r.latitude, r.longitude, r.speed_kmh FROM (
  SELECT m.moment, p.id, max_by(p, (epoch_us(p.timestamp)::HUGEINT << 40) + p.record_no) AS r
  FROM (SELECT DISTINCT start_time AS moment FROM report_requests WHERE start_time IS NOT NULL) m
  JOIN position_feed p ON p.timestamp <= m.moment
  WHERE p.id IS NOT NULL AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)
  GROUP BY ALL)
"""
RESAMPLED_TRACES_SQL = """
WITH places AS (
  SELECT DISTINCT id, timestamp, latitude, longitude FROM positions
  WHERE id IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
moments AS (SELECT id, epoch_us(timestamp) AS t, avg(latitude) AS lat, avg(longitude) AS lon FROM places GROUP BY id, timestamp),
pairs AS (
  SELECT *, lead(t) OVER w AS t2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2 FROM moments WINDOW w AS (PARTITION BY id ORDER BY t)),
ticks AS (
  SELECT *, unnest(range(t - t % 10000000 + 10000000, t2, 10000000)) AS tick FROM pairs WHERE t2 - t <= 60000000)
SELECT id, make_timestamptz(t), lat, lon, false FROM moments WHERE t % 10000000 = 0
UNION ALL
SELECT id, make_timestamptz(tick), lat + (lat2 - lat) * (tick - t) / (t2 - t), lon + (lon2 - lon) * (tick - t) / (t2 - t), true FROM ticks
"""
_COS = "cos(radians(a.latitude)) * cos(radians(b.latitude))"
VEHICLE_ENCOUNTERS_SQL = f"""
WITH places AS (
  SELECT DISTINCT id, timestamp, latitude, longitude FROM junction_positions
  WHERE id IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
met AS (
  SELECT a.id AS id_a, b.id AS id_b, timestamp,
         2 * 6371000.0 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2 + {_COS} * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS distance
  FROM places a JOIN places b USING (timestamp) WHERE a.id < b.id)
SELECT id_a, id_b, min(timestamp) AS first_time, max(timestamp) AS last_time, count(DISTINCT timestamp) AS n_moments, min(distance) AS min_distance_m
FROM met WHERE distance <= 50 GROUP BY id_a, id_b
"""
CONGESTION_PERIODS_SQL = f"""
WITH kept AS (
  SELECT {_ROAD} AS road, id, speed_kmh, time_bucket(INTERVAL 15 MINUTE, timestamp) AS quarter FROM ({CLEANED_TRACE_SQL})
  WHERE timestamp IS NOT NULL AND lane IS NOT NULL AND NOT starts_with(lane, ':') AND NOT isnan(speed_kmh)),
ranked AS (SELECT road, speed_kmh, cume_dist() OVER (PARTITION BY road ORDER BY speed_kmh) AS share FROM kept),
free AS (SELECT road, min(speed_kmh) AS free_speed FROM ranked WHERE share >= 0.85 GROUP BY road),
slow AS (
  SELECT road, quarter, free_speed FROM kept JOIN free USING (road) GROUP BY ALL HAVING avg(speed_kmh) < free_speed / 2),
periods AS (
  SELECT *, epoch(quarter) / 900 - row_number() OVER (PARTITION BY road ORDER BY quarter) AS period FROM slow)
SELECT road, min(quarter) AS start_time, max(quarter) + INTERVAL 15 MINUTE AS end_time, count(*) AS n_samples,
       count(DISTINCT id) AS n_vehicles, avg(speed_kmh) AS mean_speed_kmh, any_value(free_speed) AS free_speed_kmh
FROM kept JOIN periods USING (road, quarter) GROUP BY road, period
"""
COMPARED_TRACES_SQL = f"""
WITH rows AS (
  SELECT 'a' AS run, id, lane, speed_kmh FROM ({CONVERTED_RAW_SQL}) UNION ALL SELECT 'b', id, lane, speed_kmh FROM positions),
roads AS (
  SELECT {_ROAD} AS road, count(DISTINCT id) FILTER (run = 'a') AS n_a, count(DISTINCT id) FILTER (run = 'b') AS n_b,
         avg(speed_kmh) FILTER (run = 'a') AS mean_a, avg(speed_kmh) FILTER (run = 'b') AS mean_b
  FROM rows WHERE lane IS NOT NULL AND NOT starts_with(lane, ':') GROUP BY 1)
SELECT road, n_a, n_b, mean_a, mean_b, CASE WHEN mean_a <> 0 THEN mean_b / mean_a END AS speed_ratio FROM roads
"""
_CUBE_VALUES = """count(*) AS n_samples, count(DISTINCT CASE WHEN speed_kmh > 50 THEN coalesce(id, chr(0)) END) AS n_vehicles_above,
       avg(speed_kmh) AS mean_value"""
SPEED_CUBE_SQL = f"""
WITH rows AS (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start FROM positions)
SELECT * FROM (
  SELECT grouping(type) = 0 AS by_type, grouping(hour_start) = 0 AS by_hour, false AS by_zone, type, hour_start, NULL AS zone_id, {_CUBE_VALUES}
  FROM rows GROUP BY GROUPING SETS ((), (type), (hour_start), (type, hour_start))
  UNION ALL
  SELECT grouping(type) = 0, grouping(hour_start) = 0, true, type, hour_start, zone_id, {_CUBE_VALUES}
  FROM rows p JOIN zones z ON {_ZONE_HOLDS.format("p")}
  GROUP BY GROUPING SETS ((zone_id), (type, zone_id), (hour_start, zone_id), (type, hour_start, zone_id)))
WHERE n_samples > 0 AND NOT (by_hour AND hour_start IS NULL)
"""


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.vehicle_trips(tables.position_feed(spark, tables_dir))


def trips_between_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.trips_between_zones(tables.position_feed(spark, tables_dir), tables.zones(spark, tables_dir))


def speeding_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.speeding_episodes(tables.positions(spark, tables_dir))


def turning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.turning_counts(tables.positions(spark, tables_dir))


def resample_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movements.resample_traces(tables.positions(spark, tables_dir))


def vehicle_positions_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every vehicle was when each requested report span starts."""
    starts = tables.report_requests(spark, tables_dir).select("start_time")
    return movements.positions_at(tables.position_feed(spark, tables_dir), starts)


def vehicle_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounters.vehicle_encounters(tables.junction_positions(spark, tables_dir))


def congestion_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each road was congested, from the raw trace cleaned of vehicles with few samples."""
    return roads.congestion_periods(keep_well_sampled(project_samples(tables.raw_trace(spark, tables_dir))))


def compare_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The converted raw trace and the positions, road by road."""
    return roads.compare_traces(project_samples(tables.raw_trace(spark, tables_dir)), tables.positions(spark, tables_dir))


def speed_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cubes.speed_cube(tables.positions(spark, tables_dir), tables.zones(spark, tables_dir))


def stored_vehicle_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of the vehicles of each hour, then estimate every requested span's vehicles from the summaries."""
    target = f"{storage.new_job_dir(spark, 'vehicle_sketches')}/hourly"
    vehicle_sketches.store_hourly_sketches(tables.positions(spark, tables_dir), target)
    return vehicle_sketches.vehicles_during(tables.report_requests(spark, tables_dir), vehicle_sketches.read_hourly_sketches(spark, target))
