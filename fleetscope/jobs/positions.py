"""Jobs over the cleaned-shape positions table: selections, reports and rankings.

The ``*_SQL`` constants state each job's result in plain SQL over the tables
registered as views under their names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..operators import approx, metrics, ordering, quality, selection
from ..params import BoundingBox, TimeSpan
from ..plans import reports
from ..plans.quarantine import store_checked
from ..sources.files import export_records
from . import tables

_SPAN = "timestamp BETWEEN TIMESTAMPTZ '2023-02-11 09:30:00+00' AND TIMESTAMPTZ '2023-02-11 10:30:00+00'"
_BOX = "latitude BETWEEN 39.70 AND 39.76 AND longitude BETWEEN -105.02 AND -104.94"
_STATS = (
    "avg(speed_kmh) AS mean_value, max(speed_kmh) AS max_value, min(speed_kmh) AS min_value, "
    "stddev_samp(speed_kmh) AS stddev_value"
)
# Distinct ids strictly above 50 km/h, a NULL id counting as one vehicle.
_FAST_VEHICLES = "count(DISTINCT CASE WHEN speed_kmh > 50 THEN coalesce(id, chr(0)) END) AS n_vehicles"

POSITIONS_AS_STORED_SQL = "SELECT * FROM positions"
SAMPLES_IN_EXAMPLE_HOUR_SQL = f"SELECT * FROM positions WHERE {_SPAN}"
BUS_SAMPLES_IN_EXAMPLE_HOUR_SQL = f"SELECT * FROM positions WHERE type = 'bus' AND {_SPAN}"
SAMPLES_IN_EXAMPLE_BOX_SQL = f"SELECT * FROM positions WHERE {_BOX}"
CAR_SAMPLES_IN_EXAMPLE_BOX_SQL = f"SELECT * FROM positions WHERE type = 'car' AND {_BOX}"
CAR_SAMPLES_IN_EXAMPLE_HOUR_AND_BOX_SQL = f"SELECT * FROM positions WHERE type = 'car' AND {_SPAN} AND {_BOX}"
SAMPLES_ABOVE_80_SQL = "SELECT * FROM positions WHERE speed_kmh > 80"
SAMPLES_ABOVE_80_IN_EXAMPLE_HOUR_SQL = f"SELECT * FROM positions WHERE {_SPAN} AND speed_kmh > 80"
SPEED_STATISTICS_SQL = f"SELECT {_STATS} FROM positions"
VEHICLES_ABOVE_50_SQL = (
    "SELECT count(*) AS n_vehicles FROM (SELECT DISTINCT id FROM positions WHERE speed_kmh > 50) t"
)
EXAMPLE_HOUR_REPORT_SQL = f"SELECT {_STATS}, {_FAST_VEHICLES} FROM positions WHERE {_SPAN}"
_SPEED_ORDER = (
    "speed_kmh ASC NULLS FIRST, id ASC NULLS FIRST, timestamp ASC NULLS FIRST, odometer ASC NULLS FIRST, "
    "type ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, acceleration ASC NULLS FIRST, "
    "distance ASC NULLS FIRST, pos ASC NULLS FIRST, lane ASC NULLS FIRST"
)
SAMPLES_BY_SPEED_SQL = f"SELECT * FROM positions ORDER BY {_SPEED_ORDER}"
SLOWEST_20_SAMPLES_SQL = SAMPLES_BY_SPEED_SQL + " LIMIT 20"
SLOWEST_20_SAMPLES_PER_TYPE_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY {_SPEED_ORDER})::INTEGER AS rank
  FROM positions) t
WHERE rank <= 20
"""
TEN_FASTEST_VEHICLES_SQL = """
SELECT row_number() OVER (ORDER BY max_speed_kmh DESC, id ASC)::INTEGER AS rank, id, max_speed_kmh
FROM (SELECT id, max(speed_kmh) AS max_speed_kmh FROM positions
      WHERE id IS NOT NULL AND speed_kmh IS NOT NULL AND NOT isnan(speed_kmh) GROUP BY id) t
ORDER BY max_speed_kmh DESC, id ASC LIMIT 10
"""
SPEED_STATS_BY_TYPE_SQL = f"SELECT type, {_STATS}, count(*) AS n_samples, {_FAST_VEHICLES} FROM positions GROUP BY type"
SPEED_STATS_BY_VEHICLE_SQL = f"SELECT id, {_STATS}, count(*) AS n_samples FROM positions GROUP BY id"
SPEED_STATS_BY_QUARTER_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) AS interval_start, {_STATS}, count(*) AS n_samples, {_FAST_VEHICLES}
FROM positions WHERE timestamp IS NOT NULL GROUP BY 1
"""
LANE_SPEED_STATS_SQL = f"SELECT lane, {_STATS}, count(DISTINCT id) AS n_vehicles FROM positions GROUP BY lane"
SPEED_HISTOGRAM_SQL = """
SELECT floor(speed_kmh / 10) * 10 AS bin_low, count(*) AS n_samples, count(DISTINCT id) AS n_vehicles
FROM positions WHERE speed_kmh IS NOT NULL AND NOT isnan(speed_kmh) GROUP BY 1
"""
SAMPLES_PER_TYPE_AND_HOUR_SQL = """
SELECT type, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, count(*) AS n_samples,
       count(DISTINCT id) AS n_vehicles
FROM positions WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""
VEHICLE_SUMMARY_SQL = """
SELECT id, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS n_samples,
       max(odometer) - min(odometer) AS odometer_span, max(speed_kmh) AS max_speed_kmh
FROM positions WHERE id IS NOT NULL GROUP BY id
"""
DISTINCT_POSITIONS_SQL = "SELECT DISTINCT * FROM positions"
POSITIONS_WITH_FIRST_DEFECT_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN id IS NULL THEN 'null_id'
      WHEN timestamp IS NULL THEN 'null_timestamp'
      WHEN latitude IS NULL OR longitude IS NULL THEN 'null_position'
      WHEN speed_kmh IS NULL OR isnan(speed_kmh) OR speed_kmh < 0 THEN 'bad_speed'
      WHEN type IS NULL OR type <> lower(type) OR type <> trim(type) THEN 'odd_type'
    END AS reason
  FROM positions) t
WHERE reason IS NOT NULL
"""
TYPE_SPELLING_VARIANTS_SQL = """
WITH t AS (SELECT type, lower(trim(type)) AS canonical, count(*) AS n_rows
           FROM positions WHERE type IS NOT NULL GROUP BY type)
SELECT type, canonical, n_rows FROM t
WHERE canonical IN (SELECT canonical FROM t GROUP BY canonical HAVING count(*) > 1)
"""
VEHICLES_SEEN_ABOVE_50_SQL = """
SELECT id, min(timestamp) AS first_seen, count(*) AS n_samples_above
FROM positions WHERE id IS NOT NULL AND speed_kmh > 50 GROUP BY id
"""

# Per request: the request's selection and its measure, as plain SQL over the two tables.
_REQUEST_SELECTION = """
FROM report_requests r LEFT JOIN (SELECT *, 1 AS matched FROM positions) p
  ON (r.vehicle_type IS NULL OR p.type = r.vehicle_type)
 AND (r.start_time IS NULL OR r.end_time IS NULL OR p.timestamp BETWEEN r.start_time AND r.end_time)
 AND (r.south IS NULL OR r.west IS NULL OR r.north IS NULL OR r.east IS NULL
      OR (p.latitude BETWEEN r.south AND r.north AND p.longitude BETWEEN r.west AND r.east))
"""
_REQUEST_MEASURE = """CASE r.measure WHEN 'speed_kmh' THEN p.speed_kmh WHEN 'acceleration' THEN p.acceleration
  WHEN 'distance' THEN p.distance WHEN 'odometer' THEN p.odometer WHEN 'pos' THEN p.pos END"""
BATCH_REPORTS_SQL = f"""
SELECT r.request_id,
       avg({_REQUEST_MEASURE}) AS mean_value, max({_REQUEST_MEASURE}) AS max_value,
       min({_REQUEST_MEASURE}) AS min_value, stddev_samp({_REQUEST_MEASURE}) AS stddev_value,
       count(DISTINCT CASE WHEN {_REQUEST_MEASURE} > r.threshold THEN coalesce(p.id, chr(0)) END) AS n_vehicles
{_REQUEST_SELECTION}
GROUP BY r.request_id
"""
REQUEST_SELECTION_SIZES_SQL = f"""
SELECT r.request_id, count(p.matched) AS n_samples, count(DISTINCT p.id) AS n_vehicles
{_REQUEST_SELECTION}
GROUP BY r.request_id
"""


def scan_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positions table with its 11 declared columns, bound by name."""
    return tables.positions(spark, tables_dir)


def filter_timespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_timespan(tables.positions(spark, tables_dir), TimeSpan.example())


def filter_type_timespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_type_timespan(tables.positions(spark, tables_dir), "bus", TimeSpan.example())


def filter_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_bbox(tables.positions(spark, tables_dir), BoundingBox.example())


def filter_type_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_type_bbox(tables.positions(spark, tables_dir), "car", BoundingBox.example())


def filter_type_timespan_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_type_timespan_bbox(
        tables.positions(spark, tables_dir), "car", TimeSpan.example(), BoundingBox.example()
    )


def samples_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.samples_above_threshold(tables.positions(spark, tables_dir), "speed_kmh", 80)


def measure_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.measure_statistics(tables.positions(spark, tables_dir), "speed_kmh")


def vehicles_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.vehicles_above_threshold(tables.positions(spark, tables_dir), "speed_kmh", 50)


def speed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example-hour report: returns its summary row and writes its listing as JSON records."""
    report = reports.speed_report(tables.positions(spark, tables_dir), span=TimeSpan.example())
    export_records(report.listing, f"{storage.new_job_dir(spark, 'speed_report')}/listing")
    return report.summary


def report_with_listing_in_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example-hour report's listing, restricted to the selected samples."""
    report = reports.speed_report(tables.positions(spark, tables_dir), span=TimeSpan.example(), listing_in_selection=True)
    return report.listing


def sort_by_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.sort_by_speed(tables.positions(spark, tables_dir))


def slowest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.slowest_samples(tables.positions(spark, tables_dir), 20)


def slowest_samples_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.slowest_samples_by_type(tables.positions(spark, tables_dir), 20)


def fastest_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.fastest_vehicles(tables.positions(spark, tables_dir), 10)


def speed_stats_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.speed_stats_by_type(tables.positions(spark, tables_dir))


def speed_stats_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.speed_stats_by_vehicle(tables.positions(spark, tables_dir))


def speed_stats_by_quarter_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.speed_stats_by_interval(tables.positions(spark, tables_dir), 900)


def lane_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.lane_speed_stats(tables.positions(spark, tables_dir))


def speed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.speed_histogram(tables.positions(spark, tables_dir))


def samples_per_type_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.samples_per_type_and_hour(tables.positions(spark, tables_dir))


def vehicle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.vehicle_summary(tables.positions(spark, tables_dir))


def deduplicate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.deduplicate(tables.positions(spark, tables_dir))


def validate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store valid rows apart from defective ones; returns the latter, each with its reason."""
    checked = quality.with_position_defect(tables.positions(spark, tables_dir))
    return store_checked(checked, storage.new_job_dir(spark, "validate_positions")).quarantined


def type_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.type_spelling_variants(tables.positions(spark, tables_dir))


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_vehicles(tables.positions(spark, tables_dir))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_speed_quantiles(tables.positions(spark, tables_dir))


def approx_speed_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_speed_quantiles_by_type(tables.positions(spark, tables_dir))


def batch_speed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.batch_speed_reports(tables.positions(spark, tables_dir), tables.report_requests(spark, tables_dir))


def request_selection_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.request_selection_sizes(
        tables.positions(spark, tables_dir), tables.report_requests(spark, tables_dir)
    )


def vehicles_seen_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.vehicles_seen_above(tables.positions(spark, tables_dir))
