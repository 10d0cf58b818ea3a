"""What vehicles do over time: trips, speeding, turns, places at given moments, one common clock.

All of it is independent of the order in which records arrived. Rows of one moment are
aggregated first, so that repeated rows cost no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema
from ..params import check_threshold
from .sequences import with_group_number, with_previous
from .zones import assign_zones

# A longer pause (seconds) ends a trip.
MAX_TRIP_GAP = 300
# The common clock's step, and the longest gap (seconds) that is filled on it.
CLOCK_STEP = 10
MAX_FILLED_GAP = 60


def _timed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())


def _located(rows: DataFrame) -> DataFrame:
    """Rows whose coordinates are neither NULL nor NaN."""
    return rows.where((F.nanvl("latitude", F.lit(None)) + F.nanvl("longitude", F.lit(None))).isNotNull())


def _seconds(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def _trips(records: DataFrame, max_gap: float) -> DataFrame:
    """One row a trip: its figures and its first and last known place."""
    odometer = F.nanvl("odometer", F.lit(None).cast("double"))
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    place = F.struct("latitude", "longitude")
    moments = (
        _timed(records)
        .groupBy("id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(odometer).alias("least"),
            F.max(odometer).alias("most"),
            F.min_by(place, F.when(known, F.col("record_no"))).alias("first_place"),
            F.max_by(place, F.when(known, F.col("record_no"))).alias("last_place"),
        )
    )
    begins = F.col("previous").isNull() | (_seconds("previous.timestamp", "timestamp") > F.lit(max_gap))
    numbered = with_group_number(with_previous(moments, ["timestamp"]), begins)
    placed = F.when(F.col("first_place").isNotNull(), F.col("timestamp"))
    return (
        numbered.groupBy("id", "group_number")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            (F.max("most") - F.min("least")).alias("distance_m"),
            F.sum("rows").alias("n_samples"),
            F.min_by("first_place", placed).alias("origin"),
            F.max_by("last_place", placed).alias("destination"),
        )
        .withColumn("duration_s", _seconds("start_time", "end_time"))
    )


def vehicle_trips(records: DataFrame, max_gap: float = MAX_TRIP_GAP) -> DataFrame:
    """Each vehicle's samples split into trips wherever the next is more than ``max_gap`` seconds later.

    Rows without an id or a timestamp are left out. The distance is the odometer's range,
    NULL where no sample has a reading.
    """
    return _trips(records, max_gap).select("id", "start_time", "end_time", "duration_s", "distance_m", "n_samples")


def trips_between_zones(records: DataFrame, zones: DataFrame, max_gap: float = MAX_TRIP_GAP) -> DataFrame:
    """Trips, vehicles and mean duration for every pair of zones that hold a trip's first and last known place.

    Where zones overlap, a trip counts for each pair. Trips without any coordinates are left out.
    """
    trips = _trips(records, max_gap).select("id", "duration_s", "destination", "origin.*")
    started = assign_zones(trips, zones).withColumnRenamed("zone_id", "origin_zone_id")
    ended = assign_zones(started.select("id", "duration_s", "origin_zone_id", "destination.*"), zones)
    return ended.groupBy("origin_zone_id", F.col("zone_id").alias("destination_zone_id")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_distinct("id").alias("n_vehicles"), F.avg("duration_s").alias("mean_duration_s")
    )


def speeding_episodes(samples: DataFrame, threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """Unbroken runs of a vehicle's successive moments above ``threshold``.

    A moment's speed is the greatest among its rows. NaN counts as above every number.
    Rows without an id, a timestamp or a speed are left out.
    """
    limit = check_threshold(threshold)
    moments = _timed(samples).where(F.col("speed_kmh").isNotNull()).groupBy("id", "timestamp").agg(F.max("speed_kmh").alias("speed"))
    judged = with_previous(moments.withColumn("above", F.col("speed") > F.lit(limit)), ["above"])
    begins = F.col("previous").isNull() | (F.col("previous.above") != F.col("above"))
    return (
        with_group_number(judged, begins)
        .where("above")
        .groupBy("id", "group_number")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            F.count(F.lit(1)).alias("n_moments"),
            F.max("speed").alias("max_speed_kmh"),
        )
        .drop("group_number")
    )


def on_roads(samples: DataFrame) -> DataFrame:
    """Samples on a road, with ``road``: the lane's name up to its last underscore. Junction lanes start with a colon."""
    road = F.regexp_replace("lane", r"_[^_]*\z", "")
    return samples.where(F.col("lane").isNotNull() & ~F.col("lane").startswith(":")).withColumn("road", road)


def turning_counts(samples: DataFrame) -> DataFrame:
    """How often vehicles go from each road to each next one, and how many vehicles do.

    Samples of one moment are in order of odometer, then lane. Junction lanes are passed over.
    """
    order = ["timestamp", "odometer", "lane"]
    seen = on_roads(_timed(samples)).select("id", *order, "road").distinct()
    turns = with_previous(seen, ["road"], order).where(F.col("previous.road") != F.col("road"))
    return turns.groupBy(F.col("previous.road").alias("from_road"), F.col("road").alias("to_road")).agg(
        F.count(F.lit(1)).alias("n_turns"), F.count_distinct("id").alias("n_vehicles")
    )


def resample_traces(samples: DataFrame, step: int = CLOCK_STEP, max_gap: int = MAX_FILLED_GAP) -> DataFrame:
    """Every vehicle's place at whole multiples of ``step`` seconds.

    Between two successive moments at most ``max_gap`` seconds apart, places lie on the
    straight line between them (``is_filled``). Where a vehicle has several places at one
    moment, their mean counts.
    """
    places = _located(_timed(samples)).select("id", "timestamp", "latitude", "longitude").distinct()
    moments = places.groupBy("id", "timestamp").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    rows = with_previous(moments, ["timestamp", "latitude", "longitude"]).select(
        "*", F.unix_micros("timestamp").alias("_now"), F.unix_micros("previous.timestamp").alias("_then")
    )
    width = step * 1_000_000
    near = F.col("_now") - F.col("_then") <= F.lit(max_gap * 1_000_000)
    # The clock's ticks after the moment before, or the moment itself.
    first = F.when(near, F.floor(F.col("_then") / width) + 1).otherwise(F.ceil(F.col("_now") / width))
    last = F.floor(F.col("_now") / width)
    ticks = rows.withColumn("_tick", F.explode(F.when(first <= last, F.sequence(first, last)))).withColumn("_tick", F.col("_tick") * width)
    filled = F.col("_tick") < F.col("_now")
    share = (F.col("_tick") - F.col("_then")) / (F.col("_now") - F.col("_then"))

    def between(name: str) -> Column:
        before = F.col(f"previous.{name}")
        return F.when(filled, before + (F.col(name) - before) * share).otherwise(F.col(name)).alias(name)

    return ticks.select("id", F.timestamp_micros("_tick").alias("timestamp"), between("latitude"), between("longitude"), filled.alias("is_filled"))


def positions_at(records: DataFrame, moments: DataFrame) -> DataFrame:
    """For each ``moment``, every vehicle's last record at or before it, however old.

    ``moments`` has one column of timestamps; NULL and repeated ones don't count. Of records
    with one timestamp the highest ``record_no`` counts. Records without a place are left out.

    Each record is matched with the first moment that it can serve, so that one record a
    vehicle and moment is left. It then serves the moments up to the vehicle's next record.
    """
    quarter = 900_000_000
    numbered = (
        moments.toDF("moment")
        .where(F.col("moment").isNotNull())
        .distinct()
        .select("moment", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("moment")).cast("long").alias("_n"))
    )
    known = _located(_timed(records)).select("id", "record_no", "timestamp", "latitude", "longitude", "speed_kmh")
    known = known.withColumn("_quarter", F.floor(F.unix_micros("timestamp") / quarter))
    # For every quarter hour with records or moments: its moments, and how many came before it.
    asked = numbered.groupBy(F.floor(F.unix_micros("moment") / quarter).alias("_quarter")).agg(F.collect_list("moment").alias("_moments"))
    everything = Window.partitionBy(F.lit(0))
    size = F.size(F.coalesce("_moments", F.array()))
    quarters = (
        known.select("_quarter")
        .distinct()
        .join(asked, "_quarter", "full")
        .select(
            "_quarter",
            "_moments",
            (F.sum(size).over(everything.orderBy("_quarter")) - size).alias("_earlier"),
            F.sum(size).over(everything).alias("_all"),
        )
    )
    passed = F.coalesce(F.size(F.filter("_moments", lambda moment: moment < F.col("timestamp"))), F.lit(0))
    record = F.struct("timestamp", "record_no", "latitude", "longitude", "speed_kmh")
    newest = (
        known.join(quarters, "_quarter")
        .withColumn("_first", F.col("_earlier") + passed + 1)
        .where(F.col("_first") <= F.col("_all"))
        .groupBy("id", "_first", "_all")
        .agg(F.max_by(record, F.struct("timestamp", "record_no")).alias("_record"))
    )
    following = F.lead("_first").over(Window.partitionBy("id").orderBy("_first"))
    serving = newest.withColumn("_last", F.coalesce(following - 1, "_all")).withColumn("_n", F.explode(F.sequence("_first", "_last")))
    return serving.join(numbered, "_n").select("moment", "id", *[f"_record.{name}" for name in ("record_no", "timestamp", "latitude", "longitude", "speed_kmh")])
