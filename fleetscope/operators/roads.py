"""Traffic by road: when roads were congested, and how two traces differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bucket_start
from ..storage import stored
from .movements import on_roads

QUARTER_HOUR = 900
# A road's free speed is one that this share (in percent) of its samples does not exceed.
FREE_SPEED_PERCENT = 85


def free_speeds(samples: DataFrame, percent: int = FREE_SPEED_PERCENT) -> DataFrame:
    """``road`` and ``free_speed_kmh``, the least speed that ``percent`` of its samples don't exceed.

    Samples are counted by speed first, so a busy road is no more work than its number of different speeds.
    """
    counts = samples.groupBy("road", "speed_kmh").agg(F.count(F.lit(1)).alias("n"))
    road = Window.partitionBy("road")
    shares = counts.select(
        "road", "speed_kmh", F.sum("n").over(road.orderBy("speed_kmh")).alias("up_to"), F.sum("n").over(road).alias("all")
    )
    return shares.where(F.col("up_to") * 100 >= F.col("all") * percent).groupBy("road").agg(F.min("speed_kmh").alias("free_speed_kmh"))


def congestion_periods(samples: DataFrame) -> DataFrame:
    """Successive quarter hours in which a road's mean speed is below half its free speed.

    ``samples`` have the cleaned columns. Those without a time, a lane or a speed, and those
    on junction lanes, are left out. A quarter hour without samples ends a period.
    """
    known = samples.where(F.col("timestamp").isNotNull() & F.nanvl("speed_kmh", F.lit(None)).isNotNull())
    # Read three times: for free speeds, for quarter hours and for what the periods hold.
    rows = stored(on_roads(known).select("road", "id", "speed_kmh", bucket_start(QUARTER_HOUR).alias("quarter")), "road_samples")
    means = rows.groupBy("road", "quarter").agg(F.avg("speed_kmh").alias("mean"))
    slow = means.join(free_speeds(rows), "road").where(F.col("mean") < F.col("free_speed_kmh") / 2)
    # Quarter hours in a row differ from their place in the list by the same amount.
    place = F.row_number().over(Window.partitionBy("road").orderBy("quarter"))
    slow = slow.select("road", "quarter", "free_speed_kmh", (F.unix_seconds("quarter") / QUARTER_HOUR - place).cast("long").alias("period"))
    return (
        rows.join(slow, ["road", "quarter"])
        .groupBy("road", "period", "free_speed_kmh")
        .agg(
            F.min("quarter").alias("start_time"),
            F.timestamp_seconds(F.unix_seconds(F.max("quarter")) + QUARTER_HOUR).alias("end_time"),
            F.count(F.lit(1)).alias("n_samples"),
            F.count_distinct("id").alias("n_vehicles"),
            F.avg("speed_kmh").alias("mean_speed_kmh"),
        )
        .select("road", "start_time", "end_time", "n_samples", "n_vehicles", "mean_speed_kmh", "free_speed_kmh")
    )


def compare_traces(a: DataFrame, b: DataFrame) -> DataFrame:
    """Vehicles and mean speed on every road in two traces, and the ratio of the speeds.

    Both have the cleaned columns. A road that one trace lacks has no vehicles and no speed there.
    """

    def by_road(samples: DataFrame, run: str) -> DataFrame:
        return on_roads(samples).groupBy("road").agg(
            F.count_distinct("id").alias(f"n_vehicles_{run}"), F.avg("speed_kmh").alias(f"mean_speed_{run}")
        )

    both = by_road(a, "a").join(by_road(b, "b"), "road", "full")
    return both.select(
        "road",
        *[F.coalesce(f"n_vehicles_{run}", F.lit(0)).cast("long").alias(f"n_vehicles_{run}") for run in "ab"],
        "mean_speed_a",
        "mean_speed_b",
        F.try_divide("mean_speed_b", "mean_speed_a").alias("speed_ratio"),
    )
