"""Statistics and counts over samples.

Each report is one aggregate: Spark computes partial buffers in every map
task and shuffles only those, so a key holding a third of the rows costs one
buffer per task. Distinct vehicle counts are planned as a partial distinct on
(group, id) first, which keeps a hot vehicle down to one row per task too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema
from ..functions import bucket_start, statistics_columns, vehicles_above_column
from ..params import check_measure, check_threshold


def measure_statistics(df: DataFrame, measure: str = "speed_kmh") -> DataFrame:
    """One row: mean_value, max_value, min_value, stddev_value of ``measure``."""
    check_measure(measure)
    return df.agg(*statistics_columns(measure))


def report_summary(df: DataFrame, measure: str = "speed_kmh", threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """Statistics of ``measure`` plus vehicles strictly above ``threshold``, in one scan."""
    check_measure(measure)
    value = check_threshold(threshold)
    return df.agg(
        *statistics_columns(measure),
        vehicles_above_column(measure, value).alias("n_vehicles"),
    )


def grouped_speed_stats(
    df: DataFrame,
    *keys,
    threshold: float | None = schema.REPORT_THRESHOLD,
    with_samples: bool = True,
) -> DataFrame:
    """Speed statistics per group; optionally sample counts and vehicles above ``threshold``."""
    aggs = list(statistics_columns("speed_kmh"))
    if with_samples:
        aggs.append(F.count(F.lit(1)).alias("n_samples"))
    if threshold is not None:
        aggs.append(vehicles_above_column("speed_kmh", check_threshold(threshold)).alias("n_vehicles"))
    return df.groupBy(*keys).agg(*aggs)


def speed_stats_by_type(df: DataFrame, threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """Per exact type (NULL its own group): statistics, samples, vehicles above ``threshold``."""
    return grouped_speed_stats(df, "type", threshold=threshold)


def speed_stats_by_vehicle(df: DataFrame) -> DataFrame:
    """Per id (NULL its own group): statistics and samples."""
    return grouped_speed_stats(df, "id", threshold=None)


def speed_stats_by_interval(df: DataFrame, width_seconds: int = 900, threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """Per event-time interval aligned to ``width_seconds`` in UTC; NULL timestamps left out."""
    return grouped_speed_stats(
        df.where(F.col("timestamp").isNotNull()).withColumn("interval_start", bucket_start(width_seconds)),
        "interval_start",
        threshold=threshold,
    )


def lane_speed_stats(df: DataFrame) -> DataFrame:
    """Per exact lane (NULL its own group): statistics and distinct non-NULL vehicles."""
    return df.groupBy("lane").agg(*statistics_columns("speed_kmh"), F.count_distinct("id").alias("n_vehicles"))


def speed_histogram(df: DataFrame, bin_width: float = 10.0) -> DataFrame:
    """Samples and distinct vehicles per speed bin [low, low + width); NULL and NaN left out."""
    speed = F.col("speed_kmh")
    return (
        df.where(speed.isNotNull() & ~F.isnan(speed))
        .withColumn("bin_low", F.floor(speed / F.lit(bin_width)).cast("double") * F.lit(bin_width))
        .groupBy("bin_low")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("id").alias("n_vehicles"))
    )


def samples_per_type_and_hour(df: DataFrame) -> DataFrame:
    """Traffic mix: samples and distinct non-NULL vehicles per type and UTC hour."""
    return (
        df.where(F.col("timestamp").isNotNull())
        .withColumn("hour_start", bucket_start(3600))
        .groupBy("type", "hour_start")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("id").alias("n_vehicles"))
    )


def vehicle_summary(df: DataFrame) -> DataFrame:
    """One row per non-NULL id: active period, samples, odometer span and top speed."""
    return (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("n_samples"),
            (F.max("odometer") - F.min("odometer")).alias("odometer_span"),
            F.max("speed_kmh").alias("max_speed_kmh"),
        )
    )


def vehicles_seen_above(df: DataFrame, threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """Per non-NULL id with a sample strictly above ``threshold``: first time and count of such samples."""
    value = check_threshold(threshold)
    return (
        df.where(F.col("id").isNotNull() & (F.col("speed_kmh") > F.lit(value)))
        .groupBy("id")
        .agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("n_samples_above"))
    )
