"""Speeds by type, hour and zone, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema
from ..functions import bucket_start
from ..params import check_threshold
from .zones import assign_zones


def speed_cube(samples: DataFrame, zones: DataFrame, threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """Samples, vehicles above ``threshold`` and mean speed, grouped by any, all or none of type, hour and zone.

    ``by_type``, ``by_hour`` and ``by_zone`` tell what a row is grouped by. Samples without a
    timestamp count where hours don't matter, and samples in no zone where zones don't. A
    sample in several zones counts in each of them, and once elsewhere.

    Rows are first reduced to one for each type, hour, zone and vehicle. All subtotals come from those.
    """
    limit = check_threshold(threshold)
    rows = samples.select("id", "type", "speed_kmh", "latitude", "longitude", bucket_start(3600).alias("hour_start"))

    def grouped(some: DataFrame, by_zone: bool) -> DataFrame:
        keys = ["type", "hour_start", *(["zone_id"] if by_zone else [])]
        vehicles = some.groupBy(*keys, "id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count("speed_kmh").alias("n_speeds"),
            F.sum("speed_kmh").alias("speeds"),
            F.coalesce(F.max("speed_kmh") > F.lit(limit), F.lit(False)).alias("above"),
        )
        zone = [F.col("zone_id")] if by_zone else []
        subsets = [[*some_keys, *zone] for some_keys in ([], [F.col("type")], [F.col("hour_start")], [F.col("type"), F.col("hour_start")])]
        # A missing id is one vehicle, apart from the empty id.
        vehicle = F.struct(F.col("id").isNull(), F.coalesce("id", F.lit("")))
        out = vehicles.groupingSets(subsets, *keys).agg(
            (F.grouping("type") == 0).alias("by_type"),
            (F.grouping("hour_start") == 0).alias("by_hour"),
            F.sum("n").alias("n_samples"),
            F.count_distinct(F.when(F.col("above"), vehicle)).alias("n_vehicles_above"),
            F.try_divide(F.sum("speeds"), F.sum("n_speeds")).alias("mean_value"),
        )
        return out.where((~F.col("by_hour") | F.col("hour_start").isNotNull()) & (F.col("n_samples") > 0)).select(
            "by_type",
            "by_hour",
            F.lit(by_zone).alias("by_zone"),
            "type",
            "hour_start",
            (F.col("zone_id") if by_zone else F.lit(None).cast("long")).alias("zone_id"),
            "n_samples",
            "n_vehicles_above",
            "mean_value",
        )

    return grouped(rows, False).union(grouped(assign_zones(rows, zones), True))
