"""Model jobs over the positions: slow-traffic hotspots and vehicle type prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import models
from . import tables


def cluster_slow_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspots where traffic is slower than 10 km/h, by k-means on position."""
    return models.cluster_slow_locations(tables.positions(spark, tables_dir))


def predict_vehicle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle type predicted from the speed and acceleration profile, for held-out vehicles."""
    return models.predict_vehicle_type(tables.positions(spark, tables_dir))
