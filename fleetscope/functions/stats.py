"""Aggregate columns shared by every statistics report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def statistics_columns(measure: str | Column, condition: Column | None = None) -> list[Column]:
    """mean, max, min and sample standard deviation of one measure.

    NULLs are skipped; NaN ranks above every number (so it makes mean, max and
    deviation NaN); one value gives a NULL deviation; no value gives NULLs.
    With ``condition`` only rows meeting it contribute.
    """
    value = F.col(measure) if isinstance(measure, str) else measure
    if condition is not None:
        value = F.when(condition, value)
    return [
        F.avg(value).alias("mean_value"),
        F.max(value).alias("max_value"),
        F.min(value).alias("min_value"),
        F.stddev_samp(value).alias("stddev_value"),
    ]


def vehicles_above_column(measure: str, threshold: float, null_id_counts: bool = True, id_column: str = "id") -> Column:
    """Distinct vehicles having a sample strictly above ``threshold``.

    A struct around the id keeps a NULL id as one vehicle; the plan is a
    partial distinct on (group, id) before any shuffle, so a hot vehicle
    leaves one row per map task.
    """
    hit = F.col(measure) > F.lit(float(threshold))
    key = F.struct(F.col(id_column)) if null_id_counts else F.col(id_column)
    return F.count_distinct(F.when(hit, key))
