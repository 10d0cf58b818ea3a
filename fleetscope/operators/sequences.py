"""The rows of each vehicle in order of time, also if one vehicle holds most of them.

A window over a whole vehicle puts all its rows into one task. Here rows are windowed by
vehicle and hour. What an hour needs from earlier ones (the last row, how many groups have
begun) comes from one small row an hour, and is joined on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def _by_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_hour", F.floor(F.unix_micros("timestamp") / _HOUR_MICROS))


def with_previous(rows: DataFrame, columns: Sequence[str], order: Sequence[str] = ("timestamp",)) -> DataFrame:
    """``rows`` with ``previous``, a struct of ``columns`` of the vehicle's row before; NULL for its first.

    ``order`` starts with ``timestamp``. Neither that nor ``id`` may be NULL.
    """
    rows = _by_hour(rows)
    values = F.struct(*columns)
    last = rows.groupBy("id", "_hour").agg(F.max_by(values, F.struct(*order)).alias("_last"))
    hours = Window.partitionBy("id").orderBy("_hour")
    earlier = last.select("id", "_hour", F.lag("_last").over(hours).alias("_earlier"))
    within = Window.partitionBy("id", "_hour").orderBy(*order)
    return (
        rows.withColumn("_before", F.lag(values).over(within))
        .join(earlier, ["id", "_hour"])
        .withColumn("previous", F.coalesce("_before", "_earlier"))
        .drop("_hour", "_before", "_earlier")
    )


def with_group_number(rows: DataFrame, begins: Column) -> DataFrame:
    """``rows`` with ``group_number``: how many rows of the vehicle, this one included, ``begins`` holds for.

    A vehicle's timestamps must differ.
    """
    rows = _by_hour(rows.withColumn("_begins", begins.cast("long")))
    hours = Window.partitionBy("id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy("id", "_hour")
        .agg(F.sum("_begins").alias("_n"))
        .select("id", "_hour", F.coalesce(F.sum("_n").over(hours), F.lit(0)).alias("_earlier"))
    )
    within = Window.partitionBy("id", "_hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_here", F.sum("_begins").over(within))
        .join(earlier, ["id", "_hour"])
        .withColumn("group_number", F.col("_earlier") + F.col("_here"))
        .drop("_hour", "_begins", "_here", "_earlier")
    )
