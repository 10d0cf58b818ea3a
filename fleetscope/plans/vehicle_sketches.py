"""Small stored summaries of the vehicles seen in each hour, merged to answer for any span.

A summary (a HyperLogLog sketch) has a few kilobytes at most, however many vehicles it has
seen. Summaries of several hours merge into the one that all their rows would have given,
so a vehicle seen in several hours counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bucket_start

HOUR = 3600
# 2**14 registers: estimates are off by about 0.8% (one standard deviation).
LOG_REGISTERS = 14


def store_hourly_sketches(samples: DataFrame, target: str) -> str:
    """Write one summary of the distinct ids for each hour to a new table at ``target``.

    Rows without an id or a timestamp are left out.
    """
    known = samples.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    hourly = known.groupBy(bucket_start(HOUR).alias("hour_start")).agg(F.hll_sketch_agg("id", LOG_REGISTERS).alias("vehicles"))
    hourly.write.mode("errorifexists").parquet(target)
    return target


def read_hourly_sketches(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("hour_start timestamp, vehicles binary").parquet(target)


def vehicles_during(spans: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimated vehicles for every row of ``spans`` (``request_id``, ``start_time``, ``end_time``).

    The hours that hold a span's ends are taken whole. Spans without an end, and reversed
    ones, are left out. Only the summaries are read. A span meets the hours that they cover, however long it is.
    """
    asked = spans.where(F.col("start_time") <= F.col("end_time")).select(
        "request_id", bucket_start(HOUR, "start_time").alias("first_hour"), bucket_start(HOUR, "end_time").alias("last_hour")
    )
    covered = sketches.agg(F.min("hour_start"), F.max("hour_start")).first()
    first, last = F.greatest("first_hour", F.lit(covered[0])), F.least("last_hour", F.lit(covered[1]))
    hours = asked.withColumn("hour_start", F.explode_outer(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))))
    merged = hours.join(sketches, "hour_start", "left").groupBy("request_id", "first_hour", "last_hour")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("vehicles"))
    return merged.agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("n_vehicles"))
