"""Approximate distinct counts and quantiles from mergeable sketches.

HyperLogLog++ registers and quantile summaries merge partially in every map
task, so the shuffle carries one small sketch per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema

# Relative standard deviation of the distinct-count sketch (about 1%).
DEFAULT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def approx_distinct_vehicles(df: DataFrame, threshold: float = schema.REPORT_THRESHOLD, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ids overall and with a sample strictly above ``threshold``."""
    fast = F.col("speed_kmh") > F.lit(float(threshold))
    return df.agg(
        F.approx_count_distinct("id", rsd).alias("n_vehicles"),
        F.approx_count_distinct(F.when(fast, F.col("id")), rsd).alias("n_vehicles_above"),
    )


def _valid_speed(df: DataFrame) -> DataFrame:
    speed = F.col("speed_kmh")
    return df.where(speed.isNotNull() & ~F.isnan(speed))


def approx_speed_quantiles(df: DataFrame, probabilities=(0.5, 0.85, 0.95), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate quantiles of non-NULL, non-NaN speeds (NULL when there are none)."""
    q = F.percentile_approx("speed_kmh", list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return _valid_speed(df).agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_speed_quantiles_by_type(df: DataFrame, probabilities=(0.5, 0.85), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate speed quantiles per exact type (NULL its own group)."""
    q = F.percentile_approx("speed_kmh", list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return (
        _valid_speed(df)
        .groupBy("type")
        .agg(q.alias("q"))
        .select("type", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )
