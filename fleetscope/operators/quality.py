"""Data quality checks: first defect per row, defect totals, duplicates, type spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .zones import normalized_text


def _bad_number(column: str) -> Column:
    c = F.col(column)
    return c.isNull() | F.isnan(c) | (c < 0)


def position_defect() -> Column:
    """The first defect of a cleaned-shape row, or NULL when it has none."""
    t = F.col("type")
    odd_type = t.isNull() | (t != F.lower(t)) | t.rlike("(?U)^\\s|\\s$")
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("null_position"))
        .when(_bad_number("speed_kmh"), F.lit("bad_speed"))
        .when(odd_type, F.lit("odd_type"))
    )


def raw_defect() -> Column:
    """The first defect of a raw row, or NULL when it has none."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("timestep").isNull(), F.lit("null_timestep"))
        .when(F.col("timestep") < 0, F.lit("negative_timestep"))
        .when(F.col("x").isNull() | F.col("y").isNull(), F.lit("null_position"))
        .when(_bad_number("speed"), F.lit("bad_speed"))
    )


def with_position_defect(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", position_defect())


def with_raw_defect(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", raw_defect())


def validate_positions(df: DataFrame) -> DataFrame:
    """Rows with a defect, each with the first reason that applies."""
    return with_position_defect(df).where(F.col("reason").isNotNull())


def validate_raw_trace(df: DataFrame) -> DataFrame:
    """Raw rows with a defect, each with the first reason that applies."""
    return with_raw_defect(df).where(F.col("reason").isNotNull())


def trace_quality_summary(raw: DataFrame) -> DataFrame:
    """Totals of the raw trace's defects in one scan and one shuffle.

    Rows are first grouped on all columns (identical rows collapse map-side,
    so a block of copies costs one row per task); every total is then a sum
    over those groups.
    """
    cols = list(raw.columns)
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    speed = F.col("speed")
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("copies"))), F.lit(0)).cast("long").alias("n_null_id"),
        F.coalesce(F.sum(F.when(F.col("timestep") < 0, F.col("copies"))), F.lit(0)).cast("long").alias("n_negative_timestep"),
        F.coalesce(F.sum(F.when(speed.isNull() | F.isnan(speed) | (speed < 0), F.col("copies"))), F.lit(0))
        .cast("long")
        .alias("n_bad_speed"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("n_repeated"),
        F.count_distinct("id").alias("n_vehicles"),
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()


def type_spelling_variants(df: DataFrame) -> DataFrame:
    """Exact types whose trimmed, lower-cased form is shared by another exact type."""
    per_type = df.where(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("n_rows"))
    with_canonical = per_type.withColumn("canonical", normalized_text("type"))
    w = Window.partitionBy("canonical")
    return (
        with_canonical.withColumn("n_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("n_spellings") > 1)
        .select("type", "canonical", "n_rows")
    )

