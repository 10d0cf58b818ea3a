"""Placing records into weighted shards by rendezvous hashing.

Every shard scores a record by a hash of its key and the shard's number; the
highest score wins. A record's shard therefore depends on nothing but its key
and the shards' weights, and a further shard only takes records, each of them
into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored

SHARDS = 16


def rendezvous_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """Number of the shard, 0 to ``len(weights) - 1``, that holds the record with ``keys``.

    A shard receives records in proportion to its weight; a weight of 0 receives
    none. Equal keys, null ones included, share a shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("shards need weights of 0 or more, one of them above 0")
    shards = F.array(
        *[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0]
    )

    def scored(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*keys, shard["shard"]), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-shard["weight"] / F.ln(uniform)).alias("score"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, scored))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``docs`` with the column ``shard``; one of that name is replaced. No row moves between tasks."""
    return docs.withColumn("shard", rendezvous_shard([F.col(k) for k in keys], weights))


def number_within_shards(placed: DataFrame) -> DataFrame:
    """``placed`` with ``slot``: its rows numbered from 0 without gaps in every shard. A column of that name is replaced.

    Rows are counted by shard and stored partition, and numbered within those, so
    neither a large shard nor a key with many rows falls to one task. Send narrow
    rows: all of them are stored and shuffled once.
    """
    placed = placed.drop("slot")
    rows = stored(placed.withColumn("_row", F.monotonically_increasing_id()), "shard-slots")
    rows = rows.withColumn("_part", F.shiftrightunsigned("_row", 33))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "_part")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_part").orderBy("_row")
    return (
        rows.withColumn("_place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "_part"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .select(*placed.columns, "slot")
    )


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], keys: Sequence[str] = ("doc_id",)) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder ``shard=N`` for each shard that has rows."""
    assign_shards(docs, weights, keys).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16, its place there, and its shard if there were 17.

    ``size`` is the text's UTF-8 bytes plus 1, so that a null or empty text counts 1.
    """
    text = F.coalesce("text", F.lit(""))
    placed = corpus_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard([F.col("doc_id")], [1.0] * SHARDS).alias("shard"),
        rendezvous_shard([F.col("doc_id")], [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return number_within_shards(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
