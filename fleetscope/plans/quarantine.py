"""Storing checked rows: the sound ones to work with, the defective ones to look into."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class CheckedRows:
    """Both stored tables; ``quarantined`` also has each row's ``reason``."""

    valid: DataFrame
    quarantined: DataFrame


def store_checked(checked: DataFrame, target: str) -> CheckedRows:
    """Write rows with a ``reason`` (NULL if sound) under ``target`` in one pass, apart by outcome."""
    checked.withColumn("defective", F.col("reason").isNotNull()).write.partitionBy("defective").parquet(target)
    declared = T.StructType([*checked.schema.fields, T.StructField("defective", T.BooleanType())])
    rows = checked.sparkSession.read.schema(declared).parquet(target)
    return CheckedRows(
        rows.where(~F.col("defective")).drop("defective", "reason"), rows.where("defective").drop("defective")
    )
