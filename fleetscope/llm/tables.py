"""Reading the corpus tables, and storing what several later steps read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import new_job_dir


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps then read files that every executor reaches, so a lost executor
    costs a repeated task and never the whole lineage.
    """
    spark = frame.sparkSession
    path = new_job_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
