"""Ingest landed raw-trace CSV lines into a raw trace table, exactly once per file.

Each run first lists the files not yet ingested, then parses their lines and
writes valid rows and quarantined lines together, split into two folders by
outcome. An atomic marker commits the run at the end; readers follow the
markers only, so a stopped run is invisible and its files are simply parsed
again by the next run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema, storage
from ..sources.landed_csv import split_landed_lines

_COMMITS, _RUNS = "_commits", "runs"
# Every this many runs, a run also writes the list of all files ingested so far,
# so the next runs read that list and the later runs' lists, not every run's.
FILES_ROLLUP_EVERY = 32

INGESTED_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()), *schema.RAW_SCHEMA.fields]
)


def _committed_runs(spark: SparkSession, table: str) -> list[str]:
    """Runs in order; a marker bears its run's name."""
    return [n for n in storage.list_names(spark, f"{table}/{_COMMITS}") if not n.startswith("_")]


def _done_file_paths(spark: SparkSession, table: str, runs: list[str]) -> list[str]:
    """Folders listing every file ingested by ``runs``: the newest roll-up, then later runs' lists."""
    for i in range(len(runs) - 1, -1, -1):
        rollup = f"{table}/{_RUNS}/{runs[i]}/files_all"
        if storage.exists(spark, rollup):
            return [rollup, *[f"{table}/{_RUNS}/{r}/files" for r in runs[i + 1 :]]]
    return [f"{table}/{_RUNS}/{r}/files" for r in runs]


def ingest_landed_lines(lines: DataFrame, table: str, rollup_every: int = FILES_ROLLUP_EVERY) -> int:
    """Append the rows of files not yet ingested into ``table``; returns how many new files.

    A rerun over the same files adds nothing. Lines without a file's name count as one file.
    """
    spark = lines.sparkSession
    runs = _committed_runs(spark, table)
    done_paths = _done_file_paths(spark, table, runs)
    files = lines.select("file").distinct()
    if runs:
        done = spark.read.schema("file string").parquet(*done_paths).withColumnRenamed("file", "_done")
        files = files.join(done, F.col("file").eqNullSafe(F.col("_done")), "left_anti")
    # Listing reads only the file column; a rerun with nothing new stops there.
    new_files = storage.stored(files, "new_files")
    n_files = new_files.count()
    if n_files == 0:
        return 0
    fresh = lines
    if runs:
        fresh = lines.join(new_files.withColumnRenamed("file", "_new"), F.col("file").eqNullSafe(F.col("_new")), "left_semi")
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    run_dir = f"{table}/{_RUNS}/{stamp}"
    classified = split_landed_lines(fresh).select(
        "file",
        "line_no",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        *schema.RAW_COLUMNS,
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    classified.write.mode("errorifexists").partitionBy("outcome").parquet(f"{run_dir}/parsed")
    new_files.write.mode("errorifexists").parquet(f"{run_dir}/files")
    if (len(runs) + 1) % rollup_every == 0:
        every_file = spark.read.schema("file string").parquet(*done_paths, f"{run_dir}/files")
        every_file.write.mode("errorifexists").parquet(f"{run_dir}/files_all")
    storage.write_text_atomically(spark, f"{table}/{_COMMITS}/{stamp}", stamp)
    return n_files


def _read_outcome(spark: SparkSession, table: str, outcome: str) -> DataFrame | None:
    runs = _committed_runs(spark, table)
    paths = [f"{table}/{_RUNS}/{r}/parsed/outcome={outcome}" for r in runs]
    paths = [p for p in paths if storage.exists(spark, p)]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Every ingested raw row: file, line_no and the 15 raw columns."""
    df = _read_outcome(spark, table, "valid")
    if df is None:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in INGESTED_SCHEMA.fields])


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Every quarantined line with its reason."""
    df = _read_outcome(spark, table, "quarantine")
    if df is None:
        return spark.createDataFrame([], "file string, line_no bigint, line string, reason string")
    return df.select("file", "line_no", "line", "reason")
