"""Cleaning jobs that store their result: full, published and incremental.

The cleaned table is written, not collected: the Spark driver only sees the
one-row diagnostics. Written tables also cut the lineage, so a lost executor
re-reads stored files instead of recomputing the whole cleaning.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema, storage
from ..operators.cleaning import (
    diagnostics_from_counts,
    keep_well_sampled,
    project_samples,
    vehicle_counts,
)
from ..sources.files import publish_table, read_cleaned_csv, write_cleaned_csv
from ..sources.landed_csv import file_lines, split_landed_lines
from ..sources.tables import read_table
from .quarantine import store_checked


@dataclass
class CleaningResult:
    """Where the cleaned table was stored and the diagnostics of the run."""

    path: str
    rows_before: int
    rows_after: int
    mean_samples: float | None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, schema.CLEANED_SCHEMA)


def clean_trace(raw: DataFrame, target: str, min_samples: int = schema.MIN_SAMPLES) -> CleaningResult:
    """Clean ``raw`` and write the cleaned trace to a new Parquet table at ``target``.

    Fails, leaving it unchanged, if ``target`` exists. Reports the rows before
    and after the cutoff and the mean samples per vehicle before it.
    """
    spark = raw.sparkSession
    if storage.exists(spark, target):
        raise FileExistsError(f"target exists: {target}")
    samples = project_samples(raw)
    # Per-vehicle counts are written once (a table the size of the fleet): the
    # cutoff's id set and the diagnostics both read them, so the raw trace is
    # aggregated once and scanned in full once.
    counts_dir = storage.new_job_dir(spark, "vehicle_counts")
    vehicle_counts(samples).write.mode("errorifexists").parquet(counts_dir)
    counts = spark.read.schema("id string, rows long, n_samples long").parquet(counts_dir)
    ids = counts.where(F.col("id").isNotNull() & (F.col("n_samples") >= int(min_samples))).select("id")
    keep_well_sampled(samples, min_samples, ids=ids).write.mode("errorifexists").parquet(target)
    diag = diagnostics_from_counts(counts, min_samples).first()
    return CleaningResult(
        path=target,
        rows_before=int(diag["rows_before"]),
        rows_after=int(diag["rows_after"]),
        mean_samples=diag["mean_samples"],
    )


@dataclass
class CleanedFiles:
    """Where a folder of landed files went, and the figures of its cleaning."""

    path: str
    quarantined: DataFrame
    rows_before: int
    rows_after: int
    mean_samples: float | None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_cleaned_csv(spark, self.path)


def clean_csv_files(files: DataFrame, target: str, min_samples: int = schema.MIN_SAMPLES) -> CleanedFiles:
    """Clean landed raw CSV ``files`` (``file``, ``text``) and write the trace as CSV with a header to ``target``.

    Fails, leaving it unchanged, if ``target`` exists. Columns are bound by each file's own
    header. Lines that can't become rows are stored apart with their reason. The cutoff
    counts a vehicle's valid lines over all files.
    """
    spark = files.sparkSession
    if storage.exists(spark, target):
        raise FileExistsError(f"target exists: {target}")
    lines = split_landed_lines(file_lines(files)).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    checked = store_checked(lines, storage.new_job_dir(spark, "checked_csv_lines"))
    samples = project_samples(checked.valid)
    counts = storage.stored(vehicle_counts(samples), "vehicle_counts")
    ids = counts.where(F.col("id").isNotNull() & (F.col("n_samples") >= int(min_samples))).select("id")
    write_cleaned_csv(keep_well_sampled(samples, min_samples, ids=ids), target)
    figures = diagnostics_from_counts(counts, min_samples).first()
    return CleanedFiles(target, checked.quarantined.select("file", "line_no", "line", "reason"), *figures)


def publish_cleaned_trace(raw: DataFrame, target: str, min_samples: int = schema.MIN_SAMPLES) -> str:
    """Replace the shared cleaned trace at ``target`` with a fresh cleaning of ``raw``."""
    return publish_table(keep_well_sampled(project_samples(raw), min_samples), target)


# Layout of an incrementally cleaned table: per run, its rows split by outcome (cleaned or
# still pending), the rows of earlier runs that it releases, and the sample counts of the
# vehicles that it touches, plus commit markers naming each run's attempt folder.
_ROWS, _RELEASED, _COUNTS, _COMMITS = "rows", "released", "counts", "_commits"
_CLEANED, _PENDING = "cleaned", "pending"
# Every this many runs, a run also writes the counts of all vehicles, so a run reads
# that roll-up and the runs after it instead of every earlier run's counts.
COUNTS_ROLLUP_EVERY = 32
_COUNTS_ALL = "counts_all"


def _committed(spark: SparkSession, table: str) -> dict[int, str]:
    """run number -> attempt folder name, for every committed run."""
    return storage.committed_folders(spark, f"{table}/{_COMMITS}")


def _rows(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of all ``paths`` that exist (an outcome with no rows has no folder)."""
    folders = {path.rsplit("/", 1)[0] for path in paths}
    present = {f"{folder}/{name}" for folder in folders for name in storage.list_names(spark, folder)}
    paths = [p for p in paths if p in present]
    if not paths:
        return spark.createDataFrame([], schema.CLEANED_SCHEMA)
    return spark.read.schema(schema.CLEANED_SCHEMA).parquet(*paths).select(*schema.CLEANED_COLUMNS)


def _counts_before(spark: SparkSession, table: str, done: dict[int, str], earlier: list[int]) -> DataFrame:
    """``id`` and ``n_before``, the samples of every vehicle before the current run.

    The newest roll-up is found by looking back from the last run, so it is at most one
    roll-up interval away. Counts only grow, so a vehicle's greatest is its latest.
    """
    paths = []
    for r in reversed(earlier):
        rollup = f"{table}/{_COUNTS_ALL}/{done[r]}"
        if storage.exists(spark, rollup):
            paths.append(rollup)
            break
        paths.append(f"{table}/{_COUNTS}/{done[r]}")
    if not paths:
        return spark.createDataFrame([], "id string, n_before long")
    return spark.read.schema("id string, n long").parquet(*paths).groupBy("id").agg(F.max("n").alias("n_before"))


def clean_incrementally(
    raw_batch: DataFrame,
    table: str,
    run: int,
    min_samples: int = schema.MIN_SAMPLES,
    rollup_every: int = COUNTS_ROLLUP_EVERY,
) -> bool:
    """Merge one batch of raw rows into the cleaned table at ``table``.

    Runs are numbered from 1 in arrival order. Rows of vehicles with ``min_samples`` rows
    over the whole history are cleaned; those of others wait where they were written. When
    a vehicle reaches the cutoff, its waiting rows are read back and released. So a row is
    written twice at most, and what a run writes does not grow with the history.

    Each run writes fresh folders and commits them with one atomic marker, so a stopped run
    leaves nothing visible and a rerun of a committed run changes nothing. Returns False
    for such a rerun. Counting merges partially in every map task, and the joins by id are
    broadcast or split by adaptive execution, so a dominant vehicle is no task of its own.
    """
    spark = raw_batch.sparkSession
    done = _committed(spark, table)
    if run in done:
        return False
    earlier = sorted(r for r in done if r < run)
    if len(earlier) != run - 1:
        raise ValueError(f"run {run} needs runs 1..{run - 1} committed first")
    attempt = f"run={run}-{uuid.uuid4().hex[:12]}"
    new = project_samples(raw_batch).where(F.col("id").isNotNull())
    before = _counts_before(spark, table, done, earlier)
    own = new.groupBy("id").agg(F.count(F.lit(1)).alias("n_new")).join(before, "id", "left")
    n_before = F.coalesce("n_before", F.lit(0))
    own.select("id", (n_before + F.col("n_new")).alias("n"), n_before.alias("n_before")).write.mode("errorifexists").parquet(
        f"{table}/{_COUNTS}/{attempt}"
    )
    counts = spark.read.schema("id string, n long, n_before long").parquet(f"{table}/{_COUNTS}/{attempt}")
    if run % rollup_every == 0:
        everyone = before.withColumnRenamed("n_before", "n").union(counts.select("id", "n"))
        everyone.groupBy("id").agg(F.max("n").alias("n")).write.mode("errorifexists").parquet(f"{table}/{_COUNTS_ALL}/{attempt}")
    outcome = F.when(F.col("n") >= int(min_samples), F.lit(_CLEANED)).otherwise(F.lit(_PENDING)).alias("outcome")
    new.join(counts.select("id", "n"), "id").select(*schema.CLEANED_COLUMNS, outcome).write.mode("errorifexists").partitionBy(
        "outcome"
    ).parquet(f"{table}/{_ROWS}/{attempt}")
    released = counts.where((F.col("n") >= int(min_samples)) & F.col("n_before").between(1, int(min_samples) - 1)).select("id")
    if not released.isEmpty():
        waiting = _rows(spark, [f"{table}/{_ROWS}/{done[r]}/outcome={_PENDING}" for r in earlier])
        waiting.join(released, "id", "left_semi").write.mode("errorifexists").parquet(f"{table}/{_RELEASED}/{attempt}")
    storage.commit_folder(spark, f"{table}/{_COMMITS}", run, attempt)
    return True


def read_incremental(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned rows of every committed run."""
    done = _committed(spark, table)
    paths = [p for r in sorted(done) for p in (f"{table}/{_ROWS}/{done[r]}/outcome={_CLEANED}", f"{table}/{_RELEASED}/{done[r]}")]
    return _rows(spark, paths)
