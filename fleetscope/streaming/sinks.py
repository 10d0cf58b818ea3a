"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import storage

_COMMITS = "_commits"
# Markers naming compacted snapshots of an upsert table, by the last batch they cover.
_SNAPSHOTS = "_snapshots"


def table_stream(spark: SparkSession, path: str, declared: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files at ``path`` (a folder, a file or a glob) read as a stream.

    A single file is read through a glob on its folder, which the file stream
    source requires; new files landing under a folder become new micro-batches.
    A micro-batch takes all waiting files, or ``max_files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and "*" not in path:
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path).select(*[f.name for f in declared.fields])


def wait(query: StreamingQuery) -> None:
    """Block until a query started with an available-now trigger has drained its input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def committed_batch_writer(table: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    The batch's folder is committed by an atomic marker named after the batch
    id and the folder; a batch replayed after a restart finds its marker and writes nothing.
    A ``_batch`` column records the batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in storage.committed_folders(spark, f"{table}/{_COMMITS}"):
            return
        folder = f"b-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(f"{table}/{folder}")
        storage.commit_folder(spark, f"{table}/{_COMMITS}", batch_id, folder)

    return write


def _committed(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """(batch id, folder) of every committed micro-batch, in batch order."""
    return [(number, f"{table}/{folder}") for number, folder in storage.committed_folders(spark, f"{table}/{_COMMITS}").items()]


def committed_folders(spark: SparkSession, table: str) -> list[str]:
    return [folder for _, folder in _committed(spark, table)]


def _with_batch(declared: T.StructType) -> T.StructType:
    return T.StructType([*declared.fields, T.StructField("_batch", T.LongType())])


def _read_folders(spark: SparkSession, folders: list[str], declared: T.StructType) -> DataFrame:
    with_batch = _with_batch(declared)
    if not folders:
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(*folders).select(*[f.name for f in with_batch.fields])


def read_committed(spark: SparkSession, table: str, declared: T.StructType) -> DataFrame:
    """Every committed micro-batch's rows, with their ``_batch`` id."""
    return _read_folders(spark, committed_folders(spark, table), declared)


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    snapshots = storage.committed_folders(spark, f"{table}/{_SNAPSHOTS}")
    if not snapshots:
        return None
    last = max(snapshots)
    return last, f"{table}/{snapshots[last]}"


def _newest_per_key(rows: DataFrame, declared: T.StructType, keys: list[str]) -> DataFrame:
    values = [f.name for f in declared.fields if f.name not in keys] + ["_batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _upserts(spark: SparkSession, table: str, declared: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per key with its ``_batch``: the newest snapshot plus the batches after it."""
    snapshot = _latest_snapshot(spark, table)
    covered = -1 if snapshot is None else snapshot[0]
    folders = [folder for batch_id, folder in _committed(spark, table) if batch_id > covered]
    if snapshot is not None:
        folders = [snapshot[1], *folders]
    return _newest_per_key(_read_folders(spark, folders, declared), declared, keys)


def read_latest(spark: SparkSession, table: str, declared: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per key across committed micro-batches (an upsert table).

    Update-mode aggregates emit a key's complete value whenever it changes,
    so the newest row of a key is its current value. ``max_by`` merges
    partially in every map task, so a hot key costs one row per task. Reads
    start from the newest snapshot written by ``compact_latest``.
    """
    return _upserts(spark, table, declared, keys).select(*[f.name for f in declared.fields])


def compact_latest(spark: SparkSession, table: str, declared: T.StructType, keys: list[str]) -> int | None:
    """Write the newest row per key as a snapshot, so readers skip the batches it covers.

    Returns the last batch id covered (None when nothing is committed). The
    snapshot goes to a fresh folder and is made visible by an atomic marker,
    so a stopped compaction leaves readers on the previous state; a running
    stream may keep committing batches meanwhile, since the snapshot covers
    exactly the batches committed when it started. Batch folders are kept.
    """
    committed = _committed(spark, table)
    if not committed:
        return None
    last = committed[-1][0]
    snapshot = _latest_snapshot(spark, table)
    if snapshot is not None and snapshot[0] >= last:
        return snapshot[0]
    covered = -1 if snapshot is None else snapshot[0]
    folders = [folder for batch_id, folder in committed if covered < batch_id <= last]
    if snapshot is not None:
        folders = [snapshot[1], *folders]
    rows = _newest_per_key(_read_folders(spark, folders, declared), declared, keys)
    folder = f"s-{last:012d}-{uuid.uuid4().hex[:12]}"
    rows.select(*[f.name for f in _with_batch(declared).fields]).write.mode("errorifexists").parquet(f"{table}/{folder}")
    storage.commit_folder(spark, f"{table}/{_SNAPSHOTS}", last, folder)
    return last
