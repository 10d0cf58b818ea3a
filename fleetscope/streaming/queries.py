"""Streaming queries over arriving positions and raw rows.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder, starts the query and returns it; each ``read_*`` function
reads the query's current result as a batch DataFrame. Aggregates keep their
state in Spark's state store, keyed by vehicle, zone or minute, so memory grows
with the fleet and the open minutes, never with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schema
from ..functions import in_span, statistics_columns
from ..operators.zones import assign_zones
from ..params import TimeSpan, check_threshold
from ..plans.cleaning import clean_incrementally, read_incremental
from ..sources.landed_csv import file_lines, landed_files, split_landed_lines
from .sinks import committed_batch_writer, compact_latest, read_committed, read_latest

# Rows may arrive this late (in event time) and still count.
DEFAULT_LATENESS = "15 minutes"


def _start(df: DataFrame, checkpoint: str, *, mode: str = "append", table: str | None = None, path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if table is not None:
        return writer.foreachBatch(committed_batch_writer(table)).start()
    return writer.format("parquet").start(path)


# ---------------------------------------------------------------- speed report

_VEHICLE_MOMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
    ]
)


def start_speed_report(positions: DataFrame, table: str, checkpoint: str, span: TimeSpan | None = None) -> StreamingQuery:
    """Keep per-vehicle moments of speed (count, mean, M2, max, min) for the selection.

    The state holds one row per vehicle; the report merges them exactly
    (Chan's parallel formula), so late rows and any batching give the same
    result as the batch report.
    """
    span = TimeSpan.example() if span is None else span
    speed = F.col("speed_kmh")
    per_vehicle = (
        positions.where(in_span(span))
        .groupBy("id")
        .agg(
            F.count(speed).alias("n"),
            F.avg(speed).alias("mean"),
            (F.var_pop(speed) * F.count(speed)).alias("m2"),
            F.max(speed).alias("max_value"),
            F.min(speed).alias("min_value"),
        )
    )
    return _start(per_vehicle, checkpoint, mode="update", table=table)


def read_speed_report(spark: SparkSession, table: str, threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """The one-row report merged from the per-vehicle moments."""
    threshold = check_threshold(threshold)
    moments = read_latest(spark, table, _VEHICLE_MOMENTS, ["id"])
    totals = moments.agg(F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean")).first()
    n_total = int(totals["n"] or 0)
    mean = totals["mean"]
    spread = F.col("mean") - F.lit(mean) if mean is not None else F.lit(None).cast("double")
    m2 = F.sum(F.when(F.col("n") > 0, F.col("m2") + F.col("n") * spread * spread))
    return moments.agg(
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean_value"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        F.when(F.lit(n_total) >= 2, F.sqrt(m2 / F.lit(n_total - 1))).alias("stddev_value"),
        F.count(F.when(F.col("max_value") > F.lit(threshold), F.lit(1))).alias("n_vehicles"),
    )


# ------------------------------------------------------- per-minute statistics

_MINUTE_STATS = T.StructType(
    [
        T.StructField("minute_start", T.TimestampType()),
        T.StructField("mean_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("stddev_value", T.DoubleType()),
        T.StructField("n_samples", T.LongType()),
    ]
)


def start_minute_speed_stats(positions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Speed statistics per event-time minute, however late its rows arrive.

    The state is one small row for each minute of the trace (1,440 a day), so no
    minute has to be closed and files may arrive in any order. A changed minute
    replaces its earlier row.
    """
    per_minute = (
        positions.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", "1 minute"))
        .agg(*statistics_columns("speed_kmh"), F.count(F.lit(1)).alias("n_samples"))
        .select(F.col("window.start").alias("minute_start"), "mean_value", "max_value", "min_value", "stddev_value", "n_samples")
    )
    return _start(per_minute, checkpoint, mode="update", table=table)


def read_minute_speed_stats(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, _MINUTE_STATS, ["minute_start"])


def read_final_minutes(spark: SparkSession, table: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Only the minutes that no row can change any more, if none comes later than ``lateness``.

    Such a minute ended at least that long before the newest minute seen.
    """
    minutes = read_minute_speed_stats(spark, table)
    newest = minutes.agg(F.max("minute_start")).first()[0]
    return minutes.where(F.col("minute_start") + F.expr(f"INTERVAL 1 MINUTE + INTERVAL {lateness}") <= F.lit(newest).cast("timestamp"))


# ------------------------------------------------------ vehicles above a speed

_FAST_VEHICLES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("n_samples_above", T.LongType()),
    ]
)


def start_vehicles_above(positions: DataFrame, table: str, checkpoint: str, threshold: float = schema.REPORT_THRESHOLD) -> StreamingQuery:
    """Running list of vehicles seen strictly above ``threshold``: first time and count."""
    value = check_threshold(threshold)
    fast = (
        positions.where(F.col("id").isNotNull() & (F.col("speed_kmh") > F.lit(value)))
        .groupBy("id")
        .agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("n_samples_above"))
    )
    return _start(fast, checkpoint, mode="update", table=table)


def read_vehicles_above(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, _FAST_VEHICLES, ["id"])


# ------------------------------------------------------------------ zone counts

_ZONE_VEHICLE_COUNTS = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("n_samples", T.LongType()),
    ]
)


def start_zone_counts(positions: DataFrame, zones: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Samples per zone and vehicle as positions arrive (zones are a static table).

    Keying the state by (zone, vehicle) gives both totals without a streaming
    distinct count: samples are the sum, vehicles the number of non-NULL ids.
    """
    in_zones = assign_zones(positions.select("id", "latitude", "longitude"), zones)
    counts = in_zones.groupBy("zone_id", "id").agg(F.count(F.lit(1)).alias("n_samples"))
    return _start(counts, checkpoint, mode="update", table=table)


def read_zone_counts(spark: SparkSession, table: str) -> DataFrame:
    pairs = read_latest(spark, table, _ZONE_VEHICLE_COUNTS, ["zone_id", "id"])
    return pairs.groupBy("zone_id").agg(
        F.sum("n_samples").cast("long").alias("n_samples"), F.count("id").alias("n_vehicles")
    )


# ------------------------------------------------------------ latest positions

_LATEST_COLUMNS = ["timestamp", "record_no", "type", "latitude", "longitude", "speed_kmh", "lane"]
_LATEST_POSITIONS = T.StructType([f for name in ["id", *_LATEST_COLUMNS] for f in schema.FEED_SCHEMA if f.name == name])


def start_latest_positions(records: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep each vehicle's newest record: the greatest timestamp, then the highest record_no.

    The state is one record a vehicle. A late record replaces it only if it is newer by
    event time, so order, batches and restarts make no difference. All columns come from
    that one record, also where they are NULL.
    """
    newest = F.max_by(F.struct(*_LATEST_COLUMNS), F.struct("timestamp", "record_no")).alias("newest")
    known = records.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return _start(known.groupBy("id").agg(newest).select("id", "newest.*"), checkpoint, mode="update", table=table)


def read_latest_positions(spark: SparkSession, table: str) -> DataFrame:
    """Where every vehicle is, as of the last batch committed."""
    return read_latest(spark, table, _LATEST_POSITIONS, ["id"])


# The upsert tables of the aggregate streams, with their keys. Each keeps one
# folder per micro-batch; compacting writes the newest row per key as a
# snapshot, so reading the current result stops growing with the batch count.
_UPSERT_TABLES = {
    "speed_report": (_VEHICLE_MOMENTS, ["id"]),
    "minute_speed_stats": (_MINUTE_STATS, ["minute_start"]),
    "vehicles_above": (_FAST_VEHICLES, ["id"]),
    "zone_counts": (_ZONE_VEHICLE_COUNTS, ["zone_id", "id"]),
    "latest_positions": (_LATEST_POSITIONS, ["id"]),
}


def compact_stream_table(spark: SparkSession, table: str, stream: str) -> int | None:
    """Compact the upsert table of one aggregate stream (a key of ``_UPSERT_TABLES``).

    Safe while the stream runs; returns the last micro-batch the snapshot covers.
    """
    declared, keys = _UPSERT_TABLES[stream]
    return compact_latest(spark, table, declared, keys)


# ----------------------------------------------------------------- deduplicate


_DISTINCT_POSITIONS = T.StructType(
    [*schema.CLEANED_SCHEMA.fields, *[T.StructField(n, T.LongType()) for n in ("_hour", "_key1", "_key2")]]
)


def start_dedup_positions(positions: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Drop exact repeats, however far apart they arrive.

    Each micro-batch keeps its distinct rows that no earlier batch stored. Repeats
    agree in event time too, so a batch is compared only with stored rows of the
    hours it touches. Rows are compared by two hashes over all columns, in which
    NULL equals NULL. Read the result with ``read_distinct_positions``.
    """
    write = committed_batch_writer(table)
    columns = schema.CLEANED_COLUMNS
    present = [F.col(c).isNull() for c in columns]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.dropDuplicates(columns).select(
            *columns,
            F.coalesce(F.floor(F.unix_micros("timestamp") / 3_600_000_000), F.lit(-1)).cast("long").alias("_hour"),
            F.xxhash64(*columns, *present).alias("_key1"),
            F.xxhash64(*present, *columns).alias("_key2"),
        )
        first, last = arrived.agg(F.min("_hour"), F.max("_hour")).first()
        if first is None:
            return
        stored = read_committed(spark, table, _DISTINCT_POSITIONS).where(F.col("_hour").between(first, last) & (F.col("_batch") < batch_id))
        write(arrived.join(stored.select("_key1", "_key2"), ["_key1", "_key2"], "left_anti").select(*_DISTINCT_POSITIONS.names), batch_id)

    return positions.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(merge).start()


def read_distinct_positions(spark: SparkSession, table: str) -> DataFrame:
    return read_committed(spark, table, _DISTINCT_POSITIONS).select(*schema.CLEANED_COLUMNS)


# ------------------------------------------------------------------- late rows

_PROGRESS = T.StructType([T.StructField("max_event_time", T.TimestampType())])

_LATE_FLAGS = T.StructType(
    [
        *schema.CLEANED_SCHEMA.fields,
        T.StructField("watermark", T.TimestampType()),
        T.StructField("is_late", T.BooleanType()),
    ]
)


def start_late_rows(positions: DataFrame, table: str, checkpoint: str, lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Flag every arriving row whose event time is behind the watermark.

    The watermark for a micro-batch is the greatest event time of the earlier
    batches minus ``lateness`` (what Spark's own watermark would be). Each
    batch's greatest event time is kept in a small progress table beside the
    flags, so a batch reads one row per earlier batch, not their rows.
    """
    delay = F.expr(f"INTERVAL {lateness}")
    write_flags = committed_batch_writer(table)
    progress_table = f"{table}/_progress"
    write_progress = committed_batch_writer(progress_table)

    def flag(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_committed(spark, progress_table, _PROGRESS).where(F.col("_batch") < batch_id)
        seen = earlier.agg(F.max("max_event_time").alias("m")).first()["m"]
        mark = F.lit(None).cast("timestamp") if seen is None else F.lit(seen).cast("timestamp") - delay
        flagged = batch.select(
            *schema.CLEANED_COLUMNS,
            mark.alias("watermark"),
            F.coalesce(F.col("timestamp") < mark, F.lit(False)).alias("is_late"),
        )
        write_flags(flagged, batch_id)
        write_progress(batch.agg(F.max("timestamp").alias("max_event_time")), batch_id)

    query = positions.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return query.foreachBatch(flag).start()


def read_late_rows(spark: SparkSession, table: str) -> DataFrame:
    rows = read_committed(spark, table, _LATE_FLAGS)
    return rows.select(*schema.CLEANED_COLUMNS, F.col("_batch").alias("batch_id"), "watermark", "is_late")


# -------------------------------------------------------------- stream cleaning

def start_clean_trace(raw: DataFrame, table: str, checkpoint: str, min_samples: int = schema.MIN_SAMPLES) -> StreamingQuery:
    """Emit cleaned rows of each vehicle once it has ``min_samples`` rows, earlier rows included.

    Each micro-batch is one incremental cleaning run (run number = batch id + 1)
    over the table at ``table``: per-vehicle counts, the kept ids and the rows
    held back are Spark tables, so no row passes through Python and a vehicle
    holding a third of the rows is counted and joined like any other. A batch
    replayed after a restart finds its run committed and writes nothing; every
    row appears once. Read the result with ``read_clean_trace``.
    """
    min_samples = int(min_samples)

    def merge(batch: DataFrame, batch_id: int) -> None:
        clean_incrementally(batch, table, batch_id + 1, min_samples)

    return (
        raw.writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(merge)
        .start()
    )


def read_clean_trace(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned rows a clean-trace stream has committed so far."""
    return read_incremental(spark, table)


# ------------------------------------------------------------- landed CSV files


def landed_files_stream(spark: SparkSession, root: str, *, partition_column: str | None = None, max_files_per_trigger: int = 10_000) -> DataFrame:
    """CSV files landing under ``root``, one row per whole file; see ``landed_files``."""
    return landed_files(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger), root, partition_column)


_INGESTED = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        *schema.RAW_SCHEMA.fields,
    ]
)


def start_ingest_files(files: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Parse each landed file once: valid rows and quarantined lines, committed per micro-batch."""
    write_batch = committed_batch_writer(table)

    def parse(batch: DataFrame, batch_id: int) -> None:
        classified = split_landed_lines(file_lines(batch))
        out = classified.select(
            "file", "line_no", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason", *schema.RAW_COLUMNS
        )
        write_batch(out, batch_id)

    return files.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(parse).start()


def read_ingested_files(spark: SparkSession, table: str) -> DataFrame:
    rows = read_committed(spark, table, _INGESTED)
    return rows.where(F.col("reason").isNull()).select("file", "line_no", *schema.RAW_COLUMNS)


def read_quarantined_files(spark: SparkSession, table: str) -> DataFrame:
    rows = read_committed(spark, table, _INGESTED)
    return rows.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
