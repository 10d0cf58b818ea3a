"""Speed reports: one selection, or many requests answered together.

A single report is one aggregate over the selected samples: the statistics
and the distinct count of fast vehicles share one scan. Many requests are
answered in one scan: samples meet the request table in an equi-join on
event-time buckets, the exact selection is tested on candidate pairs only, and
one partial aggregate per request follows. Samples are shuffled only where the
requests are too many to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema
from ..functions import statistics_columns
from ..operators.metrics import report_summary
from ..operators.selection import samples_above_threshold, select_samples
from ..params import BoundingBox, TimeSpan, check_measure, check_threshold


@dataclass
class SpeedReport:
    """The summary row and the listing of fast samples; both lazy."""

    summary: DataFrame
    listing: DataFrame


def speed_report(
    positions: DataFrame,
    *,
    vehicle_type: str | None = None,
    span: TimeSpan | None = None,
    box: BoundingBox | None = None,
    measure: str = "speed_kmh",
    threshold: float = schema.REPORT_THRESHOLD,
    listing_threshold: float = schema.LISTING_THRESHOLD,
    listing_in_selection: bool = False,
) -> SpeedReport:
    """Statistics and vehicles above ``threshold`` for one selection.

    The listing of samples above ``listing_threshold`` covers the whole table
    by default and only the selection with ``listing_in_selection``. Every
    parameter is checked before a plan is built.
    """
    check_measure(measure)
    threshold = check_threshold(threshold)
    listing_threshold = check_threshold(listing_threshold)
    selected = select_samples(positions, vehicle_type=vehicle_type, span=span, box=box)
    summary = report_summary(selected, measure, threshold)
    listed_from = selected if listing_in_selection else positions
    listing = samples_above_threshold(listed_from, "speed_kmh", listing_threshold)
    return SpeedReport(summary=summary, listing=listing)


# Requests are matched to samples through buckets of event time: of an hour, or of 2 days,
# 96 days, 12 or 600 years for spans that would take more than 48 of the next smaller ones.
BUCKET_SECONDS = 3600
BUCKETS_ACROSS = 48
BUCKET_SIZES = 5
# Buckets for requests without a time span: such a request is in all of them, a sample in one.
# They spread the samples over tasks where the join shuffles.
ANY_TIME = -(2**62)
ANY_TIME_BUCKETS = 64


def selections(requests: DataFrame) -> DataFrame:
    """The request rows with half spans and half boxes left out, and the measure as its number.

    An unknown measure fails the job that reads it.
    """
    spanned = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    bounds = ("south", "west", "north", "east")
    boxed = F.greatest(*[F.col(b).isNull() for b in bounds])
    known = F.array(*[F.lit(m) for m in schema.MEASURES])
    number = F.coalesce(F.array_position(known, F.col("measure")), F.lit(0)).cast("int")
    unknown = F.concat(F.lit("unknown measure: "), F.coalesce("measure", F.lit("none given")))
    return requests.select(
        F.col("request_id").cast("long").alias("request_id"),
        "vehicle_type",
        F.when(spanned, F.unix_micros("start_time")).alias("start_us"),
        F.when(spanned, F.unix_micros("end_time")).alias("end_us"),
        *[F.when(~boxed, F.col(b)).alias(b) for b in bounds],
        F.when(number == 0, F.raise_error(unknown).cast("int")).otherwise(number).alias("measure_no"),
        F.col("threshold").cast("double").alias("threshold"),
    )


def _bucket_size() -> Column:
    """Which bucket size a request takes, 0 for hours; NULL without a span."""
    span = F.col("end_us") - F.col("start_us")
    return sum([(span > F.lit(BUCKET_SECONDS * 1_000_000 * BUCKETS_ACROSS**k)).cast("int") for k in range(1, BUCKET_SIZES)], F.lit(0))


def _bucket(micros: Column, size: Column) -> Column:
    """Number of the bucket of a ``size`` that holds an instant; no two sizes share a number."""
    width = F.pow(F.lit(float(BUCKETS_ACROSS)), size).cast("long") * BUCKET_SECONDS * 1_000_000
    return F.floor(micros / width) * BUCKET_SIZES + size


def _request_buckets(requests: DataFrame) -> DataFrame:
    """One row per request and bucket it is in. A reversed span is in none."""
    size = _bucket_size()
    first, last = _bucket(F.col("start_us"), size), _bucket(F.col("end_us"), size)
    any_time = F.sequence(F.lit(ANY_TIME).cast("long"), F.lit(ANY_TIME + ANY_TIME_BUCKETS - 1).cast("long"))
    buckets = (
        F.when(F.col("start_us").isNull(), any_time)
        .when(F.col("start_us") > F.col("end_us"), F.array().cast("array<bigint>"))
        .otherwise(F.sequence(first, last, F.lit(BUCKET_SIZES).cast("long")))
    )
    return requests.select("*", F.explode(buckets).alias("bucket"))


def _selected() -> Column:
    return (
        (F.col("r.vehicle_type").isNull() | (F.col("p.type") == F.col("r.vehicle_type")))
        & (F.col("r.start_us").isNull() | F.col("p.ts_us").between(F.col("r.start_us"), F.col("r.end_us")))
        & (
            F.col("r.south").isNull()
            | (
                F.col("p.latitude").between(F.col("r.south"), F.col("r.north"))
                & F.col("p.longitude").between(F.col("r.west"), F.col("r.east"))
            )
        )
    )


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(
        F.col("r.request_id").alias("request_id"),
        F.col("p.id").alias("id"),
        F.element_at(F.col("p.measures"), F.col("r.measure_no")).alias("value"),
        F.col("r.threshold").alias("threshold"),
    )


def matched_requests(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, id, value, threshold) for every request of ``selections`` and every sample it selects.

    Samples and requests meet in an equi-join on event-time buckets, and the exact
    selection is tested only on pairs sharing a bucket. Spark broadcasts the requests
    while they are small and shuffles both sides beyond that. Samples enter buckets of a
    size, and those for any time, only if some request does.
    """
    micros = F.unix_micros(F.col("timestamp"))
    sizes = {row[0] for row in requests.select(_bucket_size()).distinct().collect()}
    buckets = [_bucket(micros, F.lit(size)) for size in sorted(sizes - {None})]
    if None in sizes or not sizes:
        spread = F.pmod(F.xxhash64("id", "timestamp", "latitude", "longitude"), F.lit(ANY_TIME_BUCKETS))
        buckets.append(F.lit(ANY_TIME).cast("long") + spread)
    p = positions.select(
        "id",
        "type",
        "latitude",
        "longitude",
        micros.alias("ts_us"),
        F.array(*[F.col(m) for m in schema.MEASURES]).alias("measures"),
        F.explode(F.array(*buckets)).alias("bucket"),
    ).alias("p")
    r = _request_buckets(requests).alias("r")
    return _pairs(p.join(r, (F.col("p.bucket") == F.col("r.bucket")) & _selected()))


def batch_speed_reports(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """One report row per request: statistics of its measure and vehicles above its threshold.

    Requests with nothing selected still get a row (NULL statistics, 0 vehicles).
    """
    requests = selections(requests)
    per_request = matched_requests(positions, requests).groupBy("request_id").agg(
        *statistics_columns(F.col("value")),
        F.count_distinct(F.when(F.col("value") > F.col("threshold"), F.struct(F.col("id")))).alias("n_vehicles"),
    )
    return requests.select("request_id").join(per_request, "request_id", "left").select(
        "request_id",
        "mean_value",
        "max_value",
        "min_value",
        "stddev_value",
        F.coalesce("n_vehicles", F.lit(0)).cast("long").alias("n_vehicles"),
    )


def request_selection_sizes(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: selected samples and distinct non-NULL vehicles (zeros when empty)."""
    requests = selections(requests)
    per_request = matched_requests(positions, requests).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_distinct("id").alias("n_vehicles")
    )
    return requests.select("request_id").join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
        F.coalesce("n_vehicles", F.lit(0)).cast("long").alias("n_vehicles"),
    )
