"""Sample selection by vehicle type, time span and rectangle, and threshold listings.

Every predicate compares a bare column with a literal, so Catalyst merges the
filters and pushes them into the Parquet scan, where row-group statistics
skip data outside the span or box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema
from ..functions import above, in_box, in_span, type_is
from ..params import BoundingBox, TimeSpan, check_measure, check_threshold, check_vehicle_type


def selection_condition(vehicle_type: str | None = None, span: TimeSpan | None = None, box: BoundingBox | None = None):
    """The conjunction of the given predicates, or None when nothing is asked."""
    check_vehicle_type(vehicle_type)
    parts = []
    if vehicle_type is not None:
        parts.append(type_is(vehicle_type))
    if span is not None:
        parts.append(in_span(span))
    if box is not None:
        parts.append(in_box(box))
    if not parts:
        return None
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def select_samples(df: DataFrame, *, vehicle_type: str | None = None, span: TimeSpan | None = None, box: BoundingBox | None = None) -> DataFrame:
    """Rows meeting every given predicate; each predicate is optional.

    A NULL in a tested column excludes the row; bounds are never reordered.
    """
    cond = selection_condition(vehicle_type, span, box)
    return df if cond is None else df.where(cond)


def filter_timespan(df: DataFrame, span: TimeSpan) -> DataFrame:
    return select_samples(df, span=span)


def filter_type_timespan(df: DataFrame, vehicle_type: str, span: TimeSpan) -> DataFrame:
    return select_samples(df, vehicle_type=vehicle_type, span=span)


def filter_bbox(df: DataFrame, box: BoundingBox) -> DataFrame:
    return select_samples(df, box=box)


def filter_type_bbox(df: DataFrame, vehicle_type: str, box: BoundingBox) -> DataFrame:
    return select_samples(df, vehicle_type=vehicle_type, box=box)


def filter_type_timespan_bbox(df: DataFrame, vehicle_type: str, span: TimeSpan, box: BoundingBox) -> DataFrame:
    return select_samples(df, vehicle_type=vehicle_type, span=span, box=box)


def samples_above_threshold(df: DataFrame, measure: str = "speed_kmh", threshold: float = schema.LISTING_THRESHOLD) -> DataFrame:
    """Every row whose measure is strictly above ``threshold`` (NaN is above, NULL is not)."""
    check_measure(measure)
    return df.where(above(measure, check_threshold(threshold)))


def vehicles_above_threshold(df: DataFrame, measure: str = "speed_kmh", threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """One row: distinct ids with a row strictly above ``threshold``; a NULL id is one vehicle."""
    check_measure(measure)
    value = check_threshold(threshold)
    return (
        df.where(above(measure, value))
        .select("id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )
