"""Selection predicates. Bare columns against literals, so Catalyst pushes them into the scan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..params import BoundingBox, TimeSpan


def ts_literal(epoch_us: int) -> Column:
    """A timestamp literal built from epoch microseconds (folded to a constant)."""
    return F.timestamp_micros(F.lit(epoch_us))


def in_span(span: TimeSpan, column: str = "timestamp") -> Column:
    """start <= column <= end; NULL never matches; a reversed span matches nothing."""
    c = F.col(column)
    return (c >= ts_literal(span.start_us)) & (c <= ts_literal(span.end_us))


def in_box(box: BoundingBox, latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Closed rectangle; points on an edge match; reversed bounds match nothing."""
    lat, lon = F.col(latitude), F.col(longitude)
    return (
        (lat >= F.lit(box.south))
        & (lat <= F.lit(box.north))
        & (lon >= F.lit(box.west))
        & (lon <= F.lit(box.east))
    )


def type_is(vehicle_type: str, column: str = "type") -> Column:
    """Exact, case-sensitive equality with no trimming."""
    return F.col(column) == F.lit(vehicle_type)


def above(measure: str, threshold: float) -> Column:
    """Strictly above; NaN is above every number, NULL never is."""
    return F.col(measure) > F.lit(float(threshold))
