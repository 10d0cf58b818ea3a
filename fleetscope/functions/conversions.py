"""Scalar conversions applied when a raw row becomes a cleaned sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schema

# Seconds on either side of the origin that a timestamp can hold with room to spare.
MOST_SECONDS = 200_000_000_000


def speed_to_kmh(speed: Column | str = "speed") -> Column:
    """m/s to km/h, rounded half away from zero to two places (NULL and NaN pass)."""
    return F.round(_col(speed) * F.lit(3.6), 2)


def timestep_to_timestamp(timestep: Column | str = "timestep", origin_epoch: int = schema.TRACE_ORIGIN_EPOCH_SECONDS) -> Column:
    """Origin plus the timestep truncated toward zero to whole seconds.

    Zone-independent: the origin is an epoch constant, so the session time
    zone never shifts it. ``-1.75`` gives one second before the origin. A
    timestep that is NaN or out of range gives NULL instead of failing the job.
    """
    whole_seconds = _col(timestep).try_cast("long")
    in_range = whole_seconds.between(-MOST_SECONDS, MOST_SECONDS)
    return F.timestamp_seconds(F.lit(origin_epoch) + F.when(in_range, whole_seconds))


def normalize_vehicle_type(vehicle_type: Column | str = "type", mapping: dict[str, str] | None = None) -> Column:
    """Exact, case-sensitive recoding of raw classes; other values and NULL unchanged."""
    mapping = schema.TYPE_RECODING if mapping is None else mapping
    column = _col(vehicle_type)
    if not mapping:
        return column
    items = list(mapping.items())
    expr = F.when(column == items[0][0], F.lit(items[0][1]))
    for raw, clean in items[1:]:
        expr = expr.when(column == raw, F.lit(clean))
    return expr.otherwise(column)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
