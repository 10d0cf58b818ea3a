"""Validated report parameters.

Bounds are converted and checked before any data is read, so a malformed
bound raises ``ValueError`` up front instead of silently selecting nothing.
Bounds are never reordered: a reversed span or box selects nothing.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from . import schema

_UTC = dt.timezone.utc


def to_utc_datetime(value) -> dt.datetime:
    """Parse a time bound; naive values and strings without an offset are UTC."""
    if isinstance(value, dt.datetime):
        parsed = value
    elif isinstance(value, dt.date):
        parsed = dt.datetime(value.year, value.month, value.day)
    elif isinstance(value, str):
        text = value.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        try:
            parsed = dt.datetime.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"malformed time bound: {value!r}") from exc
    else:
        raise ValueError(f"time bound must be a string or datetime, got {type(value).__name__}")
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=_UTC)
    return parsed.astimezone(_UTC)


def epoch_micros(value) -> int:
    parsed = to_utc_datetime(value)
    delta = parsed - dt.datetime(1970, 1, 1, tzinfo=_UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def to_coordinate(value, name: str) -> float:
    if isinstance(value, bool):
        raise ValueError(f"{name} must be a number, got a boolean")
    try:
        number = float(value)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"malformed {name}: {value!r}") from exc
    if math.isnan(number):
        raise ValueError(f"{name} must not be NaN")
    return number


def check_threshold(threshold) -> float:
    """Accept an int or float threshold; booleans and text are refused."""
    if isinstance(threshold, bool) or not isinstance(threshold, (int, float)):
        raise TypeError(f"a threshold is a number, not {threshold!r}")
    return float(threshold)


def check_measure(measure) -> str:
    if not isinstance(measure, str):
        raise TypeError(f"a measure is given by its name, not {measure!r}")
    return measure


@dataclass(frozen=True)
class TimeSpan:
    """Closed interval [start, end] in UTC, held as epoch microseconds."""

    start_us: int
    end_us: int

    @classmethod
    def of(cls, start, end) -> "TimeSpan":
        return cls(epoch_micros(start), epoch_micros(end))

    @classmethod
    def example(cls) -> "TimeSpan":
        return cls.of(schema.EXAMPLE_START, schema.EXAMPLE_END)


@dataclass(frozen=True)
class BoundingBox:
    """Closed rectangle; south-west corner then north-east corner."""

    south: float
    west: float
    north: float
    east: float

    @classmethod
    def of(cls, south, west, north, east) -> "BoundingBox":
        return cls(
            to_coordinate(south, "south"),
            to_coordinate(west, "west"),
            to_coordinate(north, "north"),
            to_coordinate(east, "east"),
        )

    @classmethod
    def example(cls) -> "BoundingBox":
        return cls.of(*schema.EXAMPLE_BOX)


def check_vehicle_type(vehicle_type):
    if vehicle_type is not None and not isinstance(vehicle_type, str):
        raise ValueError(f"vehicle type must be a string, got {type(vehicle_type).__name__}")
    return vehicle_type
