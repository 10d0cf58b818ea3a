"""Event-time buckets aligned to whole multiples of a width in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_start(width_seconds: int, column: str = "timestamp") -> Column:
    """Start of the bucket holding the timestamp; start included, end excluded.

    Works on epoch seconds, so the result does not depend on the session time
    zone. Sub-second parts stay in the bucket that starts at or before them.
    """
    micros = F.unix_micros(F.col(column))
    width_us = F.lit(int(width_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width_us))
