"""Column builders: JVM-side expressions that compose inside one projection."""

from .conversions import normalize_vehicle_type, speed_to_kmh, timestep_to_timestamp
from .predicates import above, in_box, in_span, type_is
from .stats import statistics_columns, vehicles_above_column
from .time_buckets import bucket_start

__all__ = [
    "above",
    "bucket_start",
    "in_box",
    "in_span",
    "normalize_vehicle_type",
    "speed_to_kmh",
    "statistics_columns",
    "timestep_to_timestamp",
    "type_is",
    "vehicles_above_column",
]
