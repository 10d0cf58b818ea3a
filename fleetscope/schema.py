"""Column names, declared types and the default parameters of the reports.

Every reader declares these types instead of inferring them, so a single bad
cell can never turn a measure into a string and no inference pass is spent.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trace as the traffic simulator writes it: one row per observation.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("timestep", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("acceleration", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("odometer", T.DoubleType()),
        T.StructField("pos", T.DoubleType()),
        T.StructField("lane", T.StringType()),
        T.StructField("angle", T.DoubleType()),
        T.StructField("slope", T.DoubleType()),
        T.StructField("signals", T.IntegerType()),
        T.StructField("posLat", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw columns the reports never read.
UNUSED_RAW_COLUMNS = ["angle", "slope", "signals", "posLat"]
USED_RAW_COLUMNS = [c for c in RAW_COLUMNS if c not in UNUSED_RAW_COLUMNS]

# Cleaned trace: one row per sample, absolute time, speed in km/h.
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("acceleration", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("odometer", T.DoubleType()),
        T.StructField("pos", T.DoubleType()),
        T.StructField("lane", T.StringType()),
    ]
)
CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]

# Positions as a collector receives them, numbered in order of arrival.
FEED_SCHEMA = T.StructType(
    [T.StructField("record_no", T.LongType()), T.StructField("batch_no", T.LongType()), *CLEANED_SCHEMA.fields]
)

# Positions near junctions: only what encounters need.
JUNCTION_SCHEMA = T.StructType([f for f in CLEANED_SCHEMA.fields if f.name in ("id", "timestamp", "latitude", "longitude", "speed_kmh")])

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
    ]
)

REPORT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("measure", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("list_threshold", T.DoubleType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Numeric columns a report may summarise.
MEASURES = ["speed_kmh", "acceleration", "distance", "odometer", "pos"]

# The simulation clock starts here; raw timesteps are seconds after it (UTC).
TRACE_ORIGIN = "2023-02-11 08:00:00"
TRACE_ORIGIN_EPOCH_SECONDS = 1676102400

# Raw vehicle classes that the reports shorten; every other value is kept.
TYPE_RECODING = {"bus_bus": "bus", "veh_passenger": "car"}

# Vehicles with fewer samples than this are removed by cleaning.
MIN_SAMPLES = 120
# A report counts vehicles strictly faster than this (km/h).
REPORT_THRESHOLD = 50.0
# A report lists samples strictly faster than this (km/h).
LISTING_THRESHOLD = 80.0
# The example report: one hour of the morning trace.
EXAMPLE_START = "2023-02-11 09:30:00"
EXAMPLE_END = "2023-02-11 10:30:00"
# The example rectangle: south, west, north, east in degrees.
EXAMPLE_BOX = (39.70, -105.02, 39.76, -104.94)

# Order of a speed ranking: speed, then id, timestamp and odometer; the
# remaining columns only make the order of otherwise equal rows reproducible.
SPEED_ORDER = [
    "speed_kmh", "id", "timestamp", "odometer",
    "type", "latitude", "longitude", "acceleration", "distance", "pos", "lane",
]
