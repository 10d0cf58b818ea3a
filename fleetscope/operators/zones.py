"""Named rectangles (zones) and the samples inside them.

Point-in-rectangle is a range join. It is planned as an equi-join on grid
cells: every zone is expanded to the cells its rectangle touches, a sample
falls in one cell, and the exact closed-bounds test runs only on rows that
share a cell. No sample is paired with every zone. Large zones use coarser
grids, so that none has more than a few hundred cells; a sample is looked up
once in every grid that some zone uses. The zone side is
broadcast only after counting its cells against a limit; beyond the limit it
is a shuffled join (adaptive execution splits a hot cell's partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema
from ..functions import bucket_start, statistics_columns, vehicles_above_column
from ..functions.predicates import in_span
from ..params import TimeSpan

# Grid cell edge in degrees (about 1.1 km of latitude).
DEFAULT_CELL_DEGREES = 0.01
# A zone is this many cells wide or high at most; a coarser grid's cells are as much wider.
CELLS_ACROSS = 16
GRIDS = 4
# Zone cells kept in memory on every executor at most; above this the join shuffles.
DEFAULT_BROADCAST_CELLS = 1_000_000


def usable_zones(zones: DataFrame) -> DataFrame:
    """Zones whose four bounds are present and not reversed; the others hold nothing."""
    b = [F.col(c) for c in ("south", "west", "north", "east")]
    return zones.where(
        b[0].isNotNull() & b[1].isNotNull() & b[2].isNotNull() & b[3].isNotNull() & (b[0] <= b[2]) & (b[1] <= b[3])
    )


def _cell(value, cell_degrees: float):
    return F.floor(value / (F.lit(float(cell_degrees)) * F.pow(F.lit(float(CELLS_ACROSS)), F.col("grid"))))


def zone_cells(zones: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per (zone, grid cell) touched by the zone's rectangle, in the finest ``grid`` that takes few cells."""
    extent = F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west"))
    coarser = [(extent > F.lit(cell_degrees * CELLS_ACROSS**k)).cast("int") for k in range(1, GRIDS)]
    return (
        usable_zones(zones)
        .withColumn("grid", sum(coarser, F.lit(0)))
        .select(
            F.col("zone_id"),
            "grid",
            F.col("south").alias("z_south"),
            F.col("west").alias("z_west"),
            F.col("north").alias("z_north"),
            F.col("east").alias("z_east"),
            F.explode(F.sequence(_cell(F.col("south"), cell_degrees), _cell(F.col("north"), cell_degrees))).alias("cell_lat"),
            F.sequence(_cell(F.col("west"), cell_degrees), _cell(F.col("east"), cell_degrees)).alias("lon_cells"),
        )
        .select("*", F.explode("lon_cells").alias("cell_lon"))
        .drop("lon_cells")
    )


def assign_zones(
    samples: DataFrame,
    zones: DataFrame,
    *,
    cell_degrees: float = DEFAULT_CELL_DEGREES,
    broadcast_cells: int = DEFAULT_BROADCAST_CELLS,
) -> DataFrame:
    """Samples paired with every zone that holds them (closed bounds; overlaps allowed).

    Samples with a NULL latitude or longitude are in no zone. Output: the
    sample's columns plus ``zone_id``.
    """
    cells = zone_cells(zones, cell_degrees)
    grids = {row["grid"]: row["count"] for row in cells.groupBy("grid").count().collect()}
    if sum(grids.values()) <= broadcast_cells:
        cells = F.broadcast(cells)
    used = [F.lit(grid) for grid in sorted(grids)] or [F.lit(0)]
    located = samples.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = located.withColumn("grid", F.explode(F.array(*used)) if len(used) > 1 else used[0]).withColumns(
        {
            "cell_lat": _cell(F.col("latitude"), cell_degrees),
            "cell_lon": _cell(F.col("longitude"), cell_degrees),
        }
    )
    inside = (
        (F.col("latitude") >= F.col("z_south"))
        & (F.col("latitude") <= F.col("z_north"))
        & (F.col("longitude") >= F.col("z_west"))
        & (F.col("longitude") <= F.col("z_east"))
    )
    return located.join(cells, ["grid", "cell_lat", "cell_lon"], "inner").where(inside).drop(
        "grid", "cell_lat", "cell_lon", "z_south", "z_west", "z_north", "z_east"
    )


def zone_speed_stats(samples: DataFrame, zones: DataFrame, threshold: float = schema.REPORT_THRESHOLD) -> DataFrame:
    """Every zone, also empty ones: statistics, samples and vehicles above ``threshold``."""
    per_zone = (
        assign_zones(samples.select("id", "latitude", "longitude", "speed_kmh"), zones)
        .groupBy("zone_id")
        .agg(
            *statistics_columns("speed_kmh"),
            F.count(F.lit(1)).alias("n_samples"),
            vehicles_above_column("speed_kmh", threshold).alias("n_vehicles"),
        )
    )
    return zones.select("zone_id", "name").join(per_zone, "zone_id", "left").select(
        "zone_id",
        "name",
        "mean_value",
        "max_value",
        "min_value",
        "stddev_value",
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
        F.coalesce("n_vehicles", F.lit(0)).cast("long").alias("n_vehicles"),
    )


def zone_type_counts(samples: DataFrame, zones: DataFrame) -> DataFrame:
    """Samples and distinct non-NULL vehicles per zone and exact type."""
    return (
        assign_zones(samples.select("id", "type", "latitude", "longitude"), zones)
        .groupBy("zone_id", "type")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("id").alias("n_vehicles"))
    )


def zone_hour_vehicle_counts(samples: DataFrame, zones: DataFrame) -> DataFrame:
    """Samples and distinct non-NULL vehicles per zone and UTC hour."""
    timed = samples.select("id", "timestamp", "latitude", "longitude").where(F.col("timestamp").isNotNull())
    return (
        assign_zones(timed, zones)
        .withColumn("hour_start", bucket_start(3600))
        .groupBy("zone_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("id").alias("n_vehicles"))
    )


def zone_counts(samples: DataFrame, zones: DataFrame) -> DataFrame:
    """Samples and distinct non-NULL vehicles per zone (zones holding a row)."""
    return (
        assign_zones(samples.select("id", "latitude", "longitude"), zones)
        .groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("id").alias("n_vehicles"))
    )


def vehicles_in_zone_during_span(samples: DataFrame, zones: DataFrame, span: TimeSpan) -> DataFrame:
    """Per zone and non-NULL vehicle seen in it during ``span``: samples, first and last time."""
    selected = samples.select("id", "timestamp", "latitude", "longitude").where(
        in_span(span) & F.col("id").isNotNull()
    )
    return (
        assign_zones(selected, zones)
        .groupBy("zone_id", "id")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def approx_zone_vehicles(samples: DataFrame, zones: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL vehicles per zone (HyperLogLog++, mergeable partials)."""
    return (
        assign_zones(samples.select("id", "latitude", "longitude"), zones)
        .groupBy("zone_id")
        .agg(F.approx_count_distinct("id", rsd).alias("n_vehicles"))
    )


# Leading or trailing white space, Unicode-aware.
_OUTER_SPACE = "(?U)^\\s+|\\s+$"


def normalized_text(column: str):
    """Trim Unicode white space at both ends and lower-case; inner spaces kept."""
    return F.lower(F.regexp_replace(F.col(column), _OUTER_SPACE, ""))


def zone_name_lookup(zones: DataFrame) -> DataFrame:
    """zone_id and the name normalised for case- and space-insensitive lookup."""
    return zones.select("zone_id", normalized_text("name").alias("norm_name"))

