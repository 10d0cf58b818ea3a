"""From raw trace rows to cleaned samples of well-sampled vehicles.

All conversions happen in one projection; the sample cutoff is an aggregate
per vehicle followed by a left semi join. The aggregate is partial before its
shuffle, so a vehicle holding a third of all rows sends one count per map task.
The join shuffles the samples on ``id``; adaptive execution broadcasts the id
side when its runtime size is small and splits a hot vehicle's partition
across tasks when it is skewed (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema
from ..storage import stored
from ..functions import normalize_vehicle_type, speed_to_kmh, timestep_to_timestamp


def rename_columns(raw: DataFrame) -> DataFrame:
    """x becomes longitude and y becomes latitude; values unchanged."""
    return raw.withColumnsRenamed({"x": "longitude", "y": "latitude"})


def drop_unused_columns(raw: DataFrame) -> DataFrame:
    """Drop the raw columns the reports never read; absent names are ignored."""
    return raw.drop(*schema.UNUSED_RAW_COLUMNS)


def project_samples(raw: DataFrame, type_mapping: dict[str, str] | None = None) -> DataFrame:
    """Convert every raw row to the 11 cleaned columns, in cleaned order.

    No row is removed: NULL ids and sparsely sampled vehicles stay. A missing
    raw column is an analysis error.
    """
    return raw.select(
        F.col("id"),
        timestep_to_timestamp("timestep").alias("timestamp"),
        normalize_vehicle_type("type", type_mapping).alias("type"),
        F.col("y").alias("latitude"),
        F.col("x").alias("longitude"),
        speed_to_kmh("speed").alias("speed_kmh"),
        "acceleration",
        "distance",
        "odometer",
        "pos",
        "lane",
    )


def samples_per_vehicle(samples: DataFrame) -> DataFrame:
    """(id, n_samples) for every distinct id; the NULL-id group counts 0 samples."""
    return samples.groupBy("id").agg(F.count("id").alias("n_samples"))


def vehicle_counts(samples: DataFrame) -> DataFrame:
    """Per id: rows (NULL-id rows included) and n_samples (non-NULL ids only)."""
    return samples.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.count("id").alias("n_samples"))


def well_sampled_ids(samples: DataFrame, min_samples: int = schema.MIN_SAMPLES) -> DataFrame:
    """Non-NULL ids with at least ``min_samples`` rows (a SQL HAVING)."""
    return samples_per_vehicle(samples).where(F.col("n_samples") >= int(min_samples)).select("id")


def keep_well_sampled(samples: DataFrame, min_samples: int = schema.MIN_SAMPLES, ids: DataFrame | None = None) -> DataFrame:
    """Every row of the vehicles with at least ``min_samples`` rows.

    Rows with a NULL id never match. Repeated rows stay repeated. Applying it
    twice gives the same rows. ``ids`` may pass a precomputed id set; otherwise
    the ids are stored first, since Spark splits the rows of a dominant vehicle
    over several tasks only if the other side comes from a table.
    """
    keep = stored(well_sampled_ids(samples, min_samples), "well_sampled_ids") if ids is None else ids
    return samples.join(keep, "id", "left_semi")


def mean_samples_per_vehicle(samples: DataFrame) -> DataFrame:
    """Mean of the per-id sample counts, the NULL-id group (0 samples) included."""
    return samples_per_vehicle(samples).agg(F.avg("n_samples").cast("double").alias("mean_samples"))


def cleaning_row_counts(samples: DataFrame, min_samples: int = schema.MIN_SAMPLES) -> DataFrame:
    """rows_before (every row) and rows_after (rows of ids with enough samples).

    One scan: both totals come from the per-id counts, no join needed.
    """
    counts = vehicle_counts(samples)
    return counts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum(F.when(F.col("n_samples") >= int(min_samples), F.col("n_samples"))), F.lit(0))
        .cast("long")
        .alias("rows_after"),
    )


def cleaning_diagnostics(samples: DataFrame, min_samples: int = schema.MIN_SAMPLES) -> DataFrame:
    """One row: rows_before, rows_after and mean_samples, from one aggregate."""
    return diagnostics_from_counts(vehicle_counts(samples), min_samples)


def diagnostics_from_counts(counts: DataFrame, min_samples: int = schema.MIN_SAMPLES) -> DataFrame:
    """The cleaning diagnostics from per-vehicle counts (``vehicle_counts``), a fleet-sized table."""
    return counts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum(F.when(F.col("n_samples") >= int(min_samples), F.col("n_samples"))), F.lit(0))
        .cast("long")
        .alias("rows_after"),
        F.avg("n_samples").cast("double").alias("mean_samples"),
    )


def clean(raw: DataFrame, min_samples: int = schema.MIN_SAMPLES, type_mapping: dict[str, str] | None = None) -> DataFrame:
    """The cleaned trace: converted samples of well-sampled vehicles, lazily."""
    return keep_well_sampled(project_samples(raw, type_mapping), min_samples)


def well_sampled_vehicles_by_type(samples: DataFrame, min_samples: int = schema.MIN_SAMPLES) -> DataFrame:
    """Per cleaned type: vehicles having a row of it, and those passing the cutoff.

    A vehicle with several types counts under each. Both sides are per-id
    aggregates, so the join is between two tables the size of the fleet.
    """
    with_id = samples.where(F.col("id").isNotNull())
    totals = samples_per_vehicle(with_id)
    pairs = with_id.select("type", "id").distinct()
    return (
        pairs.join(totals, "id", "inner")
        .groupBy("type")
        .agg(
            F.count("id").alias("n_vehicles"),
            F.count(F.when(F.col("n_samples") >= int(min_samples), F.col("id"))).alias("n_kept"),
        )
    )


def raw_type_counts(raw: DataFrame, type_mapping: dict[str, str] | None = None) -> DataFrame:
    """Rows and distinct non-NULL vehicles per exact raw type, with its recoded value."""
    return raw.groupBy(F.col("type").alias("raw_type")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_vehicles")
    ).select(
        "raw_type",
        normalize_vehicle_type("raw_type", type_mapping).alias("clean_type"),
        "n_rows",
        "n_vehicles",
    )
