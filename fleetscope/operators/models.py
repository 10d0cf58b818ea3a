"""Learned models over the positions, trained and applied with Spark ML.

Both models train on distributed data: k-means runs Lloyd iterations as
Spark jobs, and the vehicle classifier trains a random forest on one feature
row per vehicle, built by a single partial-then-final aggregate.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .zones import normalized_text

# Samples slower than this (km/h) count as slow traffic.
SLOW_SPEED_KMH = 10.0


def slow_locations(positions: DataFrame, below_kmh: float = SLOW_SPEED_KMH) -> DataFrame:
    speed = F.col("speed_kmh")
    return positions.where(
        speed.isNotNull()
        & ~F.isnan(speed)
        & (speed < F.lit(float(below_kmh)))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    ).select("id", "latitude", "longitude")


def longitude_scale(locations: DataFrame) -> float:
    """Length of a degree of longitude in degrees of latitude, at the mean latitude."""
    return math.cos(math.radians(locations.agg(F.avg("latitude")).first()[0] or 0.0))


def cluster_slow_locations(
    positions: DataFrame,
    k: int = 8,
    below_kmh: float = SLOW_SPEED_KMH,
    seed: int = 7,
    max_iter: int = 30,
) -> DataFrame:
    """Hotspots of slow traffic: k-means over the positions of slow samples.

    One row per cluster: cluster_id, centre latitude and longitude, samples
    and distinct non-NULL vehicles in it. Every slow sample belongs to the
    cluster of its nearest centre, as distances lie on the ground.
    """
    slow = slow_locations(positions, below_kmh)
    scale = longitude_scale(slow)
    points = VectorAssembler(inputCols=["latitude", "east"], outputCol="features").transform(
        slow.withColumn("east", F.col("longitude") * scale)
    )
    model = KMeans(k=int(k), seed=int(seed), maxIter=int(max_iter), featuresCol="features", predictionCol="cluster_id").fit(points)
    centres = model.clusterCenters()
    assigned = model.transform(points)
    centre_lat = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("cluster_id") + 1)
    centre_lon = F.element_at(F.array(*[F.lit(float(c[1]) / scale) for c in centres]), F.col("cluster_id") + 1)
    return (
        assigned.groupBy("cluster_id")
        .agg(
            F.first(centre_lat).alias("centre_latitude"),
            F.first(centre_lon).alias("centre_longitude"),
            F.count(F.lit(1)).alias("n_samples"),
            F.count_distinct("id").alias("n_vehicles"),
        )
        .select(F.col("cluster_id").cast("int"), "centre_latitude", "centre_longitude", "n_samples", "n_vehicles")
    )


FEATURES = [
    "mean_speed",
    "max_speed",
    "speed_spread",
    "p85_speed",
    "mean_acceleration",
    "max_acceleration",
    "min_acceleration",
    "acceleration_spread",
    "stopped_share",
    "n_samples",
]


def vehicle_profiles(positions: DataFrame) -> DataFrame:
    """One row per non-NULL vehicle: its usual type and its speed and acceleration profile.

    The type is the most frequent trimmed, lower-cased spelling among the
    vehicle's rows (ties to the alphabetically first); vehicles with no type
    get NULL.
    """
    with_id = positions.where(F.col("id").isNotNull())
    speed = F.when(~F.isnan("speed_kmh"), F.col("speed_kmh"))
    accel = F.when(~F.isnan("acceleration"), F.col("acceleration"))
    profile = with_id.groupBy("id").agg(
        F.avg(speed).alias("mean_speed"),
        F.max(speed).alias("max_speed"),
        F.coalesce(F.stddev_samp(speed), F.lit(0.0)).alias("speed_spread"),
        F.percentile_approx(speed, 0.85, 1000).cast("double").alias("p85_speed"),
        F.avg(accel).alias("mean_acceleration"),
        F.max(accel).alias("max_acceleration"),
        F.min(accel).alias("min_acceleration"),
        F.coalesce(F.stddev_samp(accel), F.lit(0.0)).alias("acceleration_spread"),
        F.avg((speed < 1.0).cast("double")).alias("stopped_share"),
        F.count(F.lit(1)).cast("double").alias("n_samples"),
    )
    spellings = (
        with_id.where(F.col("type").isNotNull())
        .groupBy("id", normalized_text("type").alias("type"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    usual = spellings.groupBy("id").agg(
        F.min_by("type", F.struct(-F.col("n"), F.col("type"))).alias("type")
    )
    return profile.join(usual, "id", "left").na.fill(0.0, subset=FEATURES)


def held_out(id_column: str = "id", share_percent: int = 20):
    """Deterministic split: a vehicle is held out when its id hashes into the first share of 100 buckets."""
    return F.pmod(F.xxhash64(F.col(id_column)), F.lit(100)) < F.lit(int(share_percent))


def predict_vehicle_type(positions: DataFrame, held_out_percent: int = 20, seed: int = 11, trees: int = 40) -> DataFrame:
    """Train on most vehicles' profiles and score the held-out ones.

    One row per held-out vehicle with a known type: id, type, predicted_type,
    probability of the predicted type, and whether it is correct.
    """
    profiles = vehicle_profiles(positions).where(F.col("type").isNotNull())
    test_mask = held_out("id", held_out_percent)
    train = profiles.where(~test_mask)
    test = profiles.where(test_mask)
    labels = StringIndexer(inputCol="type", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=int(trees), seed=int(seed), maxDepth=6)
    fitted = Pipeline(stages=[labels, assembler, forest]).fit(train)
    names = fitted.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=list(names))
    scored = to_name.transform(fitted.transform(test))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "id",
        "type",
        "predicted_type",
        F.array_max(vector_to_array("probability")).alias("probability"),
        (F.col("type") == F.col("predicted_type")).alias("correct"),
    )
