"""Connected components of a graph given by its links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _star(links: DataFrame) -> DataFrame:
    """Link every node's neighbours to the smallest of them and itself (``node`` > ``least``)."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return links.join(least, "node")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour (``other``) has no other neighbour at all."""
    smaller = edges.select("node", F.lit(1).alias("smaller"))
    larger = edges.select(F.col("other").alias("node"), F.lit(0).alias("smaller"))
    counts = smaller.union(larger).groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count("*").alias("neighbours"))
    return counts.where("smaller > 0 and neighbours > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until each component is a star. The number of rounds grows with
    the logarithm of the largest component.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node <> other").distinct(),
        "component-links",
    )
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = larger.where("node <> other").distinct()
        smaller = _star(edges)
        edges = stored(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(smaller.select("node", F.col("least").alias("other")))
            .where("node <> other")
            .distinct(),
            "component-links",
        )
        if _only_stars(edges):
            break
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
