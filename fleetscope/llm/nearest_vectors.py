"""Exact search for the vectors with the highest inner products, by sorted lists.

Vectors are dealt into blocks, and every query meets every block. A block keeps one list
for each component, its vectors in the order of that component. All lists are read from
both ends, some entries at a time. What has been read of a vector is known; its other
components lie between the last entries read. So every score has a lower and an upper
bound. Once few vectors can still be among a query's best, the rest are out of the
running, however much of them was never read, and only those few are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, stored

BEST = 5
SCALE = 256
EVERY = 50

# Components in a block: a few megabytes, whatever the length of the vectors.
BLOCK_VALUES = 1 << 20
QUERIES_AT_ONCE = 64
# Shares of the lists that are read from either end before bounds are compared.
DEPTHS = (1 / 8, 1 / 4, 3 / 8, 1 / 2)
# Vectors still in the running that are scored in full, for each query on average.
FINALISTS = 200

LONGEST = (1 << 63) - 1
# Kinds of numbers, and below what size they hold all sums exactly; Python's whole numbers always do.
KINDS = ((np.float32, 2**24), (np.float64, 2**53), (object, float("inf")))


class Block:
    """Some vectors of whole numbers with their ids, and what has been read of their lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.known = np.zeros_like(self.vectors)
        self.unread = np.ones_like(self.vectors)
        self.read = self.readings = 0
        self.read_on()

    def read_on(self) -> None:
        """Read all lists to the next depth; what is still unread lies between the last entries read."""
        count, until = len(self.ids), int(np.ceil(len(self.ids) * DEPTHS[self.readings]))
        for part in (self.order[self.read : until], self.order[count - until : count - self.read]):
            np.put_along_axis(self.known, part, np.take_along_axis(self.vectors, part, 0), 0)
            np.put_along_axis(self.unread, part, 0, 0)
        self.ends = [np.take_along_axis(self.vectors, self.order[[at]], 0) for at in (until - 1, count - until)]
        self.read, self.readings = until, self.readings + 1

    def running(self, query_ids: np.ndarray, queries: np.ndarray, most: int) -> np.ndarray:
        """For each query, which vectors can be among its ``most`` best, by what has been read."""
        others = query_ids[:, None] != self.ids
        at_ends = [queries * end for end in self.ends]
        known = queries @ self.known.T
        least = np.where(others, known + np.minimum(*at_ends) @ self.unread.T, -np.inf)
        greatest = known + np.maximum(*at_ends) @ self.unread.T
        # The vectors with the highest lower bounds are scored in full: as many others are as good as the worst of them.
        most = min(most, len(self.ids))
        leading = np.argpartition(least, -most, axis=1)[:, -most:]
        scores = (self.vectors[leading] @ queries[:, :, None])[:, :, 0]
        bar = np.where(np.take_along_axis(others, leading, 1), scores, -np.inf).min(axis=1)
        return others & (greatest >= bar[:, None])

    def best(self, query_ids: np.ndarray, queries: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of each query's ``most`` best vectors, its own id left out; ties go to the smaller id.

        What was read for earlier queries is known from the start, and one query with many
        vectors in the running doesn't take the lists further if the others have few.
        """
        running = self.running(query_ids, queries, most)
        while running.sum() > FINALISTS * len(queries) and self.readings < len(DEPTHS):
            self.read_on()
            running = self.running(query_ids, queries, most)
        found = []
        for query, left in zip(queries, running):
            at = np.flatnonzero(left)
            scores = self.vectors[at] @ query
            first = np.argsort(-scores, kind="stable")[:most]
            found.append((at[first], scores[first]))
        return found


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def _largest(vectors: np.ndarray) -> float:
    """The largest component by size, but 1 at least."""
    return float(np.abs(vectors.astype(float)).max(initial=1))


def _search(most: int):
    """For sorted rows, a block's vectors before the queries that it meets: the best of every query in it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for first, last in zip(cuts[:-1], cuts[1:]):
                if first == last:
                    continue
                rows = batch.slice(first, last - first)
                width, number, asks = keys[:, first]
                if current != (width, number):
                    current, parts, block = (width, number), [], None
                ids, vectors = rows.column(3).to_numpy(), _matrix(rows.column(4), width)
                if not asks:
                    parts.append((ids, vectors))
                    continue
                if not parts:
                    continue
                if block is None:
                    widest = max(_largest(part) for _, part in parts)
                for start in range(0, len(ids), QUERIES_AT_ONCE):
                    own, asked = ids[start : start + QUERIES_AT_ONCE], vectors[start : start + QUERIES_AT_ONCE]
                    sums = widest * _largest(asked) * max(1, width)
                    needed = next(i for i, (_, exact_below) in enumerate(KINDS) if sums < exact_below)
                    if block is None or needed > kind:
                        kind = needed
                        block = Block(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(KINDS[kind][0]))
                    found = block.best(own, asked.astype(KINDS[kind][0]), most)
                    sizes = [len(at) for at, _ in found]
                    asking = np.repeat(np.arange(start, start + len(found)), sizes)
                    scores = [max(-LONGEST - 1, min(LONGEST, int(s))) for _, part in found for s in part]
                    yield pa.record_batch(
                        [
                            rows.column(3).take(pa.array(asking)),
                            rows.column(5).take(pa.array(asking)),
                            pa.array(block.ids[np.concatenate([at for at, _ in found]).astype(np.int64)]),
                            pa.array(scores, pa.int64()),
                        ],
                        names=["query_id", "_query", "vec_id", "score"],
                    )

    return search


def whole_vectors(rows: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, its components times ``scale`` rounded down.

    Rows without an id or a vector are left out, and so are vectors that hold a null, NaN
    or infinite component. Components beyond the range of a long stop at its ends.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return rows.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def nearest(queries: DataFrame, vectors: DataFrame, most: int = BEST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``most`` highest inner products of every query.

    Both sides have ``vec_id`` and ``vector``, as ``whole_vectors`` gives them. All vectors
    are candidates but those with the query's own id; ties go to the smaller id. Repeated
    vectors count each, equal queries once. Only vectors of one length are compared. Scores
    beyond the range of a long are given as its ends.
    """
    # Stored with their numbers, so that a repeated task finds every vector in the same block.
    rows = stored(vectors.select(F.size("vector").alias("_width"), "vec_id", "vector", F.monotonically_increasing_id().alias("_row")), "search-vectors")
    # Few enough to broadcast: n different lengths need half of n squared components.
    widths = rows.groupBy("_width").agg(F.ceil(F.count("*") * F.greatest("_width", F.lit(1)) / BLOCK_VALUES).alias("_blocks"))
    widths = F.broadcast(widths)
    candidates = rows.join(widths, "_width").select(
        "_width", F.pmod(F.xxhash64("_row"), "_blocks").alias("_block"), F.lit(0).alias("_asks"), "vec_id", "vector", F.lit(0).cast("long").alias("_query")
    )
    asking = queries.select(F.size("vector").alias("_width"), "vec_id", "vector", F.xxhash64("vector").alias("_query")).dropDuplicates(["vec_id", "_query"])
    asking = asking.join(widths, "_width").select(
        "_width", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"), F.lit(1).alias("_asks"), "vec_id", "vector", "_query"
    )
    dealt = candidates.union(asking).repartition("_width", "_block").sortWithinPartitions("_width", "_block", "_asks")
    found = dealt.mapInArrow(_search(most), "query_id long, _query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "_query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings most like each whose id is divisible by 50, of all others."""
    vectors = whole_vectors(corpus_table(spark, tables_dir, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % EVERY == 0), vectors)
