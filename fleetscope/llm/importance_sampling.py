"""Drawing the documents of a corpus that look most like a target collection.

Texts are compared by hashed features, runs of words. A feature that the target uses more
often than the corpus gains, and a document weighs the mean gain of its features. Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement in proportion to the exponents of their weights, with no pass for a total.

A feature's bucket is its CRC-32, computed for all features of a batch together. A CRC is
linear: every byte adds a value that depends only on the byte and its distance from the
end, and the length adds a constant. Both come from tables; ``bitwise_xor.reduceat`` adds
them up for each feature. Features longer than the table fold one block after the other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import corpus_table, stored
from .word_arrays import LETTERS_ONLY, Texts, slices

BUCKETS = 10_000
WORDS_IN_FEATURE = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

# Bytes of a feature that are looked up at once.
BLOCK = 64
ONES = np.uint32(0xFFFFFFFF)


@lru_cache(maxsize=1)
def crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to the register by its distance from the end, and the register after 0 to BLOCK zero bytes."""
    places = np.empty((BLOCK, 256), dtype=np.uint32)
    places[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for distance in range(1, BLOCK):
        before = places[distance - 1]
        places[distance] = (before >> np.uint32(8)) ^ places[0][before & np.uint32(255)]
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32) ^ ONES
    return places, lengths


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for all spans, none of them empty. Spans may overlap."""
    places, lengths = crc_tables()
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)

    def added(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - starts
        firsts = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum())) + np.repeat(starts - firsts, sizes)
        return np.bitwise_xor.reduceat(places[np.repeat(ends, sizes) - 1 - at, data[at]], firsts)

    # The first block takes what whole blocks leave over.
    stops = starts + (ends - starts - 1) % BLOCK + 1
    register = lengths[stops - starts] ^ added(starts, stops)
    going = np.flatnonzero(stops < ends)
    while len(going):
        old = register[going]
        shifted = np.zeros_like(old)
        for k in range(4):
            shifted ^= places[BLOCK - 1 - k][(old >> np.uint32(8 * k)) & np.uint32(255)]
        at = stops[going]
        register[going] = shifted ^ added(at, at + BLOCK)
        stops[going] += BLOCK
        going = going[stops[going] < ends[going]]
    return register ^ ONES


def features(texts: Texts, words_in_feature: int = WORDS_IN_FEATURE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and text of every feature, and the number of words in every text.

    Digits, letters (A to Z in lower case) and everything outside ASCII make words.
    Features are all runs of one to ``words_in_feature`` words of a text, joined by one space.
    """
    data = LETTERS_ONLY[texts.data]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    joints = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    begins[joints] = inside[joints]
    # Words side by side, each followed by one space.
    starts = np.flatnonzero(begins)
    word = np.cumsum(begins)[inside] - 1
    sizes = np.bincount(word, minlength=len(starts))
    ends = np.cumsum(sizes + 1) - 1
    joined = np.full(int(sizes.sum()) + len(sizes), ord(" "), dtype=np.uint8)
    joined[np.arange(len(word)) + word] = data[inside]
    text = np.searchsorted(texts.bounds, starts, "right") - 1
    hashes, owners = [], []
    for more in range(words_in_feature):
        last = np.arange(more, len(starts))
        last = last[text[last] == text[last - more]]
        hashes.append(crc32_of_spans(joined, (ends - sizes)[last - more], ends[last]))
        owners.append(text[last])
    return np.concatenate(hashes), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def count_features(docs: DataFrame, buckets: int = BUCKETS, words_in_feature: int = WORDS_IN_FEATURE) -> DataFrame:
    """``bucket`` and ``n_features`` of all texts; buckets without any feature are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                total += np.bincount(features(texts, words_in_feature)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n_features"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n_features long")
    return counted.groupBy("bucket").agg(F.sum("n_features").alias("n_features"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How much likelier each bucket is in ``target``: a thousand times the logarithm, rounded down.

    Both are counts by bucket. Every bucket counts one feature more, so none is empty. No
    more than ``buckets`` rows of either come to the driver.
    """
    counts = np.ones((2, buckets))
    for row, counted in zip(counts, (corpus, target)):
        for bucket, n in counted.collect():
            row[bucket] += n
    (own, wanted), (all_own, all_wanted) = counts, counts.sum(axis=1)
    return np.array([math.floor(1000 * math.log(t * all_own / (s * all_wanted))) for s, t in zip(own, wanted)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, words_in_feature: int = WORDS_IN_FEATURE) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row: the mean gain, rounded down."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                hashes, text, words = features(texts, words_in_feature)
                n = np.bincount(text, minlength=len(texts))
                # Sums of whole numbers below 2**53 are exact.
                total = np.bincount(text, weights=gains[hashes % len(gains)], minlength=len(texts)).astype(np.int64)
                values = [pa.array(v.astype(np.int64)) for v in (words, n, total // np.maximum(n, 1))]
                yield pa.record_batch([rows.column(0), *values], names=returned.names)

    returned = T.StructType([docs.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in ("n_words", "n_features", "weight")]])
    return docs.select("doc_id", "text").mapInArrow(judge, returned)


def draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` with ``score``, its weight plus noise, and ``rank``: 1, 2, 3 ... for what is drawn, else null.

    Of the rows with ``least_words`` words, ``percent`` in a hundred with the highest scores
    are drawn; ties go to the smaller doc_id. The noise depends on ``seed`` and doc_id only.

    Scores are whole numbers in a narrow range, so the rows of each are counted first. A rank
    is the number of rows with higher scores, plus the place among those with the same.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    rows = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))), "weighed-documents")
    in_draw = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    places = rows.where(in_draw).count() * percent // 100
    higher = Window.partitionBy(F.lit(0)).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        rows.where(in_draw)
        .groupBy("score")
        .agg(F.count("*").alias("_rows"))
        .select("score", F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_ahead"))
        .where(F.col("_ahead") < places)
    )
    lowest = ahead.agg(F.min("score")).first()[0]
    near = in_draw & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    same = Window.partitionBy("score").orderBy("doc_id")
    rank = F.col("_ahead") + F.row_number().over(same)
    ranked = rows.where(near).join(ahead, "score").select(*rows.columns, rank.alias("rank"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")))
    return ranked.union(rows.where(~near).select("*", F.lit(None).cast("long")))


def resample(
    docs: DataFrame,
    target: DataFrame,
    buckets: int = BUCKETS,
    words_in_feature: int = WORDS_IN_FEATURE,
    **drawing: int,
) -> DataFrame:
    """Every row of ``docs`` with its weight towards the texts of ``target``, and its rank if it is drawn.

    Null texts, and texts without a word, have no features and weigh 0. Repeated rows are
    weighed, counted and ranked each. An empty target draws by the corpus's rarer features,
    an empty corpus gives no rows. Other columns than doc_id and text play no part.
    """
    own, wanted = (count_features(some, buckets, words_in_feature) for some in (docs, target))
    gains = bucket_gains(own, wanted, buckets)
    return draw(weigh(docs, gains, words_in_feature), **drawing)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that is drawn for its likeness to the benchmark, ranked among all others."""
    docs, target = (corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
