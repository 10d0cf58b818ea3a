"""Removing passages that occur more than once in a corpus, byte for byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts elsewhere, in the
same text or another. Suffix arrays find those strings, but one array can't hold a corpus:

1. Every string of that length has an anchor: its 128-byte part with the smallest hash.
   Equal strings have equal anchors. Neighbouring strings mostly share one, and with it form
   a piece of text. Only pieces with an anchor that occurs again can hold a repetition.
2. Pieces that occur again whole are settled by their hashes.
3. The other pieces go to shards by anchor. Each shard builds a suffix array (Larsson and
   Sadakane's refinement of groups by ranks, doubling the length) and the common prefixes of
   its neighbours (Kasai's way, for all pieces side by side).
4. An anchor with very many different pieces, such as a common line in different places, is
   too much for one shard. Its pieces are divided again by longer anchors, which they share
   only if more of them is equal. The longest anchors are the strings themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import corpus_table, stored
from .word_arrays import BASE, BASE_INVERSE, Texts, mix, powers, slices

LENGTH = 400
ANCHOR = 128
LONGER_ANCHORS = (320, 384, LENGTH)
# Strings in a piece at most. Only texts that repeat within a few hundred bytes have such pieces.
PIECE_STRINGS = 1_024
PLACE_BITS = np.uint64(30)
SHARD_BYTES = 3_000_000
# Different pieces of one anchor that a shard takes, a few megabytes at most.
SHARD_PIECES = 4_000

KEY = ["k1", "k2"]
PIECE = [*KEY, "first", "last", "anchor", "content"]
PIECE_SCHEMA = ", ".join(f"{name} long" for name in PIECE)


class Rolling:
    """Hashes of any stretches of some bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(BASE_INVERSE, len(self.sums))[starts])


def find_pieces(texts: Texts, length: int = LENGTH, anchor: int = ANCHOR) -> dict[str, np.ndarray]:
    """Pieces of all texts: the first and last start of their strings, and hashes of anchor and content."""
    data = texts.data
    n = len(data)
    if n < length:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "anchor", "content")}
    rolling = Rolling(data)
    starts = np.arange(n - anchor + 1)
    parts = rolling.hashes(starts, starts + anchor)
    wide = length - anchor + 1
    keys = (parts >> PLACE_BITS << PLACE_BITS) | starts.astype(np.uint64)
    blocks = np.full(-(-len(keys) // wide) * wide, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, wide)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - length + 1
    place = (np.minimum(after[:count], before[wide - 1 : wide - 1 + count]) & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    ends = np.repeat(texts.bounds[1:], np.diff(texts.bounds))[:count]
    inside = np.arange(count) + length <= ends
    # A piece goes on while the anchor says the same, be it in another place. The first place
    # has a piece of its own, so an anchor with one piece occurs once.
    anchors = parts[place]
    opens = inside & np.append(True, (anchors[1:] != anchors[:-1]) | ~inside[:-1])
    moves = np.append(np.flatnonzero(place[1:] != place[:-1]) + 1, count)
    second = moves[np.searchsorted(moves, np.flatnonzero(opens), "right").clip(max=len(moves) - 1)]
    opens[second[second < count]] |= inside[second[second < count]]
    run = np.flatnonzero(opens)
    sizes = np.diff(np.append(run, count))
    sizes = np.minimum(sizes, ends[run] - length + 1 - run)
    cuts = -(-sizes // PIECE_STRINGS)
    nth = np.arange(int(cuts.sum())) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    first = np.repeat(run, cuts) + nth * PIECE_STRINGS
    last = np.minimum(first + PIECE_STRINGS, np.repeat(run + sizes, cuts)) - 1
    text = np.searchsorted(texts.bounds, first, "right") - 1
    return {
        "text": text,
        "first": first - texts.bounds[text],
        "last": last - texts.bounds[text],
        "anchor": anchors[first].view(np.int64),
        "content": rolling.hashes(first, last + length).view(np.int64),
    }


def suffix_array(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of what follows them, up to its end.

    ``words`` are the eight bytes at each position as one number.
    """
    n = len(data)
    order = np.argsort(words, kind="stable")
    fresh = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    known = 8
    while True:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        own = order[at]
        keys = rank[own] * (n + 2) + rank[np.minimum(own + known, n)] + 1
        inner = np.argsort(keys, kind="stable")
        own, keys = own[inner], keys[inner]
        order[at] = own
        fresh[at] = np.append(True, keys[1:] != keys[:-1])
        rank[own] = np.maximum.accumulate(np.where(fresh[at], at, 0))
        known *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Common prefix of each position with the one before it in ``order``, up to ``length``.

    From one position to the next of the same piece it shrinks by one at most, so each
    piece is walked once from left to right; all pieces take their steps together.
    """
    n = len(order)
    previous = np.empty(n, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = n
    padded = np.append(words, np.zeros(length + 16, dtype=np.uint64))
    out = np.zeros(n, dtype=np.int64)
    sizes = np.diff(bounds)
    now = np.zeros(len(sizes), dtype=np.int64)
    for step in range(int(sizes.max(initial=0))):
        pieces = np.flatnonzero(sizes > step)
        at = bounds[pieces] + step
        other = previous[at]
        same = np.maximum(now[pieces] - 1, 0)
        same[other == n] = 0
        going = np.flatnonzero((same < length) & (other < n))
        while len(going):
            off = padded[at[going] + same[going]] ^ padded[other[going] + same[going]]
            equal = off == 0
            ended = off[~equal]
            same[going[~equal]] += sum((ended < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
            same[going[equal]] += 8
            going = going[equal]
            going = going[same[going] < length]
        now[pieces] = same
        out[at] = same
    return np.minimum(out, length)


def repeated_strings(pieces: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of the ``pieces``: their piece, start and group; equal strings are one group."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    bounds = np.cumsum([0, *map(len, pieces)])
    wide = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        words |= wide[k : k + len(data)] << np.uint64(56 - 8 * k)
    order = suffix_array(data, words)
    group = np.empty(len(data), dtype=np.int64)
    group[order] = np.cumsum(common_prefixes(words, order, bounds, length)[order] < length)
    counts = np.maximum(0, np.diff(bounds) - length + 1)
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    return piece, start, group[bounds[piece] + start]


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).select("*", F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id").alias("k2"))


def _all_pieces(keyed: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                found = find_pieces(texts)
                keys = [rows.column(i).take(pa.array(found["text"])) for i in (1, 2)]
                values = [pa.array(found[k].astype(np.int64)) for k in ("first", "last", "anchor", "content")]
                yield pa.record_batch([*keys, *values], names=PIECE)

    return keyed.select("text", *KEY).mapInArrow(split, PIECE_SCHEMA)


def _with_bytes(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` pieces with their bytes."""
    lists = wanted.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "first", "last")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            owner = pc.list_parent_indices(lists)
            pieces = lists.flatten()
            texts = [t.encode() for t in batch.column(0).to_pylist()]
            first, last = pieces.field("first").to_numpy(), pieces.field("last").to_numpy()
            cuts = [texts[t][a : b + LENGTH] for t, a, b in zip(owner.to_pylist(), first, last)]
            yield pa.record_batch(
                [pieces.field("anchor"), pieces.field("first"), *[batch.column(k).take(owner) for k in (2, 3)], pa.array(cuts, pa.binary())],
                names=["anchor", "first", *KEY, "bytes"],
            )

    return keyed.join(lists, KEY).select("text", "pieces", *KEY).mapInArrow(cut, "anchor long, first long, k1 long, k2 long, bytes binary")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of pieces that are sorted by anchor."""
    waiting: list[pa.RecordBatch] = []

    def judged(rows: pa.Table) -> pa.RecordBatch:
        piece, start, group = repeated_strings(rows.column("bytes").to_pylist())
        again = np.bincount(group)[group] > 1
        opens = again & ~(np.append(False, again[:-1]) & np.append(False, piece[1:] == piece[:-1]))
        closes = again & ~(np.append(again[1:], False) & np.append(piece[1:] == piece[:-1], False))
        owner = piece[opens]
        first = rows.column("first").to_numpy()[owner]
        return pa.record_batch(
            [*[rows.column(k).take(pa.array(owner)).combine_chunks() for k in KEY], pa.array(first + start[opens]), pa.array(first + start[closes] + LENGTH)],
            names=[*KEY, "start", "stop"],
        )

    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) < SHARD_BYTES:
            continue
        rows = pa.Table.from_batches(waiting)
        anchors = rows.column("anchor").to_numpy()
        changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        sizes = np.cumsum([len(x) for x in rows.column("bytes").to_pylist()])
        done = 0
        for i, cut in enumerate(changes):
            if i + 1 == len(changes) or sizes[changes[i + 1] - 1] - (sizes[done - 1] if done else 0) > SHARD_BYTES:
                yield judged(rows.slice(done, cut - done))
                done = cut
        waiting = rows.slice(done).combine_chunks().to_batches()
    if sum(len(b) for b in waiting):
        yield judged(pa.Table.from_batches(waiting))


def _divide(anchor: int):
    """Pieces again, of the bytes of longer ones, by anchors of ``anchor`` bytes."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "bytes"):
                found = find_pieces(texts, LENGTH, anchor)
                owner = pa.array(found["text"])
                base = texts.bounds[found["text"]]
                data = texts.data.tobytes()
                cuts = [data[a : b + LENGTH] for a, b in zip((base + found["first"]).tolist(), (base + found["last"]).tolist())]
                first = rows.column("first").to_numpy()[found["text"]]
                values = [pa.array(v.astype(np.int64)) for v in (first + found["first"], first + found["last"], found["anchor"], found["content"])]
                yield pa.record_batch([*[rows.column(k).take(owner) for k in KEY], *values, pa.array(cuts, pa.binary())], names=[*PIECE, "bytes"])

    return divide


def _settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the hashes of stored ``pieces`` tell.

    First the stretches of pieces that occur again whole. Then one piece of each content
    whose anchor has others too: those of anchors that one shard can take, and the rest.
    """
    source = F.min(F.struct(*KEY, "first", "last")).alias("source")
    kinds = pieces.groupBy("anchor", "content").agg(F.count("*").alias("times"), source)
    shared = pieces.groupBy("anchor").agg(F.count("*").alias("all"), F.min("content").alias("_a"), F.max("content").alias("_b")).where("all > 1")
    kinds = stored(kinds.join(shared, "anchor").select("anchor", "content", "times", "source", (F.col("_a") < F.col("_b")).alias("varied")), "shared-pieces")
    whole = pieces.join(kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    whole = whole.select(*KEY, F.col("first").alias("start"), (F.col("last") + LENGTH).alias("stop"))
    varied = kinds.where("varied").select("anchor", "content", "source.*")
    crowded = varied.groupBy("anchor").count().where(F.col("count") > SHARD_PIECES).select("anchor")
    return whole, varied.join(crowded, "anchor", "left_anti"), varied.join(crowded, "anchor", "left_semi")


def repeated_stretches(keyed: DataFrame) -> DataFrame:
    """``start`` and ``stop`` of repeated stretches of bytes, by the texts' keys. They may overlap."""

    def compared(pieces: DataFrame) -> DataFrame:
        sharded = pieces.select("anchor", "first", *KEY, "bytes").repartition("anchor").sortWithinPartitions("anchor")
        return sharded.mapInArrow(_compare, "k1 long, k2 long, start long, stop long")

    whole, few, many = _settle(stored(_all_pieces(keyed), "text-pieces"))
    found = [whole, compared(_with_bytes(keyed, few))]
    left = _with_bytes(keyed, many)
    for anchor in LONGER_ANCHORS:
        if many.isEmpty():
            break
        pieces = stored(left.mapInArrow(_divide(anchor), f"{PIECE_SCHEMA}, bytes binary"), "divided-pieces")
        whole, few, many = _settle(pieces)
        found += [whole, compared(pieces.join(few, PIECE))]
        left = pieces.join(many, PIECE)
    else:
        found.append(compared(left))
    return stored(reduce(DataFrame.union, found), "repeated-stretches")


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row of ``docs``.

    All copies of a repeated passage go, the first one too. Null counts as the empty text.
    What is left may end inside a character, so it is returned as bytes.
    """
    keyed = _keyed(docs)
    spans = repeated_stretches(keyed).groupBy(*KEY).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, left = [], [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = text.encode()
                kept, end, gone, count = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if start > end or not count:
                        kept.append(data[end:start])
                        count += 1
                        end = start
                    gone += max(0, stop - end)
                    end = max(end, stop)
                kept.append(data[end:])
                sizes.append(len(data))
                removed.append(gone)
                runs.append(count)
                left.append(b"".join(kept))
            yield pa.record_batch(
                [batch.column(0), *[pa.array(x, pa.int64()) for x in (sizes, removed, runs)], pa.array(left, pa.binary())],
                names=[f.name for f in returned],
            )

    returned = T.StructType(
        [docs.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")], T.StructField("kept", T.BinaryType())]
    )
    return keyed.join(spans, KEY, "left").select("doc_id", "text", "spans").mapInArrow(remove, returned)


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes or more that occur again are gone."""
    left = without_repeated_text(corpus_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
