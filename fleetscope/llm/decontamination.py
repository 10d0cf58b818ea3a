"""Finding test items inside training documents.

The test items are indexed by their pairs of neighbouring words, with BM25 weights scaled
so that an item's own text scores 1 against it. (Single words would do, but any long
passage shares most of those with some item.) Every passage of every document is a query. Items come in blocks;
as in block-max WAND, sums of the pairs' largest weights, first anywhere and then in a
block, bound what a passage can score, and only blocks that can reach the threshold are
scored in full. Nothing at or above the threshold is missed. A hit counts when the
passage also shares enough three-word runs with both the item's question (all but its
last sentence) and its answer (the last sentence).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import corpus_table
from .word_arrays import LETTERS_ONLY, Texts, mix, slices, word_bounds, words

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
LEAST_SCORE, LEAST_QUESTION, LEAST_ANSWER = 0.6, 0.6, 0.5
LEAST_WINDOW = 64
# An item of fewer words can't be told from ordinary text.
LEAST_WORDS = 3
# Test items indexed at once. An index is several times as large; further items get indexes of their own.
MOST_ITEM_BYTES = 50_000_000


def pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the next; the last has none."""
    return mix(hashes[:-1] + mix(hashes[1:]))


def runs_of_three(hashes: np.ndarray) -> np.ndarray:
    """Distinct hashes of three words in a row."""
    return np.unique(mix(pairs(hashes)[:-1] + mix(hashes[2:])))


def _hashes(text: str) -> np.ndarray:
    # Lower-cased as documents are: Python differs for some letters, such as a final sigma.
    data = np.frombuffer(pc.utf8_lower(pa.scalar(text)).as_py().encode(), dtype=np.uint8)
    return words(Texts(data, np.array([0, len(data)])), LETTERS_ONLY).hashes


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the answer is the last sentence, or as many as it takes to have three words.

    Without three words before them, the item is both.
    """
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    for first in range(len(sentences) - 1, 0, -1):
        question, answer = " ".join(sentences[:first]), " ".join(sentences[first:])
        if min(len(_hashes(question)), len(_hashes(answer))) >= LEAST_WORDS:
            return question, answer
    return text, text


def _gather(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of all postings of ``terms``."""
    counts = starts[terms + 1] - starts[terms]
    return np.repeat(starts[terms] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


@dataclass
class ItemIndex:
    """An inverted index: for each word its items and weights, and the largest weight in each block."""

    ids: list
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    largest: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    window: int

    @staticmethod
    def build(rows: list[tuple[object, str]]) -> ItemIndex:
        hashes = [pairs(_hashes(text)) for _, text in rows]
        lengths = np.array([len(h) for h in hashes], dtype=np.int64)
        item = np.repeat(np.arange(len(rows)), lengths)
        terms, term = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
        entries, counts = np.unique(term * len(rows) + item, return_counts=True)
        term, item = entries // max(1, len(rows)), entries % max(1, len(rows))
        holding = np.bincount(term, minlength=len(terms))
        idf = np.log(1 + (len(rows) - holding + 0.5) / (holding + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean() if len(rows) else 1.0))
        weights = idf[term] * counts * (K1 + 1) / (counts + norm[item])
        weights /= np.bincount(item, weights, minlength=len(rows))[item]
        starts = np.searchsorted(term, np.arange(len(terms) + 1))
        n_blocks = len(rows) // BLOCK_ITEMS + 1
        at = term * n_blocks + item // BLOCK_ITEMS
        firsts = np.flatnonzero(np.diff(at, prepend=-1))
        block_weights = np.maximum.reduceat(weights, firsts) if len(weights) else weights
        largest = np.maximum.reduceat(weights, starts[:-1]) if len(weights) else weights
        halves = [split_item(text) for _, text in rows]
        return ItemIndex(
            [i for i, _ in rows],
            terms,
            starts,
            item,
            weights,
            np.searchsorted(at[firsts] // n_blocks, np.arange(len(terms) + 1)),
            at[firsts] % n_blocks,
            block_weights,
            largest,
            [runs_of_three(_hashes(q)) for q, _ in halves],
            [runs_of_three(_hashes(a)) for _, a in halves],
            max(LEAST_WINDOW, 2 * int(lengths.max(initial=0)) + 2),
        )

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Where each of ``terms`` stands in the index, or would stand."""
        return np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)

    def retrieve(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """All items that score at least ``least`` against a passage with these distinct ``terms``."""
        at = _gather(self.block_starts, terms)
        bounds = np.bincount(self.blocks[at], self.block_weights[at], minlength=len(self.ids) // BLOCK_ITEMS + 1)
        open_blocks = bounds >= least - 1e-9
        if not open_blocks.any():
            return []
        at = _gather(self.starts, terms)
        at = at[open_blocks[self.items[at] // BLOCK_ITEMS]]
        scores = np.bincount(self.items[at], self.weights[at], minlength=len(self.ids))
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= least)]


def search(texts: Texts, index: ItemIndex) -> list[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of each hit, with the best passage's figures.

    Passages are windows of words that start every half window, so every item that a text
    holds lies whole in one of them.
    """
    found = words(texts, LETTERS_ONLY)
    if len(found) < LEAST_WORDS or not len(index.terms):
        return []
    terms = np.append(pairs(found.hashes), np.uint64(0))
    place = index.find(terms)
    known = (index.terms[place] == terms) & (found.text == np.append(found.text[1:], -1))
    reach = np.zeros(len(found) + 1)
    np.cumsum(np.where(known, index.largest[place], 0.0), out=reach[1:])
    bounds = word_bounds(found, len(texts))
    step = index.window // 2
    passages = np.maximum(1, -(-np.diff(bounds) // step) - 1)
    text = np.repeat(np.arange(len(texts)), passages)
    starts = bounds[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
    ends = np.minimum(starts + index.window, bounds[text + 1])
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for p in np.flatnonzero(reach[ends] - reach[starts] >= LEAST_SCORE - 1e-9):
        own = slice(starts[p], ends[p])
        runs = runs_of_three(found.hashes[own])
        for item, score in index.retrieve(np.unique(place[own][known[own]]), LEAST_SCORE):
            question, answer = (float(np.isin(x, runs).mean()) for x in (index.questions[item], index.answers[item]))
            if question >= LEAST_QUESTION and answer >= LEAST_ANSWER:
                best[text[p], item] = max(best.get((text[p], item), (0.0, 0.0, 0.0)), (score, question, answer))
    return [(int(t), i, *figures) for (t, i), figures in sorted(best.items())]


def index_items(items: DataFrame, most_bytes: int = MOST_ITEM_BYTES) -> Iterator[ItemIndex]:
    """Indexes that together hold all ``items`` (``item_id``, ``text``) of three words or more.

    Each is built on the driver, to be sent to every executor, from about ``most_bytes`` of text.
    """
    known = items.where("text is not null").select("item_id", "text")
    size = known.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    parts = max(1, -(-size // most_bytes))
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield ItemIndex.build([(r[0], r[1]) for r in rows if len(_hashes(r[1])) >= LEAST_WORDS])


def _lowered(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch([pc.utf8_lower(batch.column("text"))], names=["text"])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """A row for each document and test item that it holds: ids, BM25 score, both overlaps.

    Repeated documents are reported once each; null and empty texts hold nothing.
    """
    found = [_leaks_of(docs, items, index) for index in index_items(items)]
    return reduce(DataFrame.union, found)


def _leaks_of(docs: DataFrame, items: DataFrame, part: ItemIndex) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(part)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows, texts in slices(_lowered(batch), "text"):
                hits = search(texts, index.value)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(done, len(rows)).take(pa.array([h[0] for h in hits], pa.int64())),
                        pa.array([index.value.ids[h[1]] for h in hits], batch_id),
                        *[pa.array([h[k] for h in hits], pa.float64()) for k in (2, 3, 4)],
                    ],
                    names=[f.name for f in returned],
                )
                done += len(rows)

    batch_id = pa.string() if isinstance(items.schema["item_id"].dataType, T.StringType) else pa.int64()
    returned = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("item_id", T.StringType() if batch_id == pa.string() else T.LongType()),
            *[T.StructField(n, T.DoubleType()) for n in ("score", "question_overlap", "answer_overlap")],
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(scan, returned)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no test item."""
    return reduce(_without_items_of, index_items(items), docs)


def _without_items_of(docs: DataFrame, part: ItemIndex) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(part)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows, texts in slices(_lowered(batch), "text"):
                leaking = np.zeros(len(rows), dtype=bool)
                leaking[[h[0] for h in search(texts, index.value)]] = True
                yield batch.slice(done, len(rows)).filter(pa.array(~leaking))
                done += len(rows)

    return docs.mapInArrow(keep, docs.schema)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_leaks(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
