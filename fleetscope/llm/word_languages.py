"""Telling the language of every word, and by that of every document.

A linear-chain conditional random field labels the words: each word votes through its
whole form, its affixes and its three-byte runs; learned transitions say how likely the
language changes from one word to the next. The forward-backward algorithm gives every
word's probabilities, so a text that switches between languages is told apart word by
word. A document's language is the one with the most expected words.

The model is fitted on the driver from a bounded sample of labelled documents. The
sample's texts are cut into short runs and joined in random order, which shows the model
changes of language at known places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import corpus_table
from .word_arrays import LETTERS_ONLY, Texts, Words, byte_table, mix, slices, words

UNKNOWN = "und"
# Letters only: digits carry no language.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))

SAMPLE_ROWS, SAMPLE_CHARS = 600, 10_000
BUCKETS = 1 << 16
RUN_WORDS = 25
STEPS, RATE, SHRINK = 25, 0.3, 1e-6


def word_features(found: Words, data: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Feature numbers: one array each for whole words and affixes, and the runs of three bytes of all words.

    The last array says where each word's runs start. A run may reach one byte beyond the
    word on either side, so that it knows the word's ends.
    """
    starts, ends = found.starts, found.ends
    bucket = lambda hashes, kind: (mix(hashes + np.uint64(kind)) & np.uint64(BUCKETS - 1)).astype(np.int32)
    fixed = [bucket(found.hashes, 1)]
    for size in (2, 3):
        fixed.append(bucket(found.part_hash(starts, np.minimum(starts + size, ends)), 10 + size))
        fixed.append(bucket(found.part_hash(np.maximum(ends - size, starts), ends), 20 + size))
    around = np.zeros(len(data) + 2, dtype=np.uint32)
    around[1:-1] = LETTERS[data]
    triples = (around[:-2] * np.uint32(0x9E3779B1)) ^ (around[1:-1] * np.uint32(0x85EBCA6B)) ^ (around[2:] * np.uint32(0xC2B2AE35))
    triples = ((triples >> np.uint32(9)) & np.uint32(BUCKETS - 1)).astype(np.int32)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    return fixed, triples[around[1:-1] != 0], first


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    change: np.ndarray

    def votes(self, found: Words, data: np.ndarray) -> np.ndarray:
        """exp of each word's summed weights by language, scaled to a largest of 1."""
        fixed, runs, first = word_features(found, data)
        out = np.add.reduceat(self.weights[runs], first, axis=0)
        for feature in fixed:
            out += self.weights[feature]
        return np.exp(out - out.max(axis=1, keepdims=True)) + np.float32(1e-12)

    def probabilities(self, found: Words, data: np.ndarray) -> np.ndarray:
        """Each word's probability of each language, given all words of its text."""
        if not len(found):
            return np.zeros((0, len(self.languages)))
        opens = np.append(True, found.text[1:] != found.text[:-1])
        both, _, _ = forward_backward(self.votes(found, data), np.exp(self.change), opens)
        return both


def messages(votes: np.ndarray, change: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Forward messages of one long chain in which ``opens`` marks where a new text starts.

    The chain is cut into equal runs that advance side by side: first their transition
    products, then the state at each run's start, then every word.
    """
    n, k = votes.shape
    change = change.astype(votes.dtype)
    steps = max(1, int(math.sqrt(n)))
    runs = -(-n // steps)
    votes = np.concatenate([votes, np.ones((runs * steps - n, k), votes.dtype)]).reshape(runs, steps, k)
    opens = np.concatenate([opens, np.ones(runs * steps - n, bool)]).reshape(runs, steps)
    product = np.broadcast_to(np.eye(k, dtype=votes.dtype), (runs, k, k)).copy()
    for s in range(steps):
        product = (product.reshape(-1, k) @ change).reshape(runs, k, k)
        product[opens[:, s]] = 1.0
        product *= votes[:, s, None, :]
        product /= product.max(axis=(1, 2), keepdims=True)
    state = np.empty((runs, k), votes.dtype)
    now = np.full(k, 1.0 / k, votes.dtype)
    for r in range(runs):
        state[r] = now
        now = now @ product[r]
        now /= now.sum()
    out = np.empty_like(votes)
    for s in range(steps):
        state = state @ change
        state[opens[:, s]] = 1.0
        state *= votes[:, s]
        state /= state.sum(axis=1, keepdims=True)
        out[:, s] = state
    return out.reshape(-1, k)[:n]


def forward_backward(votes: np.ndarray, change: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's probabilities, and the messages from before and from after it."""
    before = messages(votes, change, opens)
    closes = np.append(opens[1:], True)
    after = messages(votes[::-1], change.T, closes[::-1])[::-1]
    both = before * after / votes
    return both / both.sum(axis=1, keepdims=True), before, after


def fit_language_model(texts: list[str], labels: list[str]) -> LanguageModel:
    """Maximise the likelihood of the labels of all words, by gradient steps over the whole sample."""
    languages = sorted(set(labels))
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    found = words(Texts(data, np.cumsum([0, *map(len, parts)])), LETTERS)
    k, n = len(languages), len(found)
    if k < 2 or not n:
        return LanguageModel(languages, np.zeros((BUCKETS, k), np.float32), np.zeros((k, k)))
    fixed, runs, first = word_features(found, data)
    lengths = found.ends - found.starts
    # Deal the runs of words in a random but repeatable order.
    piece = np.cumsum(np.append(True, (found.text[1:] != found.text[:-1]) | (np.arange(1, n) % RUN_WORDS == 0))) - 1
    order = np.argsort(np.random.default_rng(0).permutation(piece[-1] + 1)[piece], kind="stable")
    truth = np.array([languages.index(x) for x in labels])[found.text]
    opens = np.arange(n) == 0
    weights, change = np.zeros((BUCKETS, k)), np.zeros((k, k))
    seen_weights, seen_change = np.full_like(weights, 1e-8), np.full_like(change, 1e-8)
    changes = np.zeros((k, k))
    np.add.at(changes, (truth[order][:-1], truth[order][1:]), 1)
    word_of_run = np.repeat(np.arange(n), lengths)
    for _ in range(STEPS):
        votes = np.add.reduceat(weights[runs], first, axis=0)
        for feature in fixed:
            votes += weights[feature]
        votes = np.exp(votes - votes.max(axis=1, keepdims=True))[order] + 1e-12
        moves = np.exp(change)
        both, before, after = forward_backward(votes, moves, opens)
        off = np.zeros((n, k))
        off[order] = -both
        off[np.arange(n), truth] += 1
        pull = np.empty_like(weights)
        for i in range(k):
            pull[:, i] = np.bincount(runs, off[word_of_run, i], BUCKETS)
            for feature in fixed:
                pull[:, i] += np.bincount(feature, off[:, i], BUCKETS)
        ahead = (before[:-1] @ moves * after[1:]).sum(axis=1, keepdims=True)
        expected = moves * ((before[:-1] / ahead).T @ after[1:])
        for value, gradient, seen in ((weights, pull / n - SHRINK * weights, seen_weights), (change, (changes - expected) / n, seen_change)):
            seen += gradient**2
            value += RATE * gradient / np.sqrt(seen)
    return LanguageModel(languages, weights.astype(np.float32), change)


def learn_languages(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Fit a model on about ``rows`` of the ``labelled`` documents (``doc_id``, ``text``, ``lang``).

    They are chosen by a hash of their ids. Of longer texts the first ``chars`` characters
    teach, which bounds what reaches the driver.
    """
    known = labelled.where("lang is not null and text is not null")
    n = max(1, labelled.where("lang is not null").count())
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < rows)
    picked = sample.select(F.substring("text", 1, chars).alias("text"), "lang").limit(2 * rows).toPandas()
    return fit_language_model(list(picked["text"]), list(picked["lang"]))


def _judge(texts: Texts, model: LanguageModel) -> np.ndarray:
    """Expected share of each text's words by language; zeros without a letter."""
    found = words(texts, LETTERS)
    out = np.zeros((len(texts), len(model.languages)))
    if len(found) and model.languages:
        firsts = np.flatnonzero(np.append(True, found.text[1:] != found.text[:-1]))
        sums = np.add.reduceat(model.probabilities(found, texts.data), firsts, axis=0)
        out[found.text[firsts]] = sums / sums.sum(axis=1, keepdims=True)
    return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the expected share of words in that language.

    Texts that are null or have no letter get ``und`` and 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                shares = _judge(texts, shared.value)
                best = np.append(shares, np.full((len(shares), 1), 1e-9), axis=1).argmax(axis=1)
                columns = [*rows.columns, pa.array(names[best], pa.string()), pa.array(shares.max(axis=1, initial=0.0))]
                yield pa.record_batch(columns, names=[*rows.schema.names, "lang_pred", "score"])

    returned = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    # The model takes every byte beyond ASCII for a letter, also those of dashes and emoji.
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return kept.mapInArrow(label, returned).withColumns(
        {"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(lettered, F.col("score")).otherwise(0.0)}
    )


def with_known_language(docs: DataFrame, model: LanguageModel, least_share: float) -> DataFrame:
    """The rows of ``docs``, all columns as they are, with ``least_share`` of their words in one known language.

    Texts that are null or have no letter go. A model that knows no language can't tell, so it keeps all others.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return lettered
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                yield rows.filter(pa.array(_judge(texts, shared.value).max(axis=1, initial=0.0) >= least_share))

    return lettered.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language. A fifth of the documents, by a hash of the id, is never learned from."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
