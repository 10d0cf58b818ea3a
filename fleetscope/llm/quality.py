"""Scoring documents for quality from their passages, by attention over all of them.

Labels say whether a document is good, not which part makes it so. Every passage is
encoded; a gated attention layer weighs the passages; the score comes from their
weighted mean. Encoder, attention and score are learned together from the documents'
labels, so one bad stretch in a long text can count for what it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import corpus_table
from .word_arrays import Texts, slices, word_bounds, words

PASSAGE_WORDS = 64
GOOD_SCORE = 0.7
SAMPLE_ROWS, SAMPLE_CHARS = 3_000, 20_000
HIDDEN = 16
STEPS, RATE = 300, 0.05
# Holds the weights of words near 0, so that a word counts only if many documents bear it out.
WORD_DECAY = 1e-3

# Bytes by kind: small letters, capitals, digits, white space, sentence marks, bars,
# other ASCII signs, and everything beyond ASCII.
KINDS = 8
KIND_OF = np.array(
    [
        7 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 if chr(b).isspace() else 4 if chr(b) in ".,;:'?" else 5 if b == 124 else 6
        for b in range(256)
    ],
    dtype=np.int64,
)
# How far back a word is looked for to tell a repetition.
BACK = (1, 2, 3, 4)
# Words are told apart by a hash, as so many classes.
WORD_CLASSES = 128
FEATURES = KINDS + len(BACK) + 3 + WORD_CLASSES


def encode_passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text; a text without words has one passage."""
    found = words(texts)
    bounds = word_bounds(found, len(texts))
    passages = np.maximum(1, -(-np.diff(bounds) // PASSAGE_WORDS))
    first = np.cumsum(passages) - passages
    passage = first[found.text] + (np.arange(len(found)) - bounds[found.text]) // PASSAGE_WORDS
    total = int(passages.sum())
    # A passage's bytes run from its first word to that of the next passage; what precedes a text's first word is its own.
    opens = np.repeat(texts.bounds[:-1], passages)
    leads = np.flatnonzero(np.diff(passage, prepend=-1))
    opens[passage[leads]] = found.starts[leads]
    opens[first] = texts.bounds[:-1]
    sizes = np.diff(np.append(opens, len(texts.data)))
    of_byte = np.repeat(np.arange(total) * KINDS, sizes)
    kinds = np.bincount(of_byte + KIND_OF[texts.data], minlength=total * KINDS).reshape(total, KINDS)
    count = np.bincount(passage, minlength=total)
    columns = [kinds / np.maximum(1, sizes)[:, None]]
    for k in BACK:
        same = (found.hashes[k:] == found.hashes[:-k]) & (passage[k:] == passage[:-k])
        columns.append((np.bincount(passage[k:][same], minlength=total) / np.maximum(1, count))[:, None])
    columns.append((sizes / np.maximum(1, count) / 10.0)[:, None].clip(0, 5))
    columns.append((count / PASSAGE_WORDS)[:, None])
    columns.append(np.ones((total, 1)))
    classes = np.bincount(passage * WORD_CLASSES + (found.hashes % np.uint64(WORD_CLASSES)).astype(np.int64), minlength=total * WORD_CLASSES)
    # Roots, as a passage's counts are small and a word's first occurrence tells the most.
    columns.append(np.sqrt(classes.reshape(total, WORD_CLASSES) / np.maximum(1, count)[:, None]))
    return np.concatenate(columns, axis=1, dtype=np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


@dataclass
class QualityModel:
    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray

    def run(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the texts, with what the gradient needs."""
        if not len(first):
            return {"score": np.zeros(0)}
        hidden = np.tanh(features @ self.encoder)
        content, gate = np.tanh(hidden @ self.content), _sigmoid(hidden @ self.gate)
        energy = (content * gate) @ self.attention
        weight = np.exp(energy - energy.max())
        passages = np.diff(np.append(first, len(features)))
        weight /= np.repeat(np.add.reduceat(weight, first), passages)
        mean = np.add.reduceat(weight[:, None] * hidden, first, axis=0)
        score = _sigmoid(mean @ self.head)
        return {"hidden": hidden, "content": content, "gate": gate, "weight": weight, "mean": mean, "score": score, "passages": passages}

    def gradient(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, for each matrix in the order of the fields."""
        r = self.run(features, first)
        off = (r["score"] - labels) / len(labels)
        spread = np.repeat(off[:, None] * self.head, r["passages"], axis=0)
        weight = r["weight"]
        use = (r["hidden"] * spread).sum(axis=1)
        energy = weight * (use - np.repeat(np.add.reduceat(weight * use, first), r["passages"]))
        gated = energy[:, None] * self.attention
        content = gated * r["gate"] * (1 - r["content"] ** 2)
        gate = gated * r["content"] * r["gate"] * (1 - r["gate"])
        hidden = weight[:, None] * spread + content @ self.content.T + gate @ self.gate.T
        return [
            features.T @ (hidden * (1 - r["hidden"] ** 2)),
            r["hidden"].T @ content,
            r["hidden"].T @ gate,
            (r["content"] * r["gate"]).T @ energy,
            r["mean"].T @ off,
        ]


def fit_quality_model(texts: list[str], labels: list[int]) -> QualityModel:
    """Adam steps over the whole sample. Without both labels the model scores everything alike."""
    random = np.random.default_rng(0)
    shapes = [(FEATURES, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,)]
    model = QualityModel(*[random.normal(0, 0.3, s) for s in shapes])
    model.encoder[-WORD_CLASSES:] = 0
    parts = [(t or "").encode() for t in texts]
    if not parts:
        model.head[:] = 0
        return model
    features, first = encode_passages(Texts(np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0, *map(len, parts)])))
    truth = np.array(labels, dtype=float)
    values = [model.encoder, model.content, model.gate, model.attention, model.head]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        gradient = model.gradient(features, first, truth)
        gradient[0][-WORD_CLASSES:] += WORD_DECAY * model.encoder[-WORD_CLASSES:]
        for v, g, m, s in zip(values, gradient, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> QualityModel:
    """Fit a model on about ``rows`` labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    They are chosen by a hash of their ids. Of longer texts the first ``chars`` characters
    teach, which bounds what reaches the driver.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    n = max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < rows).limit(2 * rows)
    sample = docs.where("text is not null").select("doc_id", F.substring("text", 1, chars).alias("text")).join(F.broadcast(chosen), "doc_id")
    picked = sample.select("text", "quality").limit(2 * rows).toPandas()
    return fit_quality_model(list(picked["text"]), list(picked["quality"]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely the document is a good one. A column of that name is replaced.

    A null or empty text is scored as one empty passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                scores = shared.value.run(*encode_passages(texts))["score"]
                yield pa.record_batch([*rows.columns, pa.array(scores)], names=[*rows.schema.names, "score"])

    return kept.mapInArrow(score, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality. A quarter of the documents, by a hash of the id, is never learned from."""
    docs, labels = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
