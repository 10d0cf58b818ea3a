"""Counting a document's tokens section by section, from one encoding of the whole text.

Encoding sections apart would give other tokens than training sees, since tokens may
span a boundary. So each text is encoded once, every token gets its span of bytes, and
the spans are matched with those of the sections. A token across a boundary counts
once, for the section that ``rule`` names:

- ``first``: the section that holds its first byte,
- ``last``: the one that holds its last byte,
- ``most``: the one that holds most of its bytes, the earlier of two with as many.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import corpus_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the published vocabulary expects a text to be cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, and the bytes of each token by its id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
    lengths[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def attribute(lengths: np.ndarray, ends: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens for each section, and how many tokens cross a boundary.

    ``lengths`` are the tokens' bytes, ``ends`` where the sections end; both cover the text.
    """
    stops = np.cumsum(lengths)
    starts = stops - lengths
    first, last = np.searchsorted(ends, starts, "right"), np.searchsorted(ends, stops - 1, "right")
    chosen = last if rule == "last" else first.copy()
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        for i in crossing:
            cuts = np.clip(ends[first[i] : last[i] + 1], starts[i], stops[i])
            chosen[i] = first[i] + np.argmax(np.diff(cuts, prepend=starts[i]))
    return np.bincount(chosen, minlength=len(ends)), len(crossing)


def count_section_tokens(docs: DataFrame, ranks_path: str, rule: str = "first", separator: str = "\n") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``section_tokens`` and ``n_crossing`` for every row of ``docs``.

    A section ends with each ``separator`` (one ASCII character), which belongs to it; what
    follows the last one is a section too if it isn't empty. A null or empty text has no
    section and no token. ``ranks_path`` is a file of byte-pair ranks on the driver.
    """
    if rule not in RULES:
        raise ValueError(f"a token across a boundary can count for {', '.join(RULES)}, not {rule!r}")
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    cut = ord(separator)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size_of = _encoder(ranks.value)
        for batch in batches:
            totals, sections, crossings = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                tokens = np.array(encoder.encode_ordinary(text), dtype=np.int64)
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                ends = np.flatnonzero(data == cut) + 1
                if len(data) and (not len(ends) or ends[-1] < len(data)):
                    ends = np.append(ends, len(data))
                counts, crossing = attribute(size_of[tokens], ends, rule)
                totals.append(len(tokens))
                sections.append(counts[: len(ends)])
                crossings.append(crossing)
            yield pa.record_batch(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(sections, pa.list_(pa.int64())), pa.array(crossings, pa.int64())],
                names=["doc_id", "n_tokens", "section_tokens", "n_crossing"],
            )

    returned = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("section_tokens", T.ArrayType(T.LongType())),
            T.StructField("n_crossing", T.LongType()),
        ]
    )
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, returned)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, by line. The vocabulary lies in the folder that TOKENIZER_DIR names."""
    return count_section_tokens(
        corpus_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
