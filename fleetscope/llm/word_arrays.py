"""Texts of an Arrow batch as arrays: bytes, words, and hashes of both.

These helpers work on many texts at once inside a task, without a Python step per
text or word. Texts are taken in slices of a few megabytes, so memory doesn't follow
the size of a batch; only a single text longer than a slice needs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 3_000_000
SLICE_TEXT_BITS = 14

# An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# What each byte counts as: itself, lower-cased if it is A to Z; 0 where words end.
# A null character inside a word counts as 255, which no UTF-8 text holds.
SPACES = bytes(range(9, 14)) + b" "


def byte_table(separators: bytes = SPACES) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255
    table[list(separators)] = 0
    return table


LETTERS_ONLY = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
BETWEEN_SPACES = byte_table()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, length: int) -> np.ndarray:
    """1, base, base squared ... modulo 2**64, at least ``length`` of them."""
    return _powers(base, 1 << max(16, int(length).bit_length()))


@dataclass
class Texts:
    """Some texts in a row: their UTF-8 ``data``, and where each starts and ends in it."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """``batch`` in runs of rows whose texts have ``most`` bytes together, or a longer one alone. Null is empty."""
    texts = batch.column(batch.schema.get_field_index(column))
    texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        # One text less than the bits can number, as the end of the last text is numbered too.
        last = min(last, first + (1 << SLICE_TEXT_BITS) - 1)
        own = bounds[first : last + 1]
        yield batch.slice(first, last - first), Texts(data[own[0] : own[-1]], own - own[0])
        first = last


@dataclass
class Words:
    """The words of some texts in order: where each lies in the data, its text, its hash."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def part_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of any stretches of bytes, the same wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * powers(BASE_INVERSE, len(self.sums))[starts])


def words(texts: Texts, table: np.ndarray = BETWEEN_SPACES) -> Words:
    """Split ``texts`` where ``table`` gives 0; texts never share a word."""
    mapped = table[texts.data]
    inside = np.zeros(len(mapped) + 2, dtype=bool)
    inside[1:-1] = mapped != 0
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A text that ends in a word, followed by one that starts with a word, closes and opens there.
    joints = texts.bounds[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    opens[joints] = closes[joints] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.zeros(len(mapped) + 1, dtype=np.uint64)
    np.cumsum(mapped * powers(BASE, len(mapped))[: len(mapped)], out=sums[1:])
    out = Words(starts, ends, np.searchsorted(texts.bounds, starts, "right") - 1, np.zeros(0, np.uint64), sums)
    out.hashes = out.part_hash(starts, ends)
    return out


def word_bounds(found: Words, texts: int) -> np.ndarray:
    """Index of each text's first word, and the number of words at the end."""
    return np.searchsorted(found.text, np.arange(texts + 1))
