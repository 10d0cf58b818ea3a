"""Finding stretches of words that repeat with a fixed period, and collapsing them.

A word that equals the one ``lag`` words before it lies on that lag's diagonal. Each text
is read once, word by word. For a lag that is active, it is known where its matches began;
at the first word that doesn't match, its diagonal ends, and if it is long enough for a
run, the run is emitted there and then.

Only few earlier occurrences can start a run, so few lags are ever active. A run whose
smallest period lies between L and 2L (L a power of two) shows, within one period, a string
of L words that has no period of L/2 or less. Such a string occurs at most three times in
any 2L words. It is enough to open the lags of every string's three nearest occurrences,
even in a text of one word repeated.

Most texts hold no run. They are told by their words' hashes, many texts at a time, and
only the others are read.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .word_arrays import BASE, mix, slices

LEAST_WORDS = 24
LEAST_TIMES = 3
NEAREST = 3
# Texts that are split into words at once, unless one alone is longer.
SLICE_BYTES = 1_000_000

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _doubled(strings: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``2 * length`` words, from those of ``length``."""
    return mix(strings[:-length] * np.uint64(BASE) + strings[length:])


def opening_lags(numbers: np.ndarray, longest: int) -> list[tuple[int, int]]:
    """Positions, and the lags to open there, in order, for periods up to ``longest``; ``numbers`` are equal where words are.

    A lag that opens at one word and matches it is still active at the next, so it isn't named there again.
    """
    found = [np.zeros(0, np.int64)]
    strings, length = mix(numbers.astype(np.uint64) + np.uint64(1)), 1
    # Only where a string occurs again can one of double length do so too.
    again = np.arange(len(numbers))
    while length <= longest and len(again):
        order = again[np.argsort(strings[again], kind="stable")]
        ordered = strings[order]
        repeated = np.zeros(len(strings), dtype=bool)
        for step in range(1, NEAREST + 1):
            equal = np.flatnonzero(ordered[step:] == ordered[:-step])
            later, earlier = order[equal + step], order[equal]
            repeated[later] = repeated[earlier] = True
            lags = later - earlier
            fits = (lags >= length) & (lags < 2 * length) & (numbers[later] == numbers[earlier])
            found.append(lags[fits] * len(numbers) + later[fits])
        strings, length = _doubled(strings, length), 2 * length
        again = np.flatnonzero(repeated[: len(strings)])
    by_lag = np.sort(np.concatenate(found))
    lags, positions = np.divmod(by_lag[np.diff(by_lag, prepend=-1) > 1], max(1, len(numbers)))
    return sorted(zip(positions.tolist(), lags.tolist()))


def may_repeat(texts: list[list], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[bool]:
    """For each text, a list of words, whether any string occurs twice in it that is as long as the matches of the shortest run."""
    matches = min(max(least_words, least_times * p) - p for p in range(1, least_words + 1))
    hashes = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64)
    strings, length = mix(hashes.view(np.uint64)), 1
    while 2 * length <= matches:
        strings, length = _doubled(strings, length), 2 * length
    found, start = [], 0
    for words in texts:
        own = np.sort(strings[start : start + max(0, len(words) - length + 1)])
        found.append(bool((own[1:] == own[:-1]).any()))
        start += len(words)
    return found


def read_runs(numbers: list[int], longest: int, least_words: int, least_times: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``numbers`` with a period up to ``longest``, by start, then period."""
    runs: list[tuple[int, int, int]] = []
    # Where the matches of every active lag began.
    began: dict[int, int] = {}

    def end(lags: list[int], at: int) -> None:
        # Multiples of the smallest period end at the same word, with the same start.
        emitted = set()
        for lag in sorted(lags):
            length = at - began.pop(lag) + lag
            if length >= max(least_words, least_times * lag) and length not in emitted:
                emitted.add(length)
                runs.append((at - length, length, lag))

    def read(at: int, until: int) -> None:
        while began and at < until:
            number = numbers[at]
            ended = [lag for lag in began if numbers[at - lag] != number]
            if ended:
                end(ended, at)
            at += 1

    at = 0
    for position, lag in opening_lags(np.array(numbers, dtype=np.int64), longest):
        read(at, position)
        at = position
        if lag not in began:
            first = at
            while first > lag and numbers[first - 1] == numbers[first - 1 - lag]:
                first -= 1
            began[lag] = first
    read(at, len(numbers))
    end(list(began), len(numbers))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: list[list], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run in each text, a list of words, by start, then period.

    A run is a stretch that can't be extended on either side, with its smallest period, of
    ``least_words`` words and ``least_times`` periods at least. Texts that may hold one are
    read in one go; their words are numbered apart, so that nothing matches across texts.
    """
    if least_times < 3:
        raise ValueError("runs of fewer than three periods can't be told from the nearest occurrences")
    repeating = [i for i, repeats in enumerate(may_repeat(texts, least_words, least_times)) if repeats]
    numbers: list[int] = []
    starts = []
    for i in repeating:
        known: dict = {}
        start = len(numbers)
        starts.append(start)
        numbers += [known.setdefault(word, start + len(known)) for word in texts[i]]
    longest = max((len(texts[i]) for i in repeating), default=0) // least_times
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in read_runs(numbers, longest, least_words, least_times):
        own = bisect_right(starts, start) - 1
        found[repeating[own]].append((start - starts[own], length, period))
    return found


def find_runs(words: list, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """The runs of one text, as ``runs_of_texts`` gives them."""
    return runs_of_texts([words], least_words, least_times)[0]


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with one period left of every run."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text of every row of ``docs``.

    Words are what lies between ASCII white space and compare byte for byte; the collapsed
    text joins those that stay by single spaces. A null, empty or blank text has no words,
    no runs and an empty collapsed text. Rows are judged one by one, so repeated rows and
    ids stay, and further columns of ``docs`` play no part. A text lies whole in its task.
    """
    returned = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_words", T.LongType()),
            T.StructField("runs", T.ArrayType(RUN)),
            T.StructField("collapsed", T.StringType()),
        ]
    )
    run_type = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chain.from_iterable(slices(batch, "text", SLICE_BYTES) for batch in batches):
            words = [texts.data[start:end].tobytes().split() for start, end in zip(texts.bounds[:-1], texts.bounds[1:])]
            runs = runs_of_texts(words, least_words, least_times)
            found = [[dict(zip(RUN.names, run)) for run in own] for own in runs]
            left = [b" ".join(collapse(*own)) for own in zip(words, runs)]
            columns = [part.column(0), pa.array(map(len, words), pa.int64()), pa.array(found, run_type), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, names=returned.names)

    return docs.select("doc_id", F.col("text")).mapInArrow(judge, returned)


def run_digest(collapsed: DataFrame) -> DataFrame:
    """One row a document: its number of runs, the most repetitive one, and hashes of runs and text.

    The most repetitive run has the greatest length in periods; of equal ones the first
    start, then the smallest period. Without a run its four columns are null.
    """
    # Lengths in periods are compared as exact fractions, by cross products.
    def more(a, b):
        ahead = F.try_subtract(b["length"] * a["period"], a["length"] * b["period"])
        return F.when(ahead != 0, F.signum(ahead.cast("double")).cast("int")).otherwise(
            F.when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).otherwise(
                F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0)
            )
        )

    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    top = F.try_element_at(F.array_sort("runs", more), F.lit(1))
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        top.alias("_top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        *[F.col(f"_top.{n}").alias(n) for n in RUN.names],
        F.floor(F.lit(1000) * F.col("_top.length") / F.col("_top.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
