"""Importance sampling, vector search and periodic runs against plain loops on built rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm.importance_sampling import BLOCK, crc32_of_spans, documents_like_benchmark, resample
from fleetscope.llm.nearest_vectors import Block, nearest, nearest_embeddings, whole_vectors
from fleetscope.llm.periodic_runs import collapse_runs, find_runs, opening_lags, run_digest, runs_of_texts

from .corpora import documents, no_documents, odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def drawn_by_loops(docs: list[tuple], target: list[str | None], longest: int = 1) -> list[tuple]:
    def buckets(text):
        words = WORD.findall(lowered(text))
        return len(words), [
            zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)
        ]

    found = {i: buckets(text) for i, text in docs}
    own = Counter(b for _, some in found.values() for b in some)
    wanted = Counter(b for text in target for b in buckets(text)[1])
    all_own, all_wanted = own.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, (words, some) in found.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((own[b] + 1) * all_wanted))) for b in some]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(some), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    in_draw = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: place for place, r in enumerate(in_draw[: len(in_draw) * 10 // 100], 1)}
    return sorted((i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in rows)


def test_hashes_of_spans_of_any_length():
    data = np.frombuffer(random.Random(1).randbytes(5_000), np.uint8)
    starts = np.array([0, 7, 7, 100, 300, 0, 4_999, 1_000])
    ends = starts + np.array([1, BLOCK - 1, BLOCK, BLOCK + 1, 10 * BLOCK, 5_000, 1, 4 * BLOCK + 3])
    assert crc32_of_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_equal_plain_loops(spark, longest):
    texts = {i: prose(i, i % 60, "de" if i % 3 else "en") for i in range(400)}
    texts |= {500: None, 501: "", 502: "A-b\x00C9 Ωmega straße " * 9, 503: "x" * 1_000, 504: texts[59], 505: texts[59]}
    target = [prose(900 + i, 30, "en") for i in range(20)] + [None]
    found = resample(documents(spark, texts), documents(spark, dict(enumerate(target))), words_in_feature=longest)
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows)) == drawn_by_loops(list(texts.items()), target, longest)


def test_draw_of_the_documents_table(spark, sf001):
    docs, target = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = drawn_by_loops(docs.select("doc_id", "text").collect(), [r[0] for r in target.select("text").collect()])
    assert sorted(map(tuple, documents_like_benchmark(spark, sf001).collect())) == expected


def test_draw_from_odd_and_no_rows(spark):
    assert resample(odd_documents(spark), no_documents(spark)).count() == odd_documents(spark).count()
    assert resample(no_documents(spark), odd_documents(spark)).count() == 0


def nearest_by_loops(rows: list[tuple], every: int = 50) -> list[tuple]:
    whole = [(i, [math.floor(x * 256) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, query in whole:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), j) for j, v in whole if j != i and len(v) == len(query))
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)]
    return sorted(out)


def vector_rows(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string")


def test_nearest_embeddings_equal_all_products(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert sorted(map(tuple, nearest_embeddings(spark, sf001).collect())) == nearest_by_loops(rows)


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_nearest_of_odd_vectors_and_ties(spark, monkeypatch, block):
    monkeypatch.setattr("fleetscope.llm.nearest_vectors.BLOCK_VALUES", block)
    monkeypatch.setattr("fleetscope.llm.nearest_vectors.FINALISTS", 6)
    pick = random.Random(4)
    rows = [(i, [pick.choice([-1.0, -0.3, 0.0, 0.7]) for _ in range(4)]) for i in range(200)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(200, 300)]
    rows += [(300, None), (301, [1.0, None, 1.0, 1.0]), (350, [float("nan")] * 4), (400, [float("inf"), 0.0, 0.0, 0.0])]
    rows += [(450, [1.0, 2.0]), (451, [3.0, 1.0]), (500, [9.0]), (550, [2.0**40, -(2.0**41), 1.0, 0.5])]
    vectors = whole_vectors(vector_rows(spark, [(*r, 1, "x") for r in rows]))
    found = nearest(vectors.where("vec_id % 50 = 0"), vectors)
    assert sorted(map(tuple, found.collect())) == nearest_by_loops(rows)


def test_nearest_of_repeated_rows_and_none(spark):
    rows = [(50, [1.0, 1.0], 1, "x")] * 2 + [(7, [1.0, 0.0], 1, "x")] * 3 + [(None, [1.0, 0.0], 1, "x")]
    vectors = whole_vectors(vector_rows(spark, rows))
    found = nearest(vectors.where("vec_id = 50"), vectors)
    assert sorted(map(tuple, found.collect())) == [(50, rank, 7, 65_536) for rank in (1, 2, 3)]
    assert nearest(vectors.where("vec_id = 1"), vectors.where("vec_id = 1")).count() == 0


def test_later_queries_use_what_was_read_for_earlier_ones():
    pick = np.random.default_rng(3)
    vectors = pick.integers(-99, 100, (3_000, 8)).astype(np.float32)
    block, ids, readings = Block(np.arange(3_000), vectors), np.arange(0, 3_000, 50), []
    for some in np.split(ids, 4):
        for query, (at, scores) in zip(some, block.best(some, vectors[some], 5)):
            products = sorted((-int(p), i) for i, p in enumerate(vectors @ vectors[query]) if i != query)
            assert list(zip((-scores).tolist(), at.tolist())) == products[:5]
        readings.append(block.readings)
    assert len(set(readings)) == 1 and block.read < 1_500


def test_nearest_of_queries_of_very_different_sizes(spark):
    small = [(i, [float(i % 7), 1.0 + i % 5, -2.0]) for i in range(1, 200)]
    large = [(50 * i, [2.0 ** (6 * i), 1.0, 0.0]) for i in range(4, 8)]
    expected = nearest_by_loops(small) + [row for query in large for row in nearest_by_loops([*small, query]) if row[0] == query[0]]
    vectors = whole_vectors(vector_rows(spark, [(*r, 1, "x") for r in small + large]))
    found = nearest(vectors.where("vec_id % 50 = 0"), vectors.where("vec_id < 200"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def runs_by_loops(words: list, least_words: int = 24, least_times: int = 3) -> list[tuple]:
    smallest: dict = {}
    for period in range(1, len(words) // least_times + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(least_words, least_times * period):
                smallest.setdefault((at - period, length), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda run: (run[0], run[2]))


def repetitive_words(seed: int) -> list[int]:
    """Made up: nested repetitions, Fibonacci words and noise."""
    pick = random.Random(seed)
    if seed % 5 == 0:
        a, b = [0], [0, 1]
        for _ in range(pick.randint(3, 10)):
            a, b = b, b + a
        return b * pick.randint(1, 4) + b[:5]
    out: list[int] = []
    kinds = pick.choice([1, 2, 3, 50])
    for _ in range(pick.randint(0, 12)):
        part = [pick.randrange(kinds) for _ in range(pick.randint(1, 30))]
        part = part * pick.randint(1, 4) + part[: pick.randint(0, len(part))]
        out += part * pick.randint(1, 5)
    return out


def test_runs_equal_plain_loops():
    for seed in range(600):
        words = repetitive_words(seed)
        assert find_runs(words) == runs_by_loops(words), seed


def test_runs_of_many_texts_stay_within_each():
    # Made up: texts that would go on repeating in the next one.
    texts = [[1, 2] * 12, [1, 2] * 12, [], [1, 2] * 11, [1], ["a"] * 23, ["a"] * 24, *map(repetitive_words, range(100)), [2] * 30]
    assert runs_of_texts(texts) == [runs_by_loops(words) for words in texts]
    assert runs_of_texts(texts, 5, 4) == [runs_by_loops(words, 5, 4) for words in texts]
    assert runs_of_texts([]) == [] and runs_of_texts([[], []]) == [[], []]


def test_a_lag_opens_once_for_all_words_that_match():
    assert opening_lags(np.array([*range(7), *[7, 8, 9] * 100]), 100)[0] == (10, 3)
    assert len(opening_lags(np.array([*range(7), *[7, 8, 9] * 100]), 100)) < 50


def test_long_repetitive_texts_take_few_steps():
    assert find_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    assert find_runs(list(range(20_000)) * 4) == [(0, 80_000, 20_000)]


def test_collapsed_texts_and_their_digest(spark):
    line = "one two three four five six seven eight nine ten"
    texts = {1: f"Start {line} \n{line}\t{line} end", 2: " ".join(["la"] * 30), 3: None, 4: " \n ", 5: line, 6: "a\x00b c"}
    rows = {r["doc_id"]: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert rows[1]["collapsed"] == f"Start {line} end" and [tuple(r) for r in rows[1]["runs"]] == [(1, 30, 10)]
    assert rows[2]["collapsed"] == "la" and rows[3]["collapsed"] == rows[4]["collapsed"] == ""
    assert rows[5]["collapsed"] == line and rows[6]["n_words"] == 2
    digest = {r["doc_id"]: r for r in run_digest(collapse_runs(documents(spark, texts))).collect()}
    assert tuple(digest[2])[1:6] == (1, 0, 30, 1, 30_000)
    assert digest[2]["runs_sha256"] == hashlib.sha256(b"0,30,1\n").hexdigest()
    assert tuple(digest[3])[1:6] == (0, None, None, None, None)
    assert digest[3]["runs_sha256"] == digest[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_texts_are_collapsed_alike_however_many_at_once(spark, monkeypatch):
    rows = odd_documents(spark).union(documents(spark, {20: "la " * 40, 21: "la " * 40, 22: "so la " * 20, 23: prose(3, 80)}))
    together = sorted(map(repr, collapse_runs(rows).collect()))
    monkeypatch.setattr("fleetscope.llm.periodic_runs.SLICE_BYTES", 1)
    assert sorted(map(repr, collapse_runs(rows).collect())) == together


def test_runs_of_odd_and_no_rows(spark):
    assert collapse_runs(odd_documents(spark)).where(F.col("collapsed").isNull()).count() == 0
    assert collapse_runs(odd_documents(spark)).count() == odd_documents(spark).count()
    assert run_digest(collapse_runs(no_documents(spark))).count() == 0
