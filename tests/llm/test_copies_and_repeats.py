"""Near copies and repeated text against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetscope.llm import repeated_text
from fleetscope.llm.components import connected_components
from fleetscope.llm.near_copies import drop_near_copies, near_copies, shingle_sets
from fleetscope.llm.word_arrays import Texts, slices

from .corpora import documents, no_documents, odd_documents, prose


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def by_brute_force(texts: dict, size: int, percent: int) -> dict:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    least = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i]) for i in texts}


def edited_corpus() -> dict[int, str]:
    """Texts of all sizes, each with copies in which more and more words differ (made up)."""
    pick, texts = random.Random(1), {}
    for base in range(24):
        words = prose(base, pick.choice([3, 9, 14, 40, 120, 300])).split()
        for edits in (0, 0, 1, 2, 3, 8):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = f"w{pick.random()}"
            texts[len(texts)] = " ".join(copy)
    return texts


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    texts = edited_corpus()
    found = {r[0]: (r[1], r[2]) for r in near_copies(documents(spark, texts), size, percent).collect()}
    assert found == by_brute_force(texts, size, percent)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_passages_that_many_texts_share_hide_no_near_copy(spark, size, percent):
    """Every text has the same lines in it, so their signatures are the most common ones (made up)."""
    pick, texts = random.Random(2), {}
    lines = [prose(900 + i, 12) for i in range(4)]
    for base in range(30):
        parts = [prose(base, 60), lines[base % 4], prose(100 + base, 60), lines[(base + 1) % 4]]
        for edits in (0, 0, 2, 3, 5):
            words = " ".join(parts).split()
            for _ in range(edits):
                words[pick.randrange(len(words))] = f"w{pick.random()}"
            texts[len(texts)] = " ".join(words)
    found = {r[0]: (r[1], r[2]) for r in near_copies(documents(spark, texts), size, percent).collect()}
    assert found == by_brute_force(texts, size, percent)


def test_no_pair_at_the_threshold_is_missed(spark):
    """Pairs of made-up texts of 28 to 41 shingles, each with just enough in common and with nothing of other pairs."""
    pick, texts = random.Random(3), {}
    for pair in range(12_000):
        shingles, cut = pick.choice([(30, 6), (35, 7), (40, 8), (41, 8)])
        words = [f"{pair}w{i}" for i in range(shingles + 4)]
        first = pick.randrange(cut + 1)
        texts[2 * pair], texts[2 * pair + 1] = " ".join(words), " ".join(words[first : first + len(words) - cut])
    found = near_copies(documents(spark, texts), 5, 80).where("component_id <> doc_id - doc_id % 2")
    assert found.count() == 0


def test_near_copies_of_odd_rows(spark):
    found = near_copies(odd_documents(spark)).collect()
    assert len(found) == 11
    assert all(r.component_id == r.doc_id for r in found if r.n_shingles == 0)
    assert near_copies(no_documents(spark)).count() == 0


def test_one_of_each_group_stays(spark):
    text = prose(1, 80)
    kept = drop_near_copies(documents(spark, {5: text, 2: text + " end", 9: prose(2, 80), 11: "", 12: ""}))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9, 11, 12]


def test_rows_that_share_an_id_are_removed_one_by_one(spark):
    """Made-up rows with repeated and null ids."""
    a, b, c, d = (prose(i, 80) for i in range(4))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c), (None, d), (None, d + " end"), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_copies(docs).collect()]
    assert sorted(r for r in kept if r[0]) == sorted([(1, a), (2, b), (3, c), (4, ""), (4, "")])
    assert len([r for r in kept if r[0] is None]) == 1


def test_a_full_slice_of_short_texts_keeps_its_last_shingles():
    batch = pa.record_batch([pa.array([f"word{i}" for i in range(1 << 14)])], names=["text"])
    sizes = [n for _, texts in slices(batch, "text") for n in np.diff(shingle_sets(texts, 3)[1])]
    assert sizes == [1] * (1 << 14)


def test_components_of_random_links(spark):
    """Trees, rings, repeated links, links from a node to itself, and no link at all."""
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    pairs += pairs[:20] + [(400 + i, 400 + (i + 1) % 9) for i in range(9)] + [(500, 500)]
    least = {n: n for pair in pairs for n in pair if pair[0] != pair[1]}
    for _ in least:
        for a, b in pairs:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len(least)
    assert {r.node: r.component for r in found} == least
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 300), (300, 200), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 300: 200}


def covered(texts: dict[int, str], length: int) -> dict[int, tuple]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for d in data.values():
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and (not i or not gone[i - 1]) for i in range(len(d)))
        out[k] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("pieces_a_shard", [4_000, 1])
def test_repeated_text_equals_brute_force(spark, monkeypatch, pieces_a_shard):
    monkeypatch.setattr(repeated_text, "SHARD_PIECES", pieces_a_shard)
    passage, other = prose(90, 120), prose(91, 100, "de")
    texts = {i: prose(i, 60) + passage[i : 600 - i] + prose(i + 50, 30) for i in range(8)}
    texts |= {20: other, 21: other, 22: other[:399], 23: "ab" * 700, 24: None, 25: "", 26: prose(3, 20) + other + other}
    found = {r[0]: tuple(r)[1:] for r in repeated_text.without_repeated_text(documents(spark, texts)).collect()}
    assert {k: (*v[:3], bytes(v[3])) for k, v in found.items()} == covered(texts, 400)


def test_repeated_text_of_odd_rows(spark):
    found = repeated_text.without_repeated_text(odd_documents(spark)).collect()
    assert len(found) == 11 and all(r.n_removed <= r.n_bytes for r in found)
    assert repeated_text.without_repeated_text(no_documents(spark)).count() == 0


def test_texts_that_repeat_within_themselves_have_few_pieces():
    texts = Texts(np.full(200_000, ord("a"), np.uint8), np.array([0, 200_000]))
    assert len(repeated_text.find_pieces(texts)["first"]) < 200


def test_a_line_common_to_many_texts_hands_over_few_rows(spark, monkeypatch):
    """One line shorter than the least passage, and one that is just long enough, in 60 places each."""
    monkeypatch.setattr(repeated_text, "SHARD_PIECES", 10)
    line, passage = prose(70, 90)[:390], prose(71, 90)[:405]
    texts = {i: prose(i, 70) + line + prose(i + 500, 70) for i in range(60)}
    texts |= {i: prose(i, 70) + passage + prose(i + 500, 70) for i in range(60, 120)}
    found = {r[0]: tuple(r)[1:] for r in repeated_text.without_repeated_text(documents(spark, texts)).collect()}
    assert {k: (*v[:3], bytes(v[3])) for k, v in found.items()} == covered(texts, 400)


def test_planted_passages_go_and_clean_texts_stay(spark):
    """Passages of 75 to 150 words, planted in every second text."""
    passages = [prose(1_000 + i, 75 + 5 * i) for i in range(15)]
    texts = {i: prose(i, 80) + (" " + passages[i // 2 % 15] if i % 2 else "") + " " + prose(i + 300, 80) for i in range(90)}
    found = {r.doc_id: r for r in repeated_text.without_repeated_text(documents(spark, texts)).collect()}
    planted = {i: len(passages[i // 2 % 15]) for i in texts if i % 2}
    assert min(planted.values()) > 400
    assert all(found[i].n_removed >= size for i, size in planted.items())
    assert all(found[i].n_removed == 0 for i in texts if i % 2 == 0)
