"""Corpus operators held against plain loops over small random corpora, all made up for the tests."""

from __future__ import annotations

import base64
import math
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from fleetscope.llm import decontamination as leaks
from fleetscope.llm import quality
from fleetscope.llm.chat_format import maximal_conversations
from fleetscope.llm.fingerprints import fingerprint, likeness
from fleetscope.llm.mixing import ROUNDS, learn_domains, with_rates
from fleetscope.llm.sharding import rendezvous_shard
from fleetscope.llm.token_counts import PATTERN, RULES, count_section_tokens
from fleetscope.llm.word_arrays import Texts, words

from .corpora import documents, odd_rows, prose


def word_class(word: bytes) -> int:
    return int(words(Texts(np.frombuffer(word, np.uint8), np.array([0, len(word)]))).hashes[0] % np.uint64(quality.WORD_CLASSES))


def passage_features(passage: bytes) -> list[float]:
    own = re.findall(rb"[^\x20\x09-\x0D]+", passage)
    own = [re.sub(rb"[A-Z]+", lambda m: m[0].lower(), w) for w in own]
    size, count = max(1, len(passage)), max(1, len(own))
    kinds, classes = Counter(int(quality.KIND_OF[b]) for b in passage), Counter(map(word_class, own))
    return [
        *[kinds[k] / size for k in range(quality.KINDS)],
        *[sum(a == b for a, b in zip(own, own[k:])) / count for k in quality.BACK],
        min(5.0, len(passage) / count / 10),
        len(own) / quality.PASSAGE_WORDS,
        1.0,
        *[math.sqrt(classes[c] / count) for c in range(quality.WORD_CLASSES)],
    ]


def score_by_loops(model: quality.QualityModel, text: str | None) -> float:
    data = (text or "").encode()
    starts = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)][:: quality.PASSAGE_WORDS]
    cuts = [0, *starts[1:], len(data)]
    energies, hiddens = [], []
    for a, b in zip(cuts, cuts[1:]):
        hidden = np.tanh(np.array(passage_features(data[a:b])) @ model.encoder)
        gate = 1 / (1 + np.exp(-(hidden @ model.gate)))
        energies.append(math.exp((np.tanh(hidden @ model.content) * gate) @ model.attention))
        hiddens.append(hidden)
    mean = sum(e * h for e, h in zip(energies, hiddens)) / sum(energies)
    return 1 / (1 + math.exp(-(mean @ model.head)))


def test_quality_scores_equal_plain_loops(spark):
    texts = {i: prose(i, 1 + 23 * i, "de" if i % 3 else "en") for i in range(12)}
    texts |= {20: None, 21: "", 22: " \n ", 23: "A\tb | 7 " * 90, 24: "  " + prose(3, 64)}
    model = quality.fit_quality_model([prose(i, 90) for i in range(20)] + [prose(i, 90).upper() for i in range(20)], [1] * 20 + [0] * 20)
    found = {r.doc_id: r.score for r in quality.score_quality(documents(spark, texts), model).collect()}
    assert found == pytest.approx({i: score_by_loops(model, t) for i, t in texts.items()}, abs=1e-4)


def test_quality_depends_on_words(spark):
    """Good and bad texts have the same letters and differ in their words only."""
    pick = random.Random(1)
    texts = [" ".join(pick.choice(kind) for _ in range(100)) for _ in range(60) for kind in (["stone", "least", "night"], ["notes", "steal", "thing"])]
    model = quality.fit_quality_model(texts[:80], [1, 0] * 40)
    scores = [r.score for r in quality.score_quality(documents(spark, dict(enumerate(texts[80:]))), model).orderBy("doc_id").collect()]
    assert min(scores[::2]) > 0.7 and max(scores[1::2]) < 0.3


def test_rates_equal_plain_loops(spark):
    texts = {i: f"{prose(i, 20 + i % 30)} {prose(i, i % 45, 'de')}" for i in range(150)}
    docs = documents(spark, texts)
    labelled = documents(spark, {i: prose(i, 60, "de" if i % 2 else "en") for i in range(60)}).selectExpr("text", "if(doc_id % 2 = 1, 'de', 'en') domain")
    targets = {"de": 0.7, "en": 0.3}
    model = learn_domains(labelled)
    tokens, members = [], []
    for text in texts.values():
        telling = [model.logs[w] for w in set(text.split()) if w in model.logs]
        odds = np.exp(np.mean(telling, axis=0) - np.max(np.mean(telling, axis=0)))
        rounded = np.floor(100 * odds / odds.sum() + 0.5) / 100
        members.append(rounded / rounded.sum())
        tokens.append(len(text.split()))
    member, token = np.array(members), np.array(tokens, dtype=float)
    natural = token @ member
    wanted = np.array([targets[d] for d in model.domains])
    total, rate = (natural / wanted).max(), np.ones(len(texts))
    for _ in range(ROUNDS):
        off = ((token * rate) @ member - total * wanted) / natural
        if abs(off).max() < 1e-4:
            break
        rate = np.maximum(0, rate - member @ off)
    found = with_rates(docs, labelled, targets, keep_all=False).orderBy("doc_id").collect()
    assert np.allclose([[r.membership[d] for d in model.domains] for r in found], member)
    assert np.allclose([r.rate for r in found], rate, atol=1e-6)


def test_kept_conversations_equal_plain_loops(spark):
    pick = random.Random(2)
    logs = {c: [(pick.choice(["user", "tool"]), pick.choice([None, "", "a", "b"])) for _ in range(pick.randint(1, 5))] for c in range(300)}
    rows = [(c, k, role, text) for c, turns in logs.items() for k, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    expected = {}
    for c, turns in logs.items():
        if not any(len(o) > len(turns) and o[: len(turns)] == turns for o in logs.values()):
            same = [o for o, others in logs.items() if others == turns]
            expected[min(same)] = (len(turns), len(same))
    found = maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.n_logs) for r in found} == expected and len(found) == len(expected) < 300


def test_fingerprints_tell_multisets_of_lines_apart(spark):
    pick = random.Random(3)
    texts = ["\n".join(pick.choice(["", "a", "b", "a b"]) for _ in range(pick.randint(1, 5))) for _ in range(300)]
    found = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", fingerprint(F.col("text")).alias("p")).collect()
    prints = {r.i: tuple(r.p) for r in found}
    lines = {i: tuple(sorted(t.split("\n"))) for i, t in enumerate(texts)}
    assert len(set(prints.values())) == len(set(lines.values())) == len({(prints[i], lines[i]) for i in lines})


def test_likeness_is_near_the_true_share(spark):
    pick = random.Random(4)
    pairs, truth = [], []
    for i in range(80):
        left = [f"{i} {pick.random()}" for _ in range(40)]
        right = left[: i // 2] + [f"{i} {pick.random()}" for _ in range(40 - i // 2)]
        pairs.append((i, "\n".join(left), "\n".join(pick.sample(right, 40))))
        a, b = Counter(left), Counter(right)
        truth.append(2 * sum(a[s] * b[s] for s in a) / sum(n * n for n in [*a.values(), *b.values()]))
    rows = spark.createDataFrame(pairs, "i int, a string, b string")
    found = [r[0] for r in rows.orderBy("i").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    off = np.array(found) - truth
    assert abs(off).mean() < 0.12 and abs(off).max() < 0.45


def test_shards_equal_plain_loops(spark):
    weights = [1.0, 0.0, 2.5, 1.0]

    def shard_of(key: int) -> int:
        scores = []
        for shard, weight in enumerate(weights):
            seed = xxhash.xxh64_intdigest(struct.pack("<q", key), seed=42)
            uniform = ((xxhash.xxh64_intdigest(struct.pack("<i", shard), seed=seed) >> 11) + 0.5) / 2**53
            scores.append((-weight / math.log(uniform), shard))
        return max(scores)[1]

    keys = [*range(-500, 1500), 2**62, -(2**63)]
    found = spark.createDataFrame([(k,) for k in keys], "k long").select("k", rendezvous_shard([F.col("k")], weights)).collect()
    assert {r[0]: r[1] for r in found} == {k: shard_of(k) for k in keys}


def leaks_by_loops(docs: dict[int, str], items: dict[int, str]) -> dict[tuple, tuple]:
    """Every window of every document scored against every item."""

    def split(text: str) -> list[str]:
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())

    def runs(found: list[str], n: int) -> list[tuple]:
        return list(zip(*[found[k:] for k in range(n)]))

    pairs = {i: Counter(runs(split(t), 2)) for i, t in items.items()}
    lengths = {i: sum(p.values()) for i, p in pairs.items()}
    holding = Counter(p for own in pairs.values() for p in own)
    mean, weights = sum(lengths.values()) / len(items), {}
    for i, own in pairs.items():
        norm = leaks.K1 * (1 - leaks.B + leaks.B * lengths[i] / mean)
        raw = {p: math.log(1 + (len(items) - holding[p] + 0.5) / (holding[p] + 0.5)) * n * (leaks.K1 + 1) / (n + norm) for p, n in own.items()}
        weights[i] = {p: w / sum(raw.values()) for p, w in raw.items()}
    window = max(leaks.LEAST_WINDOW, 2 * max(lengths.values()) + 2)
    best: dict[tuple, tuple] = {}
    for d, text in docs.items():
        found = split(text)
        for start in range(0, max(1, len(found) - window // 2), window // 2):
            own, held = set(runs(found[start : start + window + 1], 2)), set(runs(found[start : start + window], 3))
            for i in items:
                halves = [set(runs(split(half), 3)) for half in leaks.split_item(items[i])]
                figures = (sum(w for p, w in weights[i].items() if p in own), *[len(h & held) / len(h) for h in halves])
                if all(x >= least for x, least in zip(figures, (leaks.LEAST_SCORE, leaks.LEAST_QUESTION, leaks.LEAST_ANSWER))):
                    best[d, i] = max(best.get((d, i), figures), figures)
    return best


def test_leaks_equal_plain_loops(spark):
    pick = random.Random(5)
    items = {i: f"{prose(i, 14 + i % 9)} {prose(i + 100, 6)}" for i in range(50)}
    docs = {}
    for d in range(120):
        planted = items[d % 50].split()
        for _ in range(d % 6):
            planted[pick.randrange(len(planted))] = "changed"
        docs[d] = f"{prose(d + 200, pick.randint(0, 150))} {' '.join(planted)} {prose(d + 400, pick.randint(0, 150))}"
    found = leaks.find_leaks(documents(spark, docs), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    expected = leaks_by_loops(docs, items)
    assert 40 < len(expected) < 120
    assert {(r.doc_id, r.item_id) for r in found} == set(expected)
    assert all(tuple(r)[2:] == pytest.approx(expected[r.doc_id, r.item_id]) for r in found)


@pytest.mark.parametrize("rule", RULES)
def test_section_tokens_equal_plain_loops(spark, tmp_path, rule):
    """A small vocabulary made up for the test, with tokens that span line ends."""
    tokens = [bytes([b]) for b in range(256)] + [b"th", b"er", b"\n\n", b"the", b"\n\n\n", b" \n", b" \n\n\n", "ö".encode(), b"\n "]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    encoder = tiktoken.Encoding("made-up", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    pick = random.Random(6)
    texts = {i: "".join(pick.choice(["\n", "\n", " ", "the", "other ", "schön"]) for _ in range(i)) for i in range(60)}
    texts |= {100 + i: text for i, (_, text, *_) in enumerate(odd_rows())}
    crossing = 0
    for row in count_section_tokens(documents(spark, texts), str(path), rule).collect():
        data = (texts[row.doc_id] or "").encode()
        section = [data[:at].count(b"\n") for at in range(len(data))]
        counts, at, crossed = Counter(), 0, 0
        for token in encoder.encode_ordinary(data.decode()):
            own = section[at : at + len(tokens[token])]
            at += len(own)
            crossed += own[0] != own[-1]
            most = max(own, key=lambda s: (own.count(s), -s))
            counts[{"first": own[0], "last": own[-1], "most": most}[rule]] += 1
        assert row.section_tokens == [counts[s] for s in range(section[-1] + 1 if section else 0)]
        assert (row.n_tokens, row.n_crossing) == (counts.total(), crossed)
        crossing += crossed
    assert crossing > 20
