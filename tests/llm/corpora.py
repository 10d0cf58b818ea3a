"""Small corpora made up for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int, slot string"

WORDS = {
    "en": "the of and that with house river stone water light under every morning".split(),
    "de": "der die und nicht haus fluss stein wasser licht unter jeder morgen schön".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "er", "ing", "s", "t"]) for _ in range(words)) + "."


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, repeated rows and ids, one long text; all made up."""
    long_text = "\n".join(prose(i, 50) for i in range(400))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (None, prose(5, 40)), (6, "123 456"), (7, prose(7, 60, "de")), (7, prose(7, 60, "de")), (7, "other text here"), (8, long_text), (None, None)]
    return [(i, t, "de" if i == 7 else None, None, None, 0.5, 3, "x") for i, t in rows]


def documents(spark, texts: dict[int, str], lang: str | None = None):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), 0.5, 3, "x") for i, t in texts.items()], SCHEMA)


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
