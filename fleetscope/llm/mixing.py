"""Mixing documents so that every domain gets its share of the tokens.

A document may belong to several domains in part. A naive Bayes classifier, counted
from labelled documents, gives each document's membership in every domain; least
squares then fits the rate at which documents are repeated, so that the expected
tokens of each domain (words times membership times rate) meet the target shares.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, once, stored

# Shares of the tokens wanted for each language.
LANGUAGE_TARGETS = {"en": 0.55, "fr": 0.17, "de": 0.17, "es": 0.11}

WORDS_PER_DOMAIN = 60
LABELLED_ROWS = 4_000
# How often rates are scaled up at most so that every document stays.
MOST_GROWTH = 10.0
ROUNDS = 25


@dataclass(frozen=True)
class DomainWords:
    """Telling words, each with the logarithm of its frequency in every domain."""

    domains: list[str]
    logs: dict[str, list[float]]


def words_of(text: Column) -> Column:
    """What stands between white space; a word keeps its case and its punctuation."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5), " "), "")


def learn_domains(labelled: DataFrame, words_per_domain: int = WORDS_PER_DOMAIN) -> DomainWords:
    """Count words by domain in ``labelled`` (``text``, ``domain``) and keep the most telling ones.

    ``words_per_domain`` bounds what is kept, whatever the number of rows.
    """
    counts = (
        labelled.where("domain is not null")
        .select("domain", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
        .groupBy("word", "domain")
        .count()
    )
    totals = {r["domain"]: r["total"] for r in labelled.where("domain is not null").groupBy("domain").agg(F.count("*").alias("total")).collect()}
    domains = sorted(totals)
    if not domains:
        return DomainWords([], {})
    rates = [
        ((F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0)) + 0.5) / (totals[d] + 1.0)).alias(f"_{i}")
        for i, d in enumerate(domains)
    ]
    names = [f"_{i}" for i in range(len(domains))]
    by_word = counts.groupBy("word").agg(*rates)
    mean = sum((F.col(n) for n in names), F.lit(0.0)) / len(domains)
    scored = by_word.select(
        "word", *names, F.explode(F.array(*[F.struct(F.lit(i).alias("of"), (F.col(n) * F.ln(F.col(n) / mean)).alias("gain")) for i, n in enumerate(names)])).alias("_g")
    )
    best = Window.partitionBy("_g.of").orderBy(F.desc("_g.gain"), "word")
    rows = scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= words_per_domain).select("word", *names).distinct().collect()
    return DomainWords(domains, {r["word"]: [math.log(r[n]) for n in names] for r in rows})


def membership(words: Column, model: DomainWords) -> Column:
    """Membership of a text's ``words`` in each of ``model.domains``: an array that sums to 1.

    It is the posterior given the average of the telling words found, in hundredths, so a
    text in two languages belongs to both. Without any such word all domains are as likely.
    """
    size = len(model.domains)
    even = F.array_repeat(F.lit(1.0 / size), size)
    if not model.logs:
        return even
    telling = sorted(model.logs)
    logs = F.map_from_arrays(
        F.array(*[F.lit(w) for w in telling]), F.array(*[F.array(*[F.lit(x) for x in model.logs[w]]) for w in telling])
    )

    def posterior(found: Column) -> Column:
        sums = F.aggregate(
            found,
            F.array_repeat(F.lit(0.0), size),
            lambda total, w: F.zip_with(total, F.element_at(logs, w), lambda a, b: a + b),
            lambda total: F.transform(total, lambda x: x / F.size(found)),
        )
        parts = once(sums, lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))
        return _scaled(F.transform(_scaled(parts), lambda v: F.round(v, 2)))

    return once(F.array_intersect(words, F.array(*[F.lit(w) for w in telling])), lambda found: F.when(F.size(found) > 0, posterior(found)).otherwise(even))


def _scaled(parts: Column) -> Column:
    """``parts`` over their sum."""
    return once(parts, lambda p: once(F.aggregate(p, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(p, lambda v: v / total)))


def _rate(member: Column, steps: Sequence[Sequence[float]]) -> Column:
    """The rate after all gradient ``steps``, starting from 1 and never below 0."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    return F.aggregate(
        history,
        F.lit(1.0),
        lambda rate, step: F.greatest(
            F.lit(0.0), rate - F.aggregate(F.zip_with(member, step, lambda m, x: m * x), F.lit(0.0), lambda a, b: a + b)
        ),
    )


def fit_rates(cells: DataFrame, targets: Sequence[float | None], rounds: int = ROUNDS) -> list[list[float]]:
    """Gradient steps whose rates bring the domains' expected tokens to the ``targets``' shares.

    ``cells`` has ``member`` (an array) and the ``tokens`` of all documents with that
    membership; as memberships come in hundredths, its size has a bound. Every round is one
    sum over it. A domain without a document can't be met; the others share its target.
    A domain whose target is None keeps its natural share; the others divide the rest.
    """
    size = len(targets)

    def totals(steps: list[list[float]]) -> list[float]:
        rate = _rate(F.col("member"), steps)
        row = cells.agg(*[F.sum(F.col("tokens") * F.col("member")[i] * rate) for i in range(size)]).first()
        return [x or 0.0 for x in row]

    natural = totals([])
    named = sum(t for t, n in zip(targets, natural) if t and n > 0)
    if named <= 0:
        return []
    rest = sum(n for t, n in zip(targets, natural) if t is not None) / sum(natural)
    wanted = [n / sum(natural) if t is None else rest * t / named if n > 0 else 0.0 for t, n in zip(targets, natural)]
    total = max(n / t for n, t in zip(natural, wanted) if t > 0)
    steps: list[list[float]] = []
    now = natural
    for _ in range(rounds):
        off = [(a - total * t) / n if n > 0 else 0.0 for a, t, n in zip(now, wanted, natural)]
        if max(map(abs, off)) < 1e-4:
            break
        steps.append(off)
        now = totals(steps)
    return steps


def with_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    keep_all: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` (all columns, or those in ``keep``) with ``membership`` by domain, ``rate`` and ``copies``, the whole number of repeats.

    Only the rates' proportions decide the shares, so with ``keep_all`` they are scaled
    until the smallest is 1, by MOST_GROWTH at most. A document whose rate is still lower
    stays once, so every one stays, and its domain may exceed its share. A rate's fraction becomes one more
    copy for that share of the documents, chosen by a hash of id and text. Domains that
    ``targets`` does not name keep their natural share. With no
    labelled document every rate is 1. Columns of ``docs`` with these names are replaced.
    """
    model = learn_domains(labelled)
    if not model.domains:
        empty = F.create_map().cast("map<string,double>")
        return docs.select(*keep or docs.columns).withColumns({"membership": empty, "rate": F.lit(1.0), "copies": F.lit(1)})
    placed = once(
        words_of(F.col("text")),
        lambda words: F.struct(membership(words, model).alias("member"), F.size(words).alias("tokens")),
    )
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    members = stored(docs.select(*keep or docs.columns, placed.alias("_placed"), chance.alias("_chance")), "domain-members")
    cells = stored(
        members.groupBy("_placed.member").agg(F.sum("_placed.tokens").cast("double").alias("tokens")), "mixing-cells"
    )
    steps = fit_rates(cells, [targets.get(d) for d in model.domains])
    member = F.col("_placed.member")
    least = cells.agg(F.min(_rate(F.col("member"), steps))).first()[0] if keep_all else 1.0
    least = 1.0 if least is None else max(least, 1.0 / MOST_GROWTH)
    copies = F.floor("rate") + (F.col("_chance") < F.col("rate") - F.floor("rate")).cast("int")
    return (
        members.withColumn("rate", _rate(member, steps) / F.lit(least))
        .withColumn("copies", F.greatest(copies, F.lit(1 if keep_all else 0)).cast("int"))
        .withColumn("membership", F.map_from_arrays(F.array(*[F.lit(d) for d in model.domains]), member))
        .drop("_placed", "_chance")
    )


def labelled_sample(docs: DataFrame, domain: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """About ``rows`` labelled documents, chosen by a hash of their ids, as ``text`` and ``domain``."""
    known = docs.where(F.col(domain).isNotNull())
    n = max(1, known.count())
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < rows).select("text", F.col(domain).alias("domain"))


def mix(docs: DataFrame, targets: Mapping[str, float], domain: str = "lang") -> DataFrame:
    """``docs`` repeated at the fitted rates, all columns as they are."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    rated = with_rates(whole, labelled_sample(docs, domain), targets, keep=["_row"])
    return rated.select(F.explode(F.array_repeat("_row", F.col("copies"))).alias("_row")).select("_row.*")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its membership by language and how often the mix repeats it."""
    docs = corpus_table(spark, tables_dir, "documents")
    return with_rates(docs, labelled_sample(docs, "lang"), LANGUAGE_TARGETS, keep=["doc_id"])
