"""From raw documents to a sharded training corpus, stage by stage.

Every stage takes the documents that the one before left, and returns documents with the
same columns; the last adds each one's shard. ``run`` stores what each stage returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.llm.decontamination import without_leaks
from fleetscope.llm.mixing import LANGUAGE_TARGETS, mix
from fleetscope.llm.near_copies import drop_near_copies
from fleetscope.llm.sharding import SHARDS, assign_shards
from fleetscope.llm.tables import corpus_table, stored
from fleetscope.llm.word_languages import learn_languages, with_known_language

# A text in which no language has this share of the words is in none that is known.
LEAST_LANGUAGE_SHARE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no language that the labelled documents show."""
    return with_known_language(docs, learn_languages(docs), LEAST_LANGUAGE_SHARE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id."""
    return drop_near_copies(docs, size=5, percent=80)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_leaks(docs, corpus_table(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of languages that fall short of their share; none is dropped."""
    return mix(docs, LANGUAGE_TARGETS)


def place_in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the column ``shard``."""
    return assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("known languages", keep_known_languages),
    ("one of near copies", keep_one_of_near_copies),
    ("no benchmark texts", remove_benchmark_texts),
    ("language mix", mix_languages),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = corpus_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
