"""Fingerprints, mixing and sharding, and the whole pipeline on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from fleetscope.llm.fingerprints import combined, fingerprint, likeness, without
from fleetscope.llm.mixing import mix, with_rates, words_of
from fleetscope.llm.quality import learn_quality, score_quality
from fleetscope.llm.sharding import assign_shards, number_within_shards, shard_documents
from fleetscope.llm.word_languages import identify_languages, learn_languages

from .corpora import documents, no_documents, odd_documents, prose


def test_paragraphs_can_be_moved_added_and_taken_away(spark):
    a, b, c = (prose(i, 30) for i in range(3))
    row = spark.createDataFrame([(f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}", f"{a}\n{b}", c)], "whole string, moved string, part string, rest string")
    whole, moved, part, rest = (fingerprint(F.col(x)) for x in row.columns)
    got = row.select(whole == moved, combined(part, rest) == whole, without(whole, rest) == part, whole == part, likeness(whole, part), likeness(part, rest)).first()
    assert got[:4] == (True, True, True, False)
    assert got[4] > 0.5 > got[5]


def test_likeness_of_long_and_repetitive_texts(spark):
    """Made-up texts: one line 1,000 and 900 times, and 60,000 sentences of which half are alike."""
    own = [[f"{name} {i}" for i in range(30_000)] for name in ("both", "left", "right")]
    rows = [
        ("\n".join(["again"] * 1000 + own[1][:50]), "\n".join(["again"] * 900 + own[2][:50])),
        ("\n".join(own[0] + own[1]), ". ".join(own[0] + own[2])),
    ]
    prints = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    repeated, long = (r[0] for r in prints.select(likeness(F.col("a"), F.col("b"))).collect())
    assert repeated > 0.95
    assert 0.3 < long < 0.7


def test_fingerprints_of_odd_rows(spark):
    prints = odd_documents(spark).select("doc_id", fingerprint(F.col("text")).alias("p")).collect()
    assert {tuple(r.p) for r in prints if r.doc_id in (1, 2)} == {tuple(prints[1].p)}


def test_mix_meets_the_targets(spark):
    rows = {i: prose(i, 50 + i % 7, "de" if i % 4 == 0 else "en") for i in range(400)}
    docs = documents(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 4 == 0, "de").otherwise("en"))
    rated = with_rates(docs, docs.select("text", F.col("lang").alias("domain")), {"de": 0.4, "en": 0.6})
    share = F.sum(F.size(F.split("text", " ")) * F.col("rate") * F.col("membership")["de"]) / F.sum(F.size(F.split("text", " ")) * F.col("rate"))
    assert abs(rated.agg(share).first()[0] - 0.4) < 0.01
    assert rated.agg(F.min("copies")).first()[0] == 1
    assert mix(docs, {"de": 0.4, "en": 0.6}).columns == docs.columns


def test_a_language_without_a_target_keeps_its_share(spark):
    """A fifth of the made-up texts is in a language that no target names."""
    rows = {i: " ".join(f"xx{(i + k) % 9}" for k in range(50)) if i % 5 == 0 else prose(i, 50, "de" if i % 5 == 1 else "en") for i in range(300)}
    docs = documents(spark, rows).withColumn("lang", F.expr("CASE doc_id % 5 WHEN 0 THEN 'xx' WHEN 1 THEN 'de' ELSE 'en' END"))
    mixed = mix(docs, {"de": 0.5, "en": 0.5}).groupBy("lang").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()
    found = {r.lang: r for r in mixed}
    assert found["xx"].ids == 60
    assert abs(found["xx"].n / sum(r.n for r in mixed) - 0.2) < 0.03


def test_mix_of_odd_rows_keeps_them(spark):
    assert mix(odd_documents(spark), {"de": 1.0}).select("doc_id").distinct().count() == 8
    assert mix(no_documents(spark), {"de": 1.0}).count() == 0


def test_a_new_shard_only_takes_records(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    moved = assign_shards(docs, [1.0, 2.0, 0.0]).withColumnRenamed("shard", "old").withColumn("doc_id", F.col("doc_id"))
    both = assign_shards(moved, [1.0, 2.0, 0.0, 1.0]).where("old <> shard")
    assert {r.shard for r in both.select("shard").distinct().collect()} == {3}
    sizes = {r.old: r["count"] for r in moved.groupBy("old").count().collect()}
    assert set(sizes) == {0, 1} and 1.8 < sizes[1] / sizes[0] < 2.2


def test_slots_have_no_gaps(spark, sf001):
    for placed in (shard_documents(spark, sf001), number_within_shards(assign_shards(odd_documents(spark), [1.0] * 4))):
        gaps = placed.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("m"), F.countDistinct("slot").alias("d"))
        assert gaps.where("m <> n - 1 or d <> n").count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf001)
    assert found.columns == [*docs.columns, "shard"]
    assert 0.7 * docs.count() < found.select("doc_id").distinct().count() <= docs.count()


def test_pipeline_stages_leave_other_columns_alone(spark, sf001):
    """Documents may bring columns that the stages use names of. Every stage returns rows as they came."""
    names = ["score", "lang_pred", "rate", "copies", "membership", "slot", "label"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    expected = {r.doc_id: tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, sf001)
        assert found.columns == [*docs.columns, *(["shard"] if name == "shards" else [])], name
        rows = found.select(*docs.columns).collect()
        assert len({r.doc_id for r in rows}) > 100 and all(tuple(r) == expected[r.doc_id] for r in rows), name


def test_pipeline_stages_take_odd_and_no_rows(spark, sf001):
    # Ids 1 to 3 and 6 have no letters, one row repeats, and a language without labels stays.
    left = {"known languages": 6, "one of near copies": 10, "no benchmark texts": 11, "language mix": 11, "shards": 11}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents(spark).drop("shard"), sf001).count() == 0
        assert stage(spark, odd_documents(spark).drop("shard"), sf001).distinct().count() >= left[name] - 1, name


def test_documents_stay_where_no_language_is_labelled(spark, sf001):
    docs = documents(spark, {i: prose(i, 40) for i in range(20)})
    assert corpus_pipeline.keep_known_languages(spark, docs, sf001).count() == 20


def test_long_texts_teach_languages_and_quality(spark, sf001):
    """All made-up texts are longer than what one text may teach."""
    texts = {i: prose(i, 5_000, "de" if i % 2 else "en") for i in range(30)}
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "de").otherwise("en"))
    assert docs.where("n_chars > 20000").count() == 30
    assert corpus_pipeline.keep_known_languages(spark, docs, sf001).count() == 30
    found = identify_languages(docs, learn_languages(docs))
    assert found.where("lang = lang_pred").count() == 30
    shouted = docs.withColumn("text", F.expr("if(doc_id % 2 = 1, upper(text), text)"))
    model = learn_quality(shouted, shouted.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) quality"))
    assert score_quality(shouted, model).where("(score > 0.5) = (doc_id % 2 = 0)").count() == 30


def test_no_document_is_lost_to_a_target_of_nothing(spark):
    docs = documents(spark, {i: prose(i, 50, "de" if i % 2 else "en") for i in range(200)})
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "de").otherwise("en"))
    mixed = mix(docs, {"de": 1.0, "en": 0.0})
    assert mixed.select("doc_id").distinct().count() == 200 and mixed.count() < 200 * 11


def test_words_lie_between_any_white_space(spark):
    row = spark.createDataFrame([("a\tb\nc  d\r\n e",), (None,)], "text string")
    assert [r[0] for r in row.select(words_of(F.col("text"))).collect()] == [list("abcde"), []]


def test_a_slot_column_is_replaced(spark):
    assert number_within_shards(assign_shards(odd_documents(spark), [1.0])).columns.count("slot") == 1
