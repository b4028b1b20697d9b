"""Each operator and pipeline stage on rows made up for the test: nulls everywhere, repeats, and columns with clashing names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm import decontaminate, host_rules, jaccard, language, mixing, quality, repeats, secrets, sharding

PASSAGE = " ".join(f"word{k}" for k in range(60))
ROWS = [(None, "a " + PASSAGE, "en", "s"), (1, PASSAGE + " b", "en", "s"), (2, None, None, None), (2, None, None, None), (3, "", "de", "s"),
        (4, "ganz andere Worte hier", "de", None), (5, "x" * 300_000, None, "t"), (None, None, None, None)]
CLASHING = ("row", "key", "bin", "set", "n", "leaf", "tokens", "place", "cell", "found", "found_language", "component_id", "hash", "first",
            "host", "score", "spans", "shard", "slot", "size", "parcel", "item", "region", "passes", "rate", "count", "gram", "kind")


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return rows.select("*", *[F.lit("kept").alias(c) for c in CLASHING])


def test_every_row_gets_a_result(spark, docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (4, None), (None, 1)], "doc_id long, quality int")
    model = language.train(docs)
    for found in (
            quality.score(docs, quality.train(docs, labels)), jaccard.classes(docs, 4, 0.85), secrets.scan(docs), sharding.shard(docs, 4),
            repeats.remove_repeats(docs), host_rules.judge(docs, "source"), docs.select("doc_id", language.language_of(spark, model)("text"))):
        ids = [r.doc_id for r in found.collect()]
        assert sorted(ids, key=str) == sorted([r[0] for r in ROWS], key=str)
    assert mixing.mix(docs, ["lang", "source"], {}, share=1.0).count() == len(ROWS)


def test_documents_without_an_id_share_passages_too(spark, docs):
    benchmark = spark.createDataFrame([(None, PASSAGE), (1, PASSAGE)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, benchmark).collect()}
    assert found == {(None, None), (None, 1), (1, None), (1, 1)}
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs.where("text like '%word1%'")).collect()}
    assert removed == {None: len(PASSAGE), 1: len(PASSAGE)}
    classes = {r.doc_id: r.component_id for r in jaccard.classes(docs.where("text like '%word1%'"), 4, 0.85).collect()}
    assert classes == {None: 1, 1: 1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[s[0] for s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_empty_tables(spark, docs, tmp_path, name, stage):
    spark.createDataFrame([(1, "nothing in common with the documents at all")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r[c] for r in kept.collect() for c in CLASHING} == {"kept"}
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_language_stage_keeps_texts_without_any_label(spark):
    docs = spark.createDataFrame([(1, "the dog", None), (2, "собака", None), (3, "12 $ !", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_language_stage_tells_the_language_of_unlabelled_texts(spark):
    texts = {"en": "the dog and the cat with this thing", "de": "der Hund und die Katze mit dem Ding"}
    rows = [(10 * k + n, text, lang) for k in range(20) for n, (lang, text) in enumerate(texts.items())]
    rows += [(1000, texts["en"] + " the", None), (1001, texts["de"] + " und", None), (1002, "12 $ !", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {doc_id: lang for doc_id, _, lang in rows[:-3]} | {1000: "en", 1001: "de"}


def test_classes_are_found_once(spark, docs):
    kept = corpus_pipeline.one_of_each_class(spark, docs, "")
    # The fingerprints by which classes are found are no longer part of the plan.
    assert "set_a" not in kept._jdf.queryExecution().toString()
