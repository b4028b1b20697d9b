"""Language and quality classifiers: held-out accuracy, and texts that carry no evidence."""

from pyspark.sql import functions as F

from reviewlens.llm import language, quality
from tests.conftest import data_dir


def test_language_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    found = language.document_languages(spark, folder).where("held_out")
    joined = found.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("lang is not null and lang_pred <> 'und'")
    assert joined.count() > 100
    assert joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "x", None)],
                                 "doc_id long, text string, lang string")
    model = language.train(docs)
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "12 $ !"), (4, "the dog " * 200_000), (5, "und der Hund")],
                                  "doc_id long, text string")
    rows = {r.doc_id: r.x for r in asked.select("doc_id", language.language_of(spark, model)("text").alias("x")).collect()}
    assert [rows[k].lang_pred for k in range(1, 6)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language.train(docs.limit(0)).predict("the dog") == ("und", 0.0)


def test_quality_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    found = quality.document_quality(spark, folder).where("held_out")
    joined = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert joined.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_quality_of_empty_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word"), (3, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score(docs, quality.train(docs, labels)).collect()] == [0.5] * 4
