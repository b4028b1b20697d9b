"""Classifier properties and streaming restarts, on rows built here and the
smallest table folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from reviewlens.operators import sentiment as ml
from reviewlens.schemas import COMMENTS
from reviewlens.sources.files import text_table
from reviewlens.sources.tables import Tables
from reviewlens.streaming import streams
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_split_is_layout_independent_disjoint_and_complete(spark):
    review = Tables(spark, data_dir("sf0.01")).review()
    one = ml.split_reviews(review.coalesce(1))
    many = ml.split_reviews(review.repartition(7))
    assert spark_rows(one) == spark_rows(many)
    counts = {r.split: r.n for r in one.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts) == {"train", "test"}
    assert sum(counts.values()) == ml.labelled_reviews(review).count()


def test_model_beats_majority_and_survives_a_round_trip(spark, scratch_dir):
    rows = ml.split_reviews(Tables(spark, data_dir("sf0.01")).review())
    model = ml.fit_sentiment(rows.where(F.col("split") == "train"))
    test = rows.where(F.col("split") == "test")
    preds = ml.predict(model, test)
    acc = ml.accuracy(preds).first()
    majority = test.agg(F.avg("label")).first()[0]
    assert acc.accuracy > max(majority, 1 - majority)
    path = os.path.join(scratch_dir, "model")
    ml.save_model(model, path)
    ml.save_model(model, path)
    again = ml.predict(ml.load_model(path), test)
    assert spark_rows(preds.select("review_id", "prediction")) == spark_rows(again.select("review_id", "prediction"))
    # Texts made up for the test: null text gets no prediction, blank text gets one.
    probe = text_table(spark, ["I love this product!", None, "", "   "])
    got = [r.prediction for r in ml.predict(model, probe).collect()]
    assert got[1] is None and all(p in (0.0, 1.0) for i, p in enumerate(got) if i != 1)


def _write_batches(spark, folder, batches, schema, start=0):
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def test_comment_dedup_stream_restarts_without_duplicates(spark, scratch_dir):
    t = dt.datetime(2022, 3, 1, 12, tzinfo=dt.timezone.utc)
    c1 = (1, t, "b1", "app", "Fresh!")
    c2 = (2, t - dt.timedelta(days=2), None, None, None)
    c3 = (3, t, "b2", "web", "")
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _write_batches(spark, os.path.join(source, "a"), [[c1, c1]], COMMENTS)
    streams.run_comment_dedup(spark, streams.comment_stream(spark, source + "/a/*"), out, ck)
    # Later arrivals: a copy of c1, a late comment, and a new one; then a restart.
    _write_batches(spark, os.path.join(source, "a"), [[c1, c2], [c3]], COMMENTS, start=1)
    result = streams.run_comment_dedup(spark, streams.comment_stream(spark, source + "/a/*", 1), out, ck)
    assert sorted(r.comment_id for r in result.collect()) == [1, 2, 3]


def test_length_report_stream_equals_batch_across_batches(spark, scratch_dir):
    folder = data_dir("sf0.001")
    tables = Tables(spark, folder)
    review = tables.review()
    source = os.path.join(scratch_dir, "reviews")
    ordered = review.withColumn("part", (F.abs(F.hash("review_id")) % 3))
    for p in range(3):
        ordered.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(
            os.path.join(source, f"batch{p}"))
    # Re-deliver some reviews in a later file.
    review.limit(20).coalesce(1).write.parquet(os.path.join(source, "batch3"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    stream = streams.review_stream(spark, source + "/*", 1)
    got = streams.run_length_report(spark, stream, tables.business(), out, ck)
    from reviewlens.operators.reports import length_by_star_cuisine
    assert spark_rows(got) == spark_rows(length_by_star_cuisine(tables.business(), review))
    again = streams.run_length_report(spark, streams.review_stream(spark, source + "/*", 1),
                                      tables.business(), out, ck)
    assert spark_rows(again) == spark_rows(got)


def _split_into_files(review, folder, parts=3, redeliver=25, only=None):
    keyed = review.withColumn("part", F.abs(F.hash("review_id")) % parts)
    for p in range(parts):
        if only is None or p in only:
            keyed.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(
                os.path.join(folder, f"batch{p}"))
    if only is None or parts in only:
        # Re-deliver some reviews in a later file.
        review.orderBy("review_id").limit(redeliver).coalesce(1).write.parquet(
            os.path.join(folder, f"batch{parts}"))


def test_word_count_stream_equals_batch_across_restart(spark, scratch_dir):
    tables = Tables(spark, data_dir("sf0.001"))
    review = tables.review()
    source = os.path.join(scratch_dir, "reviews")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    # Two files arrive, the job runs and stops; more files (with copies of
    # earlier reviews) arrive and the job restarts from its checkpoint.
    _split_into_files(review, source, only={0, 1})
    streams.run_word_counts(spark, streams.review_stream(spark, source + "/*", 1),
                            tables.business(), tables.lexicon(), out, ck)
    _split_into_files(review, source, only={2, 3})
    got = streams.run_word_counts(spark, streams.review_stream(spark, source + "/*", 1),
                                  tables.business(), tables.lexicon(), out, ck)
    again = streams.run_word_counts(spark, streams.review_stream(spark, source + "/*", 1),
                                    tables.business(), tables.lexicon(), out, ck)
    from reviewlens.operators.lexicon import sentiment_word_counts
    want = spark_rows(sentiment_word_counts(tables.business(), review, tables.lexicon()))
    assert spark_rows(got) == want
    assert spark_rows(again) == want


def test_review_upsert_stream_replays_change_nothing(spark, scratch_dir):
    review = Tables(spark, data_dir("sf0.001")).review()
    source = os.path.join(scratch_dir, "reviews")
    _split_into_files(review, source)
    target, ck = os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "ck")
    got = streams.run_review_upsert(spark, streams.review_stream(spark, source + "/*", 1), target, ck)
    want = spark_rows(review.distinct())
    assert spark_rows(got) == want
    from reviewlens.sinks.result_set import KeyedResultSet
    # Replaying an applied batch (same batch id) is a no-op.
    streams.upsert_batch(KeyedResultSet(spark, target, ["review_id"]), review.limit(3), 0)
    assert spark_rows(KeyedResultSet(spark, target, ["review_id"]).read()) == want
