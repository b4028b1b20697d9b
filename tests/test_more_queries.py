"""Queries without reference SQL, checked against brute-force results."""

from __future__ import annotations

import datetime as dt
import json

from reviewlens.plans import queries as q
from reviewlens.plans import reference_sql as ref
from tests.compare import duck, spark_rows
from tests.conftest import data_dir


def _naive_utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_windowed_comment_counts_are_exact(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    exact = {}
    for start, channel, n in con.execute("""
            SELECT date_trunc('hour', timezone('UTC', received_at)), channel, count(DISTINCT comment_id)
            FROM comments GROUP BY 1, 2""").fetchall():
        exact[(start, channel)] = n
    latest = con.execute("SELECT max(timezone('UTC', received_at)) FROM comments").fetchall()[0][0]
    got = {(_naive_utc(r.window_start), r.channel): r.comments
           for r in q.windowed_comment_counts(spark, folder).collect()}
    # Lateness in these tables stays within the three-day bound, so every
    # hour is reported with its exact distinct count.
    assert latest is not None
    assert got == exact


def test_row_ids_are_unique_and_cover_the_catalogue(spark):
    folder = data_dir("odd")
    rows = q.row_id_unique(spark, folder).collect()
    ids = [r["index"] for r in rows]
    assert None not in ids and len(ids) == len(set(ids))
    want = duck(folder).execute(f"{ref.RESTAURANT_CATALOG_SQL.replace('SELECT * FROM catalog', 'SELECT count(*) FROM catalog')}").fetchall()[0][0]
    assert len(rows) == want


def test_stream_scoring_equals_batch_scoring(spark):
    folder = data_dir("sf0.001")
    batch = spark_rows(q.sentiment_score(spark, folder))
    stream = spark_rows(q.streaming_comment_scoring(spark, folder))
    assert stream == batch


def test_index_documents_cover_the_length_report(spark):
    folder = data_dir("sf0.001")
    docs = q.sink_index_documents(spark, folder).collect()
    report = duck(folder).execute(ref.LENGTH_BY_STAR_CUISINE_SQL).fetchall()
    assert len(docs) == len(report) == len({d.doc_id for d in docs})
    want = {(star, cat): avg for star, cat, avg in report}
    for d in docs:
        body = json.loads(d.document)
        assert set(body) == {"review_star", "category", "average_text_length"}
        assert (body["review_star"], body["category"]) == (d.review_star, d.category)
        expected = want[(d.review_star, d.category)]
        assert (body["average_text_length"] is None and expected is None) or \
            abs(body["average_text_length"] - expected) < 1e-9


def test_saved_model_predicts_like_a_fresh_fit(spark):
    from pyspark.sql import functions as F

    from reviewlens.operators import sentiment as ml
    from reviewlens.sources.tables import Tables
    folder = data_dir("sf0.001")
    rows = ml.split_reviews(Tables(spark, folder).review())
    fresh = ml.fit_sentiment(rows.where(F.col("split") == "train"))
    want = ml.predict(fresh, rows.where(F.col("split") == "test")).select("review_id", "label", "prediction")
    assert spark_rows(q.sentiment_predictions(spark, folder)) == spark_rows(want)


def test_comment_reports_agree_with_scored_comments(spark):
    from collections import defaultdict
    folder = data_dir("odd")
    scored = {r.comment_id: r.prediction for r in q.sentiment_score(spark, folder).collect()}
    comments = duck(folder).execute("""
        SELECT DISTINCT comment_id, business_id, channel,
               CAST(date_trunc('week', timezone('UTC', received_at)) AS DATE) AS week
        FROM comments""").fetchall()

    def shares(key_of):
        groups = defaultdict(list)
        for cid, business, channel, week in comments:
            key = key_of(business, channel, week)
            if key is not None:
                groups[key].append(scored[cid])
        out = {}
        for key, preds in groups.items():
            known = [p for p in preds if p is not None]
            out[key] = (len(preds), sum(p == 1.0 for p in known) / len(known) if known else None)
        return out

    by_business = {r.business_id: (r.comments, r.positive_share)
                   for r in q.comment_sentiment_by_business(spark, folder).collect()}
    assert by_business == shares(lambda b, c, w: b)
    by_week = {(r.week, r.channel): (r.comments, r.positive_share)
               for r in q.comment_channel_sentiment(spark, folder).collect()}
    assert by_week == shares(lambda b, c, w: (w, c))
