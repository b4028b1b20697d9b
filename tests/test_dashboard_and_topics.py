"""Guest sketches, learned topics, classifier comparison, comment bursts and deliveries, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reviewlens.operators import comparison, dashboard
from reviewlens.plans import deliveries
from reviewlens.plans import queries as q
from reviewlens.plans import reference_sql as ref
from reviewlens.schemas import COMMENTS, REVIEW
from reviewlens.sources.tables import Tables
from reviewlens.streaming import bursts, streams
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_dir


def test_guests_of_every_span_are_near_their_exact_number(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.01"))
    review, sketches = t.review(), f"{scratch_dir}/sketches"
    later = F.col("date") >= F.lit("2016-01-01").cast("timestamp")
    # Later reviews are added beside the earlier ones, some of them twice.
    dashboard.add_guest_sketches(t.business(), review.where(~later), sketches)
    dashboard.add_guest_sketches(t.business(), review.where(later), sketches)
    dashboard.add_guest_sketches(t.business(), review.where(later), sketches)
    found = {(r.first_month, r.last_month): r.reviewers for r in dashboard.reviewers_by_span(spark, sketches).collect()}
    months: dict[str, set] = {}
    for month, user in duck(data_dir("sf0.01")).execute(
            f"WITH {ref.RESTAURANT_REVIEWS_CTE} SELECT DISTINCT strftime(timezone('UTC', date), '%Y-%m'), user_id FROM restaurant_reviews").fetchall():
        months.setdefault(month, set()).add(user)
    names = sorted(months)
    assert len(found) == len(names) * (len(names) + 1) // 2
    for k, first in enumerate(names):
        guests: set = set()
        for last in names[k:]:
            guests |= months[last]
            assert abs(found[first, last] - len(guests)) <= 0.05 * len(guests)


def test_area_under_roc_equals_all_pairs(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 1), rng.choice([rng.random(), round(rng.random(), 1)])) for _ in range(700)]
    pairs = [(a > b) + (a == b) / 2 for label, a in rows if label for other, b in rows if not other]
    scored = spark.createDataFrame(rows, "label int, score double")
    assert abs(comparison.area_under_roc(scored) - sum(pairs) / len(pairs)) < 1e-12
    assert comparison.area_under_roc(scored.where("label = 1")) is None
    assert comparison.area_under_roc(scored.limit(0)) is None


def test_every_classifier_beats_the_majority(spark):
    folder = data_dir("sf0.01")
    found = {r.model: r for r in q.classifier_comparison(spark, folder).collect()}
    assert set(found) == {"naive_bayes", "logistic_regression", "linear_svc"}
    test = [r.label for r in q.train_test_split(spark, folder).where("split = 'test'").collect()]
    majority = max(sum(test), len(test) - sum(test)) / len(test)
    for r in found.values():
        assert r.test_rows == len(test) and majority < r.accuracy <= 1 and 0.7 < r.area_under_roc <= 1
    assert abs(found["naive_bayes"].accuracy - q.sentiment_accuracy(spark, folder).first().accuracy) < 1e-9


def plain_bursts(comments):
    """Bursts as (business, start, end, comments) from all comments sorted in memory."""
    result, last = [], {}
    distinct = {(r["business_id"], r["received_at"], r["comment_id"]) for r in comments if r["business_id"]}
    for business, at, _ in sorted(distinct):
        if business in last and at - last[business][2] <= dt.timedelta(hours=6):
            last[business][2], last[business][3] = at, last[business][3] + 1
        else:
            last[business] = [business, at, at, 1]
            result.append(last[business])
    return {tuple(r) for r in result}


def test_bursts_stay_right_with_late_comments_and_restarts(spark, scratch_dir):
    model = q._saved_model(spark, data_dir("sf0.001"))
    start, rng = dt.datetime(2022, 3, 1), random.Random(9)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    # Made-up comments; the last ones are late and join earlier bursts, one exactly six hours away.
    minutes = [0, 360, 721, 5000, 5000] + [rng.randint(0, 20_000) for _ in range(60)] + [1081, 4700, 4400, 30]
    rows = [dict(comment_id=k, received_at=at(m), business_id=["a", "a", "b", None][k % 4] if k > 5 else "a", channel="web",
                 text=[None, "", "awful, never again", "great"][k % 4]) for k, m in enumerate(minutes)]
    rows += rows[:7]
    source = f"{scratch_dir}/comments"
    for part in (rows[:40], rows[40:60], rows[60:]):
        spark.createDataFrame([tuple(r[f.name] for f in COMMENTS) for r in part], COMMENTS).coalesce(1).write.mode("append").parquet(source)
        # Each run is a restart that finds one more file.
        found = bursts.run_complaint_watch(spark, streams.comment_stream(spark, source), model, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
        seen = [r.asDict() for r in spark.read.parquet(source).collect()]
        assert {(r.business_id, r.started_at, r.ended_at, r.comments) for r in found.collect()} == plain_bursts(seen)
    scored = q.ml.predict(model, spark.read.parquet(source).where("business_id is not null").distinct())
    assert found.agg(F.sum("complaints")).first()[0] == scored.where("prediction = 0").count()


def test_a_stopped_delivery_goes_on_where_it_ended(spark, scratch_dir):
    t = Tables(spark, data_dir("odd"))
    early = t.arrivals().where("arrived_at < timestamp'2013-01-01 00:00:00'")
    first = deliveries.replay(spark, t.business(), t.review(), early, scratch_dir)
    taken = deliveries.Deliveries(spark, scratch_dir)
    # A stop after the new reviews of 2013 had landed, but before they were counted.
    records = t.arrivals().where("year(arrived_at) = 2013").join(t.review().distinct(), "review_id")
    parts = deliveries.split_reviews(records.select(*REVIEW.fieldNames()))
    taken._add_new(taken.landed, parts.landed.withColumn("year", F.col("year").cast("int")), 2013)
    assert spark_rows(first) == spark_rows(taken.accounts.read())
    for _ in range(2):
        found = deliveries.replay(spark, t.business(), t.review(), t.arrivals(), scratch_dir)
        assert_same(found, duck(data_dir("odd")), ref.DELIVERY_REPLAY_SQL)
    everything = t.review().join(t.arrivals().select("review_id").distinct(), "review_id", "left_semi")
    want = q.rep.length_by_star_cuisine(t.business(), deliveries.split_reviews(everything).landed)
    assert spark_rows(taken.report.read()) == spark_rows(want)
