"""Recommendations, fair ratings, nearest rivals and the classifier's backtest against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import backtest, guests, rivals
from reviewlens.operators import sentiment as ml
from reviewlens.plans import queries as q
from reviewlens.plans import reference_sql as ref
from reviewlens.schemas import BUSINESS
from reviewlens.sources.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def test_guests_who_like_many_restaurants_lose_no_pair(spark):
    t = Tables(spark, data_dir("sf0.01"))
    assert_same(guests.also_liked(t.business(), t.review(), likes_per_part=3), duck(data_dir("sf0.01")), ref.ALSO_LIKED_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_fair_ratings_equal_the_solved_equations(spark, folder):
    rows = duck(data_dir(folder)).execute(
        f"WITH {ref.RESTAURANT_REVIEWS_CTE} SELECT user_id, business_id, review_star FROM restaurant_reviews WHERE review_star IN (1, 2, 3, 4, 5)").fetchall()
    places, users = ({name: k for k, name in enumerate(sorted({r[c] for r in rows}, key=str))} for c in (1, 0))
    size = len(places) + len(users)
    mean = sum(r[2] for r in rows) / len(rows)
    left, right = np.eye(size) * 5.0, np.zeros(size)
    for user, place, star in rows:
        both = [places[place], len(places) + users[user]]
        left[np.ix_(both, both)] += 1
        right[both] += star - mean
    exact = mean + np.linalg.solve(left, right)
    found = {r.business_id: r for r in q.fair_ratings(spark, data_dir(folder)).collect()}
    assert found.keys() == places.keys()
    assert all(abs(found[p].fair_rating - exact[k]) < 2e-4 for p, k in places.items())
    assert sum(r.ratings for r in found.values()) == len(rows)


def test_fair_ratings_of_equal_stars_and_of_none(spark):
    t = Tables(spark, data_dir("sf0.001"))
    same = guests.fair_ratings(t.business(), t.review().withColumn("stars", F.lit(4.0)))
    assert {r.fair_rating for r in same.collect()} == {4.0}
    assert guests.fair_ratings(t.business(), t.review().limit(0)).count() == 0


def _business(spark, places):
    rows = [{"business_id": i, "state": "PA", "categories": f"Restaurants, {cuisine}", "stars": stars, "is_open": 1, "latitude": lat, "longitude": lon}
            for i, cuisine, stars, lat, lon in places]
    return spark.createDataFrame([tuple(r.get(f.name) for f in BUSINESS.fields) for r in rows], BUSINESS)


def test_rivals_across_the_date_line_at_one_spot_and_far_away(spark):
    # Places made up for the test.
    crowd = [(f"c{k:02d}", "Thai", 4.0, 40.0, -75.0) for k in range(20)]
    found = rivals.nearest_rivals(_business(spark, [
        *crowd, ("far", "Thai", None, -40.0, 105.0), ("nan", "Thai", 3.0, math.nan, 0.0), ("alone", "Greek", 3.0, 1.0, 1.0),
        ("east", "Korean", 3.0, 10.0, 180.0), ("west", "Korean", 4.5, 10.0, -180.0)])).collect()
    by_id: dict[str, list] = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_id.setdefault(r.business_id, []).append((r.rival_id, r.distance_km, r.rating_gap))
    assert by_id["c00"] == [(f"c{k:02d}", 0.0, 0.0) for k in range(1, 6)]
    assert by_id["c19"] == [(f"c{k:02d}", 0.0, 0.0) for k in range(5)]
    assert by_id["far"] == [(f"c{k:02d}", round(math.pi * 6371, 3), None) for k in range(5)]
    assert by_id["east"] == [("west", 0.0, -1.5)] and by_id["west"] == [("east", 0.0, 1.5)]
    assert by_id.keys() == {c[0] for c in crowd} | {"far", "east", "west"}


def test_backtest_equals_a_model_fitted_anew(spark):
    review = Tables(spark, data_dir("sf0.01")).review()
    found = {(r.trained_through, r.test_year): r for r in backtest.backtest(review).collect()}
    rows = ml.labelled_reviews(review).join(review.select("review_id", F.year("date").alias("year")).distinct(), "review_id").persist()
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    assert set(found) == {(a, b) for a in years for b in years if a < b}
    for through in (years[2], years[-2]):
        model = ml.fit_sentiment(rows.where(F.col("year") <= through))
        judged = ml.predict(model, rows.where(F.col("year") > through)).groupBy("year").agg(
            F.count("*").alias("rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).collect()
        for r in judged:
            assert found[through, r.year].test_rows == r.rows
            assert found[through, r.year].accuracy == pytest.approx(r.accuracy, abs=1e-9)
        assert found[through, years[-1]].train_rows == rows.where(F.col("year") <= through).count()
    rows.unpersist()


def test_backtest_of_one_label_and_of_one_year(spark):
    # Reviews made up for the test.
    reviews = spark.sql("""SELECT * FROM VALUES ('a', 5D, 'good food', TIMESTAMP '2010-05-01'), ('b', 1D, 'bad food', TIMESTAMP '2011-05-01'),
                        ('c', 4D, '', TIMESTAMP '2011-05-02'), ('c', 4D, '', TIMESTAMP '2011-05-02') AS r(review_id, stars, text, date)""")
    assert [tuple(r) for r in backtest.backtest(reviews).collect()] == [(2010, 2011, 1, 2, 0.5)]
    assert backtest.backtest(reviews.where("review_id = 'a'")).count() == 0
    assert backtest.backtest(reviews.limit(0)).count() == 0
