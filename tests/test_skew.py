"""Results stay exact under heavy skew, and skewed shuffle joins get split.

The tables are derived from sf0.01: about 40% of reviews are moved to one
popular restaurant and one review is re-delivered 3,000 more times, so one
join key and one copy group each hold a large share of all rows.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.sizing import MAX_BROADCAST_ROWS_CONF
from reviewlens.plans import queries as q
from reviewlens.plans import reference_sql as ref
from reviewlens.sources.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir

SKEW_SETTINGS = {
    MAX_BROADCAST_ROWS_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="reviewlens-skew-")
    t = Tables(spark, data_dir("sf0.01"))
    catalog = q.restaurant_catalog(spark, data_dir("sf0.01"))
    hot = catalog.orderBy("business_id").first().business_id
    review = t.review()
    moved = review.withColumn(
        "business_id",
        F.when(F.abs(F.hash("review_id")) % 5 < 2, F.lit(hot)).otherwise(F.col("business_id")))
    one = moved.where(F.col("text").isNotNull()).orderBy("review_id").limit(1)
    copies = one.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3000)))).drop("copy")
    moved.unionByName(copies).repartition(8).write.parquet(os.path.join(folder, "review.parquet"))
    for name in ("business", "lexicon", "comments", "arrivals"):
        getattr(t, name)().write.parquet(os.path.join(folder, f"{name}.parquet"))
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield folder
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = {
    "restaurant_reviews": (q.restaurant_reviews, ref.RESTAURANT_REVIEWS_SQL),
    "length_by_star_cuisine": (q.length_by_star_cuisine, ref.LENGTH_BY_STAR_CUISINE_SQL),
    "sentiment_word_counts": (q.sentiment_word_counts, ref.SENTIMENT_WORD_COUNTS_SQL),
    "top_restaurants_by_reviews": (q.top_restaurants_by_reviews, ref.TOP_RESTAURANTS_BY_REVIEWS_SQL),
    "review_lexicon_score": (q.review_lexicon_score, ref.REVIEW_LEXICON_SCORE_SQL),
    "review_vote_leaders": (q.review_vote_leaders, ref.REVIEW_VOTE_LEADERS_SQL),
    "topic_counts": (q.topic_counts, ref.TOPIC_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_skew(spark, skewed, name):
    query, sql = CASES[name]
    assert_same(query(spark, skewed), duck(skewed), sql)


def test_skewed_join_is_split(spark, skewed):
    df = q.restaurant_reviews(spark, skewed)
    df.collect()
    # After execution the adaptive plan of this Dataset is final.
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin" in plan and "skew=true" in plan
