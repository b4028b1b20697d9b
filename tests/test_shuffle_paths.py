"""The same results when nothing may be broadcast.

Large catalogues and lexicons are joined by shuffle instead of broadcast;
these runs force that branch (and switch off Spark's own size-based
broadcasts) and compare with the reference SQL on the odd tables, whose
repeated keys and popular business exercise the shuffle joins.
"""

from __future__ import annotations

import pytest

from reviewlens.operators.sizing import MAX_BROADCAST_ROWS_CONF
from reviewlens.plans import queries as q
from reviewlens.plans import reference_sql as ref
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "restaurant_reviews": (q.restaurant_reviews, ref.RESTAURANT_REVIEWS_SQL),
    "length_by_star_cuisine": (q.length_by_star_cuisine, ref.LENGTH_BY_STAR_CUISINE_SQL),
    "lexicon_hits": (q.lexicon_hits, ref.LEXICON_HITS_SQL),
    "top_words_by_cuisine": (q.top_words_by_cuisine, ref.TOP_WORDS_BY_CUISINE_SQL),
    "review_lexicon_score": (q.review_lexicon_score, ref.REVIEW_LEXICON_SCORE_SQL),
    "negated_praise_words": (q.negated_praise_words, ref.NEGATED_PRAISE_WORDS_SQL),
    "top_negative_words": (q.top_negative_words, ref.TOP_NEGATIVE_WORDS_SQL),
    "cuisine_star_summary": (q.cuisine_star_summary, ref.CUISINE_STAR_SUMMARY_SQL),
}

SETTINGS = {
    MAX_BROADCAST_ROWS_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffle_join_branch_matches_reference(no_broadcast, name):
    folder = data_dir("odd")
    query, sql = CASES[name]
    df = query(no_broadcast, folder)
    assert_same(df, duck(folder), sql)


def test_shuffle_branch_plans_no_broadcast(no_broadcast):
    df = q.lexicon_hits(no_broadcast, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
