"""Calendar results are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from reviewlens.plans import queries as q
from reviewlens.plans import reference_sql as ref
from reviewlens.sources.ingest import split_reviews
from reviewlens.sources.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "monthly_review_volume": (q.monthly_review_volume, ref.MONTHLY_REVIEW_VOLUME_SQL),
    "yearly_top_words": (q.yearly_top_words, ref.YEARLY_TOP_WORDS_SQL),
    "comment_volume_by_day": (q.comment_volume_by_day, ref.COMMENT_VOLUME_BY_DAY_SQL),
    "review_ingest_split": (
        lambda spark, folder: split_reviews(Tables(spark, folder).review()).landed,
        ref.REVIEW_INGEST_SQL),
}


@pytest.fixture(scope="module")
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_calendar_queries_ignore_session_zone(far_zone, name):
    folder = data_dir("odd")
    query, sql = CASES[name]
    assert_same(query(far_zone, folder), duck(folder), sql)
