"""Properties: upserts behave like a dictionary update, reports ignore layout."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.operators.lexicon import sentiment_word_counts
from reviewlens.operators.reports import length_by_star_cuisine
from reviewlens.sinks.result_set import KeyedResultSet
from reviewlens.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import data_dir

batch = st.dictionaries(st.sampled_from(["a", "b", "c", "d", "e"]), st.integers(0, 9), max_size=4)


@settings(max_examples=3, deadline=None)
@given(st.lists(batch, min_size=1, max_size=3))
def test_upsert_sequence_equals_dictionary_updates(spark, batches):
    target = KeyedResultSet(spark, os.path.join(tempfile.mkdtemp(prefix="prop-"), "s"), ["k"],
                            max_deltas=1)
    model = {}
    for b in batches:
        rows = spark.createDataFrame(list(b.items()), "k string, v int")
        target.upsert(rows)
        target.upsert(rows)
        model.update(b)
    got = target.read()
    got_map = {} if got is None else dict(tuple(r) for r in got.collect())
    assert got_map == model


def test_reports_do_not_depend_on_layout(spark):
    t = Tables(spark, data_dir("odd"))
    business, review, lexicon = t.business(), t.review(), t.lexicon()
    for report in (lambda r: length_by_star_cuisine(business, r),
                   lambda r: sentiment_word_counts(business, r, lexicon)):
        assert spark_rows(report(review.coalesce(1))) == spark_rows(report(review.repartition(13)))
