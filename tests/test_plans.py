"""Plan shape of the headline queries: pruned scans, pushed filters, broadcast
dimension sides, no Python evaluation, top-k without a global sort."""

from __future__ import annotations

import contextlib
import io

from reviewlens.plans import queries as q
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _cleanings(plan: str) -> int:
    """How often the plan's operators delete symbols, each counted by its arguments alone."""
    return sum(line.count("regexp_replace(") for line in plan.splitlines() if not line.startswith("DataFilters"))


def test_word_counts_plan(spark):
    plan = _plan(q.sentiment_word_counts(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "StringContains(categories,Restaurants)" in plan
    review_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<review_id")]
    assert review_scan and "useful" not in review_scan[0] and "user_id" not in review_scan[0]
    # De-duplication of hits is a hash aggregate, not a sort.
    assert "SortAggregate" not in plan


def test_length_report_never_shuffles_text(spark):
    plan = _plan(q.length_by_star(spark, data_dir("sf0.001")))
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert exchanges and all("text" not in line for line in exchanges)


def test_top_words_use_take_ordered(spark):
    from reviewlens.operators import lexicon as lex
    from reviewlens.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.001"))
    top = lex.top_polarity_words(t.business(), t.review(), t.lexicon(), "positive")
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan
    assert "Sort " not in plan.split("TakeOrderedAndProject")[0]


def test_clean_text_cleans_each_text_once(spark):
    plan = _plan(q.clean_text(spark, data_dir("sf0.001")))
    assert _cleanings(plan) == 1


def test_length_reports_clean_each_text_once(spark):
    for report in (q.length_histogram, q.approx_length_quantiles):
        assert _cleanings(_plan(report(spark, data_dir("sf0.001")))) == 1
