"""The classifier's tokens and held-out figures against plain versions."""

from __future__ import annotations

import re

import pytest
from pyspark.ml.feature import StopWordsRemover

from reviewlens.plans import queries as q
from reviewlens.plans import reference_sql as ref
from tests.compare import duck
from tests.conftest import data_dir


def _tokens(text: str) -> list[str]:
    """Lower-case parts between single whitespace characters, without empty ones at the end."""
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while len(parts) > 1 and not parts[-1]:
        parts.pop()
    return [] if parts == [""] and text else parts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tokens_and_stop_words(spark, folder):
    texts = duck(data_dir(folder)).execute("SELECT DISTINCT review_id, text FROM review WHERE text IS NOT NULL").fetchall()
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    assert {"not", "no", "very"} <= stop
    assert {r.review_id: r.tokens for r in q.ml_tokens(spark, data_dir(folder)).collect()} == {i: _tokens(t) for i, t in texts}
    assert {r.review_id: r.tokens for r in q.ml_stopwords(spark, data_dir(folder)).collect()} == {
        i: [w for w in _tokens(t) if w not in stop] for i, t in texts}


def test_accuracy_and_confusion_count_the_same_predictions(spark):
    folder = data_dir("sf0.001")
    judged = [(r.label, r.prediction) for r in q.sentiment_predictions(spark, folder).collect()]
    accuracy = q.sentiment_accuracy(spark, folder).first()
    assert accuracy.test_rows == len(judged)
    assert accuracy.accuracy == pytest.approx(sum(a == b for a, b in judged) / len(judged))
    assert {(r.label, r.prediction): r.rows for r in q.sentiment_confusion(spark, folder).collect()} == {pair: judged.count(pair) for pair in set(judged)}


def test_shares_by_cuisine_cover_every_review_with_text(spark):
    folder = data_dir("sf0.001")
    expected = duck(folder).execute(f"""WITH {ref.RESTAURANT_REVIEWS_CTE} SELECT category, count(*), avg(CASE WHEN review_star >= 3 THEN 1.0 WHEN review_star < 3 THEN 0.0 END)
        FROM restaurant_reviews WHERE text IS NOT NULL GROUP BY category""").fetchall()
    found = {r.category: r for r in q.sentiment_by_cuisine(spark, folder).collect()}
    assert found.keys() == {c for c, _, _ in expected}
    for category, reviews, share in expected:
        assert found[category].reviews == reviews
        assert found[category].star_positive_share == pytest.approx(share)
        assert 0 <= found[category].predicted_positive_share <= 1
