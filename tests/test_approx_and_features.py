"""Approximate reports against exact values, and classifier features against a
brute-force Python computation."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import queries as q
from reviewlens.plans import reference_sql as ref
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).execute(f"""WITH {ref.RESTAURANT_REVIEWS_CTE}
        SELECT category, count(DISTINCT user_id) FROM restaurant_reviews GROUP BY category""").fetchall())
    got = {r.category: r.reviewers for r in q.approx_distinct_reviewers_by_cuisine(spark, path).collect()}
    assert set(got) == set(exact)
    for cat, n in exact.items():
        assert abs(got[cat] - n) <= 0.05 * n


def _exact_quantile(values, q_):
    values = sorted(values)
    n = len(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q_ * n:
            return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_five_percent(spark, folder):
    path = data_dir(folder)
    rows = duck(path).execute(f"""WITH {ref.LENGTHS_CTE}
        SELECT category, len FROM lengths WHERE len IS NOT NULL""").fetchall()
    by_cat = defaultdict(list)
    for cat, n in rows:
        by_cat[cat].append(n)
    got = {r.category: r for r in q.approx_length_quantiles(spark, path).collect()}
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        for q_, col in ((0.5, "p50"), (0.9, "p90")):
            exact = _exact_quantile(values, q_)
            assert abs(getattr(got[cat], col) - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_words_counts_and_coverage(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).execute(
        f"WITH {ref.SPECIFIC_WORDS_CTE} SELECT word, count FROM specific WHERE polarity = 'positive'"
    ).fetchall())
    got = {r.word: r["count"] for r in q.approx_top_words(spark, path).collect()}
    assert len(got) == min(20, len(exact))
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.02 * exact[word]
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for word, n in exact.items():
        if n > 1.04 * twentieth:
            assert word in got


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, signed result (reference implementation for the test)."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def _bucket(token: str) -> int:
    return _murmur3_32(token.encode("utf-8")) % 262_144


def _java_split_ws(text: str) -> list[str]:
    parts = re.split(r"[ \t\n\x0b\x0c\r]", text.lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and text != "" else parts


def test_term_frequency_and_tfidf_match_brute_force(spark):
    path = data_dir("sf0.001")
    reviews = duck(path).execute("SELECT DISTINCT review_id, stars, text FROM review").fetchall()
    tokens = {rid: _java_split_ws(text) for rid, _, text in reviews if text is not None}
    got_tf = {r.review_id: (r.n_terms, r.n_buckets) for r in q.ml_term_frequency(spark, path).collect()}
    want_tf = {rid: (len(t), len({_bucket(x) for x in t})) for rid, t in tokens.items()}
    assert got_tf == want_tf

    split = {r.review_id: r.split for r in q.train_test_split(spark, path).collect()}
    train = [rid for rid, s in split.items() if s == "train"]
    doc_freq = Counter(b for rid in train for b in {_bucket(x) for x in tokens[rid]})
    idf = {b: math.log((len(train) + 1) / (d + 1)) for b, d in doc_freq.items()}
    unseen = math.log(len(train) + 1)
    got = {r.review_id: r.tfidf_sum for r in q.ml_tfidf(spark, path).collect()}
    assert set(got) == set(split)
    for rid, value in got.items():
        counts = Counter(_bucket(x) for x in tokens[rid])
        want = sum(c * idf.get(b, unseen) for b, c in counts.items())
        assert value == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_comment_scores_cover_each_comment_once(spark):
    path = data_dir("odd")
    scored = q.sentiment_score(spark, path)
    rows = scored.collect()
    ids = [r.comment_id for r in rows]
    assert len(ids) == len(set(ids))
    distinct = duck(path).execute("SELECT count(DISTINCT comment_id) FROM comments").fetchall()[0][0]
    assert len(ids) == distinct
    for r in rows:
        assert (r.prediction is None) == (r.text is None)
    by_business = q.comment_sentiment_by_business(spark, path)
    assert by_business.where(F.col("business_id").isNull()).count() == 0


def test_classifier_matches_brute_force_naive_bayes(spark):
    from pyspark.ml.feature import StopWordsRemover
    path = data_dir("sf0.001")
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    rows = duck(path).execute("""
        SELECT DISTINCT review_id, text, CAST(stars >= 3 AS INTEGER) AS label FROM review
        WHERE stars IS NOT NULL AND text IS NOT NULL""").fetchall()
    split = {r.review_id: r.split for r in q.train_test_split(spark, path).collect()}
    counts = {}
    for rid, text, _ in rows:
        counts[rid] = Counter(_bucket(t) for t in _java_split_ws(text) if t not in stop)
    train = [(rid, label) for rid, _, label in rows if split[rid] == "train"]
    doc_freq = Counter(b for rid, _ in train for b in counts[rid])
    n = len(train)

    def idf(b):
        return math.log((n + 1) / (doc_freq.get(b, 0) + 1))

    weight = {0: defaultdict(float), 1: defaultdict(float)}
    docs = Counter(label for _, label in train)
    for rid, label in train:
        for b, c in counts[rid].items():
            weight[label][b] += c * idf(b)
    total = {c: sum(weight[c].values()) for c in (0, 1)}
    features = 262_144

    def predict(rid):
        scores = {}
        for c in (0, 1):
            score = math.log((docs[c] + 1) / (n + 2))
            for b, k in counts[rid].items():
                score += k * idf(b) * math.log((weight[c].get(b, 0.0) + 1) / (total[c] + features))
            scores[c] = score
        return float(max(scores, key=scores.get))

    got = {r.review_id: r.prediction for r in q.sentiment_predictions(spark, path).collect()}
    want = {rid: predict(rid) for rid, _, _ in rows if split[rid] == "test"}
    assert got == want
