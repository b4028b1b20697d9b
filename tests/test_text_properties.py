"""Text rules against a brute-force Python version on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.functions.text import cleaned_length, strip_symbols
from reviewlens.operators.lexicon import (
    default_tokens, whitespace_tokens, whole_word_negation_tokens,
)

ALPHABET = "aAbnNoOtT zZ09_\t\n\x0b\x0c\r.,!'-é"
WS = " \t\n\x0b\x0c\r"


def py_clean(s):
    return re.sub(r"[^a-zA-Z0-9 \t\n\x0b\x0c\r]", "", s)


def py_tokens(s):
    return re.sub(r"not [a-zA-Z0-9_]+", "", py_clean(s.lower())).split(" ")


def py_whole_word_tokens(s):
    return re.sub(r"(?<![a-zA-Z0-9_])not[ \t\n\x0b\x0c\r]+[a-zA-Z0-9_]+", "",
                  py_clean(s.lower())).split(" ")


def py_whitespace_tokens(s):
    text = re.sub(r"not [a-zA-Z0-9_]+", "", py_clean(s.lower()))
    return [t for t in re.split(f"[{WS}]+", text) if t]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=30, max_size=30))
def test_tokens_match_brute_force(spark, texts):
    # Generated strings, made up for the test.
    texts = texts + ["not not not a", "cannot  not_x not\tb", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = sorted(df.select("i", strip_symbols("t").alias("c"), cleaned_length("t").alias("n"),
                            default_tokens(F.col("t")).alias("k"),
                            whitespace_tokens(F.col("t")).alias("w"),
                            whole_word_negation_tokens(F.col("t")).alias("b")).collect())
    for row in rows:
        s = texts[row.i]
        assert row.c == py_clean(s)
        assert row.n == len(py_clean(s))
        assert row.k == py_tokens(s)
        assert row.w == py_whitespace_tokens(s)
        assert row.b == py_whole_word_tokens(s)


TAG_WORDS = ["Restaurants", "restaurants", "Thai", "Mexican", "American (New)", "Latin American",
             "Middle Eastern", "Middle_eastern", "Italian", "Pizza", "Bars", "Korean", ""]


def _py_reason(state, categories):
    from reviewlens.functions.places import CUISINES, US_STATES
    if state not in US_STATES:
        return "state"
    if categories is None or "Restaurants" not in categories:
        return "not_restaurant"
    if not any(c in categories for c in CUISINES):
        return "no_cuisine"
    return "kept"


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["PA", "FL", " PA", "pa", "AB", "XMS", None]),
                          st.one_of(st.none(), st.lists(st.sampled_from(TAG_WORDS), max_size=4)
                                    .map(", ".join))), min_size=20, max_size=20))
def test_catalogue_rules_match_brute_force(spark, rows):
    from reviewlens.functions.places import CUISINES
    from reviewlens.operators import catalog as cat
    from reviewlens.schemas import BUSINESS
    # Generated businesses, made up for the test.
    full = [(f"b{i}", "n", "", "c", s, "", 0.0, 0.0, 4.0, 1, 1, None, c, None)
            for i, (s, c) in enumerate(rows)]
    business = spark.createDataFrame(full, BUSINESS)
    got = {r.business_id: r.category for r in cat.restaurant_catalog(business).collect()}
    want = {}
    for i, (s, c) in enumerate(rows):
        if _py_reason(s, c) == "kept":
            want[f"b{i}"] = next(x for x in CUISINES if x in c)
    assert got == want
    reasons = {r.reason: r.businesses for r in cat.catalog_drop_reasons(business).collect()}
    expected = {}
    for s, c in rows:
        expected[_py_reason(s, c)] = expected.get(_py_reason(s, c), 0) + 1
    assert reasons == expected
