"""Edge cases of the text, rating and catalogue rules, on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.functions.places import clean_state, first_match
from reviewlens.functions.ratings import rating_label, rating_polarity
from reviewlens.functions.text import cleaned_length, drop_negated, normalize, strip_symbols
from reviewlens.operators import catalog as cat
from reviewlens.operators.lexicon import (
    default_tokens, whitespace_tokens, whole_word_negation_tokens,
)
from reviewlens.schemas import BUSINESS

TEXT_CASES = [
    ("Café top-notch!", ["caf", "topnotch"], 12),
    ("fresh,clean", ["freshclean"], 10),
    ("I cannot recommend it", ["i", "can", "it"], 21),
    ("not very fresh", ["", "fresh"], 14),
    ("didn't like it", ["didnt", "like", "it"], 13),
    ("Like it or not. Fresh bread", ["like", "it", "or", "", "bread"], 26),
    ("not  fresh", ["not", "", "fresh"], 10),
    ("fresh.\n\nClean room", ["fresh\n\nclean", "room"], 17),
    ("a\x0bb", ["a\x0bb"], 3),
    ("", [""], 0),
    ("a  b ", ["a", "", "b", ""], 5),
    (None, None, None),
]


def test_word_tokens_and_lengths(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TEXT_CASES], "text string")
    rows = df.select(default_tokens(F.col("text")).alias("t"),
                     cleaned_length("text").alias("n")).collect()
    assert [r.t for r in rows] == [t for _, t, _ in TEXT_CASES]
    assert [r.n for r in rows] == [n for _, _, n in TEXT_CASES]


def test_strip_symbols_keeps_case_and_whitespace(spark):
    df = spark.createDataFrame([("Crème brûlée 🌶️\tYUM\r\n",)], "text string")
    row = df.select(strip_symbols("text").alias("s"), normalize("text").alias("n")).first()
    assert row.s == "Crme brle \tYUM\r\n"
    assert row.n == "crme brle \tyum\r\n"


def test_negation_variants(spark):
    df = spark.createDataFrame([("cannot recommend it",), ("not  fresh",), ("not\nfresh here",),
                                ("nothing fresh",)], "text string")
    loose = [r.t for r in df.select(drop_negated(normalize("text")).alias("t")).collect()]
    assert loose == ["can it", "not  fresh", "not\nfresh here", "nothing fresh"]
    whole = [r.t for r in df.select(whole_word_negation_tokens(F.col("text")).alias("t")).collect()]
    assert whole == [["cannot", "recommend", "it"], [""], ["", "here"], ["nothing", "fresh"]]


def test_whitespace_split_drops_empty_tokens(spark):
    df = spark.createDataFrame([("fresh.\n\nClean  room\t",), ("   ",)], "text string")
    got = [r.t for r in df.select(whitespace_tokens(F.col("text")).alias("t")).collect()]
    assert got == [["fresh", "clean", "room"], []]


def test_rating_rules(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (5.0,), (None,)], "stars double")
    rows = df.select(rating_polarity("stars").alias("p"), rating_label("stars").alias("l")).collect()
    assert [r.p for r in rows] == ["negative", "negative", None, "positive", "positive", None]
    assert [r.l for r in rows] == [0, 0, 1, 1, 1, None]


def _business(spark, rows):
    full = [(f"b{i}", "n", "", "c", s, "", 0.0, 0.0, 3.5, 1, 1, None, c, None)
            for i, (s, c) in enumerate(rows)]
    return spark.createDataFrame(full, BUSINESS)


def test_catalogue_rules(spark):
    rows = [("PA", "Thai, Restaurants, Mexican"), ("DC", "Restaurants, Latin American"),
            ("PA", "Restaurants, Middle_eastern"), ("PA", "Restaurants, Middle Eastern"),
            ("PA", "restaurants, Thai"), ("PA", "Grocery, Italian"), ("PA", None),
            ("AB", "Restaurants, Thai"), (None, "Restaurants, Thai"), (" PA", "Restaurants, Thai")]
    out = {r.business_id: r.category for r in cat.restaurant_catalog(_business(spark, rows)).collect()}
    assert out == {"b0": "Mexican", "b1": "American", "b2": "Middle_eastern"}
    reasons = {r.reason: r.businesses for r in cat.catalog_drop_reasons(_business(spark, rows)).collect()}
    assert reasons == {"kept": 3, "no_cuisine": 1, "not_restaurant": 3, "state": 3}


def test_first_match_pairs_and_state_cleaning(spark):
    df = spark.createDataFrame([("Restaurants, Middle Eastern", " pa"), (None, "XMS")],
                               "categories string, state string")
    labels = [("Middle Eastern", "Middle_eastern"), "Thai"]
    rows = df.select(first_match("categories", labels).alias("c"), clean_state("state").alias("s")).collect()
    assert [(r.c, r.s) for r in rows] == [("Middle_eastern", "PA"), (None, None)]


def test_states_with_line_breaks_are_quarantined(spark, scratch_dir):
    from reviewlens.sources.ingest import ingest_businesses
    rows = [(state, "Restaurants, Thai") for state in ("PA", " fl ", "PA\n", "\nPA", "P\n", "PAX", "", None)]
    out = ingest_businesses(spark, _business(spark, rows), f"{scratch_dir}/landed", f"{scratch_dir}/quarantine")
    assert {r.business_id: r.state for r in out.landed.collect()} == {"b0": "PA", "b1": "FL"}
    assert {r.business_id for r in out.quarantine.collect()} == {f"b{k}" for k in range(2, 8)}


def test_business_tags_trim_and_dedupe(spark):
    rows = [("PA", "Thai , Restaurants,,Thai, restaurants "), ("PA", ""), ("PA", None)]
    got = sorted(tuple(r) for r in cat.business_tags(_business(spark, rows)).collect())
    assert got == [("b0", "Restaurants"), ("b0", "Thai"), ("b0", "restaurants")]
