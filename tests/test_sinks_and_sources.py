"""Keyed result sets, index documents, ingest and file readers, on rows built here."""

from __future__ import annotations

import json
import os

import pytest

from reviewlens.sinks.index import bulk_lines, index_documents
from reviewlens.sinks.result_set import KeyedResultSet, KeyRejected
from reviewlens.sources.files import (
    TIMESTAMP_FORMAT, csv_write_options, read_business_json, read_review_csv, read_review_json,
)
from reviewlens.sources.ingest import ingest_reviews
from reviewlens.schemas import REVIEW
from tests.compare import spark_rows

SCHEMA = "review_star double, category string, average_text_length double"


def _set(spark, folder):
    return KeyedResultSet(spark, os.path.join(folder, "set"), ["review_star", "category"])


def test_upsert_inserts_replaces_and_keeps(spark, scratch_dir):
    target = _set(spark, scratch_dir)
    target.replace(spark.createDataFrame([(5.0, "Thai", 1.0), (5.0, "Greek", 2.0), (1.0, "Thai", 3.0)], SCHEMA))
    batch = spark.createDataFrame([(5.0, "Thai", 10.0), (2.0, "Thai", 20.0)], SCHEMA)
    target.upsert(batch)
    expected = {(5.0, "Thai", 10.0), (5.0, "Greek", 2.0), (1.0, "Thai", 3.0), (2.0, "Thai", 20.0)}
    assert {tuple(r) for r in target.read().collect()} == expected
    target.upsert(batch)
    assert {tuple(r) for r in target.read().collect()} == expected
    assert target.compact() is not None
    assert {tuple(r) for r in target.read().collect()} == expected


@pytest.mark.parametrize("bad", [[(5.0, "Thai", 1.0), (5.0, "Thai", 2.0)], [(None, "Thai", 1.0)]])
def test_bad_keys_are_rejected_and_leave_the_set(spark, scratch_dir, bad):
    target = _set(spark, scratch_dir)
    target.replace(spark.createDataFrame([(4.0, "Thai", 1.0)], SCHEMA))
    with pytest.raises(KeyRejected):
        target.upsert(spark.createDataFrame(bad, SCHEMA))
    with pytest.raises(KeyRejected):
        target.replace(spark.createDataFrame(bad, SCHEMA))
    assert [tuple(r) for r in target.read().collect()] == [(4.0, "Thai", 1.0)]


def test_replace_drops_old_keys_and_replays_are_noops(spark, scratch_dir):
    target = KeyedResultSet(spark, os.path.join(scratch_dir, "words"), ["word"])
    target.replace(spark.createDataFrame([("fresh", 3), ("hot", 2)], "word string, count bigint"), version=1)
    target.replace(spark.createDataFrame([("cold", 5), ("slow", 5)], "word string, count bigint"), version=2)
    target.replace(spark.createDataFrame([("other", 1)], "word string, count bigint"), version=2)
    assert sorted(tuple(r) for r in target.read().collect()) == [("cold", 5), ("slow", 5)]
    assert sorted(tuple(r) for r in target.read(before=2).collect()) == [("fresh", 3), ("hot", 2)]


def test_index_documents_have_stable_ids_and_all_fields(spark):
    df = spark.createDataFrame([(5.0, "Thai", 12.5), (4.0, "Thai", None)], SCHEMA)
    docs = {r.doc_id: r for r in index_documents(df, ["review_star", "category"]).collect()}
    assert set(docs) == {"5.0|Thai", "4.0|Thai"}
    assert json.loads(docs["4.0|Thai"].document) == {
        "review_star": 4.0, "category": "Thai", "average_text_length": None}
    lines = bulk_lines(index_documents(df, ["review_star", "category"]), "text_length").first().value
    action, body = lines.split("\n")
    assert json.loads(action)["update"]["_index"] == "text_length"
    assert json.loads(body)["doc_as_upsert"] is True


def test_json_reader_keeps_bad_lines_aside(spark, scratch_dir):
    path = os.path.join(scratch_dir, "business.json")
    with open(path, "w") as f:
        f.write('{"business_id": "b1", "name": "Caf\\u00e9", "hours": {"monday": "9:0-17:0"}, "attributes": null}\n')
        # A deliberately broken line, made up for the test.
        f.write('{"business_id": "b2", "name": \n')
        f.write('{"business_id": "b3", "stars": 4.5, "categories": ""}\n')
    parsed = read_business_json(spark, path)
    rows = {r.business_id: r for r in parsed.rows.collect()}
    assert set(rows) == {"b1", "b3"}
    assert rows["b1"].name == "Café" and rows["b1"].hours.monday == "9:0-17:0"
    assert rows["b1"].attributes is None and rows["b3"].categories == ""
    assert parsed.rejected_count() == 1


def test_review_json_and_csv_keep_text_exactly(spark, scratch_dir):
    import datetime as dt
    when = dt.datetime(2020, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    texts = ['Say "hi",\nthen\r\nleave  ', "", None, "emoji 🌶️\ttab", "  "]
    rows = [(f"r{i}", "u", "b", 4.0, 0, 1, 2, t, when) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, REVIEW)
    json_path, csv_path = os.path.join(scratch_dir, "j"), os.path.join(scratch_dir, "c")
    (df.write.option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT)
     .json(json_path))
    df.write.options(**csv_write_options()).csv(csv_path)
    want = spark_rows(df)
    assert spark_rows(read_review_json(spark, json_path).rows) == want
    parsed = read_review_csv(spark, csv_path)
    assert spark_rows(parsed.rows) == want
    assert parsed.rejected_count() == 0


def test_review_ingest_is_idempotent(spark, scratch_dir):
    import datetime as dt
    when = dt.datetime(2019, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    rows = [("r1", "u", "b", 4.0, 0, 0, 0, "ok", when), ("r1", "u", "b", 4.0, 0, 0, 0, "ok", when),
            ("r2", "u", "b", None, 0, 0, 0, "x", when), ("r3", "u", "b", 2.5, 0, 0, 0, "x", when),
            ("r4", "u", "b", 3.0, 0, 0, 0, None, when), ("r5", "u", "b", 1.0, 0, 0, 0, "", when)]
    df = spark.createDataFrame(rows, REVIEW)
    landed_path, quarantine_path = os.path.join(scratch_dir, "l"), os.path.join(scratch_dir, "q")
    first = ingest_reviews(spark, df, landed_path, quarantine_path)
    got = {(r.review_id, r.year) for r in first.landed.collect()}
    assert got == {("r1", 2019), ("r5", 2019)}
    reasons = {(r.review_id, r.reason) for r in first.quarantine.collect()}
    assert reasons == {("r2", "null_stars"), ("r3", "bad_stars"), ("r4", "null_text")}
    again = ingest_reviews(spark, df, landed_path, quarantine_path)
    assert spark_rows(again.landed) == spark_rows(first.landed)
    assert os.path.isdir(os.path.join(landed_path, "versions"))
    assert any(name.startswith("year=") for _, dirs, _ in os.walk(landed_path) for name in dirs)


def test_a_second_delivery_lands_only_what_is_new(spark, scratch_dir):
    import datetime as dt
    when = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    row = lambda key, stars: (key, "u", "b", stars, 0, 0, 0, "ok", when)
    paths = os.path.join(scratch_dir, "l"), os.path.join(scratch_dir, "q")
    ids = lambda df: sorted(r.review_id for r in df.collect())
    deliver = lambda *rows: ingest_reviews(spark, spark.createDataFrame(list(rows), REVIEW), *paths)
    nothing = deliver(row("bad1", None))
    assert (ids(nothing.landed), ids(nothing.quarantine)) == ([], ["bad1"])
    first = deliver(row("r1", 4.0))
    assert (ids(first.landed), ids(first.quarantine)) == (["r1"], ["bad1"])
    second = deliver(row("r1", 4.0), row("r2", 5.0), row("bad2", 9.0))
    assert (ids(second.landed), ids(second.quarantine)) == (["r1", "r2"], ["bad1", "bad2"])


def test_word_list_file_keeps_lines_as_read(spark, scratch_dir):
    from reviewlens.operators.lexicon import lexicon_table, match_words
    from reviewlens.sources.files import read_lexicon_text
    path = os.path.join(scratch_dir, "positive.txt")
    with open(path, "w") as f:
        f.write("fresh\nfresh\n Tasty\ntop-notch\n\nhot\n")
    words = read_lexicon_text(spark, path, "positive")
    assert sorted(r.word for r in lexicon_table(words).collect()) == ["", " Tasty", "fresh", "hot", "top-notch"]
    assert "" not in {r.word for r in match_words(words).collect()}


def test_index_publish_needs_the_connector(spark):
    from reviewlens.sinks.index import connector_available, publish_to_index
    docs = index_documents(spark.createDataFrame([(5.0, "Thai", 1.0)], SCHEMA), ["review_star", "category"])
    if not connector_available(spark):
        with pytest.raises(RuntimeError):
            publish_to_index(docs, "text_length", "localhost")
