"""The command-line jobs: reports from JSON-lines inputs, training and scoring."""

from __future__ import annotations

import os

from reviewlens.plans import jobs
from reviewlens.plans import reference_sql as ref
from reviewlens.sources.files import TIMESTAMP_FORMAT
from reviewlens.sources.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def test_reports_job_from_json_lines(spark, scratch_dir):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    paths = {}
    for name, df in (("business", t.business()), ("review", t.review()), ("lexicon", t.lexicon())):
        paths[name] = os.path.join(scratch_dir, f"{name}.json")
        (df.write.option("ignoreNullFields", "false").option("timestampFormat", TIMESTAMP_FORMAT)
         .json(paths[name]))
    out = os.path.join(scratch_dir, "published")
    args = ["reports", "--business", paths["business"], "--review", paths["review"],
            "--lexicon", paths["lexicon"], "--out", out]
    jobs.main(args)
    # A second run, as after a restart, publishes the same sets.
    jobs.main(args)
    result = jobs.review_reports(spark, paths["business"], paths["review"], paths["lexicon"], out)
    assert_same(result, duck(folder), ref.REVIEW_REPORTS_JOB_SQL)


def test_train_then_score_jobs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    model = os.path.join(scratch_dir, "model")
    jobs.main(["train", "--review", f"{folder}/review.parquet", "--model", model])
    scored_path = os.path.join(scratch_dir, "scored")
    jobs.main(["score", "--model", model, "--comments", f"{folder}/comments.parquet",
               "--out", scored_path])
    scored = jobs.score_comments(spark, model, f"{folder}/comments.parquet", scored_path)
    n = duck(folder).execute("SELECT count(DISTINCT comment_id) FROM comments").fetchall()[0][0]
    assert scored.count() == n


def test_incremental_refresh_continues_from_earlier_runs(spark, scratch_dir):
    from pyspark.sql import functions as F

    from reviewlens.operators.reports import length_by_star_cuisine
    from tests.compare import spark_rows
    folder = data_dir("odd")
    t = Tables(spark, folder)
    review = t.review()
    state = os.path.join(scratch_dir, "state")
    cutoff = F.lit("2015-01-01 00:00:00+00:00").cast("timestamp")
    # Earlier days: only reviews before 2015 had arrived.
    early = jobs.incremental_length_refresh(spark, t.business(), review.where(F.col("date") < cutoff), state)
    assert spark_rows(early) == spark_rows(length_by_star_cuisine(t.business(), review.where(F.col("date") < cutoff)))
    # Later: everything has arrived; only the new years are processed.
    full = jobs.incremental_length_refresh(spark, t.business(), review, state)
    assert spark_rows(full) == spark_rows(length_by_star_cuisine(t.business(), review))
    again = jobs.incremental_length_refresh(spark, t.business(), review, state)
    assert spark_rows(again) == spark_rows(full)


def test_incremental_refresh_counts_late_reviews_of_an_applied_year(spark, scratch_dir):
    import datetime as dt

    from reviewlens.schemas import BUSINESS, REVIEW
    business = spark.createDataFrame([{"business_id": "b", "state": "PA", "stars": 4.0,
                                       "categories": "Restaurants, Thai"}], BUSINESS)
    when = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)
    review = lambda key, text: (key, "u", "b", 5.0, 0, 0, 0, text, when)
    state = os.path.join(scratch_dir, "state")
    mean = lambda rows: [r.average_text_length for r in jobs.incremental_length_refresh(
        spark, business, spark.createDataFrame(rows, REVIEW), state).collect()]
    assert mean([review("r1", "abc")]) == [3.0]
    assert mean([review("r1", "abc"), review("r2", "abcdefghi")]) == [6.0]
    assert mean([review("r2", "abcdefghi")]) == [6.0]


def test_ingest_job_counts_landed_and_quarantined(spark, scratch_dir):
    folder = data_dir("odd")
    out = os.path.join(scratch_dir, "landed")
    result = {r.table: (r.landed, r.quarantined) for r in jobs.ingest(
        spark, out, f"{folder}/business.parquet", f"{folder}/review.parquet", "parquet").collect()}
    con = duck(folder)
    assert result["business"][0] == len(con.execute(ref.BUSINESS_INGEST_SQL).fetchall())
    assert result["review"] == (len(con.execute(ref.REVIEW_INGEST_SQL).fetchall()),
                                len(con.execute(ref.REVIEW_QUARANTINE_SQL).fetchall()))
    jobs.main(["ingest", "--business", f"{folder}/business.parquet", "--out", out, "--format", "parquet"])
    # Made-up deliveries: one good line and one that is cut off.
    broken = os.path.join(scratch_dir, "broken.json")
    with open(broken, "w", encoding="utf-8") as f:
        f.write('{"review_id": "new", "business_id": "b", "stars": 5.0, "text": "good", "date": "2020-01-01T00:00:00.000000Z"}\n'
                '{"review_id": "cut o\n')
    fresh = os.path.join(scratch_dir, "fresh")
    row = jobs.ingest(spark, fresh, review_path=broken).first()
    assert (row.landed, row.quarantined, row.rejected_lines) == (1, 0, 1)
    assert [r.value for r in spark.read.text(f"{fresh}/review/rejected/*").collect()] == ['{"review_id": "cut o']


def test_reports_from_csv_and_word_files_with_bulk_files(spark, scratch_dir):
    import json

    from pyspark.sql import functions as F

    from reviewlens.sources.files import csv_write_options
    folder = data_dir("odd")
    t = Tables(spark, folder)
    path = lambda name: os.path.join(scratch_dir, name)
    t.business().write.option("ignoreNullFields", "false").json(path("business"))
    t.review().write.options(**csv_write_options()).csv(path("review"))
    for polarity in ("positive", "negative"):
        t.lexicon().where(F.col("polarity") == polarity).select("word").write.text(path(polarity))
    jobs.main(["reports", "--business", path("business"), "--review", path("review"), "--review-format", "csv",
               "--word-files", path("positive"), path("negative"), "--out", path("out"), "--bulk", path("bulk")])
    want = {(r[0], "|".join(str(x) for x in r[1:4] if x is not None)): r[4]
            for r in duck(folder).execute(ref.REVIEW_REPORTS_JOB_SQL).fetchall()}
    found = {}
    for index in ("text_length", "positive_common_count", "negative_common_count"):
        for file in sorted(os.listdir(f"{path('bulk')}/{index}")):
            if file.startswith("part-"):
                with open(f"{path('bulk')}/{index}/{file}", encoding="utf-8") as f:
                    lines = [json.loads(x) for x in f]
                for action, body in zip(lines[::2], lines[1::2]):
                    assert action["update"]["_index"] == index
                    found[index, action["update"]["_id"]] = body["doc"].get("average_text_length", body["doc"].get("count"))
    assert found.keys() == want.keys()
    assert all(abs((found[k] or 0) - (want[k] or 0)) < 1e-6 for k in want)


def test_train_from_csv_and_score_a_text_file(spark, scratch_dir):
    from reviewlens.sources.files import csv_write_options
    path = lambda name: os.path.join(scratch_dir, name)
    Tables(spark, data_dir("sf0.001")).review().write.options(**csv_write_options()).csv(path("review"))
    jobs.main(["train", "--review", path("review"), "--format", "csv", "--model", path("model")])
    with open(path("texts.txt"), "w", encoding="utf-8") as f:
        f.write("Great food, lovely staff\n\n  Awful, never again \nGreat food, lovely staff\n")
    jobs.main(["score", "--model", path("model"), "--texts", path("texts.txt"), "--out", path("scored")])
    rows = spark.read.parquet(f"{path('scored')}/*").collect()
    assert sorted(r.text for r in rows) == ["", "  Awful, never again ", "Great food, lovely staff", "Great food, lovely staff"]
    assert {r.prediction for r in rows} <= {0.0, 1.0} and len({(r.text, r.prediction) for r in rows}) == 3
