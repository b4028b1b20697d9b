"""Batch jobs with entry points: the review reports, model training, comment
scoring and the incremental length refresh.

Run from the command line with spark-submit (package shipped with
``--py-files``), for example::

    spark-submit --py-files reviewlens.zip reviewlens/plans/jobs.py reports \\
        --business b.json --review r.json --lexicon lexicon.json --out /shared/published
    spark-submit --py-files reviewlens.zip reviewlens/plans/jobs.py train \\
        --review r.parquet --model /shared/model
    spark-submit --py-files reviewlens.zip reviewlens/plans/jobs.py score \\
        --model /shared/model --comments c.parquet --out /shared/scored
    spark-submit --py-files reviewlens.zip reviewlens/plans/jobs.py ingest \\
        --business b.json --review r.json --out /shared/landed
    spark-submit --py-files reviewlens.zip reviewlens/plans/jobs.py refresh \\
        --business b.parquet --review r.parquet --state /shared/length_state
"""

from __future__ import annotations

import argparse
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.calendar import utc_year
from reviewlens.functions.ratings import NEGATIVE, POSITIVE
from reviewlens.functions.text import cleaned_length
from reviewlens.operators.catalog import restaurant_catalog
from reviewlens.operators.sizing import broadcast_if_bounded
from reviewlens.operators import lexicon as lex
from reviewlens.operators import reports as rep
from reviewlens.operators import reviews as rev
from reviewlens.operators import sentiment as ml
from reviewlens.schemas import BUSINESS, COMMENTS, LEXICON, REVIEW
from reviewlens.sinks.index import index_documents, write_bulk_files
from reviewlens.sinks.result_set import KeyedResultSet
from reviewlens.sources.files import read_json_lines, read_lexicon_text, read_review_csv
from reviewlens.sources.ingest import ingest_businesses, ingest_reviews

LOG = logging.getLogger(__name__)
READERS = {"json": read_json_lines, "csv": read_review_csv}
REPORTS = ("text_length", "positive_common_count", "negative_common_count")
LENGTH_KEYS = ["review_star", "category"]
# Versions of one refresh are numbered by year within this range.
YEARS = 10_000
TRAINING_SCHEMA = "train_rows bigint, test_rows bigint, accuracy double"


def read_counted(spark: SparkSession, path: str, schema: T.StructType, input_format: str,
                 rejects: str) -> tuple[DataFrame, int]:
    """The rows of ``path`` and the number of lines that don't parse.

    The format is 'json' (lines), 'csv' (with a header) or 'parquet'. Lines
    that don't parse are kept in a new folder below ``rejects``.
    """
    if input_format == "parquet":
        return spark.read.schema(schema).parquet(path), 0
    if input_format not in READERS:
        raise ValueError(f"unknown input format {input_format!r}")
    parsed = READERS[input_format](spark, path, schema)
    count = parsed.rejected_count()
    if count:
        kept = f"{rejects.rstrip('/')}/{uuid.uuid4().hex[:12]}"
        parsed.rejected.write.text(kept)
        LOG.warning("%d lines of %s could not be parsed; they are kept in %s", count, path, kept)
    return parsed.rows, count


def read_input(spark: SparkSession, path: str, schema: T.StructType, input_format: str, rejects: str) -> DataFrame:
    """The rows of :func:`read_counted`; their number of rejected lines is logged."""
    return read_counted(spark, path, schema, input_format, rejects)[0]


def read_lexicon(spark: SparkSession, path: str | dict[str, str], input_format: str, rejects: str) -> DataFrame:
    """The word list at ``path``, or one word-per-line text file for each polarity."""
    if isinstance(path, str):
        return read_input(spark, path, LEXICON, input_format, rejects)
    return reduce(DataFrame.unionByName, [read_lexicon_text(spark, p, polarity) for polarity, p in path.items()])


def publish_reports(spark: SparkSession, business_path: str, review_path: str, lexicon_path: str | dict[str, str],
                    out_dir: str, input_format: str = "json", names: tuple[str, str, str] = REPORTS,
                    review_format: str | None = None, bulk_dir: str | None = None) -> DataFrame:
    """Build the three reports from raw files and publish them, also as search documents.

    The length report goes to ``<out_dir>/<names[0]>`` by upsert on
    (review_star, category); the praise and complaint top-20 lists go to
    ``<out_dir>/<names[1]>`` and ``<out_dir>/<names[2]>``, replacing their
    contents, keyed by word. A report with null or repeated keys is rejected
    and its set left as it was. Word counts for both polarities come from one
    pass over the reviews. Lines that don't parse are kept in
    ``<out_dir>/rejected``.

    Returns the published rows with their index (the report's name), document
    id and document. With ``bulk_dir``, a new folder, they are also written
    there as bulk-load files, one folder for each index; the files of the word
    lists are meant for an emptied index, as those lists are replaced.
    """
    out = out_dir.rstrip("/")
    rejects = f"{out}/rejected"
    business = read_input(spark, business_path, BUSINESS, input_format, rejects)
    review = read_input(spark, review_path, REVIEW, review_format or input_format, rejects)
    lexicon = read_lexicon(spark, lexicon_path, input_format, rejects)

    length_set = KeyedResultSet(spark, f"{out}/{names[0]}", LENGTH_KEYS)
    length_set.upsert(rep.length_by_star_cuisine(business, review))
    published = [(names[0], length_set, "average_text_length")]
    counts = lex.exclude_generic(lex.word_counts(lex.lexicon_hits(business, review, lexicon))).persist()
    try:
        for polarity, name in ((POSITIVE, names[1]), (NEGATIVE, names[2])):
            target = KeyedResultSet(spark, f"{out}/{name}", ["word"])
            target.replace(lex.top_words(counts.where(F.col("polarity") == polarity).select("word", "count")))
            published.append((name, target, "count"))
    finally:
        counts.unpersist()

    parts = []
    for name, target, value in published:
        documents = index_documents(target.read(), target.keys, [*target.keys, value], keep=[value])
        if bulk_dir:
            write_bulk_files(documents, name, f"{bulk_dir.rstrip('/')}/{name}")
        keys = [F.col(c) if c in target.keys else F.lit(None).cast(kind).alias(c)
                for c, kind in (("review_star", "double"), ("category", "string"), ("word", "string"))]
        parts.append(documents.select(F.lit(name).alias("index"), *keys, F.col(value).cast("double").alias("value"),
                                      "doc_id", "document"))
    return reduce(DataFrame.unionByName, parts)


def review_reports(spark: SparkSession, business_path: str, review_path: str, lexicon_path: str | dict[str, str],
                   out_dir: str, input_format: str = "json", names: tuple[str, str, str] = REPORTS) -> DataFrame:
    """The batch analysis job: publish the reports and return the three published sets as one table."""
    rows = publish_reports(spark, business_path, review_path, lexicon_path, out_dir, input_format, names)
    return rows.select(F.col("index").alias("report"), "review_star", "category", "word", "value")


def train_sentiment(spark: SparkSession, review_path: str, model_path: str,
                    input_format: str = "parquet") -> DataFrame:
    """Fit the classifier on the training half, save it (replacing any model at
    ``model_path``) and return ``train_rows, test_rows, accuracy``.

    Reviews without stars or text are left out. Accuracy is over the test half.
    """
    review = read_input(spark, review_path, REVIEW, input_format, f"{model_path.rstrip('/')}/rejected")
    # The hashed term counts feed both the fit and the evaluation; keep them
    # for the duration of the job instead of the texts.
    rows = ml.term_counts(ml.split_reviews(review)).select("label", "split", ml.TERM_COUNTS).persist()
    try:
        model = ml.fit_term_counts(rows.where(F.col("split") == "train"))
        ml.save_model(model, model_path)
        weigh, bayes = model.stages[-2:]
        scored = bayes.transform(weigh.transform(rows))
        is_test = F.col("split") == "test"
        hit = (F.col("prediction") == F.col("label").cast("double")).cast("double")
        metrics = scored.agg(
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.avg(F.when(is_test, hit)).alias("accuracy")).first()
    finally:
        rows.unpersist()
    return spark.createDataFrame([tuple(metrics)], TRAINING_SCHEMA)


def score_comments(spark: SparkSession, model_path: str, comments_path: str,
                   out_path: str, input_format: str = "parquet") -> DataFrame:
    """Score each distinct comment with the saved model.

    Null text gets a null prediction. The scores are published at ``out_path``
    as a result set keyed by comment_id.
    """
    model = ml.load_model(model_path)
    comments = rev.distinct_reviews(read_input(
        spark, comments_path, COMMENTS, input_format, f"{out_path.rstrip('/')}/rejected"), "comment_id")
    scored = ml.predict(model, comments.select("comment_id", "text"))
    target = KeyedResultSet(spark, out_path, ["comment_id"])
    target.upsert(scored)
    return target.read()


def score_text_file(spark: SparkSession, model_path: str, text_path: str, out_path: str) -> DataFrame:
    """``text, prediction`` for each line of a text file, as scored by the saved model.

    Lines are scored as they are, repeated and empty ones too. The result is
    written to a new folder below ``out_path``.
    """
    texts = spark.read.text(text_path).select(F.col("value").alias("text"))
    target = f"{out_path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    ml.predict(ml.load_model(model_path), texts).select("text", "prediction").write.parquet(target)
    return spark.read.parquet(target)


def incremental_length_refresh(spark: SparkSession, business: DataFrame, review: DataFrame,
                               state_dir: str) -> DataFrame:
    """Refresh the length report with the reviews that are new since the last run.

    The new reviews are stored first, reduced to what the report needs; that
    table also tells which reviews were counted already, however late they
    come. They are then applied by UTC year of date, oldest first: each year's
    sums are added to the running sums, and the changed report rows upserted.
    The published set's commit markers record what was applied, so a run that
    was stopped is finished by the next one and nothing counts twice.
    """
    root = state_dir.rstrip("/")
    arrived = KeyedResultSet(spark, f"{root}/arrived", ["review_id"])
    state = KeyedResultSet(spark, f"{root}/state", LENGTH_KEYS)
    published = KeyedResultSet(spark, f"{root}/published", LENGTH_KEYS)

    catalog, _ = broadcast_if_bounded(restaurant_catalog(business).select("business_id", "category"))
    rows = (review.select("review_id", "business_id", F.col("stars").alias("review_star"),
                          cleaned_length("text").alias("length"), utc_year("date").alias("year"))
            .where(F.col("review_star").isNotNull() & F.col("year").isNotNull())
            .join(catalog, "business_id").distinct())
    if arrived.exists():
        rows = rows.join(arrived.read().select("review_id"), "review_id", "left_anti")
    if not rows.isEmpty():
        arrived.upsert(rows, version=len(arrived.committed_versions()) + 1, keys_checked=True)

    applied = published.committed_versions()
    for number in arrived.committed_versions():
        if applied and number < applied[-1] // YEARS:
            continue
        deltas = arrived.read_version(number).groupBy("year", *LENGTH_KEYS).agg(
            F.sum("length").cast("bigint").alias("length_sum"), F.count("length").alias("texts"))
        deltas = deltas.persist()
        for year in sorted(r.year for r in deltas.select("year").distinct().collect()):
            version = number * YEARS + year
            if version not in applied:
                apply_lengths(state, published, deltas.where(F.col("year") == year).drop("year"), version)
        deltas.unpersist()
    result = published.read()
    if result is None:
        return spark.createDataFrame([], "review_star double, category string, average_text_length double")
    return result


def apply_lengths(state: KeyedResultSet, published: KeyedResultSet, delta: DataFrame, version: int) -> None:
    """Add one year's ``length_sum, texts`` per key to the running sums and publish the rows it changed."""
    prior = state.read(before=version)
    merged = (delta if prior is None else prior.unionByName(delta)).groupBy(*LENGTH_KEYS).agg(
        F.sum("length_sum").alias("length_sum"), F.sum("texts").alias("texts")).persist()
    # One row per key, so the running sums are written whole and a read touches a single version.
    state.replace(merged, version=version, keys_checked=True)
    report = merged.join(delta.select(*LENGTH_KEYS), LENGTH_KEYS, "left_semi").select(
        *LENGTH_KEYS, F.when(F.col("texts") > 0, F.col("length_sum") / F.col("texts"))
        .cast("double").alias("average_text_length"))
    published.upsert(report, version=version, keys_checked=True)
    merged.unpersist()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewlens.plans.jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("reports", help="publish the length and top-word reports")
    p.add_argument("--business", required=True)
    p.add_argument("--review", required=True)
    words = p.add_mutually_exclusive_group(required=True)
    words.add_argument("--lexicon", help="word list with a polarity column")
    words.add_argument("--word-files", nargs=2, metavar=("POSITIVE", "NEGATIVE"), help="text files, one word per line")
    p.add_argument("--review-format", choices=["json", "csv", "parquet"], help="if other than --format")
    p.add_argument("--bulk", help="new folder for bulk-load files of a search index")
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="json", choices=["json", "parquet"])
    p.add_argument("--names", nargs=3, default=REPORTS)
    t = sub.add_parser("train", help="train, evaluate and save the sentiment model")
    t.add_argument("--review", required=True)
    t.add_argument("--model", required=True)
    t.add_argument("--format", default="parquet", choices=["json", "csv", "parquet"])
    s = sub.add_parser("score", help="score comments with the saved model")
    s.add_argument("--model", required=True)
    texts = s.add_mutually_exclusive_group(required=True)
    texts.add_argument("--comments")
    texts.add_argument("--texts", help="text file, one text per line")
    s.add_argument("--out", required=True)
    s.add_argument("--format", default="parquet", choices=["json", "csv", "parquet"])
    i = sub.add_parser("ingest", help="land business and review records, quarantining the rest")
    i.add_argument("--business")
    i.add_argument("--review")
    i.add_argument("--out", required=True)
    i.add_argument("--format", default="json", choices=["json", "parquet"])
    r = sub.add_parser("refresh", help="refresh the length report batch by batch")
    r.add_argument("--business", required=True)
    r.add_argument("--review", required=True)
    r.add_argument("--state", required=True)
    r.add_argument("--format", default="parquet", choices=["json", "parquet"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reviewlens-{args.command}").getOrCreate()
    if args.command == "reports":
        lexicon = args.lexicon or dict(zip((POSITIVE, NEGATIVE), args.word_files))
        out = publish_reports(spark, args.business, args.review, lexicon, args.out, args.format,
                              tuple(args.names), args.review_format, args.bulk)
    elif args.command == "train":
        out = train_sentiment(spark, args.review, args.model, args.format)
    elif args.command == "score" and args.texts:
        out = score_text_file(spark, args.model, args.texts, args.out)
    elif args.command == "score":
        out = score_comments(spark, args.model, args.comments, args.out, args.format)
    elif args.command == "ingest":
        out = ingest(spark, args.out, args.business, args.review, args.format)
    else:
        out = incremental_length_refresh(
            spark, read_input(spark, args.business, BUSINESS, args.format, f"{args.state}/rejected"),
            read_input(spark, args.review, REVIEW, args.format, f"{args.state}/rejected"), args.state)
    out.show(20, truncate=False)


def ingest(spark: SparkSession, out_dir: str, business_path: str | None = None,
           review_path: str | None = None, input_format: str = "json") -> DataFrame:
    """Land businesses under ``<out_dir>/business`` and reviews under
    ``<out_dir>/review`` (each with a ``quarantine`` beside it); returns the
    number of landed and quarantined rows per table, and of lines of this
    delivery that don't parse, which are kept in ``<out_dir>/<table>/rejected``."""
    out = out_dir.rstrip("/")
    counts = []
    if business_path:
        rows, rejected = read_counted(spark, business_path, BUSINESS, input_format, f"{out}/business/rejected")
        landed = ingest_businesses(spark, rows, f"{out}/business/landed", f"{out}/business/quarantine")
        counts.append(("business", landed.landed.count(), landed.quarantine.count(), rejected))
    if review_path:
        rows, rejected = read_counted(spark, review_path, REVIEW, input_format, f"{out}/review/rejected")
        landed = ingest_reviews(spark, rows, f"{out}/review/landed", f"{out}/review/quarantine")
        counts.append(("review", landed.landed.count(), landed.quarantine.count(), rejected))
    return spark.createDataFrame(counts, "table string, landed bigint, quarantined bigint, rejected_lines bigint")


if __name__ == "__main__":
    main()
