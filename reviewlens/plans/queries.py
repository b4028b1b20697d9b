"""Runnable queries over a folder of input tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds
``business.parquet``, ``review.parquet``, ``lexicon.parquet``,
``comments.parquet`` and ``arrivals.parquet``. Each returns a DataFrame; queries that publish results,
land files or save models write into a stable working folder under the
session's shared folder (see :func:`reviewlens.session.job_dir`).
"""

from __future__ import annotations

import uuid

from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.calendar import utc_date
from reviewlens.functions.ratings import NEGATIVE, POSITIVE, rating_label, rating_polarity
from reviewlens.functions.text import cleaned_length, drop_negated, normalize, strip_symbols
from reviewlens.operators import catalog as cat
from reviewlens.operators import backtest, comparison, dashboard, guests, rivals
from reviewlens.operators import lexicon as lex
from reviewlens.operators import reports as rep
from reviewlens.operators import reviews as rev
from reviewlens.operators import sentiment as ml
from reviewlens.plans import deliveries, jobs
from reviewlens.session import job_dir
from reviewlens.sinks.index import index_documents, write_bulk_files
from reviewlens.sinks.result_set import KeyedResultSet, KeyRejected
from reviewlens.sources import ingest
from reviewlens.sources.tables import Tables
from reviewlens.streaming import bursts, streams

LENGTH_KEYS = ["review_star", "category"]


# --- catalogue ---------------------------------------------------------------

def filter_states(spark: SparkSession, root: str) -> DataFrame:
    """Businesses located in one of the 50 US states or DC (exact codes): business_id, state."""
    return cat.filter_states(Tables(spark, root).business()).select("business_id", "state")


def filter_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Businesses whose categories contain 'Restaurants' (case-sensitive): business_id, categories."""
    return cat.filter_restaurants(Tables(spark, root).business()).select("business_id", "categories")


def tag_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Every business with the first cuisine of the priority list found in its categories, or null."""
    return cat.tag_cuisine(Tables(spark, root).business()).select("business_id", "category")


def restaurant_catalog(spark: SparkSession, root: str) -> DataFrame:
    """US restaurants with exactly one cuisine: business_id, name, city, state, avg_star, category."""
    return cat.restaurant_catalog(Tables(spark, root).business())


def filter_cuisines(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue restaurants of the Thai, Korean, Vietnamese and Japanese cuisines."""
    catalog = cat.restaurant_catalog(Tables(spark, root).business())
    return cat.filter_cuisines(catalog, ["Thai", "Korean", "Vietnamese", "Japanese"]).select(
        "business_id", "category")


def row_id_unique(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue restaurants with a unique, non-consecutive 64-bit row id."""
    catalog = cat.restaurant_catalog(Tables(spark, root).business())
    return cat.with_row_id(catalog.select("business_id", "category"))


def catalog_drop_reasons(spark: SparkSession, root: str) -> DataFrame:
    """How many business rows are kept in the catalogue, or dropped for state, not a restaurant, or no cuisine."""
    return cat.catalog_drop_reasons(Tables(spark, root).business())


def state_cuisine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue restaurants per (state, cuisine)."""
    return cat.state_cuisine_counts(cat.restaurant_catalog(Tables(spark, root).business()))


def business_tag_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per distinct (business, category tag)."""
    return cat.business_tags(Tables(spark, root).business())


def business_hours_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per state and weekday: catalogue restaurants and how many list opening hours that day."""
    return cat.hours_coverage(Tables(spark, root).business())


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Category tags ranked by the distinct reviews of the businesses carrying them.

    Reviews are counted per business first (a partial aggregate, so a very
    popular business is no hot spot) and only then spread over that
    business's tags.
    """
    t = Tables(spark, root)
    per_business = (t.review().select("business_id", "review_id").distinct()
                    .groupBy("business_id").agg(F.count(F.lit(1)).alias("n")))
    tagged = cat.business_tags(t.business()).join(per_business, "business_id")
    return tagged.groupBy("tag").agg(F.sum("n").cast("bigint").alias("review_count"))


# --- reviews and text --------------------------------------------------------

def rating_polarity_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct review's rating polarity for the word reports (three stars is neither)."""
    r = rev.distinct_reviews(Tables(spark, root).review().select("review_id", "stars"))
    return r.select("review_id", "stars", rating_polarity("stars").alias("polarity"))


def rating_label_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct review's training label: 1 for three stars or more, else 0."""
    r = rev.distinct_reviews(Tables(spark, root).review().select("review_id", "stars"))
    return r.where(F.col("stars").isNotNull()).select(
        "review_id", rating_label("stars").alias("label"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct review's text with symbols deleted, and the cleaned length."""
    r = rev.distinct_reviews(Tables(spark, root).review().select("review_id", "text"))
    return r.select("review_id", strip_symbols("text").alias("cleaned_text")).withColumn(
        "cleaned_length", F.length("cleaned_text"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct review's text lower-cased, then with symbols deleted."""
    r = rev.distinct_reviews(Tables(spark, root).review().select("review_id", "text"))
    return r.select("review_id", normalize("text").alias("normalized_text"))


def drop_negated_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct review's normalised text without 'not <word>' phrases."""
    r = rev.distinct_reviews(Tables(spark, root).review().select("review_id", "text"))
    return r.select("review_id", drop_negated(normalize("text")).alias("text_without_not"))


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The word-report tokens of each distinct review, with their positions."""
    toks = lex.review_tokens(Tables(spark, root).review())
    return toks.select("review_id", F.col("position").cast("int"), "token")


def review_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Reviews delivered more than once, with their number of copies."""
    return rev.review_duplicates(Tables(spark, root).review())


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews naming an unknown business, counted per business_id."""
    t = Tables(spark, root)
    return rev.orphan_reviews(t.business(), t.review())


def review_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Each business's listed review count against the distinct reviews delivered for it."""
    t = Tables(spark, root)
    return rev.review_count_check(t.business(), t.review())


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    """Preview: the ten first distinct reviews in review_id order."""
    r = Tables(spark, root).review().select("review_id", "business_id", "stars", "text")
    return rev.review_sample(r, 10)


def restaurant_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews of catalogue restaurants with the cuisine and mean rating of the restaurant."""
    t = Tables(spark, root)
    return rev.restaurant_reviews(t.business(), t.review())


# --- length and volume reports -----------------------------------------------

def length_by_star_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """The length report, published to its keyed result set by upsert."""
    t = Tables(spark, root)
    report = rep.length_by_star_cuisine(t.business(), t.review())
    target = KeyedResultSet(spark, job_dir(spark, "published/text_length", root), LENGTH_KEYS)
    target.upsert(report)
    return target.read()


def length_by_star(spark: SparkSession, root: str) -> DataFrame:
    """Average cleaned review length per star rating over all cuisines (a mean over reviews)."""
    t = Tables(spark, root)
    return rep.length_by_star(t.business(), t.review())


def length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per star rating and 100-character bucket of cleaned length."""
    t = Tables(spark, root)
    return rep.length_histogram(t.business(), t.review())


def monthly_review_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month and cuisine: reviews, mean stars and mean cleaned length."""
    t = Tables(spark, root)
    return rep.monthly_review_volume(t.business(), t.review())


def restaurant_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant and UTC year: rated reviews, their mean stars and the change since the year before."""
    t = Tables(spark, root)
    return rep.restaurant_rating_history(t.business(), t.review())


def late_review_share(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of arrival, the share of reviews dated before reviews delivered earlier."""
    t = Tables(spark, root)
    return rep.late_review_share(t.review(), t.arrivals())


def cuisine_polarity_share(spark: SparkSession, root: str) -> DataFrame:
    """Per cuisine, the shares of reviews that are positive, negative or neither by stars."""
    t = Tables(spark, root)
    return rep.cuisine_polarity_share(t.business(), t.review())


def cuisine_star_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cuisine: restaurants, reviews, mean review stars and mean restaurant rating."""
    t = Tables(spark, root)
    return rep.cuisine_star_summary(t.business(), t.review())


def top_restaurants_by_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The 20 catalogue restaurants with the most distinct reviews, ranked."""
    t = Tables(spark, root)
    return rep.top_restaurants_by_reviews(t.business(), t.review())


def avg_star_vs_review_star(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant, its published mean rating against the mean of its review stars."""
    t = Tables(spark, root)
    return rep.avg_star_vs_review_star(t.business(), t.review())


def approx_distinct_reviewers_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct review authors per cuisine (HyperLogLog, about 1% error)."""
    t = Tables(spark, root)
    return rep.approx_distinct_reviewers_by_cuisine(t.business(), t.review())


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of cleaned review length per cuisine."""
    t = Tables(spark, root)
    return rep.approx_length_quantiles(t.business(), t.review())


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author of restaurant reviews: reviews, mean stars, cuisines, first and last review."""
    t = Tables(spark, root)
    return rep.reviewer_activity(t.business(), t.review())


def review_vote_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The five most useful-voted restaurant reviews per cuisine."""
    t = Tables(spark, root)
    return rep.review_vote_leaders(t.business(), t.review())


# --- lexicon and word reports ------------------------------------------------

def scan_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment word lists as distinct (polarity, word) pairs, words exactly as given."""
    return lex.lexicon_table(Tables(spark, root).lexicon())


def lexicon_hits(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of rated restaurant reviews found in the word list of the review's own polarity."""
    t = Tables(spark, root)
    return lex.lexicon_hits(t.business(), t.review(), t.lexicon())


def sentiment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lexicon word per polarity in rated restaurant reviews."""
    t = Tables(spark, root)
    return lex.sentiment_word_counts(t.business(), t.review(), t.lexicon())


def specific_words(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon word counts per polarity without the generic praise and complaint words."""
    t = Tables(spark, root)
    return lex.specific_words(t.business(), t.review(), t.lexicon())


def _publish_top(spark: SparkSession, root: str, polarity: str, name: str) -> DataFrame:
    t = Tables(spark, root)
    top = lex.top_polarity_words(t.business(), t.review(), t.lexicon(), polarity)
    target = KeyedResultSet(spark, job_dir(spark, f"published/{name}", root), ["word"])
    target.replace(top)
    return target.read()


def top_positive_words(spark: SparkSession, root: str) -> DataFrame:
    """The praise-word report, replacing the published set's contents."""
    return _publish_top(spark, root, POSITIVE, "positive_common_count")


def top_negative_words(spark: SparkSession, root: str) -> DataFrame:
    """The complaint-word report, replacing the published set's contents."""
    return _publish_top(spark, root, NEGATIVE, "negative_common_count")


def top_words_normalized_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 praise words when lexicon entries are cleaned like the text."""
    t = Tables(spark, root)
    words = lex.normalized_match_words(t.lexicon())
    return lex.top_polarity_words(t.business(), t.review(), t.lexicon(), POSITIVE, words=words)


def top_words_whitespace_split(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 praise words when tokens split at any whitespace run."""
    t = Tables(spark, root)
    return lex.top_polarity_words(t.business(), t.review(), t.lexicon(), POSITIVE,
                                  tokenizer=lex.whitespace_tokens)


def top_words_word_boundary(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 complaint words when negation removal needs a whole-word 'not'."""
    t = Tables(spark, root)
    return lex.top_polarity_words(t.business(), t.review(), t.lexicon(), NEGATIVE,
                                  tokenizer=lex.whole_word_negation_tokens)


def top_words_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent specific words per cuisine and polarity, ranked."""
    t = Tables(spark, root)
    return lex.top_words_by_cuisine(t.business(), t.review(), t.lexicon())


def yearly_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent specific words per UTC review year and polarity, ranked."""
    t = Tables(spark, root)
    out = lex.yearly_top_words(t.business(), t.review(), t.lexicon())
    return out.select(F.col("year").cast("int"), "polarity", F.col("rank").cast("int"), "word", "count")


def review_lexicon_score(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant review: praise hits, complaint hits, their difference, and agreement with the stars."""
    t = Tables(spark, root)
    return lex.review_lexicon_score(t.business(), t.review(), t.lexicon()).select(
        "review_id", "review_star", "positive_hits", "negative_hits", "score", "agrees")


def star_mismatch_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant reviews whose lexicon score contradicts their star rating, with text."""
    t = Tables(spark, root)
    scored = lex.review_lexicon_score(t.business(), t.review(), t.lexicon())
    mismatched = scored.where(F.col("agrees") == F.lit(False)).select("review_id", "category",
                                                                     "review_star", "score")
    # The few mismatches meet the raw texts first, so only their copies are compared.
    return mismatched.join(t.review().select("review_id", "text"), "review_id").select(
        "review_id", "category", "review_star", "score", "text").distinct()


def restaurant_sentiment_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant: summed praise and complaint hits, net score and net score per review."""
    t = Tables(spark, root)
    scored = lex.review_lexicon_score(t.business(), t.review(), t.lexicon())
    # A restaurant has one cuisine, so grouping by both keeps one row per
    # restaurant and stays a hash aggregate.
    agg = scored.groupBy("business_id", "category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("positive_hits").alias("positive_hits"),
        F.sum("negative_hits").alias("negative_hits"),
        F.sum("score").alias("net_score"))
    return agg.withColumn("net_per_review", F.col("net_score") / F.col("reviews"))


def lexicon_hits_by_star(spark: SparkSession, root: str) -> DataFrame:
    """Praise and complaint hits summed per review star rating."""
    t = Tables(spark, root)
    scored = lex.review_lexicon_score(t.business(), t.review(), t.lexicon())
    return scored.groupBy("review_star").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("positive_hits").alias("positive_hits"),
        F.sum("negative_hits").alias("negative_hits"))


def lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per polarity: distinct lexicon entries, entries able to match a token, entries found in reviews."""
    t = Tables(spark, root)
    return lex.lexicon_coverage(t.business(), t.review(), t.lexicon())


def negated_praise_words(spark: SparkSession, root: str) -> DataFrame:
    """The 20 praise words most often negated ('not <word>') in negative restaurant reviews."""
    t = Tables(spark, root)
    return lex.negated_praise_words(t.business(), t.review(), t.lexicon())


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated top-20 praise-word counts from fixed-size sketches per word."""
    t = Tables(spark, root)
    return lex.approx_top_words(t.business(), t.review(), t.lexicon())


# --- dashboard ---------------------------------------------------------------

def restaurant_cards(spark: SparkSession, root: str) -> DataFrame:
    """One card per restaurant, published by upsert with business_id as key, and written as bulk-load files."""
    t = Tables(spark, root)
    folder = job_dir(spark, "restaurant_cards", root)
    target = KeyedResultSet(spark, f"{folder}/published", ["business_id"])
    # The catalogue has each business once, so the cards' keys need no check.
    target.upsert(dashboard.restaurant_cards(t.business(), t.review(), t.lexicon()), keys_checked=True)
    cards = target.read()
    write_bulk_files(index_documents(cards, ["business_id"]), "restaurant_cards", f"{folder}/bulk/{uuid.uuid4().hex[:12]}")
    return cards


def review_volume_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, guests and mean stars for each choice of state, cuisine and year, each also left at 'all' (null)."""
    t = Tables(spark, root)
    return dashboard.review_volume_totals(t.business(), t.review())


def reviewers_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Estimated guests who wrote restaurant reviews in each span of months, from one stored sketch a month."""
    t = Tables(spark, root)
    folder = f"{job_dir(spark, 'guest_sketches', root)}/{uuid.uuid4().hex[:12]}"
    dashboard.add_guest_sketches(t.business(), t.review(), folder)
    return dashboard.reviewers_by_span(spark, folder)


def rating_at_writing(spark: SparkSession, root: str) -> DataFrame:
    """Each restaurant review and comment beside the rating its restaurant had at that moment."""
    t = Tables(spark, root)
    return dashboard.rating_at_writing(t.business(), t.review(), t.comments())


def also_liked_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """For each restaurant the five others that share most of its fans."""
    t = Tables(spark, root)
    return guests.also_liked(t.business(), t.review())


def fair_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each restaurant's rating, corrected for how harshly its guests rate elsewhere and for few ratings."""
    t = Tables(spark, root)
    return guests.fair_ratings(t.business(), t.review())


def nearest_rivals(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest open restaurants of the same cuisine around each open restaurant."""
    return rivals.nearest_rivals(Tables(spark, root).business())


# --- sinks -------------------------------------------------------------------

def sink_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Length report before 2015 as the existing set, upserted with the report from
    2015 on; the same batch is applied twice to show it changes nothing."""
    t = Tables(spark, root)
    cutoff = F.lit("2015-01-01 00:00:00+00:00").cast("timestamp")
    before = t.review().where(F.col("date") < cutoff)
    after = t.review().where(F.col("date") >= cutoff)
    target = KeyedResultSet(spark, job_dir(spark, "sink_upsert", root), LENGTH_KEYS)
    target.replace(rep.length_by_star_cuisine(t.business(), before))
    batch = rep.length_by_star_cuisine(t.business(), after)
    target.upsert(batch)
    target.upsert(batch)
    return target.read()


def sink_replace(spark: SparkSession, root: str) -> DataFrame:
    """Target holds the praise report, then is replaced by the complaint report; a
    batch with a repeated key is rejected and leaves it as it was."""
    t = Tables(spark, root)
    b, r, lx = t.business(), t.review(), t.lexicon()
    target = KeyedResultSet(spark, job_dir(spark, "sink_replace", root), ["word"])
    target.replace(lex.top_polarity_words(b, r, lx, POSITIVE))
    negative = lex.top_polarity_words(b, r, lx, NEGATIVE)
    target.replace(negative)
    try:
        target.replace(negative.unionByName(negative))
    except KeyRejected:
        pass
    return target.read()


def sink_index_documents(spark: SparkSession, root: str) -> DataFrame:
    """Length-report documents with stable ids; also written as bulk-load files."""
    t = Tables(spark, root)
    report = rep.length_by_star_cuisine(t.business(), t.review())
    docs = index_documents(report, LENGTH_KEYS,
                           ["review_star", "category", "average_text_length"]).persist()
    folder = job_dir(spark, "index_documents", root)
    write_bulk_files(docs, "text_length", f"{folder}/run-{uuid.uuid4().hex[:12]}")
    return docs


# --- ingest ------------------------------------------------------------------

def business_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Business records landed by cleaned state (partitioned folder), the rest quarantined."""
    folder = job_dir(spark, "business_ingest", root)
    out = ingest.ingest_businesses(spark, Tables(spark, root).business(),
                                   f"{folder}/landed", f"{folder}/quarantine")
    return out.landed


def review_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid review records landed by UTC year (partitioned folder), the rest quarantined."""
    folder = job_dir(spark, "review_ingest", root)
    out = ingest.ingest_reviews(spark, Tables(spark, root).review(),
                                f"{folder}/landed", f"{folder}/quarantine")
    return out.landed


def review_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Review records the ingest rejects, with the first failing reason."""
    folder = job_dir(spark, "review_ingest", root)
    out = ingest.ingest_reviews(spark, Tables(spark, root).review(),
                                f"{folder}/landed", f"{folder}/quarantine")
    return out.quarantine.select("review_id", "reason")


# --- classifier --------------------------------------------------------------

def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled review's deterministic half: train or test, from an MD5 of the seeded id."""
    return ml.split_reviews(Tables(spark, root).review()).select("review_id", "label", "split")


def ml_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's tokens: raw text lower-cased and split at each whitespace character."""
    r = rev.distinct_reviews(Tables(spark, root).review().select("review_id", "text"))
    toks = ml.tokenizer().transform(r.where(F.col("text").isNotNull()))
    return toks.select("review_id", F.col(ml.WORDS).alias("tokens"))


def ml_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's tokens without standard English stop words."""
    r = rev.distinct_reviews(Tables(spark, root).review().select("review_id", "text"))
    toks = ml.tokenizer().transform(r.where(F.col("text").isNotNull()))
    return ml.stop_words_remover().transform(toks).select(
        "review_id", F.col(ml.FILTERED).alias("tokens"))


def ml_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per review: number of classifier tokens and of distinct hash buckets they fall in."""
    r = rev.distinct_reviews(Tables(spark, root).review().select("review_id", "text"))
    toks = ml.tokenizer().transform(r.where(F.col("text").isNotNull()))
    tf = ml.hashing_tf(ml.WORDS).transform(toks)
    return tf.select("review_id", F.size(ml.WORDS).cast("bigint").alias("n_terms"),
                     ml.vector_nonzeros(F.col(ml.TERM_COUNTS)).alias("n_buckets"))


def ml_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled review: sum of TF-IDF weights, with IDF fitted on the training half."""
    rows = ml.split_reviews(Tables(spark, root).review())
    tf = ml.hashing_tf(ml.WORDS).transform(ml.tokenizer().transform(rows))
    idf = IDF(inputCol=ml.TERM_COUNTS, outputCol=ml.FEATURES, minDocFreq=0).fit(
        tf.where(F.col("split") == "train"))
    return idf.transform(tf).select("review_id", "split",
                                    ml.vector_sum(F.col(ml.FEATURES)).alias("tfidf_sum"))


def _model_path(spark: SparkSession, root: str) -> str:
    return job_dir(spark, "models/sentiment", root)


def train_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the classifier on the training half, save it where scoring loads it, report rows and held-out accuracy."""
    return jobs.train_sentiment(spark, f"{root.rstrip('/')}/review.parquet", _model_path(spark, root))


def _fitted(spark: SparkSession, root: str):
    """Labelled rows with their half, and a model freshly fitted on the training half."""
    rows = ml.split_reviews(Tables(spark, root).review())
    model = ml.fit_sentiment(rows.where(F.col("split") == "train"))
    return rows, model


def sentiment_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The classifier fitted on the training half, predicting the test half.

    The fit sees the training rows as they are now, whatever model is saved.
    """
    rows, model = _fitted(spark, root)
    return ml.predict(model, rows.where(F.col("split") == "test")).select("review_id", "label", "prediction")


def sentiment_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the classifier over the test half."""
    return ml.accuracy(sentiment_predictions(spark, root))


def sentiment_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Test rows per (label, prediction) of the classifier."""
    return ml.confusion(sentiment_predictions(spark, root))


def classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes, logistic regression and a linear support vector machine, each fitted and tested on the same halves."""
    return comparison.compare_classifiers(Tables(spark, root).review())


def sentiment_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the classifier trained through each year on the reviews of each later year."""
    return backtest.backtest(Tables(spark, root).review())


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the fitted model and of the same model saved and loaded back."""
    rows, model = _fitted(spark, root)
    path = job_dir(spark, "models/roundtrip", root)
    ml.save_model(model, path)
    reloaded = ml.load_model(path)
    test = rows.where(F.col("split") == "test").select("review_id", "text")
    fresh = ml.predict(model, test).select("review_id", "prediction")
    again = ml.predict(reloaded, test).select(
        "review_id", F.col("prediction").alias("reloaded_prediction"))
    return fresh.join(again, "review_id")


def _saved_model(spark: SparkSession, root: str):
    path = _model_path(spark, root)
    if not ml.has_model(spark, path):
        train_sentiment_model(spark, root)
    return ml.load_model(path)


def sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Comments scored with the saved model (trained first if none is saved)."""
    model = _saved_model(spark, root)
    comments = rev.distinct_reviews(Tables(spark, root).comments(), "comment_id")
    return ml.predict(model, comments.select("comment_id", "text"))


def sentiment_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    """Per cuisine, the share of restaurant reviews predicted positive beside the share with three stars or more."""
    t = Tables(spark, root)
    model = _saved_model(spark, root)
    rows = rev.restaurant_review_rows(t.business(), t.review(),
                                      [F.col("stars").alias("review_star"), "text"])
    scored = ml.predict(model, rows.where(F.col("text").isNotNull()))
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg((F.col("prediction") == 1.0).cast("double")).alias("predicted_positive_share"),
        F.avg((F.col("review_star") >= 3).cast("double")).alias("star_positive_share"))


def comment_sentiment_by_business(spark: SparkSession, root: str) -> DataFrame:
    """Per business, distinct comments and the share the saved model scores positive."""
    scored = sentiment_score(spark, root)
    comments = rev.distinct_reviews(Tables(spark, root).comments(), "comment_id").select(
        "comment_id", "business_id")
    joined = scored.join(comments, "comment_id").where(F.col("business_id").isNotNull())
    return joined.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(F.when(F.col("prediction").isNotNull(),
                     (F.col("prediction") == 1.0).cast("double"))).alias("positive_share"))


# --- comments ----------------------------------------------------------------

def comment_channel_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC week (starting Monday) and channel: distinct comments and the share
    of those with text that the saved model scores positive."""
    scored = sentiment_score(spark, root)
    comments = rev.distinct_reviews(Tables(spark, root).comments()).select(
        "comment_id", "received_at", "channel")
    week = F.date_trunc("week", utc_date("received_at").cast("timestamp")).cast("date")
    joined = scored.join(comments, "comment_id")
    return joined.groupBy(week.alias("week"), "channel").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(F.when(F.col("prediction").isNotNull(),
                     (F.col("prediction") == 1.0).cast("double"))).alias("positive_share"))


def comment_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct comments per UTC day and channel."""
    c = Tables(spark, root).comments()
    return (c.select(utc_date("received_at").alias("day"), "channel", "comment_id")
            .groupBy("day", "channel").agg(F.count_distinct("comment_id").alias("comments")))


# --- whole jobs --------------------------------------------------------------

def review_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job: publish the length report (upsert) and both top-word reports (replace); returns the published rows."""
    r = root.rstrip("/")
    return jobs.review_reports(spark, f"{r}/business.parquet", f"{r}/review.parquet",
                               f"{r}/lexicon.parquet", job_dir(spark, "review_reports", root),
                               input_format="parquet")


def incremental_length_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The length report refreshed batch by batch (one per UTC year), keeping running sums per key."""
    t = Tables(spark, root)
    return jobs.incremental_length_refresh(spark, t.business(), t.review(),
                                           job_dir(spark, "incremental_length", root))

def delivery_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Every yearly delivery taken in as it arrived, with an account of its records and the mean length after it."""
    t = Tables(spark, root)
    return deliveries.replay(spark, t.business(), t.review(), t.arrivals(), job_dir(spark, "delivery_replay", root))


# --- streams -----------------------------------------------------------------
# The table files are read as file streams; checkpoints and outputs live in a
# stable working folder, so a rerun resumes from the checkpoint.

def _stream_dirs(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    folder = job_dir(spark, f"streams/{name}", root)
    return f"{folder}/output", f"{folder}/checkpoint"


def streaming_length_report(spark: SparkSession, root: str) -> DataFrame:
    """The length report maintained by a stream over the review file."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, root, "length_report")
    return streams.run_length_report(spark, streams.review_stream(spark, f"{t.root}/review.parquet"),
                                     t.business(), out, ck)


def streaming_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon word counts maintained by a stream over the review file."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, root, "word_counts")
    return streams.run_word_counts(spark, streams.review_stream(spark, f"{t.root}/review.parquet"),
                                   t.business(), t.lexicon(), out, ck)


def streaming_comment_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each comment once, from a stream over the comment file."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, root, "comment_dedup")
    return streams.run_comment_dedup(
        spark, streams.comment_stream(spark, f"{t.root}/comments.parquet"), out, ck)


def streaming_comment_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Each comment scored once with the saved model, from a stream over the comment file."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, root, "comment_scoring")
    model = _saved_model(spark, root)
    return streams.run_comment_scoring(
        spark, streams.comment_stream(spark, f"{t.root}/comments.parquet"), model, out, ck)


def windowed_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct comments per hour window and channel, emitted once a window closes."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, root, "windowed_comment_counts")
    return streams.run_windowed_comment_counts(
        spark, streams.comment_stream(spark, f"{t.root}/comments.parquet"), out, ck)


def streaming_review_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The review table rebuilt by upserting each stream batch by review_id."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, root, "review_upsert")
    return streams.run_review_upsert(
        spark, streams.review_stream(spark, f"{t.root}/review.parquet"), out, ck)


def complaint_watch_job(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of comments about one business and the complaints in each, from a stream over the comment file."""
    t = Tables(spark, root)
    out, ck = _stream_dirs(spark, root, "complaint_watch")
    model = _saved_model(spark, root)
    return bursts.run_complaint_watch(spark, streams.comment_stream(spark, f"{t.root}/comments.parquet"), model, out, ck)
