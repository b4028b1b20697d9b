"""What a dashboard shows: restaurant cards, totals for any choice, guests of any span, and ratings at a moment."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.calendar import utc_month, utc_year
from reviewlens.functions.ratings import NEGATIVE, POSITIVE
from reviewlens.operators.catalog import restaurant_catalog
from reviewlens.operators.lexicon import exclude_generic, hits_with_context, top_per_group, word_counts
from reviewlens.operators.reviews import catalog_side, distinct_reviews, restaurant_review_rows
from reviewlens.operators.running import with_earlier
from reviewlens.operators.sizing import broadcast_if_bounded

CHOICES = ("state", "category", "year")
#: Base-2 logarithm of a guest sketch's size; its standard error is about 1%.
SKETCH_SIZE = 13


def restaurant_cards(business: DataFrame, review: DataFrame, lexicon: DataFrame, k: int = 5) -> DataFrame:
    """One row per catalogue restaurant: reviews, mean stars, latest review, and the ``k`` top praise and complaint words.

    Reviews and word hits are added up per restaurant before they meet the
    catalogue, so the most popular restaurant costs no more than others.
    """
    reviewed = restaurant_review_rows(business, review, [F.col("stars").alias("review_star"), "date"]).groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.avg("review_star").alias("mean_review_star"), F.max("date").alias("last_review"))
    counts = exclude_generic(word_counts(hits_with_context(business, review, lexicon, context=["business_id"]), ["business_id"]))
    top = top_per_group(counts, ["business_id", "polarity"], k)
    ranked = lambda polarity: F.transform(F.array_sort(F.collect_list(
        F.when(F.col("polarity") == polarity, F.struct("rank", "word")))), lambda r: r["word"])
    words = top.groupBy("business_id").agg(ranked(POSITIVE).alias("praise_words"), ranked(NEGATIVE).alias("complaint_words"))
    none = F.array().cast("array<string>")
    cards = restaurant_catalog(business).join(reviewed, "business_id", "left").join(words, "business_id", "left")
    return cards.select("business_id", "name", "state", "city", "category", "avg_star",
                        F.coalesce("reviews", F.lit(0).cast("long")).alias("reviews"), "mean_review_star", "last_review",
                        F.coalesce("praise_words", none).alias("praise_words"), F.coalesce("complaint_words", none).alias("complaint_words"))


def review_volume_totals(business: DataFrame, review: DataFrame) -> DataFrame:
    """Reviews, guests and mean stars for each choice of state, cuisine and year, where null stands for all.

    Reviews are first added up per guest within each choice, so guests are
    counted by rows and no set of them is held for a total.
    """
    catalog, _ = broadcast_if_bounded(restaurant_catalog(business).select("business_id", "state", "category"))
    rows = distinct_reviews(review.select("review_id", "business_id", "user_id", "stars", utc_year("date").alias("year"))).join(
        catalog, "business_id")
    sums = [F.sum("n").alias("n"), F.sum("stars").alias("stars"), F.sum("rated").alias("rated")]
    finest = rows.groupBy(*CHOICES, "user_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars"), F.count("stars").alias("rated"))
    sets = [[*chosen, "user_id"] for size in range(len(CHOICES) + 1) for chosen in combinations(CHOICES, size)]
    guests = finest.groupingSets(sets, *CHOICES, "user_id").agg(*sums)
    return guests.groupBy(*CHOICES).agg(F.count("*").alias("reviewers"), *sums).select(
        *CHOICES, F.col("n").alias("reviews"), "reviewers", F.expr("stars / nullif(rated, 0)").alias("mean_review_star"))


def add_guest_sketches(business: DataFrame, review: DataFrame, folder: str) -> None:
    """Store a sketch of the guests of each month with reviews in ``review``.

    Sketches of later reviews are stored beside the earlier ones. Guests that
    are already in a month's sketch change nothing, so reviews may be added again.
    """
    catalog, _ = catalog_side(business)
    rows = review.select("business_id", "user_id", utc_month("date").alias("month")).join(catalog.select("business_id"), "business_id", "left_semi")
    rows.groupBy("month").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("guests")).write.mode("append").parquet(folder)


def reviewers_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """The estimated number of guests from any month with reviews to any later one, from the stored sketches alone."""
    months = (spark.read.schema("month string, guests binary").parquet(folder)
              .groupBy("month").agg(F.hll_union_agg("guests").alias("guests")))
    # There are as many rows as months, and each gets the months before it.
    starts = months.withColumn("so_far", F.collect_list("month").over(Window.orderBy("month"))).withColumn("first_month", F.explode("so_far"))
    so_far = Window.partitionBy("first_month").orderBy("month")
    return starts.select("first_month", F.col("month").alias("last_month"),
                         F.hll_sketch_estimate(F.hll_union_agg("guests").over(so_far)).cast("double").alias("reviewers"))


def rating_at_writing(business: DataFrame, review: DataFrame, comments: DataFrame) -> DataFrame:
    """Each restaurant review and comment with its restaurant's number of ratings and mean rating just before it."""
    reviews = restaurant_review_rows(business, review, [F.col("date").alias("written_at"), F.col("stars").alias("review_star")]).select(
        F.lit("review").alias("source"), F.col("review_id").alias("id"), "business_id", "written_at", "review_star")
    catalog, _ = catalog_side(business)
    received = (comments.select("comment_id", "business_id", "received_at").distinct().join(catalog.select("business_id"), "business_id", "left_semi")
                .select(F.lit("comment").alias("source"), F.col("comment_id").cast("string").alias("id"), "business_id",
                        F.col("received_at").alias("written_at"), F.lit(None).cast("double").alias("review_star")))
    messages = reviews.unionByName(received).withColumn("ratings", F.col("review_star").isNotNull().cast("long"))
    dated = with_earlier(messages, "business_id", "written_at", sums=["ratings", "review_star"])
    return dated.select("source", "id", "business_id", "written_at", "review_star", F.col("earlier_ratings"),
                        F.expr("earlier_review_star / nullif(earlier_ratings, 0)").alias("rating"))
