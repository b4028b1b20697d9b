"""Aggregate reports over restaurant reviews: lengths, volumes and ratings.

Each report first reduces a review to the few narrow columns it needs (the
cleaned length rather than the text), so the de-duplication shuffle carries
bytes per review instead of the text, and every aggregate is partial on the
map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.calendar import utc_date, utc_month, utc_year
from reviewlens.functions.ratings import rating_polarity
from reviewlens.functions.text import cleaned_length
from reviewlens.operators.catalog import restaurant_catalog
from reviewlens.operators.reviews import catalog_side, restaurant_review_rows
from reviewlens.operators.sizing import broadcast_if_bounded
from reviewlens.operators.topk import top_k_per_group


def review_lengths(business: DataFrame, review: DataFrame,
                   max_broadcast_rows: int | None = None) -> DataFrame:
    """Distinct restaurant reviews as ``review_id, business_id, review_star, length,
    avg_star, category``; ``length`` is the cleaned length (null for null text)."""
    return restaurant_review_rows(
        business, review,
        [F.col("stars").alias("review_star"), cleaned_length("text").alias("length")],
        max_broadcast_rows)


def average_length(rows: DataFrame, by: Sequence[str] = ("review_star", "category")) -> DataFrame:
    """Mean cleaned length per group over rows with a non-null ``review_star``.

    Null lengths are ignored; a group whose lengths are all null gets null.
    Grouping by star alone averages over reviews, not over per-cuisine means.
    """
    return (rows.where(F.col("review_star").isNotNull())
            .groupBy(*by).agg(F.avg("length").alias("average_text_length")))


def length_by_star_cuisine(business: DataFrame, review: DataFrame) -> DataFrame:
    """Average cleaned review length per (review_star, category)."""
    return average_length(review_lengths(business, review))


def length_by_star(business: DataFrame, review: DataFrame) -> DataFrame:
    """Average cleaned review length per review_star over all cuisines."""
    return average_length(review_lengths(business, review), ["review_star"])


def length_histogram(business: DataFrame, review: DataFrame, width: int = 100) -> DataFrame:
    """Reviews per (review_star, length bucket of ``width`` characters)."""
    # Filtered by the text: a filter by its length would clean every text once more.
    rows = review_lengths(business, review.where(F.col("stars").isNotNull() & F.col("text").isNotNull()))
    bucket = (F.floor(F.col("length") / width) * width).cast("bigint")
    return rows.groupBy("review_star", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("reviews"))


def monthly_review_volume(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per (UTC month of date, category): reviews, mean stars, mean cleaned length."""
    rows = restaurant_review_rows(
        business, review,
        [F.col("stars").alias("review_star"), cleaned_length("text").alias("length"),
         utc_month("date").alias("month")])
    return rows.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_star").alias("mean_review_star"),
        F.avg("length").alias("mean_length"))


def cuisine_polarity_share(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per cuisine, the shares of reviews rated positive, negative and neither."""
    rows = restaurant_review_rows(business, review,
                                  [rating_polarity("stars").alias("polarity")])
    n = F.count(F.lit(1))
    return rows.groupBy("category").agg(
        n.alias("reviews"),
        (F.count_if(F.col("polarity") == "positive") / n).alias("positive_share"),
        (F.count_if(F.col("polarity") == "negative") / n).alias("negative_share"),
        (F.count_if(F.col("polarity").isNull()) / n).alias("neutral_share"))


def cuisine_star_summary(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per cuisine: restaurants, reviews, mean review stars, mean business stars.

    Both sides are aggregated to one row per cuisine before they meet, so the
    final join is between two tiny tables.
    """
    catalog = restaurant_catalog(business)
    per_cuisine = catalog.groupBy("category").agg(
        F.count(F.lit(1)).alias("restaurants"), F.avg("avg_star").alias("mean_avg_star"))
    rows = restaurant_review_rows(business, review, [F.col("stars").alias("review_star")])
    reviewed = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_star").alias("mean_review_star"))
    out = per_cuisine.join(reviewed, "category", "left")
    return out.select("category", "restaurants",
                      F.coalesce("reviews", F.lit(0).cast("bigint")).alias("reviews"),
                      "mean_review_star", "mean_avg_star")


def top_restaurants_by_reviews(business: DataFrame, review: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` catalogue restaurants with the most distinct reviews.

    Counting is a partial aggregate per business, so a very popular business
    costs no more than any other; the top-k needs no global sort.
    """
    rows = restaurant_review_rows(business, review)
    counts = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    top = counts.orderBy(F.desc("reviews"), F.asc("business_id")).limit(k)
    names = restaurant_catalog(business).select("business_id", "name", "category")
    ranked = top.join(names, "business_id")
    # The window spans at most k rows.
    w = Window.orderBy(F.desc("reviews"), F.asc("business_id"))
    return ranked.select(F.row_number().over(w).alias("rank"), "business_id", "name",
                         "category", "reviews")


def avg_star_vs_review_star(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per restaurant: published mean rating against the mean of its review stars."""
    rows = restaurant_review_rows(business, review, [F.col("stars").alias("review_star")])
    return (rows.where(F.col("review_star").isNotNull())
            .groupBy("business_id", "avg_star")
            .agg(F.count(F.lit(1)).alias("rated_reviews"),
                 F.avg("review_star").alias("mean_review_star"))
            .withColumn("difference", F.col("avg_star") - F.col("mean_review_star")))


def approx_distinct_reviewers_by_cuisine(business: DataFrame, review: DataFrame,
                                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct review authors per cuisine.

    No de-duplication is needed: copies of a review share their author, and a
    sketch ignores repeats. Sketch buffers merge map-side, so a cuisine with
    most of the reviews is no hot spot.
    """
    cat, _ = catalog_side(business)
    rows = review.select("business_id", "user_id").join(cat.select("business_id", "category"),
                                                       "business_id")
    return rows.groupBy("category").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("reviewers"))


def approx_length_quantiles(business: DataFrame, review: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of cleaned length per cuisine."""
    rows = review_lengths(business, review.where(F.col("text").isNotNull()))
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return (rows.groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def reviewer_activity(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per author of restaurant reviews: reviews, mean stars, cuisines, first and last date.

    A partial aggregate per author, so very active authors cost no more than
    others; the distinct cuisine count goes through (author, cuisine) first.
    """
    rows = restaurant_review_rows(business, review,
                                  ["user_id", F.col("stars").alias("review_star"), "date"])
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_star").alias("mean_review_star"),
        F.count_distinct("category").alias("cuisines"),
        F.min("date").alias("first_review"),
        F.max("date").alias("last_review"))


def review_vote_leaders(business: DataFrame, review: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` restaurant reviews with the most 'useful' votes per cuisine.

    Ties by review_id. Ranked in two salted stages, so a cuisine holding most
    reviews never lands in a single task.
    """
    rows = restaurant_review_rows(business, review, ["useful"])
    top = top_k_per_group(rows, ["category"], [F.col("useful").desc()], k, "review_id")
    return top.select("category", F.col("rank").cast("int"), "review_id", "business_id", "useful")


def restaurant_rating_history(business: DataFrame, review: DataFrame) -> DataFrame:
    """Mean review stars per restaurant and UTC year, and the change since its latest earlier year with reviews."""
    rows = restaurant_review_rows(business, review, [F.col("stars").alias("review_star"), utc_year("date").alias("year")])
    years = rows.where(F.col("review_star").isNotNull()).groupBy("business_id", "year").agg(
        F.count("*").alias("rated_reviews"), F.avg("review_star").alias("mean_review_star"))
    before = F.lag("mean_review_star").over(Window.partitionBy("business_id").orderBy("year"))
    return years.withColumn("change", F.col("mean_review_star") - before)


def late_review_share(review: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per UTC month of first arrival: reviews, and the share dated before one that arrived strictly earlier.

    The latest date so far is a running maximum over the moments of arrival,
    taken within each day and over the days, so no task sorts all of them.
    """
    first = arrivals.groupBy("review_id").agg(F.min("arrived_at").alias("arrived_at"))
    rows = review.select("review_id", "date").distinct().join(first, "review_id")
    moments = rows.groupBy(utc_date("arrived_at").alias("day"), "arrived_at").agg(F.max("date").alias("latest"))
    so_far = lambda window: F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    days = moments.groupBy("day").agg(F.max("latest").alias("latest")).select(
        "day", so_far(Window.orderBy("day")).alias("days_before"))
    known = moments.withColumn("same_day", so_far(Window.partitionBy("day").orderBy("arrived_at"))).join(
        days, "day").select("arrived_at", F.greatest("same_day", "days_before").alias("latest_before"))
    late = F.coalesce(F.col("date") < F.col("latest_before"), F.lit(False))
    return (rows.join(broadcast_if_bounded(known)[0], "arrived_at").groupBy(utc_month("arrived_at").alias("month"))
            .agg(F.count("*").alias("reviews"), F.avg(late.cast("double")).alias("late_share")))
