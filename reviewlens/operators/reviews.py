"""Review-side operators: de-duplication, the catalogue join and data checks.

Review records may be re-delivered as identical copies, so every report
counts each ``review_id`` once. Copies are collapsed by a hash aggregate over
the projected columns, hash-partitioned with the review id among its keys so
the work spreads evenly, with a map-side partial step; wide columns such as
the text are reduced to narrow derived columns before any shuffle when a
report does not need the text itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.catalog import restaurant_catalog
from reviewlens.operators.sizing import broadcast_if_bounded

REVIEW_COLUMNS = ("review_id", "business_id", "user_id", "review_star", "avg_star",
                  "category", "text", "date")


def distinct_reviews(review: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per ``key``.

    Rows sharing a key are identical re-delivered copies, so collapsing equal
    rows collapses the key. ``distinct`` plans as a hash aggregate on the
    (narrow, already projected) columns; de-duplicating on the key alone
    would keep ``first`` of every string column and fall back to a sort.
    """
    return review.distinct()


def one_copy_each(review: DataFrame) -> DataFrame:
    """One row per review, moving only the texts of re-delivered ones.

    The repeated ids are found first; all other rows stay where they are read.
    """
    repeated, _ = broadcast_if_bounded(review_duplicates(review).select("review_id"))
    return review.join(repeated, "review_id", "left_anti").unionByName(
        distinct_reviews(review.join(repeated, "review_id", "left_semi")))


def restaurant_texts(business: DataFrame, review: DataFrame) -> DataFrame:
    """``review_id, category, stars, text`` of each restaurant review with text."""
    rows = one_copy_each(review.select("review_id", "business_id", "stars", "text").where(F.col("text").isNotNull()))
    catalog, _ = catalog_side(business)
    return rows.join(catalog.select("business_id", "category"), "business_id").select("review_id", "category", "stars", "text")


def catalog_side(business: DataFrame, max_broadcast_rows: int | None = None):
    """The catalogue's join columns, broadcast when proven small.

    Returns ``(catalog, broadcast)``. Beyond the bound the join is a shuffle
    join; adaptive execution then splits the partitions of very popular
    businesses.
    """
    cat = restaurant_catalog(business).select("business_id", "avg_star", "category")
    return broadcast_if_bounded(cat, max_broadcast_rows)


def restaurant_review_rows(business: DataFrame, review: DataFrame,
                           columns: Sequence[Column | str] = (),
                           max_broadcast_rows: int | None = None) -> DataFrame:
    """Distinct reviews of catalogue restaurants with narrow derived columns.

    ``columns`` are expressions over the raw review row, evaluated before the
    join and the de-duplication so that only they travel through shuffles.
    With a broadcast catalogue the join is map-side and copies collapse in
    the one shuffle after it. Otherwise copies collapse first (map-side
    partial aggregate, then a shuffle spread by review), so the shuffle join
    on business_id moves each review once.
    Output: ``review_id, business_id, *columns, avg_star, category``.
    """
    cat, small = catalog_side(business, max_broadcast_rows)
    narrow = review.select("review_id", "business_id", *columns)
    if small:
        return distinct_reviews(narrow.join(cat, "business_id"))
    return distinct_reviews(narrow).join(cat, "business_id")


def restaurant_reviews(business: DataFrame, review: DataFrame,
                       max_broadcast_rows: int | None = None) -> DataFrame:
    """Reviews of catalogue restaurants with the restaurant's cuisine and rating."""
    rows = restaurant_review_rows(
        business, review,
        ["user_id", F.col("stars").alias("review_star"), "text", "date"],
        max_broadcast_rows)
    return rows.select(*REVIEW_COLUMNS)


def review_duplicates(review: DataFrame) -> DataFrame:
    """review_ids delivered more than once, with their number of rows."""
    return (review.groupBy("review_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_reviews(business: DataFrame, review: DataFrame) -> DataFrame:
    """Reviews naming a business absent from ``business``, counted per business_id."""
    known = business.select("business_id")
    return (review.select("business_id", "review_id")
            .join(known, "business_id", "left_anti")
            .groupBy("business_id").agg(F.count_distinct("review_id").alias("reviews")))


def review_count_check(business: DataFrame, review: DataFrame) -> DataFrame:
    """Listed review_count against distinct delivered reviews, per business."""
    counted = (review.select("business_id", "review_id").distinct()
               .groupBy("business_id").agg(F.count(F.lit(1)).alias("counted")))
    out = business.select("business_id", F.col("review_count").alias("listed")).join(
        counted, "business_id", "left")
    counted_col = F.coalesce(F.col("counted"), F.lit(0).cast("bigint"))
    return out.select("business_id", "listed", counted_col.alias("counted"),
                      (F.col("listed") - counted_col).alias("difference"))


def smallest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-null values of the string column ``key``.

    Each partition first keeps only its own ``n`` smallest distinct values
    (Arrow batches, in the tasks), so at most ``n`` values per partition reach
    the final distinct and top-k instead of every key of the table. Python
    string order equals Spark's binary order for UTF-8 text.
    """
    def local_smallest(batches):
        best: list[str] = []
        for pdf in batches:
            values = set(pdf[key].dropna().tolist())
            best = heapq.nsmallest(n, values.union(best))
        yield pd.DataFrame({key: best}, dtype=object)

    column = df.select(key)
    local = column.mapInPandas(local_smallest, column.schema)
    return local.distinct().orderBy(key).limit(n)


def review_sample(review: DataFrame, n: int = 10, order_by: str = "review_id") -> DataFrame:
    """The first ``n`` distinct reviews in ``order_by`` order.

    Picks the ``n`` smallest distinct keys (see :func:`smallest_keys`), then
    fetches their rows with a broadcast of those ``n`` keys and collapses
    copies.
    """
    keys = smallest_keys(review, order_by, n)
    rows = distinct_reviews(review.join(F.broadcast(keys), order_by, "left_semi"), order_by)
    return rows.orderBy(order_by)
