"""Business-side operators: the US restaurant catalogue and its breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.places import (
    CUISINES, RESTAURANT_TAG, US_STATES, first_match, has_tag, in_states, tags,
)

CATALOG_COLUMNS = ("business_id", "name", "city", "state", "avg_star", "category")


def filter_states(business: DataFrame, states: Sequence[str] = US_STATES) -> DataFrame:
    """Businesses whose state is exactly one of ``states``."""
    return business.where(in_states("state", states))


def filter_restaurants(business: DataFrame, tag: str = RESTAURANT_TAG) -> DataFrame:
    """Businesses whose categories contain ``tag`` (case-sensitive)."""
    return business.where(has_tag("categories", tag))


def tag_cuisine(business: DataFrame, cuisines=CUISINES, column: str = "category") -> DataFrame:
    """Add ``category``: the first cuisine of ``cuisines`` found in categories."""
    return business.withColumn(column, first_match("categories", cuisines))


def restaurant_catalog(business: DataFrame, states: Sequence[str] = US_STATES,
                       cuisines=CUISINES) -> DataFrame:
    """US restaurants, each tagged with exactly one cuisine.

    Keeps businesses in ``states`` whose categories contain ``Restaurants``
    and name one of ``cuisines``; business ``stars`` becomes ``avg_star`` and
    the raw categories string is dropped. A map-only plan: filters reach the
    scan and no shuffle is needed.
    """
    tagged = tag_cuisine(filter_restaurants(filter_states(business, states)), cuisines)
    return (tagged.where(F.col("category").isNotNull())
            .select("business_id", "name", "city", "state",
                    F.col("stars").alias("avg_star"), "category"))


def filter_cuisines(catalog: DataFrame, cuisines: Sequence[str]) -> DataFrame:
    """Catalogue rows whose category is one of ``cuisines``."""
    return catalog.where(F.col("category").isin(list(cuisines)))


def with_row_id(df: DataFrame, name: str = "index") -> DataFrame:
    """Add a unique, non-null 64-bit id; not consecutive, not stable across runs.

    Add it last: a non-deterministic column blocks filter push-down below it.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def business_tags(business: DataFrame, sep: str = ",") -> DataFrame:
    """One row per distinct (business_id, tag) of the categories strings."""
    return (business.select("business_id", F.explode(tags("categories", sep)).alias("tag"))
            .distinct())


def catalog_drop_reasons(business: DataFrame, states: Sequence[str] = US_STATES,
                         cuisines=CUISINES) -> DataFrame:
    """Counts of business rows per outcome: kept, or the first reason dropped."""
    reason = (F.when(~F.coalesce(in_states("state", states), F.lit(False)), F.lit("state"))
              .when(~F.coalesce(has_tag("categories"), F.lit(False)), F.lit("not_restaurant"))
              .when(first_match("categories", cuisines).isNull(), F.lit("no_cuisine"))
              .otherwise(F.lit("kept")))
    return business.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("businesses"))


def state_cuisine_counts(catalog: DataFrame) -> DataFrame:
    """Catalogue restaurants per (state, category)."""
    return catalog.groupBy("state", "category").agg(F.count(F.lit(1)).alias("restaurants"))


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def opening_days(catalog_with_hours: DataFrame) -> DataFrame:
    """One row per (business, weekday) with opening hours listed for that day."""
    pairs = F.array(*[F.struct(F.lit(d).alias("weekday"), F.col(f"hours.{d}").alias("open"))
                      for d in WEEKDAYS])
    return (catalog_with_hours.select("business_id", "state", F.explode(pairs).alias("d"))
            .where(F.col("d.open").isNotNull())
            .select("business_id", "state", F.col("d.weekday").alias("weekday")))


def hours_coverage(business: DataFrame) -> DataFrame:
    """Per state and weekday: catalogue restaurants, and how many list hours that day.

    Restaurants without any hours count in ``restaurants`` but never as open.
    """
    # The catalogue rule applied to the business rows themselves, keeping the
    # hours struct: one scan, no self-join.
    with_hours = (tag_cuisine(filter_restaurants(filter_states(business)))
                  .where(F.col("category").isNotNull())
                  .select("business_id", "state", "hours"))
    per_state = with_hours.groupBy("state").agg(F.count(F.lit(1)).alias("restaurants"))
    days = F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("weekday")
    grid = per_state.select("state", "restaurants", days)
    open_counts = opening_days(with_hours).groupBy("state", "weekday").agg(
        F.count(F.lit(1)).alias("open"))
    out = grid.join(open_counts, ["state", "weekday"], "left")
    return out.select("state", "weekday", "restaurants",
                      F.coalesce("open", F.lit(0).cast("bigint")).alias("open"))
