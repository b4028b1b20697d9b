"""What a restaurant's guests tell about it through their other reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.reviews import catalog_side, restaurant_review_rows
from reviewlens.operators.sizing import broadcast_if_bounded, bounded_rows, effective_bound
from reviewlens.session import shared_dir

FAIR_RATING = "business_id string, ratings bigint, mean_review_star double, fair_rating double"


def also_liked(business: DataFrame, review: DataFrame, most: int = 5, likes_per_part: int = 1000) -> DataFrame:
    """For each restaurant the ``most`` others that share most of its fans, ties by id.

    A fan rated the restaurant above three stars at least once. Similarity is
    the number of shared fans over the number of guests who are fans of either.
    The restaurants one guest likes are paired in parts of about
    ``likes_per_part``, so a guest who likes very many is spread over tasks.
    """
    catalog, _ = catalog_side(business)
    fans = (review.where((F.col("stars") > 3) & F.col("user_id").isNotNull()).select("user_id", "business_id")
            .join(catalog.select("business_id"), "business_id").distinct())
    counts = fans.groupBy("business_id").agg(F.count("*").alias("fans"))
    likes = fans.withColumn("likes", F.count("*").over(Window.partitionBy("user_id"))).where(F.col("likes") > 1)
    parts = F.ceil(F.col("likes") / likes_per_part).cast("int")
    one = likes.select("user_id", F.pmod(F.hash("business_id"), parts).alias("part"), F.col("business_id").alias("one"))
    other = likes.select("user_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("business_id").alias("other"))
    shared = one.join(other, ["user_id", "part"]).where(F.col("one") < F.col("other")).groupBy("one", "other").agg(F.count("*").alias("shared_fans"))

    counts, _ = broadcast_if_bounded(counts)
    similar = (shared.join(counts.select(F.col("business_id").alias("one"), F.col("fans").alias("one_fans")), "one")
               .join(counts.select(F.col("business_id").alias("other"), F.col("fans").alias("other_fans")), "other")
               .withColumn("similarity", F.col("shared_fans") / (F.col("one_fans") + F.col("other_fans") - F.col("shared_fans"))))
    both_ways = F.explode(F.array(F.struct(F.col("one").alias("business_id"), F.col("other").alias("other_id")),
                                  F.struct(F.col("other").alias("business_id"), F.col("one").alias("other_id"))))
    best = Window.partitionBy("business_id").orderBy(F.desc("similarity"), "other_id")
    return (similar.select(both_ways.alias("pair"), "shared_fans", "similarity").select("pair.*", "shared_fans", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("business_id", "rank", "other_id", "shared_fans", "similarity"))


def fair_ratings(business: DataFrame, review: DataFrame, caution: float = 5.0, tolerance: float = 1e-4) -> DataFrame:
    """Each restaurant's rating, corrected for strict or generous guests and for few ratings.

    A rating is taken as the overall mean plus one number for the guest and one
    for the restaurant. They minimise the squared errors plus ``caution`` times
    their own squares. The guests' numbers follow from the restaurants', so only
    the latter are searched, by conjugate gradients: each step passes once over
    the guests' ratings. No result is farther than ``tolerance`` from the exact
    one, as the errors are at most the remaining imbalance over ``caution``.
    """
    spark = review.sparkSession
    shared_dir(spark)
    rated = restaurant_review_rows(business, review.where(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)), ["user_id", "stars"])
    visits = rated.groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars")).checkpoint()
    mean = visits.agg(F.sum("stars") / F.sum("n")).first()[0]
    if mean is None:
        return spark.createDataFrame([], FAIR_RATING)

    guest = Window.partitionBy("user_id")
    surplus = F.col("stars") - mean * F.col("n")
    visits = visits.select("user_id", "business_id", "n", "stars", surplus.alias("surplus"), (F.sum("n").over(guest) + caution).alias("guest_weight"),
                           F.sum(surplus).over(guest).alias("guest_surplus")).persist()
    try:
        state = visits.groupBy("business_id").agg(
            F.sum("n").alias("ratings"), F.sum("stars").alias("stars"),
            (F.sum("n") + caution - F.sum(F.col("n") * F.col("n") / F.col("guest_weight"))).alias("scale"),
            F.sum(F.col("surplus") - F.col("n") * F.col("guest_surplus") / F.col("guest_weight")).alias("left"))
        state = state.select("*", F.lit(0.0).alias("number"), (F.col("left") / F.col("scale")).alias("step")).checkpoint()
        small = bounded_rows(state, effective_bound(state, None))
        imbalance = F.sum(F.col("left") * F.col("left")), F.sum(F.col("left") * F.col("left") / F.col("scale"))
        squares, scaled = state.agg(*imbalance).first()
        while squares > (caution * tolerance) ** 2:
            steps = state.select("business_id", "step")
            shared = (visits.join(F.broadcast(steps) if small else steps, "business_id")
                      .select("business_id", (F.col("n") * F.sum(F.col("n") * F.col("step")).over(guest) / F.col("guest_weight")).alias("by_guests"))
                      .groupBy("business_id").agg(F.sum("by_guests").alias("by_guests")))
            state = state.join(shared, "business_id").withColumn("effect", (F.col("ratings") + caution) * F.col("step") - F.col("by_guests")).drop("by_guests").checkpoint()
            length = scaled / state.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
            state = state.withColumns({"number": F.col("number") + length * F.col("step"), "left": F.col("left") - length * F.col("effect")}).drop("effect")
            before = scaled
            squares, scaled = state.agg(*imbalance).first()
            state = state.withColumn("step", F.col("left") / F.col("scale") + scaled / before * F.col("step"))
    finally:
        visits.unpersist()
    return state.select("business_id", "ratings", (F.col("stars") / F.col("ratings")).alias("mean_review_star"), (mean + F.col("number")).alias("fair_rating"))
