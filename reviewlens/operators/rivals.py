"""Nearest restaurants of the same cuisine."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.catalog import filter_restaurants, filter_states, tag_cuisine
from reviewlens.session import shared_dir

EARTH_RADIUS_KM = 6371.0
#: Edges of the search cubes in km, each tried only for restaurants that the smaller ones leave without enough rivals.
#: The last one exceeds the Earth's diameter, so its neighbourhood holds every restaurant.
CUBE_EDGES_KM = (1, 4, 16, 64, 256, 1024, 4096, 16384)
ROUNDING_KM = 0.001


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Distance on the sphere between two places given in degrees, rounded to metres."""
    a, b = F.radians(lat1), F.radians(lat2)
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord))), 3)


def open_restaurants(business: DataFrame) -> DataFrame:
    """Catalogue restaurants that are open and have a valid position, with that position also as a point in space."""
    placed = business.where((F.col("is_open") == 1) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return tag_cuisine(filter_restaurants(filter_states(placed))).where(F.col("category").isNotNull()).select(
        "business_id", "category", F.col("stars").alias("avg_star"), "latitude", "longitude",
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"), (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS_KM * F.sin(lat)).alias("z"))


def nearest_rivals(business: DataFrame, nearest: int = 5) -> DataFrame:
    """The ``nearest`` open restaurants of the same cuisine around each open restaurant, ties by id.

    A restaurant is compared with those in its own cube of space and the 26
    around it. Whatever lies outside them is farther away than one edge, so it
    is done once enough rivals are nearer than that; the others go on to larger
    cubes. Cubes have no seam at the poles or at longitude 180. Of the
    restaurants at one spot only the first few ids can be among anyone's
    nearest, so a crowded spot costs no more than others.
    """
    shared_dir(business.sparkSession)
    seekers = open_restaurants(business).checkpoint()
    spot = Window.partitionBy("category", "latitude", "longitude").orderBy("business_id")
    rivals = seekers.withColumn("at_spot", F.row_number().over(spot)).where(F.col("at_spot") <= nearest + 1).select(
        "category", F.col("business_id").alias("rival_id"), F.col("avg_star").alias("rival_star"),
        F.col("latitude").alias("rival_latitude"), F.col("longitude").alias("rival_longitude"), "x", "y", "z").checkpoint()
    closest = Window.partitionBy("business_id").orderBy("distance_km", "rival_id")
    steps = F.array(*[F.struct(*[F.lit(s).alias(axis) for s, axis in zip(step, "xyz")]) for step in itertools.product((-1, 0, 1), repeat=3)])
    found = []
    for edge in CUBE_EDGES_KM:
        last = edge == CUBE_EDGES_KM[-1]
        cube = {axis: F.floor(F.col(axis) / edge) for axis in "xyz"}
        around = seekers.withColumn("step", F.explode(steps)).select(
            "business_id", "category", "avg_star", "latitude", "longitude", *[(cube[a] + F.col(f"step.{a}")).alias(f"cube_{a}") for a in "xyz"])
        there = rivals.select("category", "rival_id", "rival_star", "rival_latitude", "rival_longitude", *[cube[a].alias(f"cube_{a}") for a in "xyz"])
        pairs = around.join(there, ["category", "cube_x", "cube_y", "cube_z"]).where(F.col("business_id") != F.col("rival_id")).select(
            "business_id", "rival_id", great_circle_km("latitude", "longitude", "rival_latitude", "rival_longitude").alias("distance_km"),
            (F.col("avg_star") - F.col("rival_star")).alias("rating_gap"))
        if not last:
            pairs = pairs.where(F.col("distance_km") < edge - ROUNDING_KM)
        ranked = pairs.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= nearest).checkpoint()
        if last:
            found.append(ranked)
            break
        done = ranked.where(F.col("rank") == nearest).select("business_id")
        found.append(ranked.join(done, "business_id", "left_semi"))
        seekers = seekers.join(done, "business_id", "left_anti").checkpoint()
        if seekers.isEmpty():
            break
    everyone = found[0]
    for part in found[1:]:
        everyone = everyone.unionByName(part)
    return everyone.select("business_id", "rank", "rival_id", "distance_km", "rating_gap")
