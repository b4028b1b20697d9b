"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text import settle


def _star(links: DataFrame, up: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: those above the node, or those below with itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if up else links
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a")
    if up:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (a, b); a component is named by its smallest node.

    Each round of large and small stars about halves the distance to the
    smallest node; it ends when the links no longer change. Nodes' links are
    joined to one minimum per node, never gathered.
    """
    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.crc32(F.concat_ws("-", "a", "b")))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark, links = now, settle(_star(_star(links, up=True), up=False))
