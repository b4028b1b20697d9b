"""Sharding by Karmarkar-Karp differencing: shards of nearly equal bytes that never split a group.

Documents with equal text form an indivisible group. Groups large enough to
matter for the balance are placed one by one; the many small ones are first
gathered by hash into a fixed number of parcels, so that differencing works on
a few thousand sizes however large the corpus is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.text import read, settle
from reviewlens.operators.sizing import broadcast_if_bounded

PARCELS_PER_SHARD = 256
ROWS_PER_CELL = 20_000


def differencing(sizes: list[int], parts: int) -> list[int]:
    """The part (0 to ``parts`` - 1) of each size, by the largest differencing method.

    Each size starts as a partial partition with one filled part. The two with
    the largest spread are combined again and again, the fullest part of one
    with the emptiest of the other.
    """
    heap = [(-size, k, [(0, [])] * (parts - 1) + [(size, [k])]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, k, one), (_, _, two) = heapq.heappop(heap), heapq.heappop(heap)
        joined = []
        for (a, mine), (b, theirs) in zip(one, reversed(two)):
            longer, shorter = (mine, theirs) if len(mine) > len(theirs) else (theirs, mine)
            if shorter:
                longer.extend(shorter)
            joined.append((a + b, longer))
        joined.sort(key=lambda part: part[0])
        heapq.heappush(heap, (joined[0][0] - joined[-1][0], k, joined))
    found = [0] * len(sizes)
    for part, (_, members) in enumerate(heap[0][2] if heap else []):
        for k in members:
            found[k] = part
    return found


def shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    Rows of equal text share a shard. ``slot`` numbers the rows of each shard
    from 0 without gaps. An empty table gives an empty result, and repeated
    rows keep a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settle(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_group")))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parcels = shards * PARCELS_PER_SHARD
    # At most ``parcels`` groups can hold more than that share of all bytes.
    large = (rows.groupBy("text_group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > total / parcels)
             .select("text_group", F.col("text_group").cast("string").alias("own_parcel")))
    parcel = F.coalesce("own_parcel", F.format_string("p%d", F.pmod("text_group", F.lit(parcels))))
    rows = settle(rows.join(F.broadcast(large), "text_group", "left").select(
        "doc_id", "size", "text_crc32", parcel.alias("parcel")))
    # There are at most twice ``parcels`` of them, each with cells for its own number of rows.
    sizes = rows.groupBy("parcel").agg(F.sum("size"), F.count("*")).orderBy("parcel").collect()
    placed = F.broadcast(docs.sparkSession.createDataFrame(
        [(name, part, -(-n // ROWS_PER_CELL)) for (name, _, n), part in zip(sizes, differencing([r[1] for r in sizes], shards))],
        "parcel string, shard int, cells long"))
    rows = rows.join(placed, "parcel").withColumn("cell", F.pmod(F.xxhash64("doc_id"), "cells")).drop("cells")
    before = Window.partitionBy("shard").orderBy("parcel", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "parcel", "cell").agg(F.count("*").alias("n"))
              .select("parcel", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("parcel", "cell").orderBy("doc_id"))
    return (rows.withColumn("inside", inside).join(broadcast_if_bounded(starts)[0], ["parcel", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    return shard(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
