"""Salted top-k per group equals a plain window ranking, also with a dominant group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlens.operators.topk import top_k_per_group


def test_salted_top_k_matches_plain_ranking(spark):
    # One group holds most rows, many ties on the score.
    rows = [("hot", f"r{i:04d}", i % 7) for i in range(600)] + [("cold", f"c{i}", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id string, score int")
    got = top_k_per_group(df, ["g"], [F.col("score").desc()], 5, "id", salt_buckets=16)
    w = Window.partitionBy("g").orderBy(F.col("score").desc(), F.col("id"))
    want = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    assert sorted(map(tuple, got.select("g", "id", "score", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "id", "score", "rank").collect()))


def test_smallest_keys_with_copies_and_nulls(spark):
    from reviewlens.operators.reviews import smallest_keys
    # A key repeated many times, nulls and keys spread over partitions.
    rows = [("k05",)] * 500 + [(None,)] * 20 + [(f"k{i:02d}",) for i in range(40, 0, -1)]
    df = spark.createDataFrame(rows, "id string").repartition(7)
    got = [r.id for r in smallest_keys(df, "id", 10).collect()]
    assert got == [f"k{i:02d}" for i in range(1, 11)]
