"""Dealing rows with a common key into bins of bounded size, each worked on by one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is hot; there can't be as many such keys as this.
HOT = 4096


def bins(rows: DataFrame, key: str, member: str, amount: Column, most: int) -> DataFrame:
    """``rows`` dealt so that any two with equal ``key`` meet in a bin, and no bin holds much more than ``most``.

    A key with more than that is split into parts, and each two parts share a
    bin. Keys with a single row are left out, and so are all but one of the
    keys with the very same rows; ``member`` tells rows apart. Adds the column
    ``bin`` and drops the key.
    """
    sizes = (rows.groupBy(key).agg(F.count("*").alias("rows"), F.ceil(F.sum(amount) / most).alias("parts"),
                                   F.bit_xor(F.xxhash64(member)).alias("who"))
             .where("rows > 1").groupBy("who", "rows", "parts").agg(F.min(key).alias(key)))
    part = F.pmod(F.xxhash64(member), F.col("parts"))
    dealt = (rows.join(sizes, key).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("bin", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))))
    return dealt.drop(key, "who", "rows", "parts", "part", "other")


def join_counted(rows: DataFrame, table: DataFrame, key: list[str], count: str) -> DataFrame:
    """``rows`` joined to ``table``, which has each ``key`` once and in ``count`` how many of ``rows`` have it.

    Hot keys are few by definition: they are broadcast, and their rows stay
    where they are. All others meet in a shuffle.
    """
    hot = F.col(count) * HOT > rows.count()
    few = F.broadcast(table.where(hot))
    return rows.join(few, key).unionByName(
        rows.join(F.broadcast(table.where(hot).select(*key)), key, "left_anti").join(table.where(~hot), key))


def together(dealt: DataFrame) -> DataFrame:
    """The rows of each bin in one partition, one after another."""
    return dealt.repartition("bin").sortWithinPartitions("bin")


def whole_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a stream of rows sorted by ``bin`` so that no bin is split; each piece may hold many bins."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["bin"].to_numpy()
        last = int(np.searchsorted(ids, ids[-1]))
        if last or (held and held[-1]["bin"].iloc[-1] != ids[0]):
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
            batch = batch.iloc[last:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)
