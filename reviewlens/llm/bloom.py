"""Blocked Bloom filter over 64-bit hashes: built by Spark, tested in numpy.

A key sets one bit in each of the eight 64-bit words of its block, so a test
touches one cache line. The filter never takes more than ``MAX_BLOCKS`` * 64
bytes however many keys it holds; with more keys it only passes more rows that
the exact join after it has to drop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
MAX_BLOCKS = 1 << 17
KEYS_PER_BLOCK = 32


class BlockedBloom:
    """``words[block, k]``: the eight words of each block."""

    def __init__(self, words: np.ndarray):
        self.words = words.reshape(-1, WORDS)

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> BlockedBloom:
        """The filter of all values of the long ``column``; nulls are left out."""
        hashes = keys.select(F.col(column).alias("h")).where("h is not null")
        blocks = min(MAX_BLOCKS, 1 << (hashes.count() // KEYS_PER_BLOCK).bit_length())
        bits = hashes.select("h", F.explode(F.sequence(F.lit(0), F.lit(WORDS - 1))).alias("k")).selectExpr(
            f"(h & {blocks - 1}) * {WORDS} + k as word",
            "shiftleft(1L, cast(shiftrightunsigned(h, 16 + 6 * k) & 63 as int)) as bit")
        words = np.zeros(blocks * WORDS, dtype=np.int64)
        for word, value in bits.groupBy("word").agg(F.bit_or("bit")).collect():
            words[word] = value
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False where a hash is surely not among the keys."""
        left = np.arange(len(hashes))
        bits, blocks = hashes.view(np.uint64), hashes & (len(self.words) - 1)
        for k in range(WORDS):
            bit = (bits[left] >> np.uint64(16 + 6 * k)).astype(np.int64) & 63
            left = left[(self.words[blocks[left], k] >> bit) & 1 == 1]
        found = np.zeros(len(hashes), dtype=bool)
        found[left] = True
        return found


def may_be_in(rows: DataFrame, columns: list[str]) -> Column:
    """True for each row whose ``columns`` have the values of one of ``rows``, and for few others."""
    known = rows.sparkSession.sparkContext.broadcast(BlockedBloom.of(
        rows.select(F.xxhash64(*columns).alias("key")).distinct(), "key"))

    @F.pandas_udf("boolean")
    def held(keys: pd.Series) -> pd.Series:
        return pd.Series(known.value.may_hold(keys.to_numpy()))

    return held(F.xxhash64(*columns))
