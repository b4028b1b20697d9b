"""Top-k per group that stays balanced when one group holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    tie_key: str, salt_buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (ties broken by ``tie_key``).

    Two stages: rows are first ranked within (group, salt) sub-groups, where
    the salt is a hash of ``tie_key``, and only each sub-group's top ``k``
    survive; the final ranking per group then sees at most
    ``salt_buckets * k`` rows. No task ever holds a whole hot group.
    """
    ordering = [*order, F.col(tie_key).asc()]
    salt = F.pmod(F.xxhash64(tie_key), F.lit(salt_buckets))
    stage = (df.withColumn("__salt", salt)
             .withColumn("__r", F.row_number().over(
                 Window.partitionBy(*groups, "__salt").orderBy(*ordering)))
             .where(F.col("__r") <= k).drop("__r", "__salt"))
    outer = Window.partitionBy(*groups).orderBy(*ordering)
    return stage.withColumn(rank_col, F.row_number().over(outer)).where(F.col(rank_col) <= k)
