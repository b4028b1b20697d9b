"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only below this many rows; beyond it the join
# stays a shuffle join, where adaptive execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Session setting that lowers every bound below, e.g. to 0 to force shuffle
# joins everywhere.
MAX_BROADCAST_ROWS_CONF = "reviewlens.maxBroadcastRows"


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stops early on a large
    input instead of counting all of it.
    """
    if max_rows <= 0:
        return False
    return df.limit(max_rows + 1).count() <= max_rows


def effective_bound(df: DataFrame, max_rows: int | None) -> int:
    """``max_rows`` (default :data:`DEFAULT_BROADCAST_ROWS`), lowered by the session setting."""
    bound = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    setting = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, None)
    return min(bound, int(setting)) if setting not in (None, "") else bound


def broadcast_if_bounded(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` is proven small, else ``(df, False)``."""
    if bounded_rows(df, effective_bound(df, max_rows)):
        return F.broadcast(df), True
    return df, False
