"""Running totals per group that stay balanced when one group has most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.calendar import utc_date


def with_earlier(rows: DataFrame, group: str, time: str, sums: Sequence[str] = (), latest: Sequence[str] = ()) -> DataFrame:
    """Add ``earlier_<column>``: its sum, or its maximum, over the group's rows strictly before each row's ``time``.

    A sum over no rows is 0 and a maximum null. Totals run over the days of a
    group, and within each day over its rows, so a group's whole history never
    lies in one task. Rows with a null group are left out.
    """
    kinds = dict.fromkeys(sums, F.sum) | dict.fromkeys(latest, F.max)
    by_day = rows.withColumn("__day", utc_date(time))
    days = by_day.groupBy(group, "__day").agg(*[total(c).alias(c) for c, total in kinds.items()])
    earlier_days = Window.partitionBy(group).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(group, "__day", *[total(c).over(earlier_days).alias(f"__days_{c}") for c, total in kinds.items()])
    same_day = Window.partitionBy(group, "__day").orderBy(F.unix_micros(time)).rangeBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select("*", *[total(c).over(same_day).alias(f"__same_{c}") for c, total in kinds.items()])

    def both(column: str) -> Column:
        parts = F.col(f"__days_{column}"), F.col(f"__same_{column}")
        if column in latest:
            return F.greatest(*parts)
        return F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))

    return by_day.join(days, [group, "__day"]).select(*rows.columns, *[both(c).alias(f"earlier_{c}") for c in kinds])
