"""Coalesced changelogs: one update per key and period, carrying all-time totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_totals(
    df: DataFrame, key: str, period: Column, sums: dict[str, Column], maxes: dict[str, Column] | None = None
) -> DataFrame:
    """Per ``(period, key)`` seen in ``df``: totals over all rows of the key up to that period's end.

    Rows are first aggregated per ``(key, period)`` (partial aggregation keeps hot keys cheap),
    then accumulated over the periods of each key. A key has at most one row per period and
    the periods of a fixed time span are bounded, so the window over a key stays small.
    """
    maxes = maxes or {}
    per = df.groupBy(F.col(key), period.alias("_period")).agg(
        *[F.sum(c).alias(n) for n, c in sums.items()], *[F.max(c).alias(n) for n, c in maxes.items()]
    )
    w = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        F.col("_period"),
        F.col(key),
        *[F.sum(n).over(w).alias(n) for n in sums],
        *[F.max(n).over(w).alias(n) for n in maxes],
    )
