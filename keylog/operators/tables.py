"""Changelog tables: latest value per key, point-in-time snapshots and version spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keylog.sources.topics import LOG_ORDER


def latest_per_key(
    df: DataFrame, key: str, values: Sequence[str], order: Sequence[str] = LOG_ORDER, where: Column | None = None
) -> DataFrame:
    """Last record per key in ``order`` (tombstones kept), as ``key, *order, *values``.

    Planned as one aggregate of ``max(struct(order..., values...))``: the record order fields
    come first, so the maximum is the latest record, and map-side partial aggregation reduces a
    hot key to one row per input partition before the shuffle. ``where`` restricts the records
    considered (for a snapshot).
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    if where is not None:
        df = df.where(where)
    latest = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(key, *[F.col("_latest")[c].alias(c) for c in [*order, *values]])


def compacted_topic(records: DataFrame) -> DataFrame:
    """The last record of each key by its place in the log, as a compacted topic keeps it. ``records`` has the columns of
    ``LOG_ORDER``, ``key`` and ``value``; keys are compared byte for byte, and what values hold doesn't matter."""
    return latest_per_key(records, "key", ["value"])


def live_table(df: DataFrame, key: str, value: str, order: Sequence[str] = LOG_ORDER, where: Column | None = None) -> DataFrame:
    """Table of a changelog: the last value per key wins and a null value (tombstone) deletes.

    Tombstones are removed only after the latest record is picked, so a deleted key stays
    deleted even when it had earlier values.
    """
    latest = latest_per_key(df.where(F.col(key).isNotNull()), key, [value], order, where)
    return latest.where(F.col(value).isNotNull())
