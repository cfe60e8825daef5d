"""Lookups of a record stream in a table keyed by the lookup key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(stream: DataFrame, table: DataFrame, key: str, how: str = "left", broadcast: bool = False) -> DataFrame:
    """Join each stream record to the table row with the same key (the table has one row per key).

    Pass ``broadcast=True`` only for a table whose size is known to be small (the equivalent of
    a table replicated to every task). Otherwise the join is left to adaptive execution: it
    switches to a broadcast at run time when the table side turns out below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and splits skewed stream partitions
    (a hot key) when it stays a shuffle join.
    """
    right = F.broadcast(table) if broadcast else table
    return stream.join(right, on=key, how=how)
