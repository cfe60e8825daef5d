"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keylog.llm.settle import settled


def _pull(links: DataFrame, own: bool) -> DataFrame:
    """Hang the neighbours of each node under its least neighbour.

    ``own`` False is the large-star step, over both directions and the greater neighbours; True is
    the small-star step, over the lesser ones. The aggregate combines before its shuffle, and the
    join is free to split a node that has very many links.
    """
    near = links if own else links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = near.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    # The struct hides that the rows are already dealt by node, so that both sides of the join are
    # shuffled alike and adaptive execution can split a hot node.
    least = least.select(F.struct("node").alias("at"), F.least("node", "least").alias("least"))
    joined = near.withColumn("at", F.struct(F.col("high").alias("node"))).join(least, "at")
    if own:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
        return moved.where("high > low").union(least.select(F.col("at.node").alias("high"), F.col("least").alias("low"))).distinct()
    return joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``: each node that occurs in a link, with the least node that
    it is connected to, directly or not.

    Links may be repeated, point either way or join a node to itself; those with a null end are
    ignored. Alternates large-star and small-star steps until nothing changes, which takes a number
    of rounds that grows with the logarithm of the longest path. Links stay distributed; only one
    row of totals per round reaches the driver.
    """
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    nodes = settled(ends.distinct())
    current, before = nodes.where("high > low"), None
    while True:
        current = settled(_pull(_pull(current, own=False), own=True))
        now = current.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_000_007), F.sum(F.xxhash64("low", "high") % 998_244_353)
        ).first()
        if now == before:
            break
        before = now
    alone = nodes.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    found = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return alone.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
