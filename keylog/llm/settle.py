"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Up to so many narrow rows (tens of MB), a table is sent to all executors for a join.
BROADCAST_ROWS = 500_000


def prepare(spark: SparkSession) -> None:
    """Make sure the session has a checkpoint folder: the one it names in ``spark.checkpoint.dir``,
    or for a session that names none, as on a single machine, a new temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="keylog-checkpoints-"))


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    prepare(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """The table of narrow rows, settled, and marked for a broadcast join if it is counted to be
    small. Beyond that it joins by a shuffle. For rows that hold lists, ``weight`` says how many
    narrow rows each counts for."""
    df = settled(df)
    rows = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct ``row``, so that none can clash with columns added beside it."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns]).alias("row")


def keep_one(docs: DataFrame, verdicts: DataFrame, key: Column) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` (``doc_id``, ``text_key``, ``kept``) keeps, one of each
    that repeats an id and text. ``key`` computes ``text_key`` from ``docs``.

    Only the short list of exceptions is joined: texts are not shuffled while it is small.
    """
    counted = verdicts.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
    exceptions = broadcast_if_small(counted.where("repeated or not kept").select(F.struct("doc_id", "text_key").alias("at"), "kept"))
    rows = docs.select(whole_row(docs), F.struct(F.col("doc_id"), key.alias("text_key")).alias("of"))
    excepted = F.col("of").eqNullSafe(F.col("at"))
    single = rows.join(exceptions.select("at"), excepted, "left_anti")
    repeated = rows.join(exceptions.where("kept").select("at"), excepted, "left_semi")
    chosen = repeated.groupBy("of").agg(F.min_by("row", F.lit(0)).alias("row"))
    return single.select("row").union(chosen.select("row")).select("row.*")
