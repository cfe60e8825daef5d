"""Purchase enrichment that comes out the same whatever order the records arrive in.

Profile changes and purchases are two streams, and either may run ahead. All their records are kept in a table beside the
checkpoint, and each micro-batch goes over those of the users that it has records of. A purchase is written when it arrives, with the profile that is known to have been
live by then. A profile change that arrives later takes its place in the timeline, and the written purchases
that it alters are written again. So the output is a changelog: the latest row of a purchase is the right one.

The records of a user who buys very often are cut into slices, so no task holds them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keylog.operators.keyed_scan import LastSeen, keyed_scan
from keylog.plans.enrichment import enriched_text
from keylog.sources.sinks import complete_batches, write_batch
from keylog.sources.topics import stream_topic
from keylog.streaming.runner import read_batches, start

_RECORD = ("topic", "topic_part", "log_offset")


def _records(spark: SparkSession, source: str, topic: str, value: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_topic(spark, source, topic, max_files_per_trigger).where(F.col("user_key").isNotNull()).select(
        F.lit(topic).alias("topic"), F.unix_micros("append_ts").alias("ts"), "topic_part", "log_offset", "user_key", F.col(value).alias("text")
    )


def start_enrich_any_order(
    spark: SparkSession, profiles_src: str, purchases_src: str, out_dir: str, checkpoint_dir: str,
    groups: int | None = None, max_files_per_trigger: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Enrich purchases by the profile live when they were appended, and correct them when older changes come later.

    ``groups`` is the number of slices that a micro-batch's records are cut into, by default as their size asks for. Copies of a record
    count once. Records are never given up, since a change of any age may still come.
    """
    changes = _records(spark, profiles_src, "profile_changes", "profile", max_files_per_trigger)
    buys = _records(spark, purchases_src, "purchases", "purchase", max_files_per_trigger).where(F.col("text").isNotNull())
    records_dir = f"{checkpoint_dir}/records"

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, records_dir, batch_id, _RECORD)
        known = complete_batches(df.sparkSession, records_dir, before=batch_id + 1).withColumn("arrived", F.col("batch_id") == batch_id)
        users = known.where("arrived").select("user_key").distinct()
        # A copy of an earlier record is no arrival.
        log = known.join(users, "user_key", "left_semi").groupBy(*df.columns).agg(F.min("arrived").alias("arrived"))
        is_change, arrived = F.col("topic") == "profile_changes", F.col("arrived")
        # A change goes before a purchase of the same microsecond.
        scanned = keyed_scan(
            log, "user_key", ["ts", ~is_change, "topic_part", "log_offset"],
            [LastSeen("_live", "text", where=is_change), LastSeen("_before", "text", where=is_change & ~arrived)],
            num_partitions=groups,
        )
        altered = ~is_change & ~F.col("_live").eqNullSafe(F.col("_before"))
        rows = scanned.where(arrived | altered).select(
            "topic", "topic_part", "log_offset", "user_key", "ts", "arrived",
            F.when(~is_change, F.col("text")).alias("purchase"), F.when(~is_change, F.col("_live")).alias("profile"),
        )
        write_batch(rows, out_dir, batch_id)

    return start(changes.unionByName(buys), write, checkpoint_dir, "append", once)


def corrected_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every purchase as it stands after all corrections so far."""
    rows = read_batches(spark, out_dir).where(F.col("topic") == "purchases")
    latest = rows.groupBy("topic_part", "log_offset").agg(F.max(F.struct("batch_id", "user_key", "purchase", "profile")).alias("row"))
    enriched = enriched_text(F.col("row.purchase"), F.col("row.profile"), F.col("row.profile").isNotNull())
    return latest.select("topic_part", "log_offset", "row.user_key", enriched.alias("enriched"))


def late_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of either topic that arrived in a later micro-batch than a newer one of their user."""
    arrived = read_batches(spark, out_dir).where("arrived").select("batch_id", "topic", "topic_part", "log_offset", "user_key", "ts")
    newest = arrived.groupBy("user_key", "batch_id").agg(F.max("ts").alias("newest"))
    # One row for each user and micro-batch that had records of theirs.
    before = Window.partitionBy("user_key").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = newest.select("user_key", "batch_id", F.max("newest").over(before).alias("newest"))
    late = arrived.join(newest, ["user_key", "batch_id"]).where(F.col("ts") < F.col("newest"))
    return late.select("topic", "topic_part", "log_offset", "user_key", F.timestamp_micros("ts").alias("append_ts"), F.timestamp_micros("newest").alias("newer_ts"))
