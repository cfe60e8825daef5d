"""Streaming upserts and deletes of the profile table.

Each micro-batch of profile changes is merged by user into Spark's state store: the state
keeps, per user, the latest record in log order (``max`` over the record order), so an older
record never overwrites a newer one, whatever the micro-batch cuts. Every batch writes the
users it changed to its own folder; the live table is that changelog compacted (latest batch
per user), with deleted users removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keylog.sources.topics import LOG_ORDER, stream_topic
from keylog.streaming.runner import BatchWriter, batch_folder_writer, latest_by_key, read_batches, start


def start_profile_merge(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, writer: BatchWriter | None = None, once: bool = True,
) -> StreamingQuery:
    changes = stream_topic(spark, source, "profile_changes", max_files_per_trigger).where(F.col("user_key").isNotNull())
    packed = F.struct(*[F.col(c) for c in LOG_ORDER], F.col("profile"))
    latest = changes.groupBy("user_key").agg(F.max(packed).alias("_l")).select(
        "user_key", F.col("_l.profile").alias("profile"), F.col("_l.append_ts").alias("updated_at")
    )
    return start(latest, writer or batch_folder_writer(f"{out_dir}/changes", ["user_key"]), checkpoint_dir, "update", once)


def live_profile_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live profile table: latest change per user, deleted users removed."""
    latest = latest_by_key(read_batches(spark, f"{out_dir}/changes"), "user_key")
    return latest.where(F.col("profile").isNotNull()).select("user_key", "profile", "updated_at")
