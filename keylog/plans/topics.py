"""Jobs that apply to any landed topic: clean copies out, number records in replay order, publish keyed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.partitions import key_partition
from keylog.operators.keyed_scan import RunningCount, keyed_scan
from keylog.sources.sinks import write_table
from keylog.sources.topics import LOG_ORDER, RECORD_ID, TOPICS, distinct_records, read_topic, topic_path, topic_schema

#: Topics keyed by user, and the partitions that each has once it is republished.
USER_TOPICS, PARTITIONS = ("profile_changes", "purchases"), 8


def clean_topic_df(records: DataFrame) -> DataFrame:
    """One row per broker record, every column unchanged; redelivered messages are kept."""
    return distinct_records(records)


def replay_order_df(records: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``seq``: 1-based rank of each record in log order over the whole topic, without gaps.

    A global rank is a running count over a single key; ``keyed_scan`` range-partitions the
    topic, counts within each slice and adds the counts of the slices before it, so no task
    sees more than its slice.
    """
    rows = records.select(F.lit(0).alias("_all"), *RECORD_ID, "append_ts")
    scanned = keyed_scan(
        rows, key="_all", order=list(LOG_ORDER), carries=[RunningCount("seq")], dedupe=list(RECORD_ID),
        num_partitions=num_partitions,
    )
    return scanned.select("topic_part", "log_offset", "seq")


def published_df(
    rows: DataFrame, key: str, order: Sequence[Column | str], partitions: int, num_partitions: int | None = None
) -> DataFrame:
    """``rows`` with the place that a topic of so many ``partitions`` gives them: ``topic_part`` from the hash of ``key``, and
    ``log_offset`` from 0 without gaps in ``order``, which must be total.

    Offsets are running counts over range-partitioned slices, so a partition of any size is numbered by many tasks.
    """
    placed = rows.withColumn("_to", key_partition(F.col(key), partitions))
    numbered = keyed_scan(placed, key="_to", order=order, carries=[RunningCount("_place")], num_partitions=num_partitions)
    kept = [c for c in rows.columns if c not in RECORD_ID]
    return numbered.select(F.col("_to").alias("topic_part"), (F.col("_place") - 1).alias("log_offset"), *kept)


def republished_df(records: DataFrame, key: str, value: str, partitions: int = PARTITIONS, num_partitions: int | None = None) -> DataFrame:
    """A topic dealt anew to ``partitions`` by its keys, in its old log order, as an idempotent producer writes it.

    Of each message only the first record in log order is published; those without a key are left out, since any partition
    may hold them. Topics republished with the same number of partitions have each key in the same one. Doing it again
    changes nothing.
    """
    first = F.min(F.struct(*[F.col(c) for c in LOG_ORDER], F.col(key), F.col(value)))
    messages = records.groupBy("msg_id").agg(first.alias("_first")).select("msg_id", "_first.*").where(F.col(key).isNotNull())
    published = published_df(messages, key, LOG_ORDER, partitions, num_partitions)
    return published.select("msg_id", "topic_part", "log_offset", "append_ts", key, value)


def landed_topic_clean(spark: SparkSession, data_dir: str, topic: str = "txn_log") -> DataFrame:
    """The landed topic without the connector's rewritten copies."""
    return clean_topic_df(read_topic(spark, data_dir, topic))


def topic_replay_order(spark: SparkSession, data_dir: str, topic: str = "purchases") -> DataFrame:
    """Records of a topic numbered in replay order."""
    return replay_order_df(read_topic(spark, data_dir, topic))


def run_clean_topic(spark: SparkSession, data_dir: str, out_dir: str, topic: str = "txn_log") -> None:
    write_table(landed_topic_clean(spark, data_dir, topic), out_dir)


def write_topic(records: DataFrame, out_dir: str, topic: str) -> None:
    """Write records as ``topic`` in a folder of topics, which ``read_topic`` and all jobs read like any other. A partition's
    records lie together, in the order of their offsets."""
    ordered = records.select(*topic_schema(topic).names).repartitionByRange(*RECORD_ID).sortWithinPartitions(*RECORD_ID)
    write_table(ordered, topic_path(out_dir, topic))


def run_copartition_user_topics(spark: SparkSession, data_dir: str, out_dir: str, partitions: int = PARTITIONS) -> None:
    """Republish profile changes and purchases with each user in the same partition of both."""
    for topic in USER_TOPICS:
        write_topic(republished_df(read_topic(spark, data_dir, topic), *TOPICS[topic], partitions), out_dir, topic)
