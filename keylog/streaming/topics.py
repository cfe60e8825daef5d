"""Mirroring a landed topic read as a stream, exactly once across restarts and crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keylog.sources.topics import stream_topic
from keylog.streaming.arrivals import first_arrivals
from keylog.streaming.runner import BatchWriter, batch_folder_writer, read_batches, start


def start_topic_mirror(
    spark: SparkSession, source: str, topic: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, writer: BatchWriter | None = None, once: bool = True,
) -> StreamingQuery:
    """Copy every record once to ``out_dir``: rewritten copies are dropped by the offsets seen of each partition, and of a
    re-run batch readers take one attempt."""
    records = first_arrivals(stream_topic(spark, source, topic, max_files_per_trigger), "log_offset", within=["topic_part"])
    return start(records, writer or batch_folder_writer(out_dir), checkpoint_dir, "append", once)


def mirror_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir).drop("batch_id")
