"""Streaming word counts over a folder of landed text lines.

* ``start_word_count``: all-time counts in Spark's state store; each micro-batch writes the
  counts it changed (a changelog); null lines go to a rejected-records sink.
* ``start_word_count_each``: the running count after every occurrence, from a table of totals per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keylog.functions.text import tokenize
from keylog.sources.topics import RECORD_ID, stream_topic
from keylog.streaming.runner import BatchWriter, batch_folder_writer, latest_by_key, read_batches, start
from keylog.streaming.totals import running_totals_writer

_ORDER = ["_ts", "topic_part", "log_offset", "pos"]


def _lines(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_topic(spark, source, "text_lines", max_files_per_trigger).select(
        "topic_part", "log_offset", "append_ts", "line"
    )


def _tokens(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line").isNotNull()).select(
        "topic_part", "log_offset", F.unix_micros("append_ts").alias("_ts"),
        F.posexplode(tokenize(F.col("line"))).alias("pos", "word"),
    )


def start_word_count(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, writer: BatchWriter | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Keep word counts in checkpointed state; write changed counts per micro-batch.

    Outputs: ``<out>/changes`` (word, count per batch) and ``<out>/rejected`` (null lines).
    Rewritten copies of a record are dropped by a streaming de-duplication on the record id.
    """
    lines = _lines(spark, source, max_files_per_trigger)
    counts = _tokens(lines.where(F.col("line").isNotNull()).dropDuplicates(list(RECORD_ID))).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    rejected = lines.where(F.col("line").isNull()).dropDuplicates(list(RECORD_ID)).select("topic_part", "log_offset", "append_ts")
    return [
        start(counts, writer or batch_folder_writer(f"{out_dir}/changes", ["word"]), f"{checkpoint_dir}/counts", "update", once),
        start(rejected, batch_folder_writer(f"{out_dir}/rejected"), f"{checkpoint_dir}/rejected", "append", once),
    ]


def word_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current word counts from the changelog written by ``start_word_count``."""
    return latest_by_key(read_batches(spark, f"{out_dir}/changes"), "word").select("word", "count")


def start_word_count_each(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Append one row per token occurrence with its word's running count to ``out_dir``.

    Copies of a record are dropped first. Within a micro-batch a word's tokens are applied in log
    order; a record that comes late is counted when it comes.
    """
    tokens = _tokens(_lines(spark, source, max_files_per_trigger).dropDuplicates(list(RECORD_ID)))
    each = tokens.select("topic_part", "log_offset", "_ts", "pos", "word", F.lit(1).cast("long").alias("count"))
    return start(each, running_totals_writer(out_dir, f"{checkpoint_dir}/totals", "word", _ORDER, "count"), checkpoint_dir, "append", once)


def word_count_each_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir).drop("batch_id")
