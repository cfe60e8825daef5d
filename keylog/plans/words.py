"""Word-count jobs over landed text lines.

Each non-null line is case folded and split on the space character only (see
``keylog.functions.text``); every token counts for its word, the empty token included. Final
counts use a plain aggregate, whose map-side partial aggregation keeps very common words
cheap. Per-occurrence running counts use ``keyed_scan``, which spreads a common word over many
tasks and drops rewritten copies of a line while it scans, so no separate de-duplicating
shuffle of the text is needed there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.functions.instants import hour_start
from keylog.functions.text import tokenize
from keylog.operators.changelog import period_totals
from keylog.operators.keyed_scan import RunningCount, keyed_scan
from keylog.sources.codecs import decode_long, encode_long
from keylog.sources.sinks import write_table
from keylog.sources.topics import read_topic


def lines_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines, one row per broker record."""
    return read_topic(spark, data_dir, "text_lines").select("topic_part", "log_offset", "append_ts", "line").distinct()


def tokens_df(lines: DataFrame) -> DataFrame:
    """One row per token: its record, its 0-based position in the line and its text."""
    return lines.where(F.col("line").isNotNull()).select(
        "topic_part", "log_offset", "append_ts", F.posexplode(tokenize(F.col("line"))).alias("pos", "token")
    )


def count_words_df(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_word_counts_df(raw_lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every token occurrence with the count of its word so far, in log order then position.

    ``raw_lines`` may still hold rewritten copies of a record; the scan drops them.
    """
    tokens = tokens_df(raw_lines.select("topic_part", "log_offset", "append_ts", "line"))
    scanned = keyed_scan(
        tokens,
        key="token",
        order=["append_ts", "topic_part", "log_offset", "pos"],
        carries=[RunningCount("count")],
        dedupe=["topic_part", "log_offset", "pos"],
        num_partitions=num_partitions,
    )
    return scanned.select("topic_part", "log_offset", "pos", F.col("token").alias("word"), "count")


def encode_word_counts_df(counts: DataFrame) -> DataFrame:
    """Word-count records as the output topic holds them: UTF-8 word, 8-byte big-endian count."""
    return counts.select(F.encode("word", "UTF-8").alias("key"), encode_long(F.col("count")).alias("value"))


def decode_word_counts_df(records: DataFrame) -> DataFrame:
    """Typed words and counts from binary word-count records."""
    return records.select(F.decode("key", "UTF-8").alias("word"), decode_long(F.col("value")).alias("count"))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of landed topics
# ---------------------------------------------------------------------------------------------


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return count_words_df(tokens_df(lines_df(spark, data_dir)))


DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def word_count_at(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Word counts as they stood at ``at``: lines appended at or before it (filter reaches the scan)."""
    lines = read_topic(spark, data_dir, "text_lines").where(F.col("append_ts") <= F.lit(at))
    lines = lines.select("topic_part", "log_offset", "append_ts", "line").distinct()
    return count_words_df(tokens_df(lines))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its case-folded tokens, one row per token."""
    return tokens_df(lines_df(spark, data_dir)).select("topic_part", "log_offset", "pos", "token")


def word_count_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running count of each word after every occurrence."""
    return running_word_counts_df(read_topic(spark, data_dir, "text_lines"))


def word_count_hourly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of arrival, the all-time count so far of each word seen in that hour."""
    tokens = tokens_df(lines_df(spark, data_dir))
    totals = period_totals(tokens, "token", hour_start(F.col("append_ts")), sums={"count": F.lit(1)})
    return totals.select(F.col("_period").alias("hour"), F.col("token").alias("word"), F.col("count").cast("bigint"))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with and without a line, all tokens and distinct words, in one row."""
    lines = lines_df(spark, data_dir)
    line_rows = lines.select(
        F.lit(1).alias("_is_line"),
        F.col("line").isNull().cast("int").alias("_null"),
        F.when(F.col("line").isNull(), F.lit(0)).otherwise(F.size(tokenize(F.col("line")))).cast("bigint").alias("_tokens"),
        F.lit(None).cast("string").alias("_word"),
    )
    word_rows = count_words_df(tokens_df(lines)).select(
        F.lit(0).alias("_is_line"), F.lit(0).alias("_null"), F.lit(0).cast("bigint").alias("_tokens"), F.col("word").alias("_word")
    )
    both = line_rows.unionByName(word_rows)
    return both.agg(
        F.sum(F.col("_is_line") - F.col("_null")).cast("bigint").alias("lines"),
        F.sum("_null").cast("bigint").alias("null_lines"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.count(F.when(F.col("_is_line") == 0, F.lit(1))).alias("words"),
    )


def word_count_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts encoded as the word-count output topic's binary records."""
    return encode_word_counts_df(word_count(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Jobs that write their outputs
# ---------------------------------------------------------------------------------------------


def run_word_count(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the word table to ``words/`` and records with a null line to ``rejected/``."""
    lines = lines_df(spark, data_dir)
    write_table(lines.where(F.col("line").isNull()), f"{out_dir}/rejected")
    write_table(count_words_df(tokens_df(lines)), f"{out_dir}/words")


def run_word_count_encoded(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_table(word_count_encoded(spark, data_dir), out_dir)
