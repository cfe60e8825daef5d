"""Landed broker topics: declared schemas, batch and stream readers, record identity.

Every topic lands as Parquet with the same record columns (message id, partition, offset,
append time) followed by a key and a value as text. A broker record is one
``(topic_part, log_offset)``; the connector may rewrite a run of rows, so a record can occur
more than once as identical rows. Log order is ``append_ts``, then ``topic_part``, then
``log_offset``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Key and value column names of each landed topic.
TOPICS: dict[str, tuple[str, str]] = {
    "txn_log": ("acct_key", "payload"),
    "text_lines": ("line_key", "line"),
    "color_votes": ("vote_key", "vote"),
    "profile_changes": ("user_key", "profile"),
    "purchases": ("user_key", "purchase"),
}

RECORD_ID = ("topic_part", "log_offset")
LOG_ORDER = ("append_ts", "topic_part", "log_offset")

_RECORD_FIELDS = [
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("topic_part", T.IntegerType(), True),
    T.StructField("log_offset", T.LongType(), True),
    T.StructField("append_ts", T.TimestampType(), True),
]


def topic_schema(topic: str) -> T.StructType:
    """Declared schema of a landed topic: record columns, then key and value as text."""
    key, value = TOPICS[topic]
    return T.StructType(
        _RECORD_FIELDS
        + [T.StructField(key, T.StringType(), True), T.StructField(value, T.StringType(), True)]
    )


def topic_path(data_dir: str, topic: str) -> str:
    """Location of a topic inside a folder of landed topics (one Parquet dataset per topic)."""
    return f"{data_dir.rstrip('/')}/{topic}.parquet"


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a landed topic as a batch DataFrame with its declared schema (no inference)."""
    return spark.read.schema(topic_schema(topic)).parquet(topic_path(data_dir, topic))


def stream_topic(
    spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of landed files of ``topic`` as a record stream, oldest files first."""
    reader = spark.readStream.schema(topic_schema(topic))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per broker record.

    Rewritten copies of a record are identical in every column, so a plain ``distinct`` over
    the selected columns is exact and plans as a hash aggregate with map-side combining.
    Select only the columns a job needs before calling this, so the shuffle stays narrow.
    """
    return df.distinct()


def log_order(*, desc: bool = False) -> list[Column]:
    """Sort expressions for log order (or its reverse)."""
    cols = [F.col(c) for c in LOG_ORDER]
    return [c.desc() for c in cols] if desc else [c.asc() for c in cols]
