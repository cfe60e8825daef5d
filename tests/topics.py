"""Build small landed-topic tables for tests: records in arrival order, one partition."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from keylog.sources.topics import topic_schema

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def topic_rows(records, start_offset: int = 0, step_ms: int = 1000, part: int = 0):
    """(key, value) pairs in arrival order -> full record tuples with rising offsets and times."""
    out = []
    for i, (key, value) in enumerate(records):
        off = start_offset + i
        out.append((off, part, off, BASE + dt.timedelta(milliseconds=step_ms * off), key, value))
    return out


def write_topic(spark: SparkSession, data_dir: str, topic: str, rows) -> None:
    """Write full record tuples as ``<data_dir>/<topic>.parquet``."""
    df = spark.createDataFrame(rows, topic_schema(topic))
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(data_dir, f"{topic}.parquet"))


def write_records(spark: SparkSession, data_dir: str, topic: str, records, **kw) -> None:
    write_topic(spark, data_dir, topic, topic_rows(records, **kw))


def write_stream_files(spark: SparkSession, folder: str, topic: str, rows, cuts) -> None:
    """Append ``rows`` to ``folder`` as one file per slice ``rows[a:b]`` of ``cuts``, with rising
    modification times, so a stream with ``maxFilesPerTrigger=1`` sees one slice per batch."""
    bounds = list(zip([0, *cuts], [*cuts, len(rows)]))
    os.makedirs(folder, exist_ok=True)
    for i, (a, b) in enumerate(bounds):
        before = set(os.listdir(folder))
        spark.createDataFrame(rows[a:b], topic_schema(topic)).coalesce(1).write.mode("append").parquet(folder)
        stamp = 1_700_000_000 + 10 * len([f for f in before if f.endswith(".parquet")]) + 10 * i
        for f in set(os.listdir(folder)) - before:
            os.utime(os.path.join(folder, f), (stamp, stamp))
