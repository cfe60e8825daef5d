"""Streaming favourite-colour counts, with retractions.

Valid votes are re-keyed by user and persisted to an intermediate folder
(``start_user_colors``), which a second query reads back as a table. Per-user state turns each vote into signed changes (leave the old colour, join the
new one); Spark refuses to regroup an aggregated stream by another key, and a plain regroup
would never decrement, so the signed changes are what make counts fall.

* ``start_color_counts``: signed changes summed per colour in state; each micro-batch writes
  the counts it changed, decreases to zero included.
* ``start_color_deltas`` then ``start_color_counts_each``: the signed changes go to a second
  intermediate folder, and a table of totals per colour gives the count after every single change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keylog.plans.colors import parsed_votes_df
from keylog.sources.topics import RECORD_ID, stream_topic
from keylog.streaming.runner import batch_folder_writer, latest_by_key, ordered_new_positions, read_batches, single_frame, start
from keylog.streaming.totals import running_totals_writer

USER_COLOR_SCHEMA = T.StructType([
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("append_ts", T.TimestampType()),
    T.StructField("voter", T.StringType()),
    T.StructField("color", T.StringType()),
])
DELTA_SCHEMA = "topic_part int, log_offset long, _ts long, step int, color string, delta int"
_VOTE_ORDER = ["_ts", "topic_part", "log_offset"]
_DELTA_ORDER = ["_ts", "topic_part", "log_offset", "step"]


def start_user_colors(
    spark: SparkSession, source: str, through_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, quarantine_dir: str | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Persist valid votes re-keyed by user (log order columns kept) to ``through_dir``.

    Uses the file sink, whose commit log makes the folder exactly-once for readers. Malformed
    and null votes go to ``quarantine_dir`` when given.
    """
    parsed = parsed_votes_df(stream_topic(spark, source, "color_votes", max_files_per_trigger))
    parsed = parsed.dropDuplicates(list(RECORD_ID))
    valid = parsed.where(F.col("status") == "valid").select(*USER_COLOR_SCHEMA.fieldNames())
    w = valid.writeStream.format("parquet").option("path", through_dir).option("checkpointLocation", f"{checkpoint_dir}/through")
    if once:
        w = w.trigger(availableNow=True)
    queries = [w.start()]
    if quarantine_dir is not None:
        bad = parsed.where(~F.col("status").isin("valid", "bad_color")).select("topic_part", "log_offset", "status")
        queries.append(start(bad, batch_folder_writer(quarantine_dir), f"{checkpoint_dir}/quarantine", "append", once))
    return queries


def _user_deltas(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        prev, *last = state.get
        last = tuple(last)
    else:
        prev, last = None, None
    pdf = single_frame(pdfs)
    pos = ordered_new_positions(pdf, _VOTE_ORDER, last)
    if len(pos) == 0:
        return
    tp = pdf["topic_part"].to_numpy()[pos].astype(np.int32)
    lo = pdf["log_offset"].to_numpy()[pos].astype(np.int64)
    ts = pdf["_ts"].to_numpy()[pos].astype(np.int64)
    colors = pdf["color"].to_numpy(dtype=object)[pos]
    before = np.empty(len(pos), dtype=object)
    before[0] = prev
    before[1:] = colors[:-1]
    skip = 1 if prev is None else 0
    n_leave = len(pos) - skip
    state.update((str(colors[-1]), int(ts[-1]), int(tp[-1]), int(lo[-1])))
    yield pd.DataFrame({
        "topic_part": np.concatenate([tp[skip:], tp]), "log_offset": np.concatenate([lo[skip:], lo]),
        "_ts": np.concatenate([ts[skip:], ts]),
        "step": np.concatenate([np.zeros(n_leave, np.int32), np.ones(len(pos), np.int32)]),
        "color": np.concatenate([before[skip:], colors]),
        "delta": np.concatenate([np.full(n_leave, -1, np.int32), np.ones(len(pos), np.int32)]),
    })


def _deltas(spark: SparkSession, through_dir: str) -> DataFrame:
    # The intermediate folder is a file-sink output: reading it without a file limit makes
    # every micro-batch hold whole committed upstream batches, which keeps votes in log order.
    votes = spark.readStream.schema(USER_COLOR_SCHEMA).parquet(through_dir)
    votes = votes.withColumn("_ts", F.unix_micros("append_ts")).drop("append_ts")
    return votes.groupBy("voter").applyInPandasWithState(
        _user_deltas, DELTA_SCHEMA, "color string, ts long, topic_part int, log_offset long",
        "append", GroupStateTimeout.NoTimeout,
    )


def start_color_counts(
    spark: SparkSession, through_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True,
) -> StreamingQuery:
    """Read the re-keyed votes as a table and keep users per colour; write changed counts."""
    counts = _deltas(spark, through_dir).groupBy("color").agg(
        F.sum("delta").cast("bigint").alias("count")
    )
    return start(counts, batch_folder_writer(out_dir, ["color"]), checkpoint_dir, "update", once)


def color_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_by_key(read_batches(spark, out_dir), "color").select("color", "count")


def start_color_deltas(
    spark: SparkSession, through_dir: str, deltas_dir: str, checkpoint_dir: str, once: bool = True,
) -> StreamingQuery:
    """Persist the signed changes of every vote to ``deltas_dir`` (file sink, exactly-once)."""
    w = (
        _deltas(spark, through_dir).writeStream.format("parquet")
        .option("path", deltas_dir).option("checkpointLocation", checkpoint_dir)
    )
    if once:
        w = w.trigger(availableNow=True)
    return w.start()


def start_color_counts_each(
    spark: SparkSession, deltas_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True,
) -> StreamingQuery:
    """Append every signed change with its colour's count right after it (whole upstream
    batches per micro-batch, as for the votes folder)."""
    changes = spark.readStream.schema(DELTA_SCHEMA).parquet(deltas_dir).select(
        "topic_part", "log_offset", "_ts", "step", "color", F.lit(1).cast("long").alias("changes"), F.col("delta").cast("long").alias("count")
    )
    return start(changes, running_totals_writer(out_dir, f"{checkpoint_dir}/totals", "color", _DELTA_ORDER, "changes", sums=["count"]), checkpoint_dir, "append", once)


def color_each_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir).drop("batch_id", "changes")
