"""Streaming purchase enrichment against the changing profile table.

* ``start_enrich_asof``: profile changes and purchases are read as two streams and merged per
  user; a table beside the checkpoint holds each user's live profile (or a tombstone) and the order of the last
  applied change, so each purchase sees the profile live when it arrived. A purchase that comes
  later than newer changes of its user still counts, with the profile live by then. Profile changes
  emit nothing. Each micro-batch is written to the left-join and the inner-join outputs.
* ``start_enrich_live``: each micro-batch of purchases is joined to the profile table as it is
  read at that moment (a replicated table refreshed alongside the stream), with no time
  alignment, so a profile change and a purchase close together may race.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keylog.operators.joins import lookup_join
from keylog.operators.keyed_scan import LastSeen, keyed_scan
from keylog.operators.tables import latest_per_key
from keylog.plans.enrichment import enriched_text, final_profiles_df
from keylog.sources.sinks import write_batch
from keylog.sources.topics import read_topic, stream_topic
from keylog.streaming.runner import read_batches, start
from keylog.streaming.totals import landed, state_before

_ORDER = ["_ts", "_kind", "topic_part", "log_offset"]
_CHANGE_ORDER = ["_ts", "topic_part", "log_offset"]


def _merged(spark: SparkSession, profiles_src: str, purchases_src: str, max_files_per_trigger: int | None) -> DataFrame:
    changes = stream_topic(spark, profiles_src, "profile_changes", max_files_per_trigger).where(
        F.col("user_key").isNotNull()
    ).select(
        "topic_part", "log_offset", F.unix_micros("append_ts").alias("_ts"), F.lit(0).alias("_kind"),
        "user_key", "profile", F.lit(None).cast("string").alias("purchase"),
    )
    buys = stream_topic(spark, purchases_src, "purchases", max_files_per_trigger).where(
        F.col("user_key").isNotNull() & F.col("purchase").isNotNull()
    ).select(
        "topic_part", "log_offset", F.unix_micros("append_ts").alias("_ts"), F.lit(1).alias("_kind"),
        "user_key", F.lit(None).cast("string").alias("profile"), "purchase",
    )
    return changes.unionByName(buys).dropDuplicates(["_kind", "topic_part", "log_offset"])


def enrichment_writer(left_dir: str, inner_dir: str):
    """Writes one micro-batch to both outputs, computing the batch once (fan-out)."""

    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.select(
            "topic_part", "log_offset", "user_key", "matched",
            enriched_text(F.col("purchase"), F.col("profile"), F.col("matched")).alias("enriched"),
        ).persist()
        try:
            write_batch(rows.drop("matched"), left_dir, batch_id)
            write_batch(rows.where("matched").drop("matched"), inner_dir, batch_id)
        finally:
            rows.unpersist()

    return write


def start_enrich_asof(
    spark: SparkSession, profiles_src: str, purchases_src: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> StreamingQuery:
    """As-of enrichment of a purchase stream; outputs ``<out>/left`` and ``<out>/inner``."""
    merged = _merged(spark, profiles_src, purchases_src, max_files_per_trigger)
    write_outputs, state_dir = enrichment_writer(f"{out_dir}/left", f"{out_dir}/inner"), f"{checkpoint_dir}/live"

    def write(df: DataFrame, batch_id: int) -> None:
        live = state_before(df.sparkSession, state_dir, "user_key", batch_id)
        with landed(df, state_dir) as records:
            changes, known = records.where("_kind = 0"), []
            if live is not None:
                # An older change never overwrites a newer one.
                last = live.select("user_key", F.struct(*_CHANGE_ORDER).alias("_last"))
                newer = F.col("_last").isNull() | (F.struct(*_CHANGE_ORDER) > F.col("_last"))
                changes = changes.join(last, "user_key", "left").where(newer).drop("_last")
                known = [live.withColumns({"_kind": F.lit(-1), "purchase": F.lit(None).cast("string")})]
            log = reduce(DataFrame.unionByName, known, changes.unionByName(records.where("_kind = 1")))
            carries = [LastSeen("_live", "profile", where=F.col("_kind") < 1)]
            scanned = keyed_scan(log, "user_key", [F.col("_kind") >= 0, *_ORDER], carries, isolate_input=True).where("_kind = 1")
            write_outputs(scanned.withColumns({"profile": F.col("_live"), "matched": F.col("_live").isNotNull()}), batch_id)
            write_batch(latest_per_key(changes, "user_key", ["profile"], _CHANGE_ORDER), state_dir, batch_id, ["user_key"])

    return start(merged, write, checkpoint_dir, "append", once)


def enrichment_output(spark: SparkSession, out_dir: str, which: str = "left") -> DataFrame:
    return read_batches(spark, f"{out_dir}/{which}").drop("batch_id")


def start_enrich_live(
    spark: SparkSession, profiles_dir: str, purchases_src: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Join each purchase micro-batch to the profile table as it stands when the batch runs.

    ``profiles_dir`` is a folder of landed topics holding ``profile_changes``; it is re-read
    for every batch, since a batch DataFrame keeps the file listing it was planned with.
    """
    buys = stream_topic(spark, purchases_src, "purchases", max_files_per_trigger).where(
        F.col("user_key").isNotNull() & F.col("purchase").isNotNull()
    ).dropDuplicates(["topic_part", "log_offset"])

    def write(df: DataFrame, batch_id: int) -> None:
        table = final_profiles_df(read_topic(df.sparkSession, profiles_dir, "profile_changes"))
        joined = lookup_join(df.select("topic_part", "log_offset", "user_key", "purchase"), table, "user_key", "left")
        matched = F.col("_profile").isNotNull()
        rows = joined.select(
            "topic_part", "log_offset", "user_key", matched.alias("matched"),
            enriched_text(F.col("purchase"), F.col("_profile"), matched).alias("enriched"),
        ).persist()
        try:
            write_batch(rows.drop("matched"), f"{out_dir}/left", batch_id)
            write_batch(rows.where("matched").drop("matched"), f"{out_dir}/inner", batch_id)
        finally:
            rows.unpersist()

    return start(buys, write, checkpoint_dir, "append", once)
