"""Streaming bank balances over a folder of landed transactions.

* ``start_bank_balance``: count, balance and latest time per account in Spark's state store,
  with no watermark, so a late transaction still counts. Each attempt at a micro-batch
  writes its own folder and readers take one complete attempt per batch, so a batch re-run after
  a crash between writing and committing counts once.
* ``start_bank_balance_each``: the balance after every transaction, from a table of totals per account.
* ``start_dedupe_redeliveries``: first record of every message id, from a table of the ids seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keylog.functions.instants import format_instant_ms
from keylog.operators.tables import compacted_topic
from keylog.plans.balances import decode_balances_df, encode_balances_df, parse_transactions_df
from keylog.sources.sinks import complete_batches, write_batch, write_table
from keylog.sources.topics import LOG_ORDER, RECORD_ID, stream_topic
from keylog.streaming.runner import BatchWriter, batch_folder_writer, latest_by_key, read_batches, start
from keylog.streaming.totals import running_totals_writer

_ORDER = ["_ts", "topic_part", "log_offset"]


def _parsed(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return parse_transactions_df(stream_topic(spark, source, "txn_log", max_files_per_trigger))


def balance_batch_writer(path: str) -> BatchWriter:
    """Writes a micro-batch of changed balances with their time as UTC text."""

    def write(df: DataFrame, batch_id: int) -> None:
        time_ms = F.greatest(F.col("_m"), F.lit(0).cast("bigint"))
        out = df.select(
            "acct_key", F.col("_n").alias("count"), F.col("_s").alias("balance"),
            time_ms.alias("time_ms"), format_instant_ms(time_ms).alias("time"),
        )
        write_batch(out, path, batch_id, ["acct_key"])

    return write


def start_bank_balance(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, writer: BatchWriter | None = None, once: bool = True,
) -> list[StreamingQuery]:
    """Balances in checkpointed state, written per micro-batch to ``<out>/changes``; invalid
    records go to ``<out>/quarantine``. ``writer`` replaces the balance batch writer."""
    parsed = _parsed(spark, source, max_files_per_trigger)
    valid = parsed.where(F.col("status") == "valid").dropDuplicates(list(RECORD_ID))
    balances = valid.groupBy("acct_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").cast("bigint").alias("_s"), F.max("time_ms").alias("_m")
    )
    rejected = parsed.where(F.col("status") != "valid").dropDuplicates(list(RECORD_ID)).select("topic_part", "log_offset", "acct_key", "status")
    return [
        start(balances, writer or balance_batch_writer(f"{out_dir}/changes"), f"{checkpoint_dir}/balances", "update", once),
        start(rejected, batch_folder_writer(f"{out_dir}/quarantine"), f"{checkpoint_dir}/quarantine", "append", once),
    ]


def balance_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current balances from the changelog written by ``start_bank_balance``."""
    return latest_by_key(read_batches(spark, f"{out_dir}/changes"), "acct_key").select(
        "acct_key", "count", "balance", "time_ms", "time"
    )


def saved_balances(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The balances in the state that ``start_bank_balance`` has saved in its checkpoint, whatever became of its output."""
    checkpoint = f"{checkpoint_dir}/balances"
    (operator,) = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'").select("operatorId").distinct().collect()
    state = spark.read.format("statestore").option("operatorId", operator.operatorId).load(checkpoint)
    time_ms = F.greatest(F.col("value.max"), F.lit(0).cast("bigint"))
    return state.select("key.acct_key", "value.count", F.col("value.sum").alias("balance"), time_ms.alias("time_ms"), format_instant_ms(time_ms).alias("time"))


def unpublished_balances(saved: DataFrame, topic: DataFrame) -> DataFrame:
    """Saved balances that differ from the account's last record in the balance topic, or that have none there, with the
    count and balance last published."""
    published = decode_balances_df(compacted_topic(topic)).select("acct_key", F.struct("count", "balance", "time_ms").alias("_last"))
    found = saved.join(published, "acct_key", "left").where(~F.struct("count", "balance", "time_ms").eqNullSafe(F.col("_last")))
    return found.select("acct_key", "count", "balance", "time_ms", "time", F.col("_last.count").alias("published_count"), F.col("_last.balance").alias("published_balance"))


def repair_balance_topic(spark: SparkSession, checkpoint_dir: str, topic_dir: str, report_dir: str) -> DataFrame:
    """Append the saved balance of every account whose last record in the topic is wrong or missing, and write the accounts
    to ``report_dir``, which is returned. Nothing differs afterwards; if something does, an error says so."""
    saved, topic = saved_balances(spark, checkpoint_dir), spark.read.parquet(topic_dir)
    write_table(unpublished_balances(saved, topic), report_dir)
    repairs = spark.read.parquet(report_dir)
    last = topic.agg(F.max("append_ts").alias("at"), F.max("log_offset").alias("offset")).first()
    place = [
        F.timestamp_micros(F.unix_micros(F.greatest(F.lit(last["at"]), F.current_timestamp())) + 1).alias("append_ts"),
        F.lit(0).alias("topic_part"),
        (F.monotonically_increasing_id() + (last["offset"] or 0) + 1).alias("log_offset"),
    ]
    write_table(encode_balances_df(repairs.select("*", *place), keep=LOG_ORDER), topic_dir, mode="append")
    left = unpublished_balances(saved, spark.read.parquet(topic_dir)).count()
    if left:
        raise RuntimeError(f"{left} accounts still differ from {topic_dir}: does a stream write to it?")
    return repairs


def start_bank_balance_each(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Append one row per valid transaction with the account's balance right after it.

    State per account starts at count 0, balance 0 and time 0 (the epoch), so the time never
    falls below the epoch. Copies of a record are dropped first; one that comes late counts when it comes.
    """
    valid = _parsed(spark, source, max_files_per_trigger).where(F.col("status") == "valid").dropDuplicates(list(RECORD_ID)).select(
        "topic_part", "log_offset", F.unix_micros("append_ts").alias("_ts"), "acct_key",
        F.lit(1).cast("long").alias("count"), F.col("amount").alias("balance"), F.greatest("time_ms", F.lit(0).cast("long")).alias("time_ms"),
    )
    writer = running_totals_writer(
        out_dir, f"{checkpoint_dir}/totals", "acct_key", _ORDER, "count", sums=["balance"], maxes=["time_ms"],
        derived={"time": format_instant_ms(F.col("time_ms"))},
    )
    return start(valid, writer, checkpoint_dir, "append", once)


def balance_each_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir).drop("batch_id")


def start_dedupe_redeliveries(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Append the first record of every message id to ``out_dir``; redelivered messages add nothing.

    The ids seen are a table beside the checkpoint, so that ids without any order, as producers draw them, cost no more than
    consecutive ones.
    """
    columns = ("msg_id", "topic_part", "log_offset", "append_ts", "acct_key", "payload")
    seen_dir = f"{checkpoint_dir}/seen"

    def write(df: DataFrame, batch_id: int) -> None:
        seen = complete_batches(df.sparkSession, seen_dir, before=batch_id)
        unseen = df if seen is None else df.join(seen.select("msg_id"), "msg_id", "left_anti")
        record = F.struct(*LOG_ORDER, "acct_key", "payload")
        firsts = unseen.groupBy("msg_id").agg(F.min(record).alias("_first")).select("msg_id", "_first.*").select(*columns)
        written = df.sparkSession.read.schema(firsts.schema).parquet(write_batch(firsts, out_dir, batch_id))
        write_batch(written.select("msg_id"), seen_dir, batch_id, ["msg_id"])

    return start(stream_topic(spark, source, "txn_log", max_files_per_trigger), write, checkpoint_dir, "append", once)


def dedupe_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first record of every message id, as ``start_dedupe_redeliveries`` wrote them."""
    return read_batches(spark, out_dir).select("msg_id", "topic_part", "log_offset", "append_ts", "acct_key", "payload")
