"""Bank balance jobs: per account, the number of transactions, the balance and the latest time.

Transactions are keyed by account and carry JSON ``{"name", "amount", "time"}``. Grouping is by
record key; ``name`` is never read. A record is valid when key and payload are present, the
payload is a JSON object with ``amount`` and ``time``, and ``time`` is an ISO-8601 UTC instant.
Amounts are read leniently (see ``keylog.functions.json_fields``) and summed as 64-bit; the
latest time never moves back and never goes below the epoch, so a late transaction still counts.

The JSON is parsed once, before any shuffle, and only narrow typed columns travel through the
shuffles. Order-sensitive outputs use ``keyed_scan`` so a hot account is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keylog.functions.instants import format_instant_ms, parse_instant_ms, utc_day
from keylog.functions.json_fields import field_as_int, field_as_text, field_present, parse_object
from keylog.operators.changelog import period_totals
from keylog.operators.fence import evaluate_once
from keylog.operators.keyed_scan import RunningCount, RunningMax, RunningSum, keyed_scan
from keylog.operators.tables import compacted_topic
from keylog.sources.sinks import write_table
from keylog.sources.topics import LOG_ORDER, RECORD_ID, read_topic

BALANCE_COLUMNS = ["acct_key", "count", "balance", "time_ms", "time"]
BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("balance", T.LongType()),
        T.StructField("time", T.StringType()),
    ]
)


def parse_transactions_df(txns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns and a status for every landed transaction row (copies not removed), with the
    columns ``keep`` as they came.

    status: ``ignored`` (null key or payload), ``bad_json`` (not a JSON object),
    ``missing_amount``, ``missing_time``, ``bad_time`` or ``valid``. ``amount`` and ``time_ms``
    are null unless valid; ``name`` is null if absent or the payload is not an object.
    """
    # The parsed object and the instant are computed in their own projections: each is used
    # by several output columns, and a non-trivial expression is not re-inlined by Catalyst.
    staged = txns.withColumn("_obj", parse_object(F.col("payload"), "name", "amount", "time"))
    obj = F.col("_obj")
    staged = staged.withColumn("_time_ms", parse_instant_ms(field_as_text(obj, "time")))
    time_ms = F.col("_time_ms")
    status = (
        F.when(F.col("acct_key").isNull() | F.col("payload").isNull(), F.lit("ignored"))
        .when(obj.isNull(), F.lit("bad_json"))
        .when(~field_present(obj, "amount"), F.lit("missing_amount"))
        .when(~field_present(obj, "time"), F.lit("missing_time"))
        .when(time_ms.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("valid"))
    )
    staged = staged.withColumn("status", status)
    valid = F.col("status") == "valid"
    parsed = staged.select(
        "msg_id",
        "topic_part",
        "log_offset",
        "append_ts",
        "acct_key",
        field_as_text(obj, "name").alias("name"),
        F.when(valid, field_as_int(obj, "amount")).alias("amount"),
        F.when(valid, time_ms).alias("time_ms"),
        "status",
        *keep,
    )
    return evaluate_once(parsed)


def rejected_transactions_df(txns: DataFrame) -> DataFrame:
    """Records that are not valid transactions, with the reason and the payload as it came."""
    rejected = parse_transactions_df(txns, keep=("payload",)).where(F.col("status") != "valid")
    return rejected.select("topic_part", "log_offset", "append_ts", "acct_key", "payload", "status").distinct()


def valid_transactions(parsed: DataFrame) -> DataFrame:
    """Valid transactions, one row per broker record, with the columns the balance needs."""
    return (
        parsed.where(F.col("status") == "valid")
        .select("topic_part", "log_offset", "append_ts", "acct_key", "amount", "time_ms")
        .distinct()
    )


def _balance_columns(count: Column, balance: Column, latest_ms: Column) -> list[Column]:
    time_ms = F.greatest(latest_ms, F.lit(0).cast("bigint"))
    return [
        count.cast("bigint").alias("count"),
        balance.cast("bigint").alias("balance"),
        time_ms.alias("time_ms"),
        format_instant_ms(time_ms).alias("time"),
    ]


def balances_df(valid: DataFrame) -> DataFrame:
    """Final balance per account from de-duplicated valid transactions."""
    agg = valid.groupBy("acct_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"), F.max("time_ms").alias("_m")
    )
    return agg.select("acct_key", *_balance_columns(F.col("_n"), F.col("_s"), F.col("_m")))


def running_balances_df(parsed: DataFrame, num_partitions: int | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per valid transaction with its account's count, balance and time right after it, and the
    columns ``keep`` of the log order."""
    valid = parsed.where(F.col("status") == "valid").select(
        "topic_part", "log_offset", "append_ts", "acct_key", "amount", "time_ms"
    )
    scanned = keyed_scan(
        valid,
        key="acct_key",
        order=list(LOG_ORDER),
        carries=[RunningCount("_n"), RunningSum("_s", "amount"), RunningMax("_m", "time_ms")],
        dedupe=list(RECORD_ID),
        num_partitions=num_partitions,
        isolate_input=True,
    )
    return scanned.select(
        "topic_part", "log_offset", *keep, "acct_key", *_balance_columns(F.col("_n"), F.col("_s"), F.col("_m"))
    )


def late_transactions_df(parsed: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Valid transactions whose time is before the latest time of the account's earlier ones."""
    valid = parsed.where(F.col("status") == "valid").select(
        "topic_part", "log_offset", "append_ts", "acct_key", "time_ms"
    )
    scanned = keyed_scan(
        valid,
        key="acct_key",
        order=list(LOG_ORDER),
        carries=[RunningMax("_before", "time_ms", exclusive=True)],
        dedupe=list(RECORD_ID),
        num_partitions=num_partitions,
        isolate_input=True,
    )
    before = F.greatest(F.coalesce(F.col("_before"), F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))
    return (
        scanned.select("topic_part", "log_offset", "acct_key", "time_ms", before.alias("latest_before_ms"))
        .where(F.col("time_ms") < F.col("latest_before_ms"))
        .withColumn("lateness_ms", F.col("latest_before_ms") - F.col("time_ms"))
    )


def first_arrivals_df(txns: DataFrame, values: list[str]) -> DataFrame:
    """Per message id, the ``values`` of its first record in log order and its record count.

    A message has only a few records (producer retries), so rows are hash-partitioned on the
    message id once; both the first-record minimum and the distinct record count then run
    inside those partitions, and the payload crosses a single shuffle.
    """
    packed = F.struct(*[F.col(c) for c in LOG_ORDER], *[F.col(c) for c in values if c not in LOG_ORDER])
    agg = txns.repartition(F.col("msg_id")).groupBy("msg_id").agg(
        F.min(packed).alias("_first"), F.count_distinct("topic_part", "log_offset").alias("copies")
    )
    return agg.select("msg_id", *[F.col("_first")[c].alias(c) for c in values], "copies")


def encode_balances_df(balances: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Balance records as the output topic holds them: UTF-8 key bytes, compact JSON value bytes. Columns
    ``keep`` stay as they are."""
    value = F.to_json(F.struct("count", "balance", "time"))
    return balances.select(*keep, F.encode("acct_key", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def balance_changelog_df(parsed: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The balance output topic: a binary record for every valid transaction, at that transaction's place in the log."""
    return encode_balances_df(running_balances_df(parsed, num_partitions, keep=["append_ts"]), keep=LOG_ORDER)


def decode_balances_df(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed balances from binary balance records (inverse of ``encode_balances_df``), with the columns ``keep``."""
    parsed = F.from_json(F.decode("value", "UTF-8"), BALANCE_SCHEMA)
    return records.select(F.decode("key", "UTF-8").alias("acct_key"), *keep, parsed.alias("_v")).select(
        "acct_key",
        *keep,
        F.col("_v.count").alias("count"),
        F.col("_v.balance").alias("balance"),
        parse_instant_ms(F.col("_v.time")).alias("time_ms"),
        F.col("_v.time").alias("time"),
    )


def canonical_records_df(parsed: DataFrame) -> DataFrame:
    """Valid transactions as clean records: compact JSON ``name, amount, time`` per record."""
    value = F.to_json(
        F.struct("name", "amount", format_instant_ms(F.col("time_ms")).alias("time")),
        {"ignoreNullFields": "false"},
    )
    return (
        parsed.where(F.col("status") == "valid")
        .select("topic_part", "log_offset", "acct_key", value.alias("value"))
        .distinct()
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of landed topics
# ---------------------------------------------------------------------------------------------


def _parsed(spark: SparkSession, data_dir: str, until: dt.datetime | None = None) -> DataFrame:
    txns = read_topic(spark, data_dir, "txn_log")
    if until is not None:
        txns = txns.where(F.col("append_ts") <= F.lit(until))
    return parse_transactions_df(txns)


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction record, decoded and validated, with the reason for each rejection."""
    cols = ["topic_part", "log_offset", "acct_key", "name", "amount", "time_ms", "status"]
    return _parsed(spark, data_dir).select(*cols).distinct()


def bank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, balance and latest time per account over all valid transactions."""
    return balances_df(valid_transactions(_parsed(spark, data_dir)))


def bank_balance_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid transaction with its account's balance right after it."""
    return running_balances_df(_parsed(spark, data_dir))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that arrive with a time before their account's latest earlier time."""
    return late_transactions_df(_parsed(spark, data_dir))


DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def bank_balance_at(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Balances as they stood once every record appended at or before ``at`` was applied."""
    return balances_df(valid_transactions(_parsed(spark, data_dir, until=at)))


def bank_balance_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival, each active account's balance as of the day's end."""
    valid = valid_transactions(_parsed(spark, data_dir))
    totals = period_totals(
        valid,
        "acct_key",
        utc_day(F.col("append_ts")),
        sums={"_n": F.lit(1), "_s": F.col("amount").cast("bigint")},
        maxes={"_m": F.col("time_ms")},
    )
    return totals.select(
        F.col("_period").alias("day"), "acct_key", *_balance_columns(F.col("_n"), F.col("_s"), F.col("_m"))
    )


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id: its first record in log order and how many records carry it."""
    txns = read_topic(spark, data_dir, "txn_log")
    return first_arrivals_df(txns, ["topic_part", "log_offset", "append_ts", "acct_key", "payload"])


def bank_balance_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances counting each message once (its first record), so producer retries do not add."""
    parsed = _parsed(spark, data_dir)
    first = first_arrivals_df(
        parsed, ["topic_part", "log_offset", "append_ts", "acct_key", "amount", "time_ms", "status"]
    )
    return balances_df(first.where(F.col("status") == "valid"))


def canonical_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions republished as compact keyed JSON records."""
    return canonical_records_df(_parsed(spark, data_dir))


def bank_balance_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances encoded as the balance output topic's binary records."""
    return encode_balances_df(bank_balance(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Jobs that write their outputs
# ---------------------------------------------------------------------------------------------


def run_parse_transactions(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write valid transactions as typed rows to ``valid/`` and rejected ones to ``quarantine/``."""
    parsed = parse_transactions(spark, data_dir)
    write_table(parsed.where(F.col("status") == "valid"), f"{out_dir}/valid")
    write_table(rejected_transactions_df(read_topic(spark, data_dir, "txn_log")), f"{out_dir}/quarantine")


def run_bank_balance(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the balance table to ``balances/`` and invalid records to ``quarantine/``."""
    write_table(rejected_transactions_df(read_topic(spark, data_dir, "txn_log")), f"{out_dir}/quarantine")
    write_table(bank_balance(spark, data_dir), f"{out_dir}/balances")


def run_canonical_transactions(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write clean records with each account's records together, plus a quarantine."""
    txns = read_topic(spark, data_dir, "txn_log")
    write_table(canonical_records_df(parse_transactions_df(txns)), f"{out_dir}/records", key="acct_key")
    write_table(rejected_transactions_df(txns), f"{out_dir}/quarantine")


def run_encoded_balances(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the binary balance records to ``out_dir``."""
    write_table(bank_balance_encoded(spark, data_dir), out_dir)


def run_balance_changelog(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the balance output topic to ``topic/``, and to ``compacted/`` the last record of each account in it."""
    write_table(balance_changelog_df(_parsed(spark, data_dir)), f"{out_dir}/topic")
    write_table(compacted_topic(spark.read.parquet(f"{out_dir}/topic")), f"{out_dir}/compacted")


def run_dedupe_redeliveries(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the first arrival of every message to ``out_dir``."""
    write_table(dedupe_redeliveries(spark, data_dir), out_dir)
