"""Reports on accounts: daily statements and their corrections, periods of overdraft, and approvals by balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.functions.instants import utc_day
from keylog.operators.keyed_scan import RunningSum, keyed_scan
from keylog.operators.running_fold import Carry, Step, running_fold
from keylog.plans.balances import parse_transactions_df, rejected_transactions_df, valid_transactions
from keylog.sources.sinks import write_table
from keylog.sources.topics import LOG_ORDER, RECORD_ID, read_topic


def statements_df(valid: DataFrame) -> DataFrame:
    """Per account and UTC day of the transactions' time: opening balance, credits, debits, closing.

    Days are summed first, so the window over an account holds one row per day, not its transactions.
    """
    zero = F.lit(0).cast("bigint")
    days = valid.groupBy("acct_key", utc_day(F.timestamp_millis("time_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.greatest("amount", zero)).alias("credits"),
        F.sum(F.least("amount", zero)).alias("debits"),
    )
    earlier = Window.partitionBy("acct_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("credits") + F.col("debits")).over(earlier), zero)
    return days.withColumn("opening", opening).select(
        "acct_key", "day", "transactions", "opening", "credits", "debits",
        (F.col("opening") + F.col("credits") + F.col("debits")).alias("closing"),
    )


def overdrafts_df(parsed: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each period in which an account's running balance was below zero.

    One scan gives the balance after each transaction. Only the transactions within an overdraft, and
    the one that ends it, go on to a second scan that numbers the overdrafts of an account.
    """
    valid = parsed.where(F.col("status") == "valid").select("topic_part", "log_offset", "append_ts", "acct_key", "amount")
    scan = {"key": "acct_key", "order": list(LOG_ORDER), "num_partitions": num_partitions, "isolate_input": True}
    balances = keyed_scan(valid, carries=[RunningSum("_balance", "amount")], dedupe=list(RECORD_ID), **scan)
    below, was_below = F.col("_balance") < 0, F.col("_balance") - F.col("amount") < 0
    steps = balances.where(below | was_below).withColumn("_starts", (below & ~was_below).cast("bigint"))
    numbered = keyed_scan(steps, carries=[RunningSum("_number", "_starts")], **scan)
    first = F.min(F.when(F.col("_starts") == 1, F.struct("topic_part", "log_offset", "append_ts"))).alias("_first")
    periods = numbered.groupBy("acct_key", "_number").agg(
        first, F.max(F.when(~below, F.col("append_ts"))).alias("to_ts"), F.min(F.when(below, F.col("_balance"))).alias("lowest")
    )
    return periods.select(
        "acct_key", "_first.topic_part", "_first.log_offset", F.col("_first.append_ts").alias("from_ts"), "to_ts", "lowest"
    )


def statement_corrections_df(valid: DataFrame) -> DataFrame:
    """Statements whose closing balance has changed since they were issued, at the end of their day.

    A transaction is in the statements from its own day on. It was in those issued from that day or the day of its
    arrival on, whichever is later. So both balances are running sums over the days of an account.
    """
    dated, arrived = utc_day(F.timestamp_millis("time_ms")), utc_day(F.col("append_ts"))
    zero = F.lit(0).cast("bigint")

    def entry(day: Column, corrected: Column, issued: Column, late: int) -> Column:
        return F.struct(day.alias("day"), corrected.alias("corrected"), issued.alias("issued"), F.lit(late).alias("late"))

    entries = F.array(entry(dated, F.col("amount"), zero, 1), entry(F.greatest(dated, arrived), zero, F.col("amount"), -1))
    days = valid.select("acct_key", F.inline(entries)).groupBy("acct_key", "day").agg(
        *[F.sum(c).alias(c) for c in ("corrected", "issued", "late")], F.max(F.col("late") > 0).alias("_stated")
    )
    until = Window.partitionBy("acct_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = days.select("acct_key", "day", *[F.sum(c).over(until).cast("bigint").alias(c) for c in ("issued", "corrected", "late")], "_stated")
    return sums.where(F.col("_stated") & (F.col("issued") != F.col("corrected"))).drop("_stated")


def approve_if_covered(state: tuple[int, bool], amount: int) -> tuple[int, bool]:
    """Decline what would take the balance below zero, and add everything else."""
    balance = state[0]
    return (balance, False) if amount < 0 and balance + amount < 0 else (balance + amount, True)


def same_change(new_begin: tuple[int, bool], begin: tuple[int, bool], end: tuple[int, bool]) -> tuple[int, bool]:
    """The end of a stretch of transactions from another balance, if the same ones are declined."""
    return max(0, new_begin[0] + end[0] - begin[0]), end[1]


def approvals_df(
    valid: DataFrame, rule: Step = approve_if_covered, start: tuple[int, bool] = (0, True), carry: Carry | None = same_change,
    num_partitions: int | None = None,
) -> DataFrame:
    """Every valid transaction with ``approved`` and the account's ``balance`` right after it, by a rule that gets
    the balance (with the last decision) and the amount. See ``running_fold`` for ``carry``."""
    transactions = valid.select("topic_part", "log_offset", "append_ts", "acct_key", "amount")
    decided = running_fold(
        transactions, "acct_key", LOG_ORDER, ["amount"], start, rule, "balance long, approved boolean", carry, num_partitions
    )
    return decided.select("topic_part", "log_offset", "acct_key", "amount", "approved", "balance")


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statements of all accounts; a late transaction counts on the day it belongs to."""
    return statements_df(valid_transactions(parse_transactions_df(read_topic(spark, data_dir, "txn_log"))))


def account_overdrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All overdrafts: the transaction that starts each, when it ended, and the lowest balance."""
    return overdrafts_df(parse_transactions_df(read_topic(spark, data_dir, "txn_log")))


def statement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statements that late transactions have made wrong, with the closing balance as issued and as corrected."""
    return statement_corrections_df(valid_transactions(parse_transactions_df(read_topic(spark, data_dir, "txn_log"))))


def transaction_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve each transaction that its account covers at that moment, and decline the others."""
    return approvals_df(valid_transactions(parse_transactions_df(read_topic(spark, data_dir, "txn_log"))))


def run_account_statements(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the statements to ``statements/`` and invalid records, as they came, to ``quarantine/``."""
    write_table(account_statements(spark, data_dir), f"{out_dir}/statements")
    write_table(rejected_transactions_df(read_topic(spark, data_dir, "txn_log")), f"{out_dir}/quarantine")
