"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from keylog.operators.keyed_scan import RunningCount, keyed_scan
from keylog.plans.balances import parse_transactions_df
from keylog.sources.topics import read_topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_is_parsed_once(spark, sf001):
    valid = parse_transactions_df(read_topic(spark, sf001, "txn_log")).where(F.col("status") == "valid")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = read_topic(spark, sf001, "purchases").where(F.col("user_key").isNotNull()).select("user_key")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(user_key)]" in plan
    assert "ReadSchema: struct<user_key:string>" in plan


def test_keyed_scan_shuffles_its_input_once(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7).cast("string").alias("k"), F.col("id").alias("o"))
    res = keyed_scan(df, "k", ["o"], [RunningCount("n")], num_partitions=6)
    res.collect()
    final = res._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    lines = final.splitlines()
    reused = [ln for ln in lines if "ReusedExchange" in ln and "rangepartitioning" in ln]
    shuffles = [ln for ln in lines if "Exchange rangepartitioning" in ln and "ReusedExchange" not in ln]
    assert len(reused) == 1 and len(shuffles) == 1
