"""keyed_scan against a brute-force model, with hot keys cut across many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keylog.operators.keyed_scan import LastSeen, RunningCount, RunningMax, RunningSum, keyed_scan


def _model(rows):
    state, out = {}, {}
    for k, o, amt, t, v in sorted(set(rows), key=lambda r: (r[0], r[1])):
        s = state.setdefault(k, {"n": 0, "s": 0, "m": None, "lv": (False, None), "prev": (False, None)})
        before = s["m"]
        prev = s["prev"]
        s["n"] += 1
        s["s"] += amt
        if t is not None:
            s["m"] = t if s["m"] is None else max(s["m"], t)
        if v is not None:
            s["lv"] = (True, v)
        out[o] = (s["n"], s["s"], s["m"], before, s["lv"], prev)
        s["prev"] = (True, v)
    return out


@pytest.mark.parametrize("seed,partitions,batch", [(1, 7, 10000), (2, 3, 17), (3, 16, 5)])
def test_matches_model(spark, seed, partitions, batch):
    rng = random.Random(seed)
    rows = []
    for i in range(1500):
        k = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", "d", "e"])
        rows.append((k, i, rng.randint(-5, 10), rng.choice([None, rng.randint(0, 100)]), rng.choice(["x", "y", None])))
    rows += rows[100:140]  # exact copies, as a connector rewrite leaves them
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, o long, amt int, t long, v string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        res = keyed_scan(
            df, "k", ["o"],
            [RunningCount("n"), RunningSum("s", "amt"), RunningMax("m", "t"), RunningMax("mb", "t", exclusive=True),
             LastSeen("lv", "v", where=F.col("v").isNotNull()), LastSeen("pv", "v", exclusive=True)],
            dedupe=["o"], num_partitions=partitions,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _model(rows)
    assert len(res) == len(want)
    for r in res:
        assert (r.n, r.s, r.m, r.mb, (r.lv_found, r.lv), (r.pv_found, r.pv)) == want[r.o]


def test_global_rank_over_one_key(spark):
    df = spark.range(0, 5000).select(F.lit(0).alias("all"), (F.col("id") * 7 % 5000).alias("o"))
    res = keyed_scan(df, "all", ["o"], [RunningCount("seq")], num_partitions=9).collect()
    assert sorted((r.o, r.seq) for r in res) == [(i, i + 1) for i in range(5000)]


def test_reverse_order_gives_next_row(spark):
    df = spark.createDataFrame([("u", i, f"v{i}") for i in range(50)], "k string, o long, v string")
    res = keyed_scan(df, "k", [F.col("o").desc()], [LastSeen("nxt", "v", exclusive=True)], num_partitions=4).collect()
    got = {r.o: r.nxt for r in res}
    assert got[0] == "v1" and got[48] == "v49" and got[49] is None


def test_hot_key_is_spread_over_partitions(spark):
    # one key holds two thirds of the rows; the scan must not give it to a single task
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).otherwise(F.lit("hot")).alias("k"),
        F.col("id").alias("o"),
    )
    res = keyed_scan(df, "k", ["o"], [RunningCount("n")], num_partitions=8)
    parts = res.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts >= 5
    top = res.where(F.col("k") == "hot").agg(F.max("n")).first()[0]
    assert top == 20000


def test_partition_count_follows_input_size(spark, sf001):
    from keylog.operators.keyed_scan import scan_partitions
    from keylog.sources.topics import read_topic

    df = read_topic(spark, sf001, "txn_log")
    base = scan_partitions(df)
    assert base == int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    try:
        assert scan_partitions(df) > base
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
