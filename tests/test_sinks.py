"""Output writers: keyed folders spread hot keys, and nothing existing is overwritten."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keylog.sources import sinks
from keylog.sources.sinks import compact_changelog, complete_batches, write_batch, write_table


def test_keyed_output_spreads_a_hot_key(spark, scratch_dir):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 4 == 0, F.col("id").cast("string")).otherwise(F.lit("hot")).alias("acct_key"), F.col("id")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_table(df, os.path.join(scratch_dir, "keyed"), key="acct_key")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = glob.glob(os.path.join(scratch_dir, "keyed", "*.parquet"))
    holding = [f for f in files if "hot" in set(pq.read_table(f, columns=["acct_key"]).column(0).to_pylist())]
    assert len(holding) > 1
    back = spark.read.parquet(os.path.join(scratch_dir, "keyed"))
    assert back.count() == 20000 and back.where("acct_key = 'hot'").count() == 15000


def test_existing_output_is_not_overwritten(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.range(3), path)
    with pytest.raises(Exception):
        write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def _latest(spark, path) -> dict:
    rows = complete_batches(spark, path).orderBy("batch_id").collect()
    return {(r.k, r.part): (r.batch_id, r.v) for r in rows}


def test_readers_take_the_compacted_changelog_and_newer_batches(spark, scratch_dir):
    path = f"{scratch_dir}/changes"
    write = lambda n, rows: write_batch(spark.createDataFrame(rows, "k string, part int, v string"), path, n)
    write(0, [("a", 1, "x"), ("a", 2, "y"), (None, 1, "z")])
    write(2, [("a", 1, None)])
    write(2, [("a", 1, None)])  # the same batch again, as after a crash
    os.makedirs(f"{path}/batch_id=3/attempt=0")  # not complete
    want = _latest(spark, path)
    assert want == {("a", 1): (2, None), ("a", 2): (0, "y"), (None, 1): (0, "z")} and complete_batches(spark, path).count() == 4
    compact_changelog(spark, path, ["k", "part"])
    compact_changelog(spark, path, ["k", "part"])
    assert _latest(spark, path) == want and complete_batches(spark, path).count() == 3
    assert os.listdir(f"{path}/compacted") == ["through=2"] and len(os.listdir(f"{path}/compacted/through=2")) == 1
    files = complete_batches(spark, path).inputFiles()
    assert files and all("/compacted/" in f for f in files)
    write(4, [("b", 1, "new"), ("a", 2, "newer")])
    assert _latest(spark, path) == want | {("b", 1): (4, "new"), ("a", 2): (4, "newer")}


def test_changelogs_compact_themselves(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 3)
    for n in range(8):
        write_batch(spark.createDataFrame([("a", n), (f"k{n}", n)], "k string, v int"), f"{scratch_dir}/changes", n, ["k"])
    rows = {r.k: r.v for r in complete_batches(spark, f"{scratch_dir}/changes").orderBy("batch_id").collect()}
    assert rows == {"a": 7} | {f"k{n}": n for n in range(8)}
    assert sorted(os.listdir(f"{scratch_dir}/changes/compacted")) == ["through=2", "through=5"]
