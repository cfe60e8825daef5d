"""Purchase enrichment on a scripted sequence of profile changes, deletes and purchases."""

from __future__ import annotations

import datetime as dt

from keylog.plans import enrichment
from tests.topics import BASE, write_topic

# (input, key, value) in arrival order; values are short labels
SCRIPT = [
    ("user", "john", "J1"), ("purchase", "john", "p1"), ("purchase", "bob", "p2"), ("user", "john", "J2"),
    ("purchase", "john", "p3"), ("purchase", "stephan", "p4"), ("user", "stephan", "S1"), ("purchase", "stephan", "p5"),
    ("user", "stephan", None), ("user", "alice", "A1"), ("user", "alice", None), ("purchase", "alice", "p6"),
]


def _write(spark, d, same_ms=False):
    users, buys = [], []
    for i, (kind, key, value) in enumerate(SCRIPT):
        ts = BASE + dt.timedelta(milliseconds=0 if same_ms else 1000 * i)
        row = (i, 0, i, ts, key, value)
        (users if kind == "user" else buys).append(row)
    write_topic(spark, d, "profile_changes", users)
    write_topic(spark, d, "purchases", buys)


def _by_offset(df):
    return {r.log_offset: r.enriched for r in df.collect()}


def test_asof_and_final_joins(spark, scratch_dir):
    _write(spark, scratch_dir)
    left = _by_offset(enrichment.enrich_purchases_left(spark, scratch_dir))
    assert left == {
        1: "Purchase=p1,UserInfo=[J1]", 2: "Purchase=p2,UserInfo=null", 4: "Purchase=p3,UserInfo=[J2]",
        5: "Purchase=p4,UserInfo=null", 7: "Purchase=p5,UserInfo=[S1]", 11: "Purchase=p6,UserInfo=null",
    }
    assert sorted(_by_offset(enrichment.enrich_purchases_inner(spark, scratch_dir))) == [1, 4, 7]
    final = _by_offset(enrichment.enrich_purchases_left_final(spark, scratch_dir))
    assert final[1] == "Purchase=p1,UserInfo=[J2]" and final[7] == "Purchase=p5,UserInfo=null"
    assert sorted(_by_offset(enrichment.enrich_purchases_inner_final(spark, scratch_dir))) == [1, 4]


def test_misses_and_disagreements(spark, scratch_dir):
    _write(spark, scratch_dir)
    reasons = {r.log_offset: r.reason for r in enrichment.purchases_unmatched(spark, scratch_dir).collect()}
    assert reasons == {2: "never", 5: "not_yet", 11: "deleted"}
    diff = {r.log_offset: (r.asof_profile, r.final_profile) for r in enrichment.enrich_asof_vs_final(spark, scratch_dir).collect()}
    assert diff == {1: ("J1", "J2"), 7: ("S1", None)}


def test_fan_out_outputs(spark, scratch_dir):
    _write(spark, scratch_dir)
    rows = enrichment.enrich_purchases_fan_out(spark, scratch_dir).collect()
    assert sorted(r.output for r in rows) == ["inner"] * 3 + ["left"] * 6
    out = scratch_dir + "/out"
    enrichment.run_enrichment(spark, scratch_dir, out)
    assert spark.read.parquet(out + "/left").count() == 6 and spark.read.parquet(out + "/inner").count() == 3


def test_change_wins_a_tie_with_a_purchase(spark, scratch_dir):
    _write(spark, scratch_dir, same_ms=True)
    left = _by_offset(enrichment.enrich_purchases_left(spark, scratch_dir))
    # with equal append times a profile change sorts before every purchase, then by offset
    assert left[1] == "Purchase=p1,UserInfo=[J2]" and left[5] == "Purchase=p4,UserInfo=null"
