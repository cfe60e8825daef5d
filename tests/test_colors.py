"""Favourite-colour jobs on a vote sequence with changes, invalid votes and repeated votes."""

from __future__ import annotations

from keylog.plans import colors
from tests.topics import write_records

VOTES = ["Ann,Blue", "bo,green", "ann,RED", "bo,yellow", "nocomma", "cy, red", "cy,red,extra", "ann,red", ",green", "dee,,red"]


def test_every_rise_and_fall(spark, scratch_dir):
    write_records(spark, scratch_dir, "color_votes", [(None, v) for v in VOTES])
    rows = colors.favorite_color_each(spark, scratch_dir).orderBy("log_offset", "step").collect()
    assert [(r.color, r["count"]) for r in rows] == [
        ("blue", 1), ("green", 1), ("blue", 0), ("red", 1), ("red", 2), ("red", 1), ("red", 2), ("green", 2)
    ]


def test_final_table_keeps_zero(spark, scratch_dir):
    write_records(spark, scratch_dir, "color_votes", [(None, v) for v in VOTES + ["dee,", ",", None]])
    got = {r.color: r["count"] for r in colors.favorite_color(spark, scratch_dir).collect()}
    assert got == {"blue": 0, "green": 2, "red": 2}
    enc = {bytes(r.key): bytes(r.value).hex() for r in colors.favorite_color_encoded(spark, scratch_dir).collect()}
    assert enc[b"blue"] == "0000000000000000" and enc[b"red"] == "0000000000000002"


def test_deltas_and_current_colour(spark, scratch_dir):
    write_records(spark, scratch_dir, "color_votes", [(None, v) for v in VOTES])
    deltas = [(r.log_offset, r.step, r.color, r.delta) for r in colors.color_vote_deltas(spark, scratch_dir).orderBy("log_offset", "step").collect()]
    assert deltas[:4] == [(0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", -1), (2, 1, "red", 1)]
    assert (7, 0, "red", -1) in deltas and (7, 1, "red", 1) in deltas
    current = {r.voter: r.color for r in colors.user_current_color(spark, scratch_dir).collect()}
    assert current == {"ann": "red", "bo": "green", "cy": "red", "": "green"}


def test_hourly_counts(spark, scratch_dir):
    write_records(spark, scratch_dir, "color_votes", [(None, "a,red"), (None, "a,blue"), (None, "b,red")], step_ms=1_800_000)
    got = sorted((r.hour.hour, r.color, r["count"]) for r in colors.favorite_color_hourly_updates(spark, scratch_dir).collect())
    assert got == [(0, "blue", 1), (0, "red", 0), (1, "red", 1)]


def test_votes_statuses_and_quarantine(spark, scratch_dir):
    write_records(spark, scratch_dir, "color_votes", [(None, v) for v in VOTES + ["dee,", None]])
    statuses = {r.log_offset: r.status for r in colors.parse_color_votes(spark, scratch_dir).collect()}
    assert statuses[4] == "no_comma" and statuses[5] == "bad_color" and statuses[10] == "malformed" and statuses[11] == "null"
    out = scratch_dir + "/out"
    colors.run_favorite_color(spark, scratch_dir, out)
    assert spark.read.parquet(out + "/quarantine").count() == 3
    assert {r.color: r["count"] for r in spark.read.parquet(out + "/counts").collect()} == {"blue": 0, "green": 2, "red": 2}
