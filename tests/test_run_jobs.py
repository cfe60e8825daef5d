"""Jobs that write their outputs: tables, quarantines and keyed folders."""

from __future__ import annotations

import os

from keylog.plans import balances, colors, profiles, topics, words
from tests.test_balances import SEQUENCE
from tests.test_colors import VOTES
from tests.topics import topic_rows, write_records, write_topic


def _count(spark, *parts):
    return spark.read.parquet(os.path.join(*parts)).count()


def test_transaction_jobs(spark, scratch_dir):
    # made-up records: the balance sequence plus one broken payload and one without a key
    write_records(spark, scratch_dir, "txn_log", SEQUENCE + [("bad", '{"amount":'), (None, "{}")])
    out = os.path.join(scratch_dir, "out")
    balances.run_parse_transactions(spark, scratch_dir, f"{out}/parsed")
    assert _count(spark, out, "parsed", "valid") == 6 and _count(spark, out, "parsed", "quarantine") == 2
    balances.run_bank_balance(spark, scratch_dir, f"{out}/balance")
    assert _count(spark, out, "balance", "balances") == 3 and _count(spark, out, "balance", "quarantine") == 2
    balances.run_canonical_transactions(spark, scratch_dir, f"{out}/canonical")
    assert _count(spark, out, "canonical", "records") == 6 and _count(spark, out, "canonical", "quarantine") == 2
    balances.run_encoded_balances(spark, scratch_dir, f"{out}/encoded")
    assert _count(spark, out, "encoded") == 3
    balances.run_dedupe_redeliveries(spark, scratch_dir, f"{out}/firsts")
    assert _count(spark, out, "firsts") == 8


def test_word_jobs(spark, scratch_dir):
    write_records(spark, scratch_dir, "text_lines", [(None, "a b a"), (None, None), (None, "b")])
    out = os.path.join(scratch_dir, "out")
    words.run_word_count(spark, scratch_dir, f"{out}/wc")
    got = {r.word: r["count"] for r in spark.read.parquet(f"{out}/wc/words").collect()}
    assert got == {"a": 2, "b": 2} and _count(spark, out, "wc", "rejected") == 1
    words.run_word_count_encoded(spark, scratch_dir, f"{out}/enc")
    assert _count(spark, out, "enc") == 2


def test_colour_and_profile_jobs(spark, scratch_dir):
    write_records(spark, scratch_dir, "color_votes", [(None, v) for v in VOTES + [None]])
    out = os.path.join(scratch_dir, "out")
    colors.run_parse_color_votes(spark, scratch_dir, f"{out}/votes")
    assert _count(spark, out, "votes", "quarantine") == 2
    colors.run_user_color_changes(spark, scratch_dir, f"{out}/changes")
    assert _count(spark, out, "changes") == 6
    colors.run_favorite_color_encoded(spark, scratch_dir, f"{out}/enc")
    assert _count(spark, out, "enc") == 3
    rows = topic_rows([("john", "J1"), ("bob", "B1"), ("john", None), ("amy", "A1")], step_ms=86_400_000 * 6)
    write_topic(spark, scratch_dir, "profile_changes", rows)
    profiles.run_profile_table(spark, scratch_dir, f"{out}/table")
    assert {r.user_key for r in spark.read.parquet(f"{out}/table").collect()} == {"bob", "amy"}
    profiles.run_compact_changelog(spark, scratch_dir, f"{out}/compact")
    assert _count(spark, out, "compact") == 3
    profiles.run_profile_diff(spark, scratch_dir, f"{out}/diff")
    diff = {r.user_key: (r.profile, r.change) for r in spark.read.parquet(f"{out}/diff").collect()}
    assert diff == {"john": (None, "delete"), "amy": ("A1", "insert")}


def test_clean_topic_job(spark, scratch_dir):
    rows = topic_rows(SEQUENCE)
    write_topic(spark, scratch_dir, "txn_log", rows + rows[:2])
    topics.run_clean_topic(spark, scratch_dir, os.path.join(scratch_dir, "clean"))
    assert _count(spark, scratch_dir, "clean") == 6


def test_quarantined_transactions_keep_their_payload(spark, sf001, scratch_dir):
    balances.run_bank_balance(spark, sf001, f"{scratch_dir}/out")
    columns = ["topic_part", "log_offset", "acct_key", "payload"]
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    landed = spark.read.parquet(f"{sf001}/txn_log.parquet").select(*columns).distinct()
    assert bad.where("status = 'bad_json' and payload is not null").count() > 0
    assert bad.select(*columns).exceptAll(landed).count() == 0
