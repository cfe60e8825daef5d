"""Stream jobs equal their batch jobs for any micro-batch cuts, across restarts and crashes."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from keylog.operators.tables import compacted_topic
from keylog.plans import balances as batch_balances
from keylog.sources.topics import read_topic
from keylog.streaming import balances, colors, enrichment, profiles, topics, words
from keylog.streaming.runner import await_all, batch_folder_writer, read_batches
from tests.test_colors import VOTES
from tests.test_enrichment import SCRIPT
from tests.topics import BASE, topic_rows, write_stream_files, write_topic


class CrashAfterWrite:
    """Writer that fails once right after writing one batch, before the commit."""

    def __init__(self, inner, batch):
        self.inner, self.batch, self.crashed = inner, batch, False

    def __call__(self, df, batch_id):
        self.inner(df, batch_id)
        if batch_id == self.batch and not self.crashed:
            self.crashed = True
            raise RuntimeError("simulated crash between write and commit")


LINES = [(None, "testing Kafka streams"), (None, "testing Kafka again"), (None, "KAFKA kafka Kafka"), (None, None), (None, " a")]


@pytest.mark.parametrize("cuts", [[], [1], [1, 2, 3, 4]])
def test_word_count_stream(spark, scratch_dir, cuts):
    write_stream_files(spark, f"{scratch_dir}/in", "text_lines", topic_rows(LINES), cuts)
    await_all(words.start_word_count(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1))
    got = {r.word: r["count"] for r in words.word_count_table(spark, f"{scratch_dir}/out").collect()}
    assert got == {"testing": 2, "kafka": 5, "streams": 1, "again": 1, "": 1, "a": 1}
    assert read_batches(spark, f"{scratch_dir}/out/rejected").count() == 1


def test_word_count_resumes_on_its_checkpoint(spark, scratch_dir):
    rows = topic_rows(LINES)
    write_stream_files(spark, f"{scratch_dir}/in", "text_lines", rows[:2], [1])
    await_all(words.start_word_count(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1))
    write_stream_files(spark, f"{scratch_dir}/in", "text_lines", rows[2:], [1])
    await_all(words.start_word_count(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1))
    got = {r.word: r["count"] for r in words.word_count_table(spark, f"{scratch_dir}/out").collect()}
    assert got["kafka"] == 5 and got["testing"] == 2


@pytest.mark.parametrize("cuts", [[], [1, 2]])
def test_word_count_each_stream(spark, scratch_dir, cuts):
    rows = topic_rows(LINES[:3])
    write_stream_files(spark, f"{scratch_dir}/in", "text_lines", rows + [rows[1]], cuts)
    await_all([words.start_word_count_each(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1)])
    out = words.word_count_each_output(spark, f"{scratch_dir}/out").orderBy("log_offset", "pos").collect()
    assert [(r.word, r["count"]) for r in out] == [
        ("testing", 1), ("kafka", 1), ("streams", 1), ("testing", 2), ("kafka", 2), ("again", 1),
        ("kafka", 3), ("kafka", 4), ("kafka", 5),
    ]


def _txns():
    def tx(key, amount, second):
        return (key, json.dumps({"name": key, "amount": amount, "time": f"2024-01-01T00:00:{second:02d}Z"}))
    # made-up transactions, two of them deliberately invalid
    records = [tx("a", 5, 10), tx("b", 1, 1), tx("a", 7, 5), (None, "{}"), ("a", "not json"), tx("b", 2, 9), tx("a", -1, 30)]
    return topic_rows(records)


def test_bank_balance_exactly_once_across_a_crash(spark, scratch_dir):
    rows = _txns()
    write_stream_files(spark, f"{scratch_dir}/in", "txn_log", rows + rows[:2], [2, 4, 6])
    crashing = CrashAfterWrite(balances.balance_batch_writer(f"{scratch_dir}/out/changes"), batch=1)
    with pytest.raises(Exception):
        await_all(balances.start_bank_balance(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck",
                                              max_files_per_trigger=1, writer=crashing))
    await_all(balances.start_bank_balance(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1))
    got = {r.acct_key: (r["count"], r.balance, r.time) for r in balances.balance_table(spark, f"{scratch_dir}/out").collect()}
    assert got == {"a": (3, 11, "2024-01-01T00:00:30Z"), "b": (2, 3, "2024-01-01T00:00:09Z")}
    write_topic(spark, scratch_dir, "txn_log", rows)
    want = {r.acct_key: (r["count"], r.balance, r.time) for r in batch_balances.bank_balance(spark, scratch_dir).collect()}
    assert got == want


def test_saved_state_repairs_a_damaged_balance_topic(spark, scratch_dir):
    rows = _txns()
    write_topic(spark, scratch_dir, "txn_log", rows)
    write_stream_files(spark, f"{scratch_dir}/in", "txn_log", rows, [3])
    await_all(balances.start_bank_balance(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    topic = batch_balances.balance_changelog_df(batch_balances.parse_transactions_df(read_topic(spark, scratch_dir, "txn_log")))
    # made-up damage: b has no record, and a lacks its last one
    topic.where("key = encode('a', 'UTF-8') and log_offset < 6").write.parquet(f"{scratch_dir}/topic")
    repairs = balances.repair_balance_topic(spark, f"{scratch_dir}/ck", f"{scratch_dir}/topic", f"{scratch_dir}/repairs").collect()
    assert {(r.acct_key, r["count"], r.balance, r.published_count, r.published_balance) for r in repairs} == {("a", 3, 11, 2, 12), ("b", 2, 3, None, None)}
    last = batch_balances.decode_balances_df(compacted_topic(spark.read.parquet(f"{scratch_dir}/topic")))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, batch_balances.bank_balance(spark, scratch_dir).collect()))
    again = balances.repair_balance_topic(spark, f"{scratch_dir}/ck", f"{scratch_dir}/topic", f"{scratch_dir}/again")
    assert again.count() == 0


@pytest.mark.parametrize("cuts", [[], [3, 5]])
def test_bank_balance_each_stream(spark, scratch_dir, cuts):
    rows = _txns()
    write_stream_files(spark, f"{scratch_dir}/in", "txn_log", rows, cuts)
    await_all([balances.start_bank_balance_each(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1)])
    got = sorted(tuple(r) for r in balances.balance_each_output(spark, f"{scratch_dir}/out").select("log_offset", "count", "balance", "time").collect())
    write_topic(spark, scratch_dir, "txn_log", rows)
    want = sorted(tuple(r) for r in batch_balances.bank_balance_each(spark, scratch_dir).select("log_offset", "count", "balance", "time").collect())
    assert got == want


def test_dedupe_stream_keeps_first_arrival(spark, scratch_dir):
    rows = _txns()
    retry = (rows[0][0], 1, 99, rows[-1][3], rows[0][4], rows[0][5])
    write_stream_files(spark, f"{scratch_dir}/in", "txn_log", rows + [retry, rows[2]], [3, 7])
    await_all([balances.start_dedupe_redeliveries(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1)])
    got = {r.msg_id: r.log_offset for r in balances.dedupe_output(spark, f"{scratch_dir}/out").collect()}
    assert got == {i: i for i in range(len(rows))}


@pytest.mark.parametrize("cuts", [[], [2, 3, 7]])
def test_favorite_color_streams(spark, scratch_dir, cuts):
    write_stream_files(spark, f"{scratch_dir}/in", "color_votes", topic_rows([(None, v) for v in VOTES]), cuts)
    await_all(colors.start_user_colors(spark, f"{scratch_dir}/in", f"{scratch_dir}/through", f"{scratch_dir}/ck1",
                                       max_files_per_trigger=1, quarantine_dir=f"{scratch_dir}/quarantine"))
    await_all([colors.start_color_counts(spark, f"{scratch_dir}/through", f"{scratch_dir}/counts", f"{scratch_dir}/ck2")])
    got = {r.color: r["count"] for r in colors.color_count_table(spark, f"{scratch_dir}/counts").collect()}
    assert got == {"blue": 0, "green": 2, "red": 2}
    await_all([colors.start_color_deltas(spark, f"{scratch_dir}/through", f"{scratch_dir}/deltas", f"{scratch_dir}/ck3")])
    await_all([colors.start_color_counts_each(spark, f"{scratch_dir}/deltas", f"{scratch_dir}/each", f"{scratch_dir}/ck4")])
    each = colors.color_each_output(spark, f"{scratch_dir}/each").orderBy("log_offset", "step").collect()
    assert [(r.color, r["count"]) for r in each] == [
        ("blue", 1), ("green", 1), ("blue", 0), ("red", 1), ("red", 2), ("red", 1), ("red", 2), ("green", 2)
    ]


def _script_rows():
    users, buys = [], []
    for i, (kind, key, value) in enumerate(SCRIPT):
        row = (i, 0, i, BASE + dt.timedelta(seconds=i), key, value)
        (users if kind == "user" else buys).append(row)
    return users, buys


def test_enrichment_stream_is_as_of(spark, scratch_dir):
    users, buys = _script_rows()
    # the same time cuts for both topics: before seq 4 and before seq 8
    write_stream_files(spark, f"{scratch_dir}/users", "profile_changes", users, [2, 3])
    write_stream_files(spark, f"{scratch_dir}/buys", "purchases", buys, [2, 4])
    await_all([enrichment.start_enrich_asof(spark, f"{scratch_dir}/users", f"{scratch_dir}/buys", f"{scratch_dir}/out",
                                            f"{scratch_dir}/ck", max_files_per_trigger=1)])
    left = {r.log_offset: r.enriched for r in enrichment.enrichment_output(spark, f"{scratch_dir}/out", "left").collect()}
    assert left == {
        1: "Purchase=p1,UserInfo=[J1]", 2: "Purchase=p2,UserInfo=null", 4: "Purchase=p3,UserInfo=[J2]",
        5: "Purchase=p4,UserInfo=null", 7: "Purchase=p5,UserInfo=[S1]", 11: "Purchase=p6,UserInfo=null",
    }
    assert enrichment.enrichment_output(spark, f"{scratch_dir}/out", "inner").count() == 3


def test_profile_merge_stream(spark, scratch_dir):
    users, _ = _script_rows()
    write_stream_files(spark, f"{scratch_dir}/in", "profile_changes", users, [1, 3, 5])
    await_all([profiles.start_profile_merge(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1)])
    got = {r.user_key: r.profile for r in profiles.live_profile_table(spark, f"{scratch_dir}/out").collect()}
    assert got == {"john": "J2"}


def test_topic_mirror_survives_a_crash(spark, scratch_dir):
    rows = topic_rows([("u", f"p{i}") for i in range(9)] + [(None, None)])
    write_stream_files(spark, f"{scratch_dir}/in", "purchases", rows + rows[:3], [3, 6, 9])
    crashing = CrashAfterWrite(batch_folder_writer(f"{scratch_dir}/out"), batch=1)
    with pytest.raises(Exception):
        await_all([topics.start_topic_mirror(spark, f"{scratch_dir}/in", "purchases", f"{scratch_dir}/out", f"{scratch_dir}/ck",
                                             max_files_per_trigger=1, writer=crashing)])
    await_all([topics.start_topic_mirror(spark, f"{scratch_dir}/in", "purchases", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1)])
    out = topics.mirror_output(spark, f"{scratch_dir}/out").collect()
    assert sorted(r.log_offset for r in out) == list(range(10))
    # the crashed batch was written twice; the output reads one of its attempts
    assert len(glob.glob(f"{scratch_dir}/out/batch_id=1/attempt=*/_SUCCESS")) == 2


def test_live_enrichment_equals_replay_when_the_table_is_landed(spark, scratch_dir):
    from keylog.plans import enrichment as batch_enrichment

    users, buys = _script_rows()
    write_topic(spark, scratch_dir, "profile_changes", users)
    write_topic(spark, scratch_dir, "purchases", buys)
    write_stream_files(spark, f"{scratch_dir}/buys", "purchases", buys, [2, 4])
    await_all([enrichment.start_enrich_live(spark, scratch_dir, f"{scratch_dir}/buys", f"{scratch_dir}/out",
                                            f"{scratch_dir}/ck", max_files_per_trigger=1)])
    for which, replay in [("left", batch_enrichment.enrich_purchases_left_final), ("inner", batch_enrichment.enrich_purchases_inner_final)]:
        got = sorted(tuple(r) for r in enrichment.enrichment_output(spark, f"{scratch_dir}/out", which).collect())
        want = sorted(tuple(r) for r in replay(spark, scratch_dir).collect())
        assert got == want


def test_stream_state_in_rocksdb(spark, scratch_dir):
    from keylog.session import RECOMMENDED_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, RECOMMENDED_CONF[key])
    try:
        write_stream_files(spark, f"{scratch_dir}/in", "text_lines", topic_rows(LINES), [2])
        await_all(words.start_word_count(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1))
        await_all([words.start_word_count_each(spark, f"{scratch_dir}/in", f"{scratch_dir}/each", f"{scratch_dir}/ck2", max_files_per_trigger=1)])
    finally:
        spark.conf.unset(key)
    got = {r.word: r["count"] for r in words.word_count_table(spark, f"{scratch_dir}/out").collect()}
    assert got["kafka"] == 5
    assert words.word_count_each_output(spark, f"{scratch_dir}/each").count() == 11


def test_purchases_behind_their_profile_changes_all_count(spark, scratch_dir):
    changes = topic_rows([("u", "first"), ("u", "second")], step_ms=10_000)
    buys = topic_rows([("u", "a"), ("u", "b"), ("v", "c"), ("u", "d")])
    write_stream_files(spark, f"{scratch_dir}/profiles", "profile_changes", changes, [])
    write_stream_files(spark, f"{scratch_dir}/purchases", "purchases", [*buys, buys[1]], [1, 2])
    await_all([enrichment.start_enrich_asof(spark, f"{scratch_dir}/profiles", f"{scratch_dir}/purchases", f"{scratch_dir}/out",
                                            f"{scratch_dir}/ck", max_files_per_trigger=1)])
    out = enrichment.enrichment_output(spark, f"{scratch_dir}/out").orderBy("log_offset").collect()
    assert [(r.log_offset, r.user_key) for r in out] == [(0, "u"), (1, "u"), (2, "v"), (3, "u")]
    assert "first" in out[0].enriched and "second" in out[1].enriched and "second" in out[3].enriched
