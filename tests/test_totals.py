"""Streams whose state is a table: no function is called per key, and a micro-batch that is run again finds the same state."""

from __future__ import annotations

import pytest

from keylog.streaming import balances, colors, corrections, enrichment, words
from keylog.streaming.runner import read_batches
from keylog.streaming.totals import running_totals_writer
from tests.topics import topic_rows, write_stream_files


def _run(spark, folder, topic, records, start):
    write_stream_files(spark, f"{folder}/{topic}", topic, topic_rows(records), [1])
    query = start()
    query.awaitTermination()
    return {operator["operatorName"] for progress in query.recentProgress for operator in progress["stateOperators"]}


def test_words_need_no_call_per_word(spark, scratch_dir):
    start = lambda: words.start_word_count_each(spark, f"{scratch_dir}/text_lines", f"{scratch_dir}/out", f"{scratch_dir}/ck", 1)
    assert _run(spark, scratch_dir, "text_lines", [(None, "a b a"), (None, "a")], start) == {"dedupe"}
    assert sorted(r["count"] for r in words.word_count_each_output(spark, f"{scratch_dir}/out").where("word = 'a'").collect()) == [1, 2, 3]


def test_balances_need_no_call_per_account(spark, scratch_dir):
    made_up = [("a", '{"name":"a","amount":%d,"time":"2024-01-01T00:00:0%dZ"}' % (n, n)) for n in (5, 3)]
    start = lambda: balances.start_bank_balance_each(spark, f"{scratch_dir}/txn_log", f"{scratch_dir}/out", f"{scratch_dir}/ck", 1)
    assert _run(spark, scratch_dir, "txn_log", made_up, start) == {"dedupe"}
    rows = balances.balance_each_output(spark, f"{scratch_dir}/out").orderBy("count").collect()
    assert [(r["count"], r.balance, r.time) for r in rows] == [(1, 5, "2024-01-01T00:00:05Z"), (2, 8, "2024-01-01T00:00:05Z")]


def test_first_arrivals_need_no_call_per_message(spark, scratch_dir):
    start = lambda: balances.start_dedupe_redeliveries(spark, f"{scratch_dir}/txn_log", f"{scratch_dir}/out", f"{scratch_dir}/ck", 1)
    assert _run(spark, scratch_dir, "txn_log", [("a", "{}"), ("a", "{}")], start) == set()
    assert balances.dedupe_output(spark, f"{scratch_dir}/out").count() == 2


def test_colors_need_no_call_per_color(spark, scratch_dir):
    changes = [(0, n, n, 1, "red", 1) for n in range(5)] + [(0, 5, 5, 0, "red", -1)]
    spark.createDataFrame(changes, colors.DELTA_SCHEMA).write.parquet(f"{scratch_dir}/deltas")
    query = colors.start_color_counts_each(spark, f"{scratch_dir}/deltas", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    query.awaitTermination()
    assert all(not progress["stateOperators"] for progress in query.recentProgress)
    assert [r["count"] for r in colors.color_each_output(spark, f"{scratch_dir}/out").orderBy("log_offset").collect()] == [1, 2, 3, 4, 5, 4]


@pytest.mark.parametrize("start_stream, operators", [(enrichment.start_enrich_asof, {"dedupe"}), (corrections.start_enrich_any_order, set())])
def test_purchases_need_no_call_per_user(spark, scratch_dir, start_stream, operators):
    write_stream_files(spark, f"{scratch_dir}/profile_changes", "profile_changes", topic_rows([("u", "made-up profile")]), [])
    start = lambda: start_stream(spark, f"{scratch_dir}/profile_changes", f"{scratch_dir}/purchases", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert _run(spark, scratch_dir, "purchases", [("u", "p1"), ("u", "p2")], start) == operators


def test_totals_count_a_repeated_batch_once(spark, scratch_dir):
    write = running_totals_writer(f"{scratch_dir}/out", f"{scratch_dir}/state", "key", ["_at"], "count", sums=["total"], maxes=["top"])
    rows = lambda values, at: spark.createDataFrame([("k", at + i, 1, v, v) for i, v in enumerate(values)], "key string, _at long, count long, total long, top long")
    write(rows([5, -2], 0), 0)
    for _ in range(2):
        write(rows([1, 9], 2), 1)
    write(rows([3], 4), 2)
    found = read_batches(spark, f"{scratch_dir}/out").orderBy("count").collect()
    assert [(r["count"], r.total, r.top) for r in found] == [(1, 5, 5), (2, 3, 5), (3, 4, 5), (4, 13, 9), (5, 16, 9)]
