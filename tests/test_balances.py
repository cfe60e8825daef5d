"""Bank balance jobs on a transaction sequence with late, pre-epoch and re-keyed records."""

from __future__ import annotations

import json

from keylog.plans import balances
from tests.topics import write_records


def _tx(key, name, amount, time):
    return (key, json.dumps({"name": name, "amount": amount, "time": time}))


SEQUENCE = [
    _tx("john", "john", 10, "2024-01-01T00:00:01.500Z"),
    _tx("alice", "alice", 0, "2024-01-01T00:00:02Z"),
    _tx("john", "john", 99, "2024-01-01T00:00:00Z"),
    _tx("john", "john", 1, "2024-01-01T00:00:03.123999Z"),
    _tx("alice", "john", -5, "2024-01-01T00:00:02Z"),
    _tx("old", "old", 7, "1969-12-31T23:59:59Z"),
]


def test_running_balances(spark, scratch_dir):
    write_records(spark, scratch_dir, "txn_log", SEQUENCE)
    rows = balances.bank_balance_each(spark, scratch_dir).orderBy("log_offset").collect()
    assert [(r["count"], r.balance, r.time) for r in rows] == [
        (1, 10, "2024-01-01T00:00:01.500Z"), (1, 0, "2024-01-01T00:00:02Z"), (2, 109, "2024-01-01T00:00:01.500Z"),
        (3, 110, "2024-01-01T00:00:03.123Z"), (2, -5, "2024-01-01T00:00:02Z"), (1, 7, "1970-01-01T00:00:00Z"),
    ]


def test_final_balances_and_encoding(spark, scratch_dir):
    write_records(spark, scratch_dir, "txn_log", SEQUENCE[:1])
    (enc,) = balances.bank_balance_encoded(spark, scratch_dir).collect()
    assert bytes(enc.key) == b"john"
    assert bytes(enc.value) == b'{"count":1,"balance":10,"time":"2024-01-01T00:00:01.500Z"}'
    write_records(spark, scratch_dir, "txn_log", SEQUENCE)
    got = {r.acct_key: (r["count"], r.balance, r.time_ms) for r in balances.bank_balance(spark, scratch_dir).collect()}
    assert got == {"john": (3, 110, 1704067203123), "alice": (2, -5, 1704067202000), "old": (1, 7, 0)}
    decoded = balances.decode_balances_df(balances.bank_balance_encoded(spark, scratch_dir))
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, balances.bank_balance(spark, scratch_dir).collect()))


def test_statuses_and_lenient_amounts(spark, scratch_dir):
    # made-up payloads covering each rejection reason
    records = [
        ("a", '{"name":"a","amount":7.9,"time":"2024-01-01T00:00:00Z"}'),
        ("a", '{"name":"a","amount":"7","time":"2024-01-01T00:00:00Z"}'),
        ("a", '{"name":"a","amount":true,"time":"2024-01-01T00:00:00Z"}'),
        ("a", '{"name":"a","amount":"x","time":"2024-01-01T00:00:00Z"}'),
        ("a", '{"name":"a","amount":null,"time":"2024-01-01T00:00:00Z"}'),
        (None, '{"name":"a","amount":1,"time":"2024-01-01T00:00:00Z"}'),
        ("a", None),
        ("a", '{"name":"a","amount":1,"time":"2024-01-01T00:00:00Z"'),
        ("a", '{"name":"a","time":"2024-01-01T00:00:00Z"}'),
        ("a", '{"name":"a","amount":1}'),
        ("a", '{"name":"a","amount":1,"time":"not-a-time"}'),
        ("a", '[1, 2]'),
    ]
    write_records(spark, scratch_dir, "txn_log", records)
    rows = balances.parse_transactions(spark, scratch_dir).orderBy("log_offset").collect()
    assert [(r.amount, r.status) for r in rows] == [
        (7, "valid"), (7, "valid"), (1, "valid"), (0, "valid"), (0, "valid"), (None, "ignored"), (None, "ignored"),
        (None, "bad_json"), (None, "missing_amount"), (None, "missing_time"), (None, "bad_time"), (None, "bad_json"),
    ]
    (bal,) = balances.bank_balance(spark, scratch_dir).collect()
    assert (bal["count"], bal.balance) == (5, 15)


def test_late_transactions(spark, scratch_dir):
    write_records(spark, scratch_dir, "txn_log", SEQUENCE)
    rows = balances.late_transactions(spark, scratch_dir).orderBy("log_offset").collect()
    # the latest earlier time starts at the epoch, so a first transaction before 1970 is late too
    assert [(r.log_offset, r.latest_before_ms, r.lateness_ms) for r in rows] == [(2, 1704067201500, 1500), (5, 0, 1000)]


def test_redeliveries(spark, scratch_dir):
    from tests.topics import topic_rows, write_topic

    rows = topic_rows(SEQUENCE[:3])
    retry = (rows[0][0], 0, 10, rows[2][3], rows[0][4], rows[0][5])
    write_topic(spark, scratch_dir, "txn_log", rows + [retry, rows[1]])
    first = {r.msg_id: (r.log_offset, r.copies) for r in balances.dedupe_redeliveries(spark, scratch_dir).collect()}
    assert first == {0: (0, 2), 1: (1, 1), 2: (2, 1)}
    got = {r.acct_key: r["count"] for r in balances.bank_balance(spark, scratch_dir).collect()}
    assert got == {"john": 3, "alice": 1}
    got = {r.acct_key: r["count"] for r in balances.bank_balance_deduped(spark, scratch_dir).collect()}
    assert got == {"john": 2, "alice": 1}


def test_canonical_records(spark, scratch_dir):
    write_records(spark, scratch_dir, "txn_log", [("a", '{"amount":"7","time":"2024-01-01T00:00:00.120Z","memo":"m"}')])
    (r,) = balances.canonical_transactions(spark, scratch_dir).collect()
    assert r.value == '{"name":null,"amount":7,"time":"2024-01-01T00:00:00.120Z"}'
