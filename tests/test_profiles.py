"""Profile table jobs against a plain dictionary model of random changelogs with deletes."""

from __future__ import annotations

import datetime as dt
import random

from keylog.plans import profiles
from tests.topics import BASE, write_topic


def _changelog(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = rng.choice(["guest"] * 5 + [f"u{j}" for j in range(30)] + [None])
        # made-up profile text; a fifth of the changes are deletes
        value = None if rng.random() < 0.2 else f"First=F{i},Last=L"
        ts = BASE + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 30))
        rows.append((i, rng.randint(0, 2), i, ts, user, value))
    return rows + rows[:10]


def _model(rows, until=None):
    table = {}
    for r in sorted(set(rows), key=lambda r: (r[3], r[1], r[2])):
        if r[4] is None or (until is not None and r[3] > until):
            continue
        table[r[4]] = (r[5], r[3].replace(tzinfo=None))
    return {k: v for k, v in table.items() if v[0] is not None}


def test_live_table_and_snapshot(spark, scratch_dir):
    rows = _changelog(7)
    write_topic(spark, scratch_dir, "profile_changes", rows)
    got = {r.user_key: (r.profile, r.updated_at) for r in profiles.profile_table_latest(spark, scratch_dir).collect()}
    assert got == _model(rows)
    at = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    got = {r.user_key: (r.profile, r.updated_at) for r in profiles.profile_snapshot_at(spark, scratch_dir, at).collect()}
    assert got == _model(rows, until=at)


def test_diff_between_snapshots(spark, scratch_dir):
    rows = _changelog(11)
    write_topic(spark, scratch_dir, "profile_changes", rows)
    a = _model(rows, dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc))
    b = _model(rows, dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc))
    want = {}
    for k in set(a) | set(b):
        pa, pb = a.get(k, (None,))[0], b.get(k, (None,))[0]
        if pa != pb:
            want[k] = (pb, "insert" if pa is None else "delete" if pb is None else "update")
    got = {r.user_key: (r.profile, r.change) for r in profiles.profile_diff_records(spark, scratch_dir).collect()}
    assert got == want


def test_versions_chain(spark, scratch_dir):
    rows = _changelog(5)
    write_topic(spark, scratch_dir, "profile_changes", rows)
    got = profiles.profile_versions(spark, scratch_dir).collect()
    recs = sorted({r for r in rows if r[4] is not None}, key=lambda r: (r[3], r[1], r[2]))
    assert len(got) == len(recs)
    nxt = {}
    last = {}
    for r in recs:
        if r[4] in last:
            nxt[last[r[4]]] = r[3].replace(tzinfo=None)
        last[r[4]] = (r[1], r[2])
    for g in got:
        assert g.valid_to == nxt.get((g.topic_part, g.log_offset))
