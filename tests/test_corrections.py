"""Enriched purchases are the same for every order in which profile changes and purchases arrive."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keylog.sources.topics import topic_schema
from keylog.streaming import corrections
from keylog.streaming.runner import await_all
from tests.topics import BASE

USERS = ["guest", "ann", "bob", "cy", None]


def _records(kind: str, n: int, seed: int) -> list[tuple]:
    """Made-up records of few users and milliseconds, so that many share one."""
    draw = random.Random(seed)
    return [
        (i, i % 3, i, BASE + dt.timedelta(milliseconds=draw.randrange(60)), draw.choice(USERS), draw.choice([None, f"{kind}{i}", f"{kind}{i}", f"{kind}{i}"]))
        for i in range(n)
    ]


def _expected(changes: list[tuple], buys: list[tuple]) -> dict:
    out = {}
    for _, part, offset, at, user, purchase in buys:
        if user is not None and purchase is not None:
            before = [(c[3], c[1], c[2], c[5]) for c in changes if c[4] == user and c[3] <= at]
            profile = max(before, key=lambda c: c[:3], default=(None,))[-1]
            out[part, offset] = (user, f"Purchase={purchase},UserInfo=" + (f"[{profile}]" if profile is not None else "null"))
    return out


def _shuffled(rows: list, seed: int) -> list:
    return random.Random(seed).sample(rows, len(rows))


CHANGES, BUYS = _records("p", 40, 1), _records("b", 90, 2)
ORDERS = {
    "purchases first": [([], BUYS), (CHANGES[20:], []), (CHANGES[:20], BUYS[:5])],
    "profiles first": [(CHANGES, []), ([], BUYS)],
    "shuffled": [(_shuffled(CHANGES, n)[:20] + CHANGES[n * 14 : n * 14 + 14], BUYS[n::3]) for n in range(3)],
}


@pytest.mark.parametrize("order", ORDERS)
def test_rows_do_not_depend_on_arrival(spark, scratch_dir, order):
    dirs = [f"{scratch_dir}/{name}" for name in ("profiles", "purchases", "out", "checkpoint")]
    seen: dict[str, dict] = {}
    late = set()
    for changes, buys in ORDERS[order]:
        newest = {user: max(times.values()) for user, times in seen.items()}
        for topic, rows, folder in (("profile_changes", changes, dirs[0]), ("purchases", buys, dirs[1])):
            spark.createDataFrame(rows, topic_schema(topic)).write.mode("append").parquet(folder)
            for row in rows:
                counted = row[4] is not None and (topic == "profile_changes" or row[5] is not None)
                record = (topic, row[1], row[2])
                if counted and record not in seen.setdefault(row[4], {}):
                    seen[row[4]][record] = row[3]
                    if row[4] in newest and row[3] < newest[row[4]]:
                        late.add(record)
        await_all([corrections.start_enrich_any_order(spark, *dirs, groups=3)])
    found = corrections.corrected_output(spark, dirs[2]).collect()
    assert {(r.topic_part, r.log_offset): (r.user_key, r.enriched) for r in found} == _expected(CHANGES, BUYS)
    assert len(found) == len(_expected(CHANGES, BUYS))
    listed = corrections.late_records(spark, dirs[2]).select("topic", "topic_part", "log_offset").collect()
    assert sorted(map(tuple, listed)) == sorted(late)
