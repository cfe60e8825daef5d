"""A caller's fold over sorted, sliced keys equals a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from keylog.operators.running_fold import running_fold
from keylog.plans.accounts import approve_if_covered, same_change
from keylog.plans.buyers import new_after, same_sessions

START = (0, True)


def _rows(n: int) -> list[tuple]:
    """Half of all rows have one key; amounts are often declined at first."""
    draw = random.Random(n)
    return [(draw.choice(["hot"] * 5 + ["a", "b", "c", None, "z"]), i, draw.choice((-70, -20, -3, 5, 40, 41))) for i in range(n)]


def _expected(rows, step, start):
    out = []
    for _, group in groupby(sorted(rows, key=lambda r: (r[0] or "", r[1])), key=lambda r: r[0]):
        state = start
        for row in group:
            state = step(state, row[2])
            out.append((*row, *state))
    return sorted(out, key=lambda r: r[1])


@pytest.mark.parametrize("carry", [same_change, None, lambda new, begin, end: (7, True)])
def test_state_after_each_record(spark, carry):
    rows = _rows(900)
    df = spark.createDataFrame(rows, "k string, o long, amount long").repartition(5)
    found = running_fold(df, "k", ["o"], ["amount"], START, approve_if_covered, "balance long, approved boolean", carry, num_partitions=9)
    assert found.columns == ["k", "o", "amount", "balance", "approved"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == _expected(rows, approve_if_covered, START)


def test_sessions_over_slices(spark):
    draw = random.Random(2)
    times = sorted(draw.randrange(10_000) for _ in range(300))
    df = spark.createDataFrame([("u", i, at) for i, at in enumerate(times)], "k string, o long, at long")
    rule = new_after(dt.timedelta(microseconds=60))
    found = running_fold(df, "k", ["o"], ["at"], (0, None, None), rule, "session long, away long, last long", same_sessions, num_partitions=8)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == _expected([("u", i, at) for i, at in enumerate(times)], rule, (0, None, None))


def test_longest_run_without_a_prediction_and_empty_input(spark):
    def debits(state, amount):
        """Debits in a row, now and at most."""
        run = state[0] + 1 if amount < 0 else 0
        return run, max(run, state[1])

    rows = _rows(200)
    df = spark.createDataFrame(rows, "k string, o long, amount long")
    found = running_fold(df, "k", ["o"], ["amount"], (0, 0), debits, "run long, longest long", num_partitions=4)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == _expected(rows, debits, (0, 0))
    assert running_fold(df.limit(0), "k", ["o"], ["amount"], (0, 0), debits, "run long, longest long").count() == 0
