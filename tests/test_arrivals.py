"""First arrivals: sets of numbers kept as intervals, and streams with copies, gaps and late records."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keylog.streaming import balances, topics
from keylog.streaming.arrivals import add_numbers
from tests.topics import topic_rows, write_stream_files


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(-20, 40), max_size=30), max_size=6))
def test_intervals_equal_a_plain_set(batches):
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    for batch in batches:
        places, starts, ends = add_numbers(np.array(batch, np.int64), starts, ends)
        want = [i for i, n in enumerate(batch) if n not in seen and n not in batch[:i]]
        seen |= set(batch)
        assert places.tolist() == want
        assert {n for a, b in zip(starts, ends, strict=True) for n in range(a, b)} == seen
        assert (starts[1:] > ends[:-1]).all()


def _state_rows(spark, checkpoint):
    return spark.read.format("statestore").load(checkpoint).select("value.*").collect()


def test_state_follows_gaps_and_not_records(spark, scratch_dir):
    rows = topic_rows([("guest", f"made-up purchase {i}") for i in range(600)])
    late, early = rows[100:110], rows[:100] + rows[110:400]
    arrivals = early + early[50:90] + rows[400:] + late + late
    write_stream_files(spark, f"{scratch_dir}/in", "purchases", arrivals, [len(early), len(early) + 100])

    def run():
        topics.start_topic_mirror(spark, f"{scratch_dir}/in", "purchases", f"{scratch_dir}/out", f"{scratch_dir}/ck", 1).awaitTermination()
        return [r.msg_id for r in topics.mirror_output(spark, f"{scratch_dir}/out").collect()]

    assert sorted(run()) == list(range(600))
    state = _state_rows(spark, f"{scratch_dir}/ck")
    assert len(state) == 1 and "[0]" in str(state) and "[600]" in str(state)
    assert len(run()) == 600


def test_redelivered_messages_are_written_once(spark, scratch_dir):
    rows = topic_rows([("acct", f'{{"amount":{i}}}') for i in range(40)])
    again = [(r[0], r[1], r[2] + 100, r[3], r[4], r[5]) for r in rows[:20]]
    write_stream_files(spark, f"{scratch_dir}/in", "txn_log", rows + again, [30, 45])
    balances.start_dedupe_redeliveries(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck", 1).awaitTermination()
    got = balances.dedupe_output(spark, f"{scratch_dir}/out").collect()
    assert sorted(r.log_offset for r in got) == list(range(40))
