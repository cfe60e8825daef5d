"""Word-count jobs on small built logs: per-occurrence counts, case folding and odd lines."""

from __future__ import annotations

from keylog.plans import words
from tests.topics import write_records


def _each(spark, d):
    rows = words.word_count_each(spark, d).orderBy("log_offset", "pos").collect()
    return [(r.word, r["count"]) for r in rows]


def test_counts_are_correct(spark, scratch_dir):
    write_records(spark, scratch_dir, "text_lines", [(None, "testing Kafka streams"), (None, "testing Kafka again")])
    assert _each(spark, scratch_dir) == [
        ("testing", 1), ("kafka", 1), ("streams", 1), ("testing", 2), ("kafka", 2), ("again", 1)
    ]


def test_words_become_lower_case(spark, scratch_dir):
    write_records(spark, scratch_dir, "text_lines", [(None, "KAFKA kafka Kafka")])
    assert _each(spark, scratch_dir) == [("kafka", 1), ("kafka", 2), ("kafka", 3)]


def test_word_table_and_odd_lines(spark, scratch_dir):
    lines = [(None, "a  b "), ("reader-1", " a"), (None, ""), (None, " "), (None, None), (None, "a\tb\nc")]
    write_records(spark, scratch_dir, "text_lines", lines)
    got = {r.word: r["count"] for r in words.word_count(spark, scratch_dir).collect()}
    assert got == {"a": 2, "": 3, "b": 1, "a\tb\nc": 1}
    (v,) = words.vocabulary_size(spark, scratch_dir).collect()
    assert (v.lines, v.null_lines, v.tokens, v.words) == (5, 1, 7, 4)


def test_rewritten_copies_count_once(spark, scratch_dir):
    from tests.topics import topic_rows, write_topic

    rows = topic_rows([(None, "x y"), (None, "x")])
    write_topic(spark, scratch_dir, "text_lines", rows + [rows[0]])
    assert {r.word: r["count"] for r in words.word_count(spark, scratch_dir).collect()} == {"x": 2, "y": 1}
    assert _each(spark, scratch_dir) == [("x", 1), ("y", 1), ("x", 2)]


def test_encoded_counts_round_trip(spark, scratch_dir):
    write_records(spark, scratch_dir, "text_lines", [(None, "b a b b")])
    enc = {bytes(r.key): bytes(r.value).hex() for r in words.word_count_encoded(spark, scratch_dir).collect()}
    assert enc == {b"a": "0000000000000001", b"b": "0000000000000003"}
    decoded = words.decode_word_counts_df(words.word_count_encoded(spark, scratch_dir))
    assert {r.word: r["count"] for r in decoded.collect()} == {"a": 1, "b": 3}


def test_hourly_updates_carry_totals(spark, scratch_dir):
    write_records(spark, scratch_dir, "text_lines", [(None, "a b"), (None, "a")], step_ms=3_600_000)
    got = sorted((r.hour.hour, r.word, r["count"]) for r in words.word_count_hourly_updates(spark, scratch_dir).collect())
    assert got == [(0, "a", 1), (0, "b", 1), (1, "a", 2)]
