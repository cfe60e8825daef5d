"""Column functions: tokenizing, case folding, vote parsing, instants and lenient JSON."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keylog.functions.instants import format_instant_ms, parse_instant_ms
from keylog.functions.json_fields import field_as_int, field_present, parse_object
from keylog.functions.text import split_on_spaces, tokenize
from keylog.functions.votes import parse_vote


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_split_matches_java_string_split(spark):
    cases = {"a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], " ": [], "   ": [], "a\tb\nc": ["a\tb\nc"], "a \n": ["a", "\n"],
             "a b": ["a b"], "x y": ["x", "y"]}
    got = _one(spark, split_on_spaces, list(cases))
    assert got == list(cases.values())
    assert _one(spark, split_on_spaces, [None]) == [None]


def test_tokenize_folds_case_like_the_jdk(spark):
    got = _one(spark, tokenize, ["KAFKA kafka Kafka", "İstanbul ΟΔΟΣ", "STRASSE ß"])
    assert got == [["kafka", "kafka", "kafka"], ["i̇stanbul", "οδος"], ["strasse", "ß"]]


def test_parse_vote_statuses(spark):
    votes = ["Ann,Blue", "bo,green", "nocomma", "cy, red", "cy,red,extra", ",green", "dee,,red", "dee,", ",", None, "x,yellow", "u,RED,,", "a,\n"]
    got = [tuple(r) for r in _one(spark, parse_vote, votes)]
    assert got == [
        ("ann", "blue", "valid"), ("bo", "green", "valid"), (None, None, "no_comma"), ("cy", " red", "bad_color"),
        ("cy", "red", "valid"), ("", "green", "valid"), ("dee", "", "bad_color"), (None, None, "malformed"),
        (None, None, "malformed"), (None, None, "null"), ("x", "yellow", "bad_color"), ("u", "red", "valid"),
        ("a", "\n", "bad_color"),
    ]


@pytest.mark.parametrize("text,ms", [
    ("2024-01-01T00:00:01.500Z", 1704067201500), ("2024-01-01T00:00:02Z", 1704067202000),
    ("2024-01-01T00:00:03.123999Z", 1704067203123), ("1969-12-31T23:59:59Z", -1000),
    ("1969-12-31T23:59:59.9995Z", -1), ("2026-03-12T13:42:22.191301921Z", 1773322942191),
    ("2026-13-01T00:00:00Z", None), ("2026-03-04 10:11:12", None), ("1741000000000", None),
    ("not-a-time", None), ("", None), ("2024-02-30T00:00:00Z", None), ("2024-01-01T00:00:00+01:00", None),
])
def test_parse_instant(spark, text, ms):
    assert _one(spark, parse_instant_ms, [text]) == [ms]


def test_format_instant_leaves_out_zero_fraction(spark):
    got = _one(spark, format_instant_ms, [1704067201500, 1704067202000, 0, 1704067203123], "bigint")
    assert got == ["2024-01-01T00:00:01.500Z", "2024-01-01T00:00:02Z", "1970-01-01T00:00:00Z", "2024-01-01T00:00:03.123Z"]


def test_format_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, format_instant_ms, [1704067201500], "bigint") == ["2024-01-01T00:00:01.500Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lenient_amounts(spark):
    payloads = ['{"amount":7.9}', '{"amount":"7"}', '{"amount":true}', '{"amount":false}', '{"amount":"x"}',
                '{"amount":null}', '{"amount":-50.9}', '{"amount":"-397"}', '{"amount":[1]}', '{"amount":9999999.9}']
    got = _one(spark, lambda c: field_as_int(parse_object(c, "amount"), "amount"), payloads)
    assert got == [7, 7, 1, 0, 0, 0, -50, -397, 0, 9999999]


def test_amounts_are_exact_and_64_bit(spark):
    payloads = ['{"amount":12.9999999999}', '{"amount":0.99999999999999999999}', '{"amount":3000000000}', '{"amount":"-3000000000"}',
                '{"amount":1e3}', '{"amount":9223372036854775808}', '{"amount":1,"amount":2}', '{"amount":"true"}']
    got = _one(spark, lambda c: field_as_int(parse_object(c, "amount"), "amount"), payloads)
    assert got == [12, 0, 3000000000, -3000000000, 1000, 0, 2, 0]


def test_missing_field_differs_from_json_null(spark):
    got = _one(spark, lambda c: field_present(parse_object(c, "amount"), "amount"), ['{"amount":null}', '{"x":1}'])
    assert got == [True, False]


def test_parse_object_rejects_non_objects(spark):
    got = _one(spark, lambda c: parse_object(c, "a").isNull(), ['[1]', '"s"', '{"a":', '{"a":1}', ' {"a":1}'])
    assert got == [True, True, True, False, False]


def test_parse_object_rejects_text_behind_the_object(spark):
    texts = ['{"a":1} more', '{"a":1}{"a":2}', '{"a":1}}', '{"a":1}]', '{"a":1},"b":2', '{"a":1},{"a":2}', '{"a":1} \n']
    assert _one(spark, lambda c: parse_object(c, "a").isNull(), texts) == [True] * 6 + [False]
