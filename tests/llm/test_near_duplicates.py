"""Near duplicates against a brute-force comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from keylog.llm.components import connected_components
from keylog.llm.near_duplicates import near_duplicates
from keylog.llm.shingles import shingle_sets, super_minhash

SCHEMA = "doc_id long, text string, n_shingles string, set_key int"


def _shingles(text: str | None, n: int) -> frozenset:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def _brute_force(rows: list[tuple], n: int) -> set[tuple]:
    sets = [_shingles(row[1], n) for row in rows]
    parent = list(range(len(rows)))

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            parent[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        least[find(i)] = min(least.get(find(i), row[0]), row[0])
    return {(row[0], len(sets[i]), least[find(i)], row[0] == least[find(i)]) for i, row in enumerate(rows)}


def _rows() -> list[tuple]:
    draw = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(30):  # families of edited copies around the threshold
        base = draw.choices(vocabulary, k=draw.choice([12, 60, 200]))
        for _ in range(draw.choice([1, 2, 9])):
            text = list(base)
            for _ in range(draw.choice([0, 1, 2, 4])):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            rows.append(" ".join(text))
    rows += ["", None, " \t\n", "one", "ONE", "one two three", "One  two\tthree", "é ü é ü ß", "a " * 3000, "a " * 2000]
    draw.shuffle(rows)
    return [(1000 - i, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("words", [4, 5])
def test_same_groups_as_all_pairs(spark, words):
    rows = _rows()
    docs = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA)
    assert {tuple(row)[:4] for row in near_duplicates(docs, words).collect()} == _brute_force(rows, words)


def test_large_group_is_cut_into_blocks(spark):
    """700 copies with one changed word each link with one another and with nothing else."""
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join([*base[: i % 150], f"x{i}", *base[i % 150 + 1 :]])) for i in range(700)] + [(900, "other words stand here now")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.component_id) for row in found} == {(i, 0) for i in range(700)} | {(900, 900)}


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (5, "quite another text stands here"), (None, "a b c d e f"), (None, "alone in the world it is")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(row.doc_id), str(row.component_id), row.kept) for row in found) == [
        ("5", "5", True), ("5", "5", True), ("5", "5", True), ("None", "5", False), ("None", "None", True),
    ]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_similarity():
    sets = shingle_sets([" ".join(f"w{i}" for i in range(a, a + 1000)).encode() for a in range(0, 1000, 100)], 1)
    signatures = super_minhash(sets)
    for i, j in combinations(range(len(sets)), 2):
        true = len(np.intersect1d(sets[i], sets[j])) / len(np.union1d(sets[i], sets[j]))
        assert abs((signatures[i] == signatures[j]).mean() - true) < 0.17


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 300), (None, 3), (41, 100), (200, 201)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 41 for i in [41, *range(100, 160)]} | {300: 300, 200: 200, 201: 200}
