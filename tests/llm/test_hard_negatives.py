"""Hard negatives against a plain comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from keylog.llm import hard_negatives
from keylog.llm.hard_negatives import mine_hard_negatives


def _expected(rows: list[tuple]) -> list[tuple]:
    used = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, vector) in used.items():
        if anchor % 5:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v, strict=False)) for i, (_, v) in used.items()}
        ranked = sorted((i for i in used if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if used[i][0] == label][:5]:
            held = [i for i in ranked if used[i][0] != label and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            out += [(anchor, positive, place, i, score[positive], score[i]) for place, i in enumerate(held[:10], 1)]
    return sorted(out)


def _rows(n: int, size: int = 4) -> list[tuple]:
    draw = random.Random(n)
    few = [[draw.choice((-1.0, 0.0, 0.25, 0.5, 1.0)) for _ in range(size)] for _ in range(12)]
    rows = [(i, draw.randrange(3), draw.choice(few) if i % 2 else [draw.gauss(0.3, 0.5) for _ in range(size)]) for i in range(n)]
    odd = [(None, [1.0] * size), (1, None), (1, [1.0, None, 1.0, 1.0]), (1, [math.nan] * size), (2, [math.inf] * size), (2, []), (0, [0.5]), (1, [0.5] * (size + 3)), (7, [0.1] * size)]
    return rows + [(n + i, *row) for i, row in enumerate(odd)]


@pytest.mark.parametrize("block", [4_000_000, 60])
def test_matches_a_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", block)
    rows = _rows(150)
    vectors = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, label int, embedding array<float>, slot int").repartition(5)
    plain = [(i, label, v and [None if x is None else float(x) for x in v]) for i, label, v, _ in vectors.collect()]
    found = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(plain)


def test_exact_beyond_the_precision_of_floats(spark):
    rows = [(i, i % 2, [2.0**19 + i / 256, 2.0**19 + (i * 7 % 11) / 256]) for i in range(40)]
    rows += [(i, i % 2, [float(2**19 - 2**16 - i)] * 2) for i in range(40, 60)]
    found = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows) != []


def test_empty_table_and_one_label(spark):
    vectors = spark.createDataFrame([(i, 1, [1.0]) for i in range(5)], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(vectors, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
