"""Periodic runs against a search of every period and start."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np

from keylog.llm.periodic_runs import find_runs, run_report, runs_of_words


def all_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts() -> list[str | None]:
    draw = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "a b " * 6, "x y " * 6 + "x y", "Q " * 3000]
    for _ in range(150):
        words = [draw.choice("ab" if draw.random() < 0.5 else "abcdefé") for _ in range(draw.randrange(70))]
        start, period = draw.randrange(len(words) + 1), draw.randrange(1, 12)
        texts.append(draw.choice((" ", "  ", "\n\t")).join(words[:start] + words[start : start + period] * draw.randrange(5)))
    return texts


def test_runs_match_a_search_of_all_periods():
    draw = random.Random(1)
    for _ in range(1500):
        words = [draw.randrange(draw.choice((1, 2, 5))) for _ in range(draw.randrange(50))]
        least = draw.choice((2, 5, 12))
        assert runs_of_words(np.array(words, np.int64), least) == all_runs(words, least)


def test_report(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)] * 2, "doc_id long, text string, runs int")
    rows = run_report(docs).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        # Python's split of bytes knows the same six separators.
        words = (texts[row.doc_id] or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 3000, 1)]
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in again)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(row) == (
            row.doc_id, len(runs), start, length, period, length and 1000 * length // period,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest(),
        )
    assert find_runs(docs.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion():
    draw = np.random.default_rng(1)
    for words in (np.zeros(200_000, np.int64), np.tile(draw.integers(0, 5000, 1000), 200), draw.integers(0, 2, 200_000)):
        began = time.perf_counter()
        runs_of_words(words)
        assert time.perf_counter() - began < 30
