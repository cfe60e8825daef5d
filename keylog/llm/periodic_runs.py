"""Stretches of text that repeat themselves word by word, such as a line pasted again and again.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are the same) that holds the period
twice or more, has a least length, and can't be made longer on either side. Where a run starts at ``i``, the words
from ``i`` and those from ``i + q`` agree for ``length - q`` words and then differ, and so do the words before
them: a maximal pair whose distance is no more than what it shares. So runs are read off the maximal pairs.

Suffixes of a text that share their first words form the intervals of a tree, the longest shared parts at the bottom.
Going up, each interval keeps its places in the order of the text, classed by the word before them. When two
intervals join, only places that become neighbours can be a run's first pair: a place between them would mean a
smaller period. Neighbours of one class are passed over, since the run started earlier. This takes time
in proportion to ``n log n`` for ``n`` words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs of fewer words are left alone.
LEAST_WORDS = 12


def _prefix_ranks(words: np.ndarray, width: int, ranks: np.ndarray) -> np.ndarray:
    """Equal numbers for places whose next ``2 * width`` words are equal, in the order of these words, given such
    numbers for ``width``. Words beyond the end count as one that is less than all others."""
    after = np.zeros(len(words), np.int64)
    after[: len(words) - width] = ranks[width:] + 1
    return np.unique(ranks * (len(words) + 1) + after, return_inverse=True)[1]


def _suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text in the order of the words from there on, and how many words each shares with the next.
    Both are empty if no ``least`` words occur twice."""
    levels = [np.unique(words, return_inverse=True)[1]]
    while levels[-1].max() < len(words) - 1:
        width = 1 << (len(levels) - 1)
        if width <= least < 2 * width:
            # Two overlapping windows of this width cover ``least`` words.
            ranks, shift = levels[-1], least - width
            inside = ranks[: len(words) - least + 1] * len(words) + ranks[shift : shift + len(words) - least + 1]
            if len(np.unique(inside)) == len(inside):
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
        levels.append(_prefix_ranks(words, width, levels[-1]))
    order = np.argsort(levels[-1])
    first, second = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(first), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], -1)
        # Windows that reach beyond the end are equal to none that doesn't, so equal numbers mean equal words.
        same = (ranks[np.minimum(first, len(words))] == ranks[np.minimum(second, len(words))]) & (np.maximum(first, second) < len(words))
        shared += same << level
        first += same << level
        second += same << level
    return order, np.append(shared, 0)


def runs_of_words(words: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``least_words`` in a text whose words are given by
    numbers, by start, then period."""
    least = -(-least_words // 2)
    if len(words) < max(least_words, 2):
        return []
    order, shared = _suffixes(words, least)
    before = [-1, *words.tolist()]
    found: list[tuple[int, int, int]] = []

    def pair(i: int, j: int, depth: int) -> None:
        if j - i <= depth and j - i + depth >= least_words and before[i] != before[j]:
            found.append((i, j - i + depth, j - i))

    def join(many: list[int], few: list[int], depth: int) -> list[int]:
        """The places of two intervals that share ``depth`` words, after a look at the new neighbours."""
        if len(many) < len(few):
            many, few = few, many
        last = -1
        for place, following in zip(few, [*few[1:], len(words)], strict=True):
            at = bisect_left(many, place)
            if at and many[at - 1] > last:
                pair(many[at - 1], place, depth)
            if at < len(many) and many[at] < following:
                pair(place, many[at], depth)
            many.insert(at, place)
            last = place
        return many

    # Only places that share enough words with a neighbour in the order can take part.
    near = np.flatnonzero((shared >= least) | (np.append(0, shared[:-1]) >= least)) if len(order) else order
    stack: list[tuple[int, list[int]]] = []
    for place, depth in zip(order[near].tolist(), shared[near].tolist(), strict=True):
        here = [place]
        while stack and stack[-1][0] >= depth:
            above, others = stack.pop()
            here = join(others, here, above)
        if depth >= least:
            stack.append((depth, here))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeats(runs: list[tuple[int, int, int]], n: int) -> np.ndarray:
    """Which of ``n`` words some run holds after its first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each row of ``docs``.

    ``runs`` is an array of structs ``start`` (number of the first word, from 0), ``length`` and ``period`` in
    words, by start, then period. ``collapsed`` is the text with each run cut down to its first period, and its
    words joined by single spaces. Words are what ASCII spaces, tabs and line ends separate; null texts and texts
    without words have no runs and collapse to the empty text. Repeated rows each give a row, and other columns
    are ignored. A text is held whole in one task, at about 200 bytes a word while its runs are searched.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(text: bytes | None) -> tuple[list[dict], bytes]:
        words = (text or b"").split()
        number = dict(zip(words, range(len(words)), strict=True))
        runs = runs_of_words(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), least_words)
        if runs:
            kept = ~_repeats(runs, len(words))
            words = [words[i] for i in np.flatnonzero(kept)]
        return [{"start": start, "length": length, "period": period} for start, length, period in runs], b" ".join(words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [collapse(text) for text in part["text"].cast(pa.binary()).to_pylist()]
                columns = [part["doc_id"], pa.array([runs for runs, _ in found], kind), pa.array([text for _, text in found], pa.binary()).cast(pa.string())]
                yield pa.record_batch(columns, ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equally long ones the first, then that of the least
    period; nulls without runs) and checksums of all runs and of the collapsed text."""
    found = find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
