"""Hard negatives for contrastive training: rows of another label that are nearly as similar to an anchor as its positives.

Each positive takes the best rows whose similarity lies in a window below its own. An anchor's windows overlap, so they
aren't searched one by one: their upper limits cut the scores into disjoint slots, and each task keeps the best few rows
of every slot. Merged from the slot of a positive downwards, they begin with what its window holds.

Anchors are compared with all rows block by block. A block has a bounded size and travels to the rows; the rows stay
where they are, and only the best few of every task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keylog.llm.settle import settled

#: Components are rounded down to multiples of 1 / SCALE, so that scores are whole numbers and ties are exact.
SCALE = 256
#: Positives of an anchor, and negatives of a positive.
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these hundredths of the positive's.
LOWEST, HIGHEST = 30, 90
#: A block of anchors holds about so many numbers (of 8 bytes). Of these, so many anchors are compared with so many rows at a time.
BLOCK_NUMBERS, ANCHORS, ROWS = 4_000_000, 1024, 1024
#: Greater scores count as this one, so that a hundred times a score has 64 bits.
MOST_SCORE = 2**63 // 100 - 1
#: New rows that a task gathers before it drops all but the best.
PENDING = 500_000


def _matrix(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The scaled vectors as rows of ``width`` (else the greatest) length, and which of them hold finite numbers only.
    Short vectors are filled up with zeros, and what long ones have beyond ``width`` would only meet zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    numbers = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    finite = np.isfinite(numbers)
    out = np.zeros((len(sizes), int(sizes.max(initial=1)) if width is None else width))
    inside = finite & (column < out.shape[1])
    out[row[inside], column[inside]] = np.floor(numbers[inside] * SCALE)
    return out, np.bincount(row[~finite], minlength=len(sizes)) == 0


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: as floats where all sums stay exact, else as Python's whole numbers."""
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1] < 2**53:
        return (anchors @ rows.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in part], object).reshape(part.shape) for part in (anchors, rows)]
    return np.clip(whole[0] @ whole[1].T, -MOST_SCORE, MOST_SCORE).astype(np.int64)


class _Best:
    """The ``most`` best rows so far for each group (an anchor's slot): higher scores first, then smaller ids."""

    def __init__(self, groups: int, most: int):
        self.most = most
        self.rows = [np.zeros((3, 0), np.int64)]
        self.size = 0
        #: The score that a row must reach to be among the best of its group.
        self.needed = np.full(groups, -MOST_SCORE)

    def add(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        self.rows.append(np.stack((group, score, row_id)))
        self.size += len(group)
        if self.size > PENDING:
            self.result()

    def result(self) -> np.ndarray:
        """Groups, scores and ids of the best rows."""
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = place == self.most - 1
        self.needed[rows[0, last]] = rows[1, last]
        self.rows, self.size = [rows[:, place < self.most]], 0
        return self.rows[0]


def _best_of_slots(vectors: DataFrame, anchors: pa.Table, same_label: bool, limits: np.ndarray, most: int) -> DataFrame:
    """The ``most`` best rows of each anchor and slot among those of its label, or else of other labels: ``anchor_id``,
    ``slot``, ``score``, ``vec_id`` and ``place`` (from 1). ``limits`` holds the least and greatest score of each
    anchor's slots."""
    matrix, _ = _matrix(anchors["embedding"].combine_chunks())
    ids, labels, slots = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), limits.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [(slice(at, at + ANCHORS), _Best(len(ids[at : at + ANCHORS]) * slots, most)) for at in range(0, len(ids), ANCHORS)]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows, usable = _matrix(part["embedding"], matrix.shape[1])
                row_ids, row_labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                for tile, best in tiles:
                    scores = _scores(matrix[tile], rows)
                    partners = ((labels[tile, None] == row_labels) == same_label) & (ids[tile, None] != row_ids) & usable
                    for slot in range(slots):
                        least = np.maximum(limits[tile, slot, 0], best.needed[slot::slots])[:, None]
                        anchor, row = np.nonzero(partners & (scores >= least) & (scores <= limits[tile, slot, 1][:, None]))
                        best.add(anchor * slots + slot, scores[anchor, row], row_ids[row])
        for tile, best in tiles:
            group, score, row_id = best.result()
            columns = [ids[tile][group // slots], (group % slots).astype(np.int32), score, row_id]
            yield pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "slot", "score", "vec_id"])

    found = vectors.mapInArrow(compare, "anchor_id long, slot int, score long, vec_id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _slots(anchors: np.ndarray, positives: pa.Table) -> np.ndarray:
    """Least and greatest score of each anchor's slots. A positive's slot reaches from the top of its window down to that
    of the next positive, but not below its own window: windows above end higher."""
    score = np.full((len(anchors), POSITIVES + 1), -1)
    row = {anchor: row for row, anchor in enumerate(anchors.tolist())}
    score[[row[a] for a in positives["anchor_id"].to_pylist()], positives["place"].to_numpy() - 1] = positives["score"].to_numpy()
    # Without a positive, or below a score of 0, a window is empty.
    top = np.where(score >= 0, score * HIGHEST // 100, -1)
    least = np.maximum(-(-score[:, :-1] * LOWEST // 100), top[:, 1:] + 1)
    return np.stack((least, top[:, :-1]), axis=2)


def _mined(vectors: DataFrame, anchors: pa.Table) -> DataFrame:
    """The result for one block of anchors."""
    any_score = np.tile([-MOST_SCORE, MOST_SCORE], (anchors.num_rows, 1, 1))
    positives = settled(_best_of_slots(vectors, anchors, True, any_score, POSITIVES))
    limits = _slots(anchors["vec_id"].to_numpy(), positives.toArrow())
    best = _best_of_slots(vectors, anchors, False, limits, NEGATIVES)
    # At most POSITIVES * NEGATIVES rows for each anchor, in the order of their scores.
    merged = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "vec_id"))).alias("rows"))
    positive = positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("place") - 1).alias("from"))
    held = F.filter("rows", lambda r: (r["slot"] >= F.col("from")) & (-r["below"] * 100 >= F.col("positive_score") * LOWEST))
    windows = positive.join(merged, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(held, 1, NEGATIVES)).alias("at", "row"))
    return windows.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"), "positive_score", (-F.col("row.below")).alias("negative_score")
    )


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``: for each
    anchor and each of its ``POSITIVES`` best rows of the same label, the ``NEGATIVES`` best rows of other labels whose score lies
    in the positive's window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. ``is_anchor`` is a condition on it.
    Scores are inner products of the rounded vectors. Higher ones come first, equal ones by ``vec_id``. Of two vectors, the
    shorter counts as filled up with zeros.

    Rows take no part if their id, label or vector is null, or if the vector holds nulls, NaN or infinities. Of anchors that repeat
    an id, one counts; other repeated rows count each. Anchors without positives, and positives with a score below 0
    or with nothing in their window, give no rows; so does an empty table.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")
    rows = vectors.where(usable).select(*columns)
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    anchors = vectors.where(usable & is_anchor).select(*columns).where(finite).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = settled(anchors.select("vec_id", "row.label", "row.embedding"))
    numbers = anchors.agg(F.sum(F.greatest(F.size("embedding"), F.lit(1)))).first()[0] or 0
    blocks = -(-numbers // BLOCK_NUMBERS)
    if not blocks:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    tables = (anchors.where(block == number).toArrow() for number in range(blocks))
    return reduce(DataFrame.unionByName, [_mined(rows, table) for table in tables if table.num_rows])
