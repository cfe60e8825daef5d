"""Running Structured Streaming jobs over landed-topic folders, and reading their outputs.

Sinks write each micro-batch attempt to its own folder under ``<out>/batch_id=<n>``; a batch
re-run after a crash between writing and committing writes a second, identical attempt, and
readers take one complete attempt per batch, so outputs hold every batch exactly once. Changelog outputs (one row per key changed in a batch) are read back as a table by
keeping, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keylog.sources.sinks import complete_batches, write_batch

BatchWriter = Callable[[DataFrame, int], None]


def batch_folder_writer(path: str, keys: Sequence[str] = ()) -> BatchWriter:
    """``foreachBatch`` function writing each micro-batch attempt to its own new folder. With ``keys``, the output is a changelog
    and is compacted from time to time."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, keys)

    return write


def start(df: DataFrame, writer: BatchWriter, checkpoint: str, output_mode: str, once: bool = True) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink; ``once`` processes what is available, then stops."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if once:
        w = w.trigger(availableNow=True)
    return w.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to finish; at the first failure, stop the others and re-raise it."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs of a sink folder (one complete attempt each), with ``batch_id``."""
    return complete_batches(spark, path)


def latest_by_key(changes: DataFrame, key: str) -> DataFrame:
    """Table of a changelog sink: per key, the row written by the latest micro-batch.

    One aggregate (a key has at most one row per batch, so no group grows with the data).
    """
    values = [c for c in changes.columns if c not in (key, "batch_id")]
    latest = changes.groupBy(key).agg(F.max(F.struct("batch_id", *values)).alias("_l"))
    return latest.select(key, *[F.col("_l")[c].alias(c) for c in values])


# ---------------------------------------------------------------------------------------------
# Helpers for ordered per-key state in applyInPandasWithState
# ---------------------------------------------------------------------------------------------


def single_frame(pdfs) -> pd.DataFrame:
    """The rows of one key in one micro-batch as one frame (usually a single chunk)."""
    chunks = list(pdfs)
    return chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)


def ordered_positions(pdf: pd.DataFrame, order: list[str]) -> np.ndarray:
    """Positions of the rows of one key and micro-batch, sorted by ``order``. For streams without
    copies, in which a record that comes late still counts."""
    return np.lexsort([pdf[c].to_numpy() for c in reversed(order)])


def ordered_new_positions(pdf: pd.DataFrame, order: list[str], last: tuple | None) -> np.ndarray:
    """Positions of the rows of one key and micro-batch, sorted by ``order``, copies dropped,
    keeping only rows after ``last`` (the order of the last row already applied), so a replayed
    or rewritten record never applies twice and an older record never overwrites a newer one.

    Plain numpy: this runs once per key and micro-batch, so its fixed cost matters.
    """
    cols = [pdf[c].to_numpy() for c in order]
    pos = np.lexsort(cols[::-1])
    cols = [c[pos] for c in cols]
    n = len(pos)
    keep = np.ones(n, dtype=bool)
    if n > 1:
        same = np.ones(n - 1, dtype=bool)
        for c in cols:
            same &= c[1:] == c[:-1]
        keep[1:] = ~same
    if last is not None:
        newer = np.zeros(n, dtype=bool)
        tie = np.ones(n, dtype=bool)
        for c, bound in zip(cols, last):
            newer |= tie & (c > bound)
            tie &= c == bound
        keep &= newer
    return pos[keep]
