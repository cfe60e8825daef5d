"""Writing job outputs. Nothing here deletes or overwrites existing data."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Changelogs are compacted each time so many micro-batches have been written.
COMPACT_EVERY = 100


def write_table(df: DataFrame, path: str, key: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path`` (a new folder unless ``mode`` says otherwise).

    With ``key``, the output is clustered by key: rows are range-partitioned on the key and a
    hash of the whole row, then sorted by key, so each key's records sit in consecutive files.
    The row hash lets the range partitioner cut a very frequent key over several files instead
    of sending it to one writer task.
    """
    if key is not None:
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        df = df.repartitionByRange(F.col(key), spread).sortWithinPartitions(key)
    df.write.mode(mode).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, keys: Sequence[str] = ()) -> str:
    """Write one micro-batch attempt to a new folder ``path/batch_id=<n>/attempt=<id>``, which is returned.

    A micro-batch re-run after a crash between writing and committing writes the same rows
    again under a new attempt; readers take exactly one complete attempt per batch
    (``complete_batches``), so the output holds every batch exactly once and no earlier
    attempt has to be removed. A changelog names the ``keys`` of its rows: every ``COMPACT_EVERY``
    batches, what was written before is compacted.
    """
    if keys and batch_id and batch_id % COMPACT_EVERY == 0:
        compact_changelog(df.sparkSession, path, keys, before=batch_id)
    attempt = f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.parquet(attempt)
    return attempt


def _first_complete(spark: SparkSession, path: str, number: str, above: int = -1, before: int | None = None) -> dict[int, str]:
    """The first complete attempt (by name) in each folder ``path/<number>=<n>`` with ``n`` over ``above`` and under ``before``. An attempt is complete
    once its ``_SUCCESS`` marker exists; complete attempts of a batch have identical rows."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = jvm.org.apache.hadoop.fs.Path(f"{path}/{number}=*")
    files = folders.getFileSystem(conf)
    found = {}
    for folder in files.globStatus(folders) or []:
        n = int(folder.getPath().getName().split("=", 1)[1])
        if n > above and (before is None or n < before):
            markers = files.globStatus(jvm.org.apache.hadoop.fs.Path(folder.getPath(), "attempt=*/_SUCCESS")) or []
            attempts = sorted(marker.getPath().getParent().toString() for marker in markers)
            if attempts:
                found[n] = attempts[0]
    return found


def _live(spark: SparkSession, path: str, before: int | None = None) -> tuple[str | None, dict[int, str]]:
    """The folder of the latest compaction, if any, and those of the batches written since."""
    compacted = _first_complete(spark, f"{path}/compacted", "through", before=before)
    through = max(compacted, default=-1)
    return compacted.get(through), _first_complete(spark, path, "batch_id", through, before)


def complete_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of every micro-batch under ``path``, each once, with their ``batch_id``. Of batches that are compacted, only the
    latest row of each key is left. With ``before``, only the batches before that one count, and None says that there are none."""
    compacted, batches = _live(spark, path, before)
    if compacted is None and not batches:
        if before is not None:
            return None
        return spark.read.parquet(path).where("false").drop("attempt")
    parts = [spark.read.parquet(compacted)] if compacted else []
    if batches:
        parts.append(spark.read.option("basePath", path).parquet(*batches.values()).drop("attempt"))
    return reduce(DataFrame.unionByName, parts)


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> None:
    """Gather the latest row of each key into one folder, which readers take instead of the batches so far.

    Reads the last compaction and the batches written since, so the work follows the number of keys and of new rows. Old folders
    stay where they are, unread. Without new batches, nothing is written. ``before`` leaves out that batch and later ones.
    """
    _, batches = _live(spark, path, before)
    if batches:
        rows = complete_batches(spark, path, before)
        row = F.struct("batch_id", *[F.col(c) for c in rows.columns if c not in (*keys, "batch_id")])
        latest = rows.groupBy(*keys).agg(F.max(row).alias("_latest")).select(*keys, "_latest.*")
        latest.write.parquet(f"{path}/compacted/through={max(batches)}/attempt={uuid.uuid4().hex}")
