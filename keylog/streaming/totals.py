"""State of streams that is kept as tables: the latest row of each key, written per micro-batch beside the checkpoint.

A function called once per key and micro-batch costs time for every key and holds all rows of a frequent one in memory. Here each
micro-batch is handled as a whole by joins and scans, which cut frequent keys into slices. It reads the state that the
micro-batches before it have left, so one that is run again after a crash finds the same state as the first time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.operators.keyed_scan import RunningMax, RunningSum, keyed_scan
from keylog.sources.sinks import complete_batches, write_batch
from keylog.streaming.runner import BatchWriter, latest_by_key


def state_before(spark: SparkSession, state_dir: str, key: str, batch_id: int) -> DataFrame | None:
    """The latest row of each key from the micro-batches before ``batch_id``; None if there are none."""
    changes = complete_batches(spark, state_dir, before=batch_id)
    return None if changes is None else latest_by_key(changes, key)


@contextmanager
def landed(batch: DataFrame, folder: str) -> Iterator[DataFrame]:
    """The rows of a micro-batch as files in a new folder under ``folder``, which is removed afterwards. A scan reads its input twice, and only
    files are sure to be cut at the same places both times; the number of its slices follows their size."""
    spark, path = batch.sparkSession, f"{folder}/landed-{uuid.uuid4().hex}"
    batch.write.parquet(path)
    try:
        yield spark.read.schema(batch.schema).parquet(path)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def running_totals_writer(
    out_dir: str, state_dir: str, key: str, order: Sequence[str], count: str, sums: Sequence[str] = (), maxes: Sequence[str] = (),
    derived: dict[str, Column] | None = None,
) -> BatchWriter:
    """Writes each row of a micro-batch with the totals of its key right after it.

    The columns ``count``, ``sums`` and ``maxes`` hold what a row adds to the totals, and the totals in the output. ``count`` rises with
    each row, so the row with the highest holds the state of its key. ``order`` tells apart all rows of a key. Columns whose names begin
    with ``_`` are not written; ``derived`` columns, computed from the totals, are added.
    """
    totals = [count, *sums, *maxes]

    carries = [RunningSum(f"_{name}", name) for name in (count, *sums)] + [RunningMax(f"_{name}", name) for name in maxes]

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        with landed(df.withColumn("_new", F.lit(True)), state_dir) as rows:
            known = state_before(spark, state_dir, key, batch_id)
            if known is not None:
                rows = rows.unionByName(known.withColumn("_new", F.lit(False)), allowMissingColumns=True)
            scanned = keyed_scan(rows, key, ["_new", *order], carries, isolate_input=True).where("_new")
            out = scanned.select(*[F.col(f"_{name}").alias(name) if name in totals else name for name in df.columns if not name.startswith("_")])
            written = spark.read.parquet(write_batch(out.withColumns(derived or {}), out_dir, batch_id))
        latest = written.groupBy(key).agg(F.max(F.struct(*totals)).alias("_latest")).select(key, "_latest.*")
        write_batch(latest, state_dir, batch_id, [key])

    return write
