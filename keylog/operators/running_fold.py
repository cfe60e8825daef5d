"""A caller's own fold over the records of each key, in order, with the state after every record.

``keyed_scan`` covers counts, sums, maxima and last values. Other rules, such as one that declines a payment that would
overdraw its account, need the state before each record. They are plain Python functions of a state and a record,
and ``running_fold`` runs them over sorted partitions, holding one state at a time.

Keys with very many records are cut into slices as in ``keyed_scan``. The state in which a slice begins is known only once
the slices before it are folded, so it is predicted: each slice is first folded from the start state, and the caller's ``carry``
says where it ends if it begins elsewhere. Then the slices are folded again from the predicted states, until
each begins where the one before it ends. So results are exact however rough ``carry`` is; a good one saves repetitions.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from keylog.operators.keyed_scan import scan_partitions

_PID = "_fold_pid"
State = tuple
Step = Callable[..., State]
Carry = Callable[[State, State, State], State]


class _Slice:
    """What is known of a partition: its first and last key, and for the last key the state it began and ended with."""

    def __init__(self, first: Any, last: Any, began: State, ended: State):
        self.first, self.last, self.began, self.ended = first, last, began, ended


def _entering(slices: dict[int, _Slice], start: State, carry: Carry | None) -> tuple[dict[int, State], list[int]]:
    """The state in which the first key of each partition begins, and the partitions to be folded again since they hold one key
    only and were folded from another state."""
    states, again = {}, []
    before: _Slice | None = None
    ended: State | None = None
    for pid in sorted(slices):
        part = slices[pid]
        continues = before is not None and before.last == part.first
        if continues and ended is None:
            # Without a prediction, this slice waits for those before it.
            before = part
            ended = ended if part.first == part.last else part.ended
            continue
        states[pid] = ended if continues else start
        stale = part.first == part.last and part.began != states[pid]
        if stale:
            again.append(pid)
        ended = part.ended if not stale else carry(states[pid], part.began, part.ended) if carry else None
        before = part
    return states, again


def running_fold(
    df: DataFrame, key: str, order: Sequence[str], inputs: Sequence[str], start: State, step: Step, state: str,
    carry: Carry | None = None, num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with the fields of ``state`` (a schema such as ``"balance long, approved boolean"``) after every record.

    For each ``key``, records are taken in ``order``, which must leave no ties. ``step(state, *values)`` gets the state before a record
    and the record's ``inputs``, and returns the state after it; the first state is ``start``. States are tuples that compare by
    value. ``carry(new_begin, begin, end)`` predicts the end of a stretch of records that begins in ``new_begin``, given that it
    leads from ``begin`` to ``end``. Without it, the slices of a very frequent key are folded one after the other.

    Rows with a null key form a key of their own. The sorted rows are kept in the session's checkpoint folder
    (``spark.checkpoint.dir``). Only a few values for each partition pass through the driver.
    """
    _name_folder(df.sparkSession)
    n = num_partitions or scan_partitions(df)
    by = [key, *order]
    rows = df.repartitionByRange(n, *by).sortWithinPartitions(*by).withColumn(_PID, F.spark_partition_id()).checkpoint()
    fields = T.StructType.fromDDL(state)

    def fold(batch: pa.RecordBatch, at: tuple[Any, State] | None, entering: State) -> Iterator[tuple[Any, State]]:
        current, now = at if at else (None, entering)
        first = at is None
        columns = [batch.column(batch.schema.get_field_index(name)).to_pylist() for name in (key, *inputs)]
        for of, *values in zip(*columns, strict=True):
            if of != current and not first:
                now = start
            first, current = False, of
            now = step(now, *values)
            yield current, now

    def ends(states: dict[int, State]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at = first = None
            pid = began = None
            for batch in batches:
                if batch.num_rows:
                    if at is None:
                        pid = batch.column(batch.schema.get_field_index(_PID))[0].as_py()
                        first, began = (batch.column(batch.schema.get_field_index(key))[0].as_py(),), states.get(pid, start)
                    for at in fold(batch, at, began):
                        pass
            if at is not None:
                found = _Slice(first[0], at[0], began if first[0] == at[0] else start, at[1])
                yield pa.record_batch({"pid": pa.array([pid], pa.int32()), "slice": pa.array([pickle.dumps(vars(found))], pa.binary())})

        return run

    def folded(part: DataFrame, states: dict[int, State]) -> dict[int, _Slice]:
        found = part.select(_PID, key, *[c for c in inputs if c != key]).mapInArrow(ends(states), "pid int, slice binary").collect()
        return {row.pid: _Slice(**pickle.loads(row.slice)) for row in found}

    slices = folded(rows, {})
    states, again = _entering(slices, start, carry)
    while again:
        slices |= folded(rows.where(F.col(_PID).isin(again)), states)
        states, again = _entering(slices, start, carry)

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = entering = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if at is None:
                entering = states[batch.column(batch.schema.get_field_index(_PID))[0].as_py()]
            after = []
            for at in fold(batch, at, entering):
                after.append(at[1])
            columns = [pa.array(values, kind) for values, kind in zip(zip(*after, strict=True), types, strict=True)]
            kept = [name for name in batch.schema.names if name != _PID]
            yield pa.record_batch([*[batch.column(batch.schema.get_field_index(name)) for name in kept], *columns], [*kept, *fields.names])

    types = [to_arrow_type(field.dataType) for field in fields]
    return rows.mapInArrow(result, T.StructType([*df.schema.fields, *fields.fields]))


def _name_folder(spark: SparkSession) -> None:
    """Keep checkpoints where the session says, or for a session that says nothing, as on a single machine, in a new
    temporary folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="keylog-checkpoints-"))
