"""Per-key running state in a total order, computed without putting a whole key in one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task. In these
logs one account, one colour or one word can hold a large share of all rows, so that plan does
not scale. ``keyed_scan`` instead range-partitions on ``(key, order...)``: a hot key is cut into
consecutive slices across many partitions. Each partition is scanned once (Arrow batches, numpy
segmented cumulative ops) to get the running state of each row *within* its partition. A second,
cheap pass over the same shuffle output reports the running state of each partition's last key.
Those per-partition tails (one row per partition, so their size is bounded by the partition
count) are folded into the state each partition starts with and broadcast back, and the final
values are combined with plain column expressions.

Exact copies of a row (the connector's rewritten records) sort next to each other, so the scan
drops them as it goes; callers do not need a separate de-duplicating shuffle.

Supported running states, each a monoid so partition slices combine exactly:

* ``RunningCount(name)``: rows so far, this one included.
* ``RunningSum(name, col)``: sum so far as ``bigint`` (null inputs add nothing).
* ``RunningMax(name, col, exclusive=False)``: maximum so far (nulls skipped); ``exclusive``
  gives the maximum over earlier rows only.
* ``LastSeen(name, col, where=None, exclusive=False)``: value of ``col`` on the latest row so
  far for which ``where`` holds, plus ``<name>_found``; a found row may carry a null value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PID = "_scan_pid"
_WHERE = "_scan_where_"


@dataclass(frozen=True)
class RunningCount:
    name: str


@dataclass(frozen=True)
class RunningSum:
    name: str
    col: str


@dataclass(frozen=True)
class RunningMax:
    name: str
    col: str
    exclusive: bool = False


@dataclass(frozen=True)
class LastSeen:
    name: str
    col: str
    where: Column | None = None
    exclusive: bool = False


Carry = RunningCount | RunningSum | RunningMax | LastSeen


# ---------------------------------------------------------------------------------------------
# Partition-local scan (runs inside tasks, on Arrow batches)
# ---------------------------------------------------------------------------------------------


_NO_MAX = np.iinfo(np.int64).min


def _same_as_previous(arr: pa.Array) -> np.ndarray:
    """``out[i]`` is True when ``arr[i + 1]`` equals ``arr[i]``, nulls equal to nulls."""
    a, b = arr.slice(1), arr.slice(0, len(arr) - 1)
    eq = pc.fill_null(pc.equal(a, b), False)
    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
    return pc.or_(eq, both_null).to_numpy(zero_copy_only=False)


def _repeat(value, n: int, typ: pa.DataType) -> pa.Array:
    return pa.array([value], type=typ).take(pa.array(np.zeros(n, dtype=np.int64)))


class _Scanner:
    """Scans one partition's batches in sort order, carrying state across batch boundaries."""

    def __init__(self, key: str, carries: Sequence[Carry], where_cols: dict[str, str], dedupe):
        self.key = key
        self.carries = carries
        self.where_cols = where_cols
        self.dedupe = list(dedupe or [])
        self.carry_key = None
        self.has_carry = False
        self.carry_state: list = []
        self.last_dedupe: tuple | None = None

    @staticmethod
    def _empty(c: Carry):
        if isinstance(c, (RunningCount, RunningSum)):
            return 0
        if isinstance(c, RunningMax):
            return None
        return (False, None)

    def _drop_copies(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        cols = [batch.column(batch.schema.get_field_index(c)) for c in self.dedupe]
        keep = np.ones(n, dtype=bool)
        if n > 1:
            same = np.ones(n - 1, dtype=bool)
            for col in cols:
                same &= _same_as_previous(col)
            keep[1:] = ~same
        first = tuple(col[0].as_py() for col in cols)
        if self.last_dedupe is not None and first == self.last_dedupe:
            keep[0] = False
        self.last_dedupe = tuple(col[n - 1].as_py() for col in cols)
        return batch if keep.all() else batch.filter(pa.array(keep))

    def scan(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, dict]:
        if batch.num_rows and self.dedupe:
            batch = self._drop_copies(batch)
        n = batch.num_rows
        out: dict[str, pa.Array] = {}
        if n == 0:
            return batch, out
        key_arr = batch.column(batch.schema.get_field_index(self.key))
        starts = np.ones(n, dtype=bool)
        if n > 1:
            starts[1:] = ~_same_as_previous(key_arr)
        gid = np.cumsum(starts) - 1
        first_len = int(np.argmax(starts[1:]) + 1) if starts[1:].any() else n
        first_key = key_arr[0].as_py()
        continues = self.has_carry and first_key == self.carry_key
        idx = np.arange(n)
        group_start = np.maximum.accumulate(np.where(starts, idx, 0))
        new_state = []
        for ci, c in enumerate(self.carries):
            incoming = self.carry_state[ci] if continues else self._empty(c)
            if isinstance(c, (RunningCount, RunningSum)):
                if isinstance(c, RunningCount):
                    vals = np.ones(n, dtype=np.int64)
                else:
                    arr = batch.column(batch.schema.get_field_index(c.col))
                    vals = pc.fill_null(arr.cast(pa.int64()), 0).to_numpy(zero_copy_only=False)
                cs = np.cumsum(vals)
                incl = cs - (cs[group_start] - vals[group_start])
                incl[:first_len] += incoming
                out[c.name] = pa.array(incl, type=pa.int64())
                new_state.append(int(incl[-1]))
            elif isinstance(c, RunningMax):
                arr = batch.column(batch.schema.get_field_index(c.col))
                v = pc.fill_null(arr.cast(pa.int64()), _NO_MAX).to_numpy(zero_copy_only=False)
                incl = pd.Series(v).groupby(gid).cummax().to_numpy()
                if incoming is not None:
                    incl[:first_len] = np.maximum(incl[:first_len], incoming)
                if c.exclusive:
                    res = np.empty(n, dtype=np.int64)
                    res[0] = incoming if incoming is not None else _NO_MAX
                    res[1:] = np.where(starts[1:], _NO_MAX, incl[:-1])
                else:
                    res = incl
                out[c.name] = pa.array(res, mask=res == _NO_MAX, type=pa.int64()).cast(arr.type)
                new_state.append(None if incl[-1] == _NO_MAX else int(incl[-1]))
            else:
                arr = batch.column(batch.schema.get_field_index(c.col))
                if c.name in self.where_cols:
                    w = batch.column(batch.schema.get_field_index(self.where_cols[c.name]))
                    mask = pc.fill_null(w, False).to_numpy(zero_copy_only=False)
                else:
                    mask = np.ones(n, dtype=bool)
                marks = np.where(mask, idx, -1)
                incl_idx = pd.Series(marks).groupby(gid).cummax().to_numpy()
                if c.exclusive:
                    use_idx = np.empty(n, dtype=np.int64)
                    use_idx[0] = -1
                    use_idx[1:] = np.where(starts[1:], -1, incl_idx[:-1])
                else:
                    use_idx = incl_idx
                found = use_idx >= 0
                taken = arr.take(pa.array(np.where(found, use_idx, 0)))
                values = pc.if_else(pa.array(found), taken, pa.nulls(n, type=arr.type))
                if continues and incoming[0]:
                    head = np.zeros(n, dtype=bool)
                    head[:first_len] = ~found[:first_len]
                    values = pc.if_else(pa.array(head), _repeat(incoming[1], n, arr.type), values)
                    found = found | head
                out[c.name] = values
                out[c.name + "_found"] = pa.array(found)
                if incl_idx[-1] >= 0:
                    new_state.append((True, arr[int(incl_idx[-1])].as_py()))
                elif first_len == n and continues:
                    new_state.append(incoming)
                else:
                    new_state.append((False, None))
        self.carry_key = key_arr[n - 1].as_py()
        self.has_carry = True
        self.carry_state = new_state
        return batch, out


def _state_fields(carries: Sequence[Carry], schema: T.StructType) -> list[T.StructField]:
    fields = []
    for c in carries:
        if isinstance(c, (RunningCount, RunningSum)):
            fields.append(T.StructField(c.name, T.LongType(), True))
        elif isinstance(c, RunningMax):
            fields.append(T.StructField(c.name, schema[c.col].dataType, True))
        else:
            fields.append(T.StructField(c.name, schema[c.col].dataType, True))
            fields.append(T.StructField(c.name + "_found", T.BooleanType(), True))
    return fields


def _tail_fields(key_type, carries: Sequence[Carry], schema: T.StructType) -> list[T.StructField]:
    fields = [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField("_first_key", key_type, True),
        T.StructField("_last_key", key_type, True),
    ]
    for c in carries:
        if isinstance(c, (RunningCount, RunningSum)):
            fields.append(T.StructField("_t_" + c.name, T.LongType(), True))
        elif isinstance(c, RunningMax):
            fields.append(T.StructField("_t_" + c.name, schema[c.col].dataType, True))
        else:
            fields.append(T.StructField("_t_" + c.name, schema[c.col].dataType, True))
            fields.append(T.StructField("_t_" + c.name + "_found", T.BooleanType(), True))
    return fields


# ---------------------------------------------------------------------------------------------
# Public operator
# ---------------------------------------------------------------------------------------------


def keyed_scan(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    carries: Sequence[Carry],
    dedupe: Sequence[str] | None = None,
    num_partitions: int | None = None,
    isolate_input: bool = False,
) -> DataFrame:
    """Add running per-key state columns to ``df``, in ``order`` within each ``key``.

    ``order`` must make rows of a key totally ordered (include a record id). ``dedupe`` names
    columns on which two neighbouring rows are the same record; such copies are dropped.
    ``num_partitions`` defaults to ``scan_partitions(df)`` (input size over the advisory partition
    size, at least ``spark.sql.shuffle.partitions``); it is fixed explicitly so adaptive execution
    keeps the range partitions intact, which the partition summary relies on.

    Range partitioning first samples its input, which computes the input once more. When the
    input is expensive (JSON parsing, another scan), ``isolate_input`` puts a de-duplicating hash
    aggregate in front, so both the sample and the range shuffle read its narrow shuffle files.
    """
    spark = df.sparkSession
    n = num_partitions or scan_partitions(df)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    where_cols: dict[str, str] = {}
    if df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        raise ValueError("a keyed scan reads one range shuffle twice and needs spark.sql.exchange.reuse=true")
    base = df
    for c in carries:
        if isinstance(c, LastSeen) and c.where is not None:
            where_cols[c.name] = _WHERE + c.name
            base = base.withColumn(where_cols[c.name], c.where)
    if isolate_input:
        # A hash aggregate, not a repartition: Catalyst folds a repartition into the range
        # repartition above it. Identical rows are copies, which the scan would drop anyway.
        base = base.distinct()
    in_schema = base.schema
    key_type = in_schema[key].dataType
    prepared = (
        base.repartitionByRange(n, F.col(key).asc(), *order_cols)
        .sortWithinPartitions(F.col(key).asc(), *order_cols)
        .withColumn(_PID, F.spark_partition_id())
    )
    prep_schema = prepared.schema
    # Column objects cannot travel to tasks; the scan reads the materialised ``where`` flags.
    carries = [LastSeen(c.name, c.col, None, c.exclusive) if isinstance(c, LastSeen) else c for c in carries]
    dedupe = list(dedupe or [])

    out_schema = T.StructType(list(prep_schema.fields) + _state_fields(carries, in_schema))
    tail_schema = T.StructType(_tail_fields(key_type, carries, in_schema))

    def local_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(key, carries, where_cols, dedupe)
        for b in batches:
            kept, states = scanner.scan(b)
            if kept.num_rows == 0:
                continue
            cols = list(kept.columns)
            names = list(kept.schema.names)
            for f in _state_fields(carries, in_schema):
                cols.append(states[f.name])
                names.append(f.name)
            yield pa.RecordBatch.from_arrays(cols, names=names)

    def partition_tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(key, carries, where_cols, dedupe)
        first_key = None
        pid = None
        seen = False
        for b in batches:
            kept, _ = scanner.scan(b)
            if kept.num_rows == 0:
                continue
            if not seen:
                first_key = kept.column(kept.schema.get_field_index(key))[0].as_py()
                pid = kept.column(kept.schema.get_field_index(_PID))[0].as_py()
                seen = True
        if not seen:
            return
        row = {_PID: [pid], "_first_key": [first_key], "_last_key": [scanner.carry_key]}
        for c, st in zip(carries, scanner.carry_state):
            if isinstance(c, LastSeen):
                row["_t_" + c.name] = [st[1]]
                row["_t_" + c.name + "_found"] = [st[0]]
            else:
                row["_t_" + c.name] = [st]
        yield pa.RecordBatch.from_pydict(row, schema=pa.schema([_arrow_field(f) for f in tail_schema.fields]))

    local = prepared.mapInArrow(local_scan, out_schema)
    tails = prepared.mapInArrow(partition_tail, tail_schema)

    # Fold tails into the state each partition starts with. ``tails`` has one row per
    # non-empty partition, so these windows and the broadcast below are bounded by ``n``.
    run = Window.partitionBy("_last_key").orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    cum_cols = [F.col(_PID), F.col("_first_key"), F.col("_last_key")]
    for c in carries:
        t = "_t_" + c.name
        if isinstance(c, (RunningCount, RunningSum)):
            cum_cols.append(F.sum(t).over(run).alias(t))
        elif isinstance(c, RunningMax):
            cum_cols.append(F.max(t).over(run).alias(t))
        else:
            packed = F.when(F.col(t + "_found"), F.struct(F.col(t).alias("v")))
            cum_cols.append(F.last(packed, ignorenulls=True).over(run).alias(t))
    cum = tails.select(*cum_cols)
    seq = Window.orderBy(_PID)
    enter_cols = [F.col(_PID), F.col("_first_key").alias("_enter_key"), F.lag("_last_key").over(seq).alias("_prev_last")]
    for c in carries:
        enter_cols.append(F.lag("_t_" + c.name).over(seq).alias("_e_" + c.name))
    entering = (
        cum.select(*enter_cols)
        .where(F.col("_prev_last").eqNullSafe(F.col("_enter_key")))
        .drop("_prev_last")
    )

    joined = local.join(F.broadcast(entering), on=_PID, how="left")
    applies = F.col("_enter_key").isNotNull() & F.col(key).eqNullSafe(F.col("_enter_key"))
    result_cols = [F.col(f.name) for f in prep_schema.fields if f.name != _PID and not f.name.startswith(_WHERE)]
    for c in carries:
        e = F.col("_e_" + c.name)
        if isinstance(c, (RunningCount, RunningSum)):
            result_cols.append((F.col(c.name) + F.when(applies, F.coalesce(e, F.lit(0))).otherwise(0)).alias(c.name))
        elif isinstance(c, RunningMax):
            result_cols.append(F.greatest(F.col(c.name), F.when(applies, e)).alias(c.name))
        else:
            use_enter = ~F.col(c.name + "_found") & applies & e.isNotNull()
            result_cols.append(F.when(use_enter, e["v"]).otherwise(F.col(c.name)).alias(c.name))
            result_cols.append((F.col(c.name + "_found") | use_enter).alias(c.name + "_found"))
    return joined.select(*result_cols)


_UNITS = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def _bytes(text: str) -> int:
    text = text.strip().lower().rstrip("b") or "0"
    unit = text[-1] if text[-1] in _UNITS else "b"
    return int(float(text[:-1] if unit != "b" else text) * _UNITS[unit])


def scan_partitions(df: DataFrame) -> int:
    """Range partitions for a scan of ``df``: its input size over the advisory partition size.

    Explicitly numbered partitions are not resized by adaptive execution, so the count follows
    the size of the data ``df`` reads: the optimizer's estimates of the plan's leaf relations
    (file sizes for Parquet). Estimates above leaves are not used, since unknown operators and
    joins make them meaningless. Never fewer than ``spark.sql.shuffle.partitions``, which is
    also the fallback when a leaf has no estimate.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
        target = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"))
    except Exception:
        return base
    if not sizes or max(sizes) >= 1 << 60:
        return base
    return max(base, min(-(-sum(sizes) // max(target, 1)), 100_000))


def _arrow_field(f: T.StructField) -> pa.Field:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.field(f.name, to_arrow_type(f.dataType), nullable=True)
