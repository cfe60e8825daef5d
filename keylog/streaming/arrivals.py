"""First arrivals in a stream, by state that follows the gaps between numbers and not the records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keylog.sources.topics import LOG_ORDER
from keylog.streaming.runner import ordered_positions, single_frame

#: A state row covers 2**STRETCH_BITS numbers, which also bounds the new records that one call can find.
STRETCH_BITS = 16


def add_numbers(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add ``numbers`` to a set kept as intervals from ``starts`` to before ``ends``, apart and in order.

    Returns the positions of the numbers new to the set, each at its first place, and the new starts and ends. Intervals that
    meet become one, so numbers without gaps take a single interval, however many they are.
    """
    distinct, first = np.unique(numbers, return_index=True)
    new = np.searchsorted(starts, distinct, side="right") == np.searchsorted(ends, distinct, side="right")
    low, high = np.sort(np.concatenate((starts, distinct[new]))), np.sort(np.concatenate((ends, distinct[new] + 1)))
    apart = low[1:] > high[:-1]
    edge = np.ones(min(1, len(low)), bool)
    return np.sort(first[new]), low[np.concatenate((edge, apart))], high[np.concatenate((apart, edge))]


def first_arrivals(records: DataFrame, number: str, within: Sequence[str] = ()) -> DataFrame:
    """The records of a stream whose ``number`` has not been seen before (in the same values of ``within``), each once and for all.

    Of records with the same number in one micro-batch, the first in log order is taken. ``number`` and ``within`` must not be
    null. The state has a row per 65,536 consecutive numbers, with the intervals seen of them.
    """
    columns = records.columns
    # Times travel as numbers, so that the session's time zone has no part in them.
    times = [f.name for f in records.schema if isinstance(f.dataType, T.TimestampType)]
    plain = records.select(*[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in columns])

    def unseen(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ((), ())))
        rows = single_frame(pdfs)
        rows = rows.iloc[ordered_positions(rows, list(LOG_ORDER))]
        places, starts, ends = add_numbers(rows[number].to_numpy(np.int64), starts, ends)
        state.update((starts.tolist(), ends.tolist()))
        yield rows.iloc[places][columns]

    dealt = plain.withColumn("_stretch", F.shiftright(F.col(number).cast("long"), STRETCH_BITS))
    found = dealt.groupBy(*within, "_stretch").applyInPandasWithState(
        unseen, plain.schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
    )
    return found.select(*[F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in columns])
