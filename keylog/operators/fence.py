"""Evaluate a projection once, even when later filters test its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns produced by a one-row ``inline`` generator.

    Predicate pushdown moves a filter below a projection by substituting each referenced
    column with its defining expression. For an expensive expression (JSON parsing) used by a
    status column, that copies the expression into the filter and evaluates it twice or more.
    Generator outputs cannot be substituted, so filters on them stay above, and the expensive
    projection below runs once per row. The generator itself is a cheap code-generated step.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
