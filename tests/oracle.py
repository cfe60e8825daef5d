"""Compare a Spark result with the DuckDB expected-result statement for the same query."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd

TOPICS = ["txn_log", "text_lines", "color_votes", "profile_changes", "purchases"]


def duck_result(sql: str, data_dir: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPICS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.sql(sql).to_arrow_table().to_pylist()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        # The two engines' logarithms can differ in the last digit.
        return None if pd.isna(v) else float(f"{v:.12g}") + 0.0
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(records: list[dict], columns: list[str]) -> list[tuple]:
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    recs = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, sorted(recs, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(df, sql: str, data_dir: str) -> tuple[int, int, list, list]:
    """(spark row count, duckdb row count, rows only in spark, rows only in duckdb)."""
    cols, got = spark_rows(df)
    want = rows(duck_result(sql, data_dir), cols)
    from collections import Counter

    g, w = Counter(got), Counter(want)
    return len(got), len(want), list((g - w).elements()), list((w - g).elements())
