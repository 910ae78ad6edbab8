"""Comparison helpers for tests: Spark results against DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = ("articles", "article_sections", "article_lines", "event_list")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the corpus tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return round(float(v), places) + 0.0
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected_cols, expected_rows, places: int = 6) -> None:
    """Spark rows equal the expected rows as multisets, doubles rounded."""
    assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    got = normalize([tuple(r) for r in spark_df.collect()], places)
    want = normalize(expected_rows, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        for g, w in zip(got, want):
            if g != w:
                raise AssertionError(f"first difference:\n got  {g}\n want {w}")
