"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("price_bars", "bar_files", "ticker_lists", "training_runs", "metric_log", "lookup_requests")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of(records, columns, places):
    return sorted(
        (tuple(_norm(r[c], places) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, con, sql, places=6, columns=None):
    """Same multiset of rows (doubles rounded to `places`) in the same columns."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.select(*columns).collect()], columns, places)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL result lacks {missing}"
    want = rows_of([dict(zip(names, row)) for row in cur.fetchall()], columns, places)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n  sql  {w}"
