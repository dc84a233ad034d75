"""Shared test helpers: data folders, DuckDB runs of expected-result SQL and multiset comparison."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("point_lines", "rect_lines", "seed_lines", "window_args", "record_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6) + 0.0)
    if isinstance(v, datetime.date):
        ts = pd.Timestamp(v)
        return (1, ts.tz_convert("UTC").tz_localize(None).isoformat() if ts.tzinfo else ts.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (1, str(v))


def multiset(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def frame_rows(pdf: pd.DataFrame) -> list:
    return [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA else v for v in r)
            for r in pdf.itertuples(index=False, name=None)]


def assert_same(df, pdf: pd.DataFrame) -> None:
    """The Spark DataFrame and the expected frame hold the same multiset of rows."""
    assert list(df.columns) == list(pdf.columns), (df.columns, list(pdf.columns))
    got, want = multiset(spark_rows(df)), multiset(frame_rows(pdf))
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        got_set, want_set = set(got), set(want)
        diff_g = [r for r in got if r not in want_set][:5]
        diff_w = [r for r in want if r not in got_set][:5]
        raise AssertionError(f"rows differ; only in Spark: {diff_g}; only in expected: {diff_w}")
