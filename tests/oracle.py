"""Run a DuckDB statement over the Parquet tables of a folder and compare frames."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["sightings", "stores", "campaigns", "report_requests", "partition_log"]


def run_sql(root: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(statement).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    recs = [tuple(r[c] for c in columns) for r in sdf.select(*columns).collect()]
    out = [tuple(_norm(v) for v in rec) for rec in recs]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(sdf, expected: pd.DataFrame) -> None:
    columns = list(expected.columns)
    assert list(sdf.columns) == columns, (sdf.columns, columns)
    got = spark_rows(sdf, columns)
    want = rows(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
