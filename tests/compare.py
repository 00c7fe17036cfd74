"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows(df: pd.DataFrame, date_columns=()) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        row = []
        for name, v in zip(df.columns, rec):
            v = _plain(v)
            if name in date_columns and isinstance(v, dt.datetime):
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(b)))
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, date_columns=()) -> None:
    assert list(got.columns) == list(expected.columns)
    g, e = rows(got, date_columns), rows(expected, date_columns)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for rg, re_ in zip(g, e):
        assert all(same(x, y) for x, y in zip(rg, re_)), f"{rg} != {re_}"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {entry[:-8]} AS SELECT * FROM read_parquet('{folder}/{entry}')"
            )
    return con
