"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb
import pandas as pd

TABLES = ["med_trips", "shl_trips", "relief_trips", "fhv_trips", "hv_trips", "bases", "indicator_history",
          "indicator_editions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "is_nan") and hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, sql: str, data_dir: str, float_tol: float = 1e-6) -> int:
    """Rows of ``spark_df`` equal the rows of ``sql`` as multisets; returns the row count."""
    got_pdf = spark_df.toPandas()
    want_pdf = duck(data_dir).execute(sql).df()
    cols = list(got_pdf.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in want_pdf.columns], (cols, list(want_pdf.columns))
    want_pdf.columns = cols
    got = sorted(rows_of(got_pdf, cols), key=_key)
    want = sorted(rows_of(want_pdf, cols), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or (a is not None and b is not None and
                                                     abs(a - b) <= float_tol * max(1.0, abs(b))), (c, g, w)
            else:
                assert a == b, (c, g, w)
    return len(got)


def strip_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)
