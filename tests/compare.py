"""Comparing a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("observations", "daily_observations", "stations", "station_links", "landed_lines", "sites", "condition_codes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (dt.date, dt.datetime)):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s) or pd.api.types.is_bool_dtype(s):
            s = pd.to_numeric(s, errors="coerce").astype(float).round(6)
            s = s.astype(object).where(s.notna(), None)
        else:
            s = s.astype(object).where(s.notna(), None)
        out[c] = s
    return out


def assert_same_rows(spark_df, sql: str, data_dir: str) -> int:
    got = _normal(spark_df.toPandas())
    want = _normal(duck(data_dir).execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    key = list(got.columns)

    def sort(df):
        return df.assign(**{c: df[c].map(lambda v: (v is None, v if v is not None else 0)) for c in key}).sort_values(key).index

    g = got.loc[sort(got)].reset_index(drop=True)
    w = want.loc[sort(want)].reset_index(drop=True)
    for c in key:
        a, b = g[c].tolist(), w[c].tolist()
        for i, (x, y) in enumerate(zip(a, b)):
            if x is None or y is None:
                assert x is None and y is None, f"{c} row {i}: {x!r} != {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                assert np.isclose(float(x), float(y), rtol=1e-6, atol=1e-6), f"{c} row {i}: {x!r} != {y!r}"
            else:
                assert x == y, f"{c} row {i}: {x!r} != {y!r}"
    return len(got)
