"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _kind(series: pd.Series) -> str:
    if pd.api.types.is_bool_dtype(series):
        return "other"
    if pd.api.types.is_integer_dtype(series):
        return "int"
    if pd.api.types.is_float_dtype(series):
        return "float"
    return "other"


def _canonical(actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str]):
    """Align dtypes: integer columns that picked up NaN for nulls go back to ints."""
    a = actual[cols].copy()
    e = expected[cols].copy()
    floats = []
    for c in cols:
        ka, ke = _kind(a[c]), _kind(e[c])
        if {ka, ke} == {"int", "float"}:
            a[c] = a[c].round().astype("Int64")
            e[c] = e[c].round().astype("Int64")
        elif ka == ke == "float":
            floats.append(c)
        for frame in (a, e):
            frame[c] = frame[c].astype(object).where(frame[c].notna(), None)
    return a, e, floats


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9,
                        cols: list[str] | None = None) -> None:
    cols = cols or list(expected.columns)
    missing = [c for c in cols if c not in actual.columns]
    assert not missing, f"missing columns {missing}; have {list(actual.columns)}"
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a, e, floats = _canonical(actual, expected, cols)
    keys = [c for c in cols if c not in floats]
    order = keys + floats
    a = a.sort_values(order, na_position="first", kind="mergesort", key=_sort_key).reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort", key=_sort_key).reset_index(drop=True)
    for c in keys:
        av, ev = a[c].tolist(), e[c].tolist()
        bad = [i for i, (x, y) in enumerate(zip(av, ev)) if not _same(x, y)]
        assert not bad, (f"column {c} differs at {len(bad)} rows, first {bad[:3]}: "
                         f"{[av[i] for i in bad[:3]]} vs {[ev[i] for i in bad[:3]]}")
    for c in floats:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if x is None or y is None:
                assert x is None and y is None, f"{c} row {i}: {x} vs {y}"
                continue
            assert abs(x - y) <= tol * max(1.0, abs(y)), f"{c} row {i}: {x} vs {y}"


def _sort_key(series: pd.Series) -> pd.Series:
    return series.map(lambda v: (0, "") if v is None else (1, v) if not isinstance(v, str) else (2, v))


def _same(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return float(x) == float(y)
    if hasattr(x, "to_pydatetime") or hasattr(y, "to_pydatetime"):
        return pd.Timestamp(x).tz_localize(None) == pd.Timestamp(y).tz_localize(None) \
            if pd.Timestamp(x).tzinfo is None or pd.Timestamp(y).tzinfo is None \
            else pd.Timestamp(x) == pd.Timestamp(y)
    return x == y


def spark_to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
