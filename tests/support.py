"""Helpers for comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "anomaly_labels", "devices", "score_requests", "model_versions")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the sf* test tables")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(x):
    """One array element as a plain Python value; masked, NULL and NaN become None."""
    if x is None or x is np.ma.masked:
        return None
    if isinstance(x, (float, np.floating)):
        return None if math.isnan(float(x)) else float(x)
    if isinstance(x, (dict, tuple)):
        return tuple(_plain(v) for v in (x.values() if isinstance(x, dict) else x))
    if isinstance(x, dt.datetime) and x.tzinfo:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, np.integer):
        return int(x)
    return x


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, dt.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any()
                                                         else None, (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else tuple(_plain(x) for x in v))
    return out


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    keys = [c for c in df.columns if df[c].dtype != object or df[c].map(
        lambda v: v is None or isinstance(v, (str, int, float, bool))).all()]
    return df.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)


def _tuples_close(x, y, rtol: float, atol: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u is None or v is None:
            if not (u is None and v is None):
                return False
        elif isinstance(u, tuple) and isinstance(v, tuple):
            if not _tuples_close(u, v, rtol, atol):
                return False
        elif isinstance(u, float) or isinstance(v, float):
            if not math.isclose(float(u), float(v), rel_tol=rtol, abs_tol=atol):
                return False
        elif u != v:
            return False
    return True


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9,
                   atol: float = 1e-9) -> list[str]:
    """Differences between two frames as bags of rows; empty when they agree."""
    problems = []
    got, want = _normalise(got), _normalise(want)
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        return [f"row counts differ: {len(got)} vs {len(want)}"]
    got, want = _sort(got), _sort(want)
    for c in got.columns:
        a, b = got[c], want[c]
        if a.map(lambda v: isinstance(v, tuple)).any():
            bad = [i for i, (x, y) in enumerate(zip(a, b)) if not _tuples_close(x, y, rtol, atol)]
            if bad:
                problems.append(f"{c}: {len(bad)} arrays differ, e.g. row {bad[0]}: "
                                f"{a[bad[0]]!r} vs {b[bad[0]]!r}")
        elif pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True) | (
                np.isinf(av) & np.isinf(bv) & (np.sign(av) == np.sign(bv)))
            if not same.all():
                i = int(np.argmin(same))
                problems.append(f"{c}: {int((~same).sum())} values differ, e.g. row {i}: "
                                f"{av[i]!r} vs {bv[i]!r}")
        else:
            left = a.astype(object).where(a.notna(), None).tolist()
            right = b.astype(object).where(b.notna(), None).tolist()
            diff = [i for i, (x, y) in enumerate(zip(left, right)) if x != y]
            if diff:
                i = diff[0]
                problems.append(f"{c}: {len(diff)} values differ, e.g. row {i}: "
                                f"{left[i]!r} vs {right[i]!r}")
    return problems


def compare_with_sql(spark_df, sql: str, data_dir: str, rtol: float = 1e-9,
                     atol: float = 1e-9) -> list[str]:
    """Run ``sql`` on DuckDB views of ``data_dir`` and compare it with a Spark DataFrame."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    return compare_frames(got, want, rtol, atol)
