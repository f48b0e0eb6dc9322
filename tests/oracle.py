"""Run reference SQL on DuckDB over the same Parquet tables and compare frames."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["quotes", "quote_messages", "stat_messages", "quote_files", "quote_lines"]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype("object")
        elif s.dtype == object:
            s = s.map(_plain)
        out[c] = s
    return out


def _plain(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, np.ndarray)):
        return tuple(_plain(x) for x in v)
    return v


def _date_text(df: pd.DataFrame, c: str):
    s = df[c]
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.dt.strftime("%Y-%m-%d")
    return s


def _close(a, b, rel: float) -> bool:
    a = None if _isnan(a) else a
    b = None if _isnan(b) else b
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b)) or abs(a - b) < 1e-12
    return a == b


def _isnan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, date_cols: tuple[str, ...] = ()) -> None:
    """Same columns, same keys, values equal (doubles within ``rel``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    for c in date_cols:
        actual[c] = _date_text(actual, c)
        expected[c] = _date_text(expected, c)
    a = _normalise(actual)
    e = _normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a = a.sort_values(keys, na_position="first", key=_sort_key).reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", key=_sort_key).reset_index(drop=True)
    bad = []
    for i in range(len(a)):
        for c in a.columns:
            x, y = a.at[i, c], e.at[i, c]
            x = None if (x is pd.NA or x is pd.NaT) else x
            y = None if (y is pd.NA or y is pd.NaT) else y
            if isinstance(x, (np.floating,)):
                x = float(x)
            if isinstance(y, (np.floating,)):
                y = float(y)
            if isinstance(x, np.integer):
                x = int(x)
            if isinstance(y, np.integer):
                y = int(y)
            if not _close(x, y, rel):
                bad.append((i, c, x, y, tuple(a.loc[i, keys])))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, col, actual, expected, key): {bad}"


def _sort_key(s: pd.Series) -> pd.Series:
    return s.map(lambda v: (0, "") if v is None or (isinstance(v, float) and math.isnan(v)) else (1, v))
