"""Approximate monitors stay within 5% of the exact answers; counts and group sets are exact."""

from __future__ import annotations

import pandas as pd

from tests.oracle import duckdb_frame
from tickflow.plans import monitoring


def _utc(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    return s.astype("datetime64[us]")


def test_distinct_symbols_per_hour(spark, mid_dir):
    a = monitoring.approx_distinct_symbols_per_hour(spark, mid_dir).toPandas()
    e = duckdb_frame(monitoring.APPROX_DISTINCT_SYMBOLS_PER_HOUR_EXACT_SQL, mid_dir)
    a["hour_start"], e["hour_start"] = _utc(a["hour_start"]), _utc(e["hour_start"])
    m = a.merge(e, on="hour_start", how="outer", suffixes=("_a", "_e"), indicator=True)
    assert (m["_merge"] == "both").all()
    assert ((m.symbols_a - m.symbols_e).abs() <= 0.05 * m.symbols_e).all()


def test_volume_quantiles_per_symbol(spark, mid_dir):
    a = monitoring.approx_volume_quantiles_per_symbol(spark, mid_dir).toPandas()
    e = duckdb_frame(monitoring.APPROX_VOLUME_QUANTILES_PER_SYMBOL_EXACT_SQL, mid_dir)
    m = a.merge(e, on="symbol", how="outer", suffixes=("_a", "_e"), indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m.n_a == m.n_e).all()
    for q in ("p50", "p90"):
        exact, est = m[f"{q}_e"], m[f"{q}_a"]
        zero = exact == 0
        assert (est[zero] == 0).all()
        assert ((est[~zero] - exact[~zero]).abs() <= 0.05 * exact[~zero].abs()).all()
