"""Compare each period's statistic with the previous one and classify the change.

The previous statistic is that of the same key's previous *non-empty* period:
periods without data have no row and are never filled in, so the comparison
reaches across gaps. The first period compares with 0, and a comparison with
0 gives no signal (warm-up, also right after a zero statistic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.signal_math import classify, delta

SIGNAL_COLUMNS = ["timestamp", "last_close", "statistic", "delta", "action"]


def with_previous_statistic(periods: DataFrame, keys: list[str], order_col: str,
                            stat_col: str = "statistic", out_col: str = "prev_statistic") -> DataFrame:
    """Add the statistic of the key's previous period present, 0.0 for the first.

    Use on period tables whose length per key is bounded by the calendar (days,
    hours); a window partitioned by key orders one key's periods in one task.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    return periods.withColumn(out_col, F.lag(stat_col, 1, 0.0).over(w))


def with_previous_dense(periods: DataFrame, keys: list[str], index_col: str,
                        stat_col: str = "statistic", out_col: str = "prev_statistic") -> DataFrame:
    """As ``with_previous_statistic`` for periods numbered 0, 1, 2, ... without holes.

    The previous period is then exactly ``index - 1``, found with an equi-join
    that the shuffle spreads by (key, index): a key with millions of periods is
    not sorted in a single task.
    """
    prev = periods.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        (F.col(index_col) + F.lit(1)).alias("_p_next"),
        F.col(stat_col).alias(out_col),
    )
    cond = [periods[k].eqNullSafe(prev[f"_p_{k}"]) for k in keys] + [periods[index_col] == prev["_p_next"]]
    joined = periods.join(prev, cond, "left")
    return joined.drop(*[f"_p_{k}" for k in keys], "_p_next").withColumn(
        out_col, F.coalesce(F.col(out_col), F.lit(0.0))
    )


def with_delta(periods: DataFrame, volume_col: str = "mean_volume", stat_col: str = "statistic",
               prev_col: str = "prev_statistic") -> DataFrame:
    """Keep periods with a non-zero previous statistic and add ``delta``."""
    return periods.filter(F.col(prev_col) != F.lit(0.0)).withColumn(
        "delta", delta(stat_col, prev_col, volume_col)
    )


def classify_deltas(deltas: DataFrame, threshold: float) -> DataFrame:
    """Add ``action`` and drop rows that give no signal (NaN delta, silent band)."""
    return deltas.withColumn("action", classify("delta", threshold)).filter(F.col("action").isNotNull())


def signals_from_periods(periods: DataFrame, keys: list[str], order_col: str, threshold: float,
                         dense: bool = False) -> DataFrame:
    """Signals of a period table with statistic, mean_volume, last_timestamp, last_close.

    Returns keys, ``order_col``, timestamp, last_close, statistic, delta, action.
    """
    if dense:
        with_prev = with_previous_dense(periods, keys, order_col)
    else:
        with_prev = with_previous_statistic(periods, keys, order_col)
    out = classify_deltas(with_delta(with_prev), threshold)
    return out.select(
        *keys,
        order_col,
        F.col("last_timestamp").alias("timestamp"),
        "last_close",
        "statistic",
        "delta",
        "action",
    )
