"""Symbols whose prices move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.plans.curation import HOURLY_CANDLES_SQL, daily_prices, hourly_candles
from tickflow.sources.tables import read_quotes

MIN_SHARED, MIN_CORRELATION = 10, 0.8

#: Symbols of a block; two blocks are compared by one task.
BLOCK_SYMBOLS = 512
#: Columns of a matrix that a task works on at once.
STEP_COLUMNS = 1_024


def daily_returns(prices: DataFrame) -> DataFrame:
    """``symbol, returns`` from ``symbol, trade_day, price``: each symbol's returns as ``(step, change)``.

    A step is the pair of days that a return leads from and to, so returns over
    different gaps are never compared. The lists are bounded by the calendar.
    """
    by_day = Window.partitionBy("symbol").orderBy("trade_day")
    day = F.unix_date("trade_day").cast("long")
    moves = prices.select(
        "symbol", (F.lag(day).over(by_day) * (1 << 32) + day).alias("step"),
        (F.col("price") / F.lag("price").over(by_day) - 1).alias("change")).where("change is not null")
    return moves.groupBy("symbol").agg(F.collect_list("step").alias("steps"), F.collect_list("change").alias("changes"))


def _matrix(rows: pd.DataFrame, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Changes by symbol and step, and where there are any."""
    sizes = [len(s) for s in rows["steps"]]
    row, step = np.repeat(np.arange(len(rows)), sizes), np.concatenate([*rows["steps"], np.zeros(0, np.int64)])
    at = np.minimum(np.searchsorted(steps, step), len(steps) - 1)
    known = steps[at] == step
    changes, there = np.zeros((len(rows), len(steps))), np.zeros((len(rows), len(steps)), bool)
    changes[row[known], at[known]] = np.concatenate([*rows["changes"], np.zeros(0)])[known]
    there[row[known], at[known]] = True
    return changes, there


def _candidates(left: pd.DataFrame, right: pd.DataFrame, steps: np.ndarray, shared: int, least: float) -> np.ndarray:
    """Which pairs can reach the correlation ``least``; rounding may add some but never loses one."""
    n, x, y, xy, xx, yy = np.zeros((6, len(left), len(right)))
    for k in range(0, len(steps), STEP_COLUMNS):
        (a, in_a), (b, in_b) = (_matrix(side, steps[k:k + STEP_COLUMNS]) for side in (left, right))
        in_a, in_b = in_a.astype(float), in_b.astype(float)
        n += in_a @ in_b.T
        x += a @ in_b.T
        y += in_a @ b.T
        xy += a @ b.T
        xx += (a * a) @ in_b.T
        yy += in_a @ (b * b).T
    spread = np.sqrt(np.maximum(n * xx - x * x, 0) * np.maximum(n * yy - y * y, 0))
    return (n >= shared) & (n * xy - x * y >= least * spread - 1e-6 * n * np.sqrt(xx * yy))


def correlated_pairs(returns: DataFrame, blocks: int, shared: int = MIN_SHARED, least: float = MIN_CORRELATION) -> DataFrame:
    """All pairs of symbols with ``shared`` common returns or more, and a correlation of ``least`` or more.

    Symbols are dealt into ``blocks``, and each task compares two blocks by matrix
    products over their common steps. Only pairs that can reach the bound are then
    worked out one by one, and only those that do leave the task. The work grows with
    the square of the number of symbols, not with the number of quotes. Null symbols
    and those with too few returns take no part.
    """
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = returns.where(F.col("symbol").isNotNull() & (F.size("steps") >= shared)).withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        left, right = (rows[rows["block"] == b].reset_index(drop=True) for b in (low, high))
        found = []
        if len(left) and len(right):
            steps, uses = np.unique(np.concatenate(list(rows["steps"])), return_counts=True)
            for i, j in np.argwhere(_candidates(left, right, steps[uses > 1], shared, least)):
                a, b = left["symbol"][i], right["symbol"][j]
                if low == high and a >= b:
                    continue
                _, p, q = np.intersect1d(left["steps"][i], right["steps"][j], assume_unique=True, return_indices=True)
                x, y = left["changes"][i][p], right["changes"][j][q]
                if np.ptp(x) == 0 or np.ptp(y) == 0:
                    continue
                x, y = x - x.mean(), y - y.mean()
                correlation = float(x @ y / np.sqrt((x @ x) * (y @ y)))
                if correlation >= least:
                    found.append((min(a, b), max(a, b), len(x), correlation))
        return pd.DataFrame(found, columns=["symbol_a", "symbol_b", "shared", "correlation"])

    return dealt.groupBy("low", "high").applyInPandas(
        compare, "symbol_a string, symbol_b string, shared long, correlation double")


def similar_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of symbols whose prices move together from day to day, for hedging and for spotting doubled risk."""
    symbols = read_quotes(spark, base_dir).select("symbol").distinct().count()
    return correlated_pairs(daily_returns(daily_prices(hourly_candles(spark, base_dir))), symbols // BLOCK_SYMBOLS + 1)


SIMILAR_SYMBOLS_SQL = f"""
WITH prices AS (
  SELECT symbol, epoch_us(hour_start) // 86400000000 AS day, arg_max(close, hour_start) AS price
  FROM ({HOURLY_CANDLES_SQL}) GROUP BY 1, 2
),
moves AS (
  SELECT symbol, day, lag(day) OVER w AS since, price / lag(price) OVER w - 1 AS change
  FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY day)
),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared,
         CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
  FROM moves a JOIN moves b ON a.day = b.day AND a.since = b.since AND a.symbol < b.symbol GROUP BY 1, 2
)
SELECT * FROM pairs WHERE shared >= {MIN_SHARED} AND correlation >= {MIN_CORRELATION}
"""
