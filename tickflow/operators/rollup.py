"""Roll summaries up into periods and compute the volume-times-price statistic.

Each summary counts once in its period, whatever its quote count: the means
of a period are unweighted means of the summaries' means. The period's last
timestamp and close come from its latest summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.signal_math import AS_WRITTEN, CORRECTED, FORMULAS, statistic

ROLLUP_COLUMNS = [
    "m",
    "mean_high",
    "mean_low",
    "mean_open",
    "mean_close",
    "mean_volume",
    "statistic",
    "last_timestamp",
    "last_close",
]


def rollup_summaries(summaries: DataFrame, keys: list[str], last_by, formula: str = CORRECTED) -> DataFrame:
    """Per ``keys``: count, unweighted means of the summary means, statistic, last values.

    ``summaries`` has mean_high, mean_low, mean_open, mean_close, mean_volume,
    last_timestamp and last_close. ``last_by`` (name or Column) orders the
    summaries within a period. With ``formula='as_written'`` the open and
    volume means are the mean of highs and the close mean is the mean of lows,
    so only highs and lows reach the statistic.
    """
    if formula not in FORMULAS:
        raise ValueError(f"formula must be one of {FORMULAS}")
    order = F.col(last_by) if isinstance(last_by, str) else last_by
    agg = summaries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"),
        F.avg("mean_high").alias("mean_high"),
        F.avg("mean_low").alias("mean_low"),
        F.avg("mean_open").alias("_avg_open"),
        F.avg("mean_close").alias("_avg_close"),
        F.avg("mean_volume").alias("_avg_volume"),
        F.max_by(F.struct("last_timestamp", "last_close"), order).alias("_last"),
    )
    if formula == AS_WRITTEN:
        o, c, v = F.col("mean_high"), F.col("mean_low"), F.col("mean_high")
    else:
        o, c, v = F.col("_avg_open"), F.col("_avg_close"), F.col("_avg_volume")
    return agg.select(
        *keys,
        "m",
        "mean_high",
        "mean_low",
        o.alias("mean_open"),
        c.alias("mean_close"),
        v.alias("mean_volume"),
        statistic("mean_high", "mean_low", o, c, v).alias("statistic"),
        F.col("_last.last_timestamp").alias("last_timestamp"),
        F.col("_last.last_close").alias("last_close"),
    )
