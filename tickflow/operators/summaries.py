"""Quote summaries: count, price means, truncated mean volume, last quote.

One ``groupBy().agg()`` computes everything in a single pass with map-side
partial aggregation, so a symbol holding a large share of the rows is
combined within each input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numbers import truncated_mean, truncated_volume

SUMMARY_COLUMNS = [
    "n",
    "mean_open",
    "mean_high",
    "mean_low",
    "mean_close",
    "mean_volume",
    "last_timestamp",
    "last_close",
]


def summarize_quotes(quotes: DataFrame, keys: list[str], last_by) -> DataFrame:
    """Summarise typed quotes per ``keys`` (column names).

    ``quotes`` needs timestamp, open, high, low, close and volume. ``last_by``
    is the arrival order (a column name or a Column, e.g. a struct of several
    columns); the last quote is the one with its greatest value, not the one
    with the latest timestamp. ``mean_volume`` truncates every volume toward
    zero, sums them and divides by the count as whole numbers; it is 0 if the
    sum doesn't fit in 64 bits, so extreme volumes can't stop a job.
    """
    order = F.col(last_by) if isinstance(last_by, str) else last_by
    agg = quotes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("open").alias("mean_open"),
        F.avg("high").alias("mean_high"),
        F.avg("low").alias("mean_low"),
        F.avg("close").alias("mean_close"),
        F.try_sum(truncated_volume("volume")).alias("_volume_total"),
        F.max_by(
            F.struct(F.col("timestamp").alias("last_timestamp"), F.col("close").alias("last_close")),
            order,
        ).alias("_last"),
    )
    return agg.select(
        *keys,
        "n",
        "mean_open",
        "mean_high",
        "mean_low",
        "mean_close",
        truncated_mean("_volume_total", "n").alias("mean_volume"),
        F.col("_last.last_timestamp").alias("last_timestamp"),
        F.col("_last.last_close").alias("last_close"),
    )


def partition_stats_as_written(decoded: DataFrame, batch_col: str = "batch_start") -> DataFrame:
    """Stage-two summaries in the per-partition form.

    One row per batch, topic and partition holding messages: every sum is
    divided by the number of good messages in the *whole batch*, not in the
    partition, and the row is keyed by the symbol of the partition's
    largest-offset message, whatever symbols the partition mixes. The batch
    count is a window sum over the batch's few aggregated rows.
    """
    per_partition = decoded.groupBy(batch_col, "topic", "partition").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("open").alias("_open"),
        F.sum("high").alias("_high"),
        F.sum("low").alias("_low"),
        F.sum("close").alias("_close"),
        F.try_sum(truncated_volume("volume")).alias("_volume_total"),
        F.max_by(
            F.struct(
                F.col("symbol"),
                F.col("timestamp").alias("last_timestamp"),
                F.col("close").alias("last_close"),
            ),
            "offset",
        ).alias("_last"),
    )
    counted = per_partition.withColumn("_batch_n", F.sum("_n").over(Window.partitionBy(batch_col)))
    return counted.select(
        batch_col,
        "topic",
        "partition",
        F.col("_last.symbol").alias("symbol"),
        (F.col("_open") / F.col("_batch_n")).alias("mean_open"),
        (F.col("_high") / F.col("_batch_n")).alias("mean_high"),
        (F.col("_low") / F.col("_batch_n")).alias("mean_low"),
        (F.col("_close") / F.col("_batch_n")).alias("mean_close"),
        truncated_mean("_volume_total", "_batch_n").alias("mean_volume"),
        F.col("_last.last_timestamp").alias("last_timestamp"),
        F.col("_last.last_close").alias("last_close"),
    )

