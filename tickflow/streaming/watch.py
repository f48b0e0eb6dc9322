"""Streaming alerts: symbols that fall silent, and price messages that are never summarised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.config import new_work_dir
from tickflow.functions.time import MICROS_PER_DAY, parse_duration, utc_date
from tickflow.operators import messages as msg
from tickflow.plans.messages import PRICE_PATTERN, STATS_TOPIC
from tickflow.plans.monitoring import upper_simple
from tickflow.sources.topics import subscribe_pattern, subscribe_topic
from tickflow.streaming.io import read_batch, read_batches, read_upserted, run_to_end, start, stream_table, upsert_batch, write_batch

SLOT = ["symbol", "day", "slot"]
ALERT_SCHEMA = "day date, symbol string, quiet_since timestamp, back_at timestamp"


def quiet_periods(slots: DataFrame, micros: int) -> DataFrame:
    """``day, symbol, quiet_since, back_at`` wherever a symbol is silent for ``micros`` while others go on quoting.

    ``slots`` hold the first and last event time of each symbol in a slot of that length,
    within which no silence fits.
    """
    back = F.lead("first").over(Window.partitionBy("symbol", "day").orderBy("slot"))
    ends = slots.groupBy("day").agg(F.max("last").alias("feed_end"))
    silence, feed = ((F.unix_micros(c) - F.unix_micros("last")) for c in ("back_at", "feed_end"))
    return (slots.withColumn("back_at", back).join(ends, "day")
            .where((F.col("back_at").isNull() | (silence >= micros)) & (feed >= micros))
            .select("day", "symbol", F.col("last").alias("quiet_since"), "back_at"))


def start_quiet_symbols(quotes: DataFrame, out_dir: str, checkpoint: str, silence: str = "30 minutes",
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep alerts on silent symbols current; quotes may come in any order and however late.

    State holds two times for each symbol and slot of a day. Every micro-batch judges the
    days that it has quotes of anew and replaces their alerts, so a late quote can end,
    split or withdraw one. Nights are never silence: each UTC day stands alone.
    """
    micros = parse_duration(silence)
    slot = F.expr(f"pmod(unix_micros(event_time), {MICROS_PER_DAY}) div {micros}")
    slots = quotes.where("event_time is not null").groupBy(
        upper_simple(F.trim("symbol")).alias("symbol"), utc_date("event_time").alias("day"), slot.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))

    def writes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert_batch(batch, f"{out_dir}/slots", batch_id, SLOT)
        days = read_batch(spark, f"{out_dir}/slots", batch_id).select("day").distinct()
        known = read_upserted(spark, f"{out_dir}/slots", batch.schema, SLOT, batch_id).join(days, "day", "left_semi")
        # A day without alerts leaves an empty row, which withdraws its earlier ones.
        write_batch(days.join(quiet_periods(known, micros), "day", "left"), f"{out_dir}/alerts", batch_id)

    return start(slots.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(writes), trigger)


def read_quiet_symbols(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts that hold now, written by ``start_quiet_symbols``."""
    alerts = read_batches(spark, f"{out_dir}/alerts", spark.createDataFrame([], ALERT_SCHEMA).schema)
    newest = alerts.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return alerts.join(newest, ["day", "batch_id"]).where("quiet_since is not null").select("symbol", "quiet_since", "back_at")


def stream_quiet_symbols(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Symbols that stopped quoting for half an hour while the feed went on, and when they came back."""
    out_dir = out_dir or new_work_dir(spark, "stream_quiet")
    run_to_end([start_quiet_symbols(stream_table(spark, base_dir, "quotes"), out_dir, f"{out_dir}/checkpoint")])
    return read_quiet_symbols(spark, out_dir)


def start_unsummarised(messages: DataFrame, summaries: DataFrame, out_path: str, checkpoint: str, wait: str = "60 seconds",
                       lateness: str = "1 millisecond", trigger: dict | None = None) -> StreamingQuery:
    """Append each good price message after which no summary of its key came within ``wait``.

    Both streams come in order of ``msg_time``, up to ``lateness``, and either may run ahead: a
    message is judged once both have passed the end of its wait. Messages and summaries also meet
    by the stretch of time that they are in, so a busy key's are spread over many tasks.
    """
    micros = parse_duration(wait)
    stretch = F.expr(f"unix_micros(msg_time) div {micros}")
    price = (msg.decode_quotes(subscribe_pattern(messages, PRICE_PATTERN)).withWatermark("msg_time", lateness)
             .dropDuplicates([*msg.POSITION, "msg_time"]).select(*msg.POSITION, F.col("symbol").alias("key"), "msg_time", stretch.alias("stretch")))
    stats = (msg.decode_stats(subscribe_topic(summaries, STATS_TOPIC)).withWatermark("msg_time", lateness)
             .select(F.col("symbol").alias("stats_key"), F.col("msg_time").alias("stats_time"),
                     F.explode(F.array(stretch, stretch - 1)).alias("stats_stretch")))
    in_time = (F.col("stats_time") >= F.col("msg_time")) & (F.col("stats_time") <= F.col("msg_time") + F.expr(f"INTERVAL {micros / 1e6} SECONDS"))
    same = F.col("key").eqNullSafe(F.col("stats_key")) & (F.col("stretch") == F.col("stats_stretch"))
    lost = price.join(stats, same & in_time, "leftOuter").where("stats_time is null").select(*msg.POSITION, "key", "msg_time")
    return start(lost.writeStream.format("parquet").outputMode("append").option("path", out_path)
                 .option("checkpointLocation", checkpoint), trigger)


def read_unsummarised(spark: SparkSession, out_path: str) -> DataFrame:
    """Messages reported by ``start_unsummarised``."""
    return spark.read.schema("topic string, partition int, offset long, key string, msg_time timestamp").parquet(out_path)
