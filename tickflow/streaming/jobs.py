"""Streaming jobs: dedupe, summaries, upserts, topic landing, ingestion and signals.

Each ``start_*`` function wires a streaming DataFrame to its sinks and
starts the query (or queries) with the given trigger; the default trigger
processes all available data and stops, the incremental-batch pattern. Each
``stream_*`` function runs a job over one of the quote tables read as a
stream and returns the job's resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.config import new_work_dir
from tickflow.functions.signal_math import CORRECTED, signal_line
from tickflow.functions.time import floor_time, hour_start, parse_duration
from tickflow.operators import messages as msg
from tickflow.operators.ordering import max_before
from tickflow.operators.rollup import rollup_summaries
from tickflow.operators.signals import classify_deltas, with_delta
from tickflow.operators.summaries import summarize_quotes
from tickflow.plans.curation import candles, clean_quotes, judge_quotes
from tickflow.plans.flagship import stat_messages_of
from tickflow.plans.ingest import ingest_lines
from tickflow.plans.messages import ARRIVAL, PRICE_PATTERN, STAGE_THREE_THRESHOLD, STATS_ORDER, STATS_TOPIC
from tickflow.plans.monitoring import LATE_AFTER_SECONDS, flag_late
from tickflow.sources.topics import published, subscribe_pattern, subscribe_topic
from tickflow.streaming.io import (
    read_batch,
    read_batches,
    read_upserted,
    run_to_end,
    start,
    stream_table,
    upsert_batch,
    wait_for,
    write_batch,
)
from tickflow.streaming.state import with_previous_in_state

POSITION = ["topic", "partition", "offset"]
HOURLY_SCHEMA = (
    "symbol string, hour_start timestamp, n long, mean_open double, mean_high double, mean_low double, "
    "mean_close double, mean_volume double, last_timestamp string, last_close double"
)
SIGNAL_SCHEMA = (
    "symbol string, period timestamp, timestamp string, last_close double, statistic double, "
    "delta double, action string"
)


PERIOD_SCHEMA = (
    "symbol string, period timestamp, mean_high double, mean_low double, mean_open double, mean_close double, "
    "mean_volume double, statistic double, last_timestamp string, last_close double"
)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# --------------------------------------------------------------------------
# Deduplication of a message log
# --------------------------------------------------------------------------

def start_dedupe(messages: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                 watermark: str | None = None) -> StreamingQuery:
    """Append each log position once, when its first copy arrives.

    Without ``watermark`` every position seen is remembered (exact for any
    arrival order; keep the state in RocksDB). With a ``watermark`` on
    ``msg_time`` the remembered positions are bounded: copies share their
    ``msg_time``, so a copy arriving within the watermark delay is dropped.
    """
    if watermark:
        deduped = messages.withWatermark("msg_time", watermark).dropDuplicatesWithinWatermark(POSITION)
    else:
        deduped = messages.dropDuplicates(POSITION)
    writer = (deduped.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, trigger)


def stream_dedupe_quote_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price log read as a stream with redelivered copies dropped; the landed table."""
    out_dir = out_dir or new_work_dir(spark, "stream_dedupe")
    q = start_dedupe(stream_table(spark, base_dir, "quote_messages"), f"{out_dir}/messages", f"{out_dir}/checkpoint")
    run_to_end([q])
    return spark.read.schema(schemas.ENVELOPE).parquet(f"{out_dir}/messages")


# --------------------------------------------------------------------------
# Hourly summaries: continuously updated, or emitted once per closed hour
# --------------------------------------------------------------------------

def hourly_updates(quotes: DataFrame) -> DataFrame:
    """Streaming hourly summaries per symbol (no watermark: late quotes still update their hour)."""
    timed = quotes.filter(F.col("event_time").isNotNull()).withColumn("hour_start", hour_start("event_time"))
    return summarize_quotes(timed, ["symbol", "hour_start"], "seq")


def start_hourly_upserts(quotes: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Upsert every changed (symbol, hour) into a summary table (an upsert log read by key)."""
    writer = (hourly_updates(quotes).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda b, i: upsert_batch(b, table_path, i, ["symbol", "hour_start"])))
    return start(writer, trigger)


def stream_hourly_quote_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly summaries maintained from the quote stream; the current summary table."""
    out_dir = out_dir or new_work_dir(spark, "stream_hourly")
    q = start_hourly_upserts(stream_table(spark, base_dir, "quotes"), f"{out_dir}/hourly", f"{out_dir}/checkpoint")
    run_to_end([q])
    return read_upserted(spark, f"{out_dir}/hourly", _schema(spark, HOURLY_SCHEMA), ["symbol", "hour_start"])


def hourly_closed(quotes: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Hourly summaries emitted once per hour, after the watermark passes its end.

    Quotes later than ``lateness`` behind the latest event time are dropped;
    state holds only hours that are still open.
    """
    timed = quotes.filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    windowed = timed.withColumn("_w", F.window("event_time", "1 hour"))
    stats = summarize_quotes(windowed, ["symbol", "_w"], "seq")
    return stats.select("symbol", F.col("_w.start").alias("hour_start"), *stats.columns[2:])


def start_hourly_closed(quotes: DataFrame, out_path: str, checkpoint: str, lateness: str = "1 hour",
                        trigger: dict | None = None) -> StreamingQuery:
    """Append each closed hourly summary once to the Parquet folder ``out_path``."""
    writer = (hourly_closed(quotes, lateness).writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def stream_hourly_quote_stats_watermarked(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                          lateness: str = "1 hour") -> DataFrame:
    """Closed hourly summaries of the quote stream under a lateness watermark; the emitted rows."""
    out_dir = out_dir or new_work_dir(spark, "stream_hourly_closed")
    q = start_hourly_closed(stream_table(spark, base_dir, "quotes"), f"{out_dir}/hourly",
                            f"{out_dir}/checkpoint", lateness)
    run_to_end([q])
    return spark.read.schema(_schema(spark, HOURLY_SCHEMA)).parquet(f"{out_dir}/hourly")


# --------------------------------------------------------------------------
# Hourly candles of clean quotes
# --------------------------------------------------------------------------

CANDLE_SCHEMA = ("symbol string, hour_start timestamp, open double, high double, low double, close double, volume double, "
                 "vwap double, quotes long")


def start_candle_upserts(quotes: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly candles of clean quotes current in ``<out_dir>/candles``; quotes may come in any order.

    Clean quotes are kept in ``<out_dir>/quotes``, in a folder for each hour. A micro-batch
    reads the hours again that it has quotes of, so copies are recognised however far
    apart they come, and replaces the candles of symbols that changed. A repeated
    micro-batch replaces its own output.
    """
    def writes(batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, f"{out_dir}/quotes"
        fresh = clean_quotes(judge_quotes(batch)).withColumn("hour", F.unix_seconds(hour_start("event_time")))
        write_batch(fresh.hint("rebalance", "hour"), table, batch_id, ["hour"])
        known = read_batches(spark, table, fresh.schema).where(F.col("batch_id") <= batch_id)
        found = known.where(F.col("batch_id") == batch_id).select("hour").distinct().collect()
        hours = [r["hour"] for r in found]  # few, and they name the folders to read
        # Kept quotes have their times already, so the texts are neither read nor shuffled again.
        again = judge_quotes(known.where(F.col("hour").isin(hours)).withColumns({
            "timestamp": F.lit(None).cast("string"), "hour_start": F.timestamp_seconds("hour")})).drop("timestamp")
        changed = again.where(F.col("batch_id") == batch_id).select("symbol", "hour_start").distinct()
        again = again.join(changed, ["symbol", "hour_start"], "left_semi")
        upsert_batch(candles(clean_quotes(again, ("hour_start",))), f"{out_dir}/candles", batch_id, ["symbol", "hour_start"])

    return start(quotes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writes), trigger)


def read_candles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current candles written by ``start_candle_upserts``."""
    return read_upserted(spark, f"{out_dir}/candles", _schema(spark, CANDLE_SCHEMA), ["symbol", "hour_start"])


def stream_hourly_candles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly candles of clean quotes maintained from the quote stream; the current table."""
    out_dir = out_dir or new_work_dir(spark, "stream_candles")
    run_to_end([start_candle_upserts(stream_table(spark, base_dir, "quotes"), out_dir, f"{out_dir}/checkpoint")])
    return read_candles(spark, out_dir)


# --------------------------------------------------------------------------
# Latest quote per symbol
# --------------------------------------------------------------------------

LATEST_SCHEMA = "symbol string, seq long, timestamp string, event_time timestamp, close double, volume double"


def start_latest_quote_upserts(quotes: DataFrame, table_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep, per symbol, the quote with the largest ``seq`` seen so far (upsert by symbol)."""
    latest = quotes.groupBy("symbol").agg(
        F.max_by(F.struct("seq", "timestamp", "event_time", "close", "volume"), "seq").alias("_q")
    ).select("symbol", "_q.seq", "_q.timestamp", "_q.event_time", "_q.close", "_q.volume")
    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda b, i: upsert_batch(b, table_path, i, ["symbol"])))
    return start(writer, trigger)


def stream_latest_quote_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest-arrived quote per symbol, upserted from the quote stream; the current table."""
    out_dir = out_dir or new_work_dir(spark, "stream_latest")
    q = start_latest_quote_upserts(stream_table(spark, base_dir, "quotes"), f"{out_dir}/latest",
                                   f"{out_dir}/checkpoint")
    run_to_end([q])
    return read_upserted(spark, f"{out_dir}/latest", _schema(spark, LATEST_SCHEMA), ["symbol"])


# --------------------------------------------------------------------------
# Late quotes
# --------------------------------------------------------------------------

LATE_SCHEMA = "seq long, symbol string, event_time timestamp, reached timestamp, lateness_seconds double"


def start_late_quotes(quotes: DataFrame, out_dir: str, checkpoint: str,
                      late_after_seconds: float = LATE_AFTER_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Flag each quote far behind the event time that its symbol had reached; a stream in ``seq`` order.

    Each micro-batch writes its flags to ``<out_dir>/late`` and every symbol's
    reached time to ``<out_dir>/reached``, which the next one starts from. A repeated
    micro-batch starts from the same times and replaces its own output. Rows of one
    micro-batch may come in any order, and a busy symbol is spread over many tasks.
    """
    def writes(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reached = f"{out_dir}/reached"
        known = read_batch(spark, reached, batch_id - 1) if batch_id else spark.createDataFrame(
            [], "symbol string, known timestamp")
        before = max_before(batch, ["symbol"], "event_time", "seq", out_col="_before").join(known, "symbol", "left")
        late = flag_late(before.withColumn("reached", F.greatest("_before", "known")), late_after_seconds)
        write_batch(late, f"{out_dir}/late", batch_id)
        times = known.union(batch.groupBy("symbol").agg(F.max("event_time")))
        write_batch(times.groupBy("symbol").agg(F.max("known").alias("known")), reached, batch_id)

    timed = quotes.where("event_time is not null").select("seq", "symbol", "event_time")
    return start(timed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writes), trigger)


def read_late_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Flags written by ``start_late_quotes``."""
    return read_batches(spark, f"{out_dir}/late", _schema(spark, LATE_SCHEMA)).drop("batch_id")


def stream_late_quotes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Late quotes of the quote stream; all flags so far."""
    out_dir = out_dir or new_work_dir(spark, "stream_late")
    run_to_end([start_late_quotes(stream_table(spark, base_dir, "quotes"), out_dir, f"{out_dir}/checkpoint")])
    return read_late_quotes(spark, out_dir)


# --------------------------------------------------------------------------
# Topic landing
# --------------------------------------------------------------------------

def start_topic_landing(messages: DataFrame, out_path: str, checkpoint: str, pattern: str = PRICE_PATTERN,
                        trigger: dict | None = None) -> StreamingQuery:
    """Land the raw envelopes of every topic matching ``pattern`` (whole name, any case), a folder per topic."""
    writer = (subscribe_pattern(messages, pattern).writeStream.format("parquet").outputMode("append")
              .partitionBy("topic").option("path", out_path).option("checkpointLocation", checkpoint))
    return start(writer, trigger)


def read_landed(spark: SparkSession, out_path: str) -> DataFrame:
    """Envelopes landed by ``start_topic_landing``."""
    return spark.read.schema(schemas.ENVELOPE).parquet(out_path).select(*schemas.ENVELOPE.fieldNames())


def stream_topic_pattern_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  pattern: str = PRICE_PATTERN) -> DataFrame:
    """Price-topic envelopes landed from the message stream; the landed rows."""
    out_dir = out_dir or new_work_dir(spark, "stream_topics")
    q = start_topic_landing(stream_table(spark, base_dir, "quote_messages"), f"{out_dir}/landed",
                            f"{out_dir}/checkpoint", pattern)
    run_to_end([q])
    return read_landed(spark, f"{out_dir}/landed")


# --------------------------------------------------------------------------
# CSV ingestion
# --------------------------------------------------------------------------

INGESTED_SCHEMA = "file_id long, line_no int, key string, topic string, value string"
REJECT_SCHEMA = "file_id long, line_no int, line string, reason string"


def start_ingest(lines: DataFrame, files: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Validate streamed file lines against the static upload table; publish and quarantine.

    Per micro-batch: accepted messages to ``<out_dir>/messages`` (partitioned
    by topic, keyed by symbol) and rejects to ``<out_dir>/rejects``, both in
    a folder named after the batch id, so a replayed batch rewrites its own
    output and nothing is emitted twice.
    """
    joined = lines.join(files.select("file_id", "symbol", "topic", "received_at"), "file_id")

    def writes(batch: DataFrame, batch_id: int) -> None:
        messages, rejects = ingest_lines(batch)
        write_batch(messages, f"{out_dir}/messages", batch_id, ["topic"])
        write_batch(rejects, f"{out_dir}/rejects", batch_id)

    writer = joined.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writes)
    return start(writer, trigger)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted messages written by ``start_ingest``."""
    return read_batches(spark, f"{out_dir}/messages", _schema(spark, INGESTED_SCHEMA)).drop("batch_id")


def read_ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines written by ``start_ingest``."""
    return read_batches(spark, f"{out_dir}/rejects", _schema(spark, REJECT_SCHEMA)).drop("batch_id")


# --------------------------------------------------------------------------
# Stage two: 5-second summaries of the price topics
# --------------------------------------------------------------------------

SUMMARY_SCHEMA = (
    "symbol string, batch_start timestamp, n long, mean_open double, mean_high double, mean_low double, "
    "mean_close double, mean_volume double, last_timestamp string, last_close double"
)


def start_summarize(messages: DataFrame, out_dir: str, checkpoint_dir: str, pattern: str = PRICE_PATTERN,
                    batch: str = "5 seconds", out_topic: str = STATS_TOPIC, lateness: str = "1 minute",
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Stage two as three queries: the summary table, the published summaries and the bad-message quarantine.

    Table: each changed (symbol, batch) row is upserted into ``<out_dir>/summaries``,
    however late its message; a copy of a message arriving in a later micro-batch is
    recognised by its log position and not counted again. Publication: each batch
    goes out as one stats message to ``<out_dir>/topics`` (keyed by symbol), once no
    message less than ``lateness`` behind the newest one can change it; later ones
    change only the table.
    """
    subscribed = subscribe_pattern(messages, pattern)
    decoded = msg.decode_quotes(subscribed)
    keyed = decoded.dropDuplicates(POSITION).withColumn("batch_start", floor_time("msg_time", parse_duration(batch)))
    summaries = summarize_quotes(keyed, ["symbol", "batch_start"], F.struct(*ARRIVAL))
    table = start(summaries.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint_dir}/summaries")
                  .foreachBatch(lambda b, i: upsert_batch(b, f"{out_dir}/summaries", i, ["symbol", "batch_start"])), trigger)

    timed = decoded.withWatermark("msg_time", lateness).dropDuplicates([*POSITION, "msg_time"])
    closed = summarize_quotes(timed.withColumn("_w", F.window("msg_time", batch)), ["symbol", "_w"], F.struct(*ARRIVAL))

    def publish(rows: DataFrame, batch_id: int) -> None:
        # Written first, as positions need the rows twice and the state may be read only once.
        write_batch(stat_messages_of(rows.withColumn("batch_start", F.col("_w.start")), "batch_start"),
                    f"{out_dir}/closed", batch_id)
        stats = read_batch(rows.sparkSession, f"{out_dir}/closed", batch_id).withColumn("hour", hour_start("batch_start"))
        envelopes = published(stats, ["hour"], ["batch_start", "key"], out_topic, batch_id)
        write_batch(envelopes, f"{out_dir}/topics", batch_id, ["topic"])

    publication = start(closed.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint_dir}/topics")
                      .foreachBatch(publish), trigger)
    rejects = msg.bad_quote_messages(subscribed).dropDuplicates(POSITION)
    quarantine = start(rejects.writeStream.format("parquet").outputMode("append")
                       .option("path", f"{out_dir}/rejects")
                       .option("checkpointLocation", f"{checkpoint_dir}/rejects"), trigger)
    return [table, publication, quarantine]


def stream_summarize_quote_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage two over the price-topic stream; the current summary per symbol and 5-second batch."""
    out_dir = out_dir or new_work_dir(spark, "stream_summaries")
    qs = start_summarize(stream_table(spark, base_dir, "quote_messages"), out_dir, f"{out_dir}/checkpoints")
    run_to_end(qs)
    return read_upserted(spark, f"{out_dir}/summaries", _schema(spark, SUMMARY_SCHEMA), ["symbol", "batch_start"])


def start_micro_batch_stats(messages: DataFrame, out_dir: str, checkpoint: str, pattern: str = PRICE_PATTERN,
                            trigger: dict | None = None) -> StreamingQuery:
    """Summarise each micro-batch of the price stream on its own, per symbol.

    Every trigger interval's messages form one batch, whatever their times,
    as in a processing-time pipeline; ``batch_id`` numbers the batches. A batch
    may be one small file, which one task reads, so its messages are dealt to all
    cores before they are decoded.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    dealt = subscribe_pattern(messages, pattern).repartition(cores, *POSITION)
    decoded = msg.decode_quotes(dealt)

    def writes(b: DataFrame, batch_id: int) -> None:
        stats = summarize_quotes(b, ["symbol"], F.struct(*ARRIVAL))
        write_batch(stats, f"{out_dir}/stats", batch_id)

    writer = decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writes)
    return start(writer, trigger)


MICRO_BATCH_SCHEMA = (
    "symbol string, n long, mean_open double, mean_high double, mean_low double, mean_close double, "
    "mean_volume double, last_timestamp string, last_close double"
)


def read_micro_batch_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-micro-batch summaries written by ``start_micro_batch_stats``, with ``batch_id``."""
    rows = read_batches(spark, f"{out_dir}/stats", _schema(spark, MICRO_BATCH_SCHEMA))
    return rows.select("batch_id", *[c for c in rows.columns if c != "batch_id"])


def micro_batch_stats_processing_time(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summaries of each micro-batch of the price stream, one landed file at a time."""
    out_dir = out_dir or new_work_dir(spark, "micro_batches")
    run_to_end([start_micro_batch_stats(stream_table(spark, base_dir, "quote_messages", 1), out_dir,
                                        f"{out_dir}/checkpoint")])
    return read_micro_batch_stats(spark, out_dir)


# --------------------------------------------------------------------------
# Stage three: stats messages to signals, with per-symbol state
# --------------------------------------------------------------------------

def closed_periods(summaries: DataFrame, time_col: str, period: str, order, formula: str) -> DataFrame:
    """Roll a stream of summaries up per symbol and ``period``, once the watermark on ``time_col`` passes its end."""
    rollup = rollup_summaries(summaries.withColumn("_w", F.window(time_col, period)), ["symbol", "_w"], order, formula)
    return rollup.select("symbol", F.col("_w.start").alias("period"),
                         *[c for c in rollup.columns if c not in ("symbol", "_w")])


def start_period_signals(spark: SparkSession, periods_path: str, out_dir: str, checkpoint: str, threshold: float,
                         trigger: dict | None = None) -> StreamingQuery:
    """Compare each closed period under ``periods_path`` with the symbol's previous one; signals and text lines."""
    schema = _schema(spark, PERIOD_SCHEMA)
    periods = with_previous_in_state(spark.readStream.schema(schema).parquet(periods_path), "period")
    signals = classify_deltas(with_delta(periods), threshold).select(
        "symbol", "period", F.col("last_timestamp").alias("timestamp"), "last_close", "statistic", "delta", "action")

    def writes(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/signals", batch_id)
        b = read_batch(batch.sparkSession, f"{out_dir}/signals", batch_id)
        lines = b.select(signal_line("timestamp", "symbol", "last_close", "delta", "action").alias("line"))
        lines.write.mode("overwrite").text(f"{out_dir}/lines/batch_id={int(batch_id)}")

    return start(signals.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                 .foreachBatch(writes), trigger)


def start_stat_signals(messages: DataFrame, out_dir: str, checkpoint: str, topic: str = STATS_TOPIC,
                       threshold: float = STAGE_THREE_THRESHOLD, period: str = "1 hour", formula: str = CORRECTED,
                       lateness: str = "1 millisecond", trigger: dict | None = None) -> list[StreamingQuery]:
    """Stage three: signals to ``<out_dir>/signals`` and text lines to ``<out_dir>/lines``; rejects quarantined.

    One query removes redelivered copies and rolls the topic's summaries up per
    symbol and broker-time period; a second one compares closed periods. A message
    may arrive up to ``lateness`` behind the newest one; the default admits
    messages of equal times in any order.
    """
    spark = messages.sparkSession
    subscribed = subscribe_topic(messages, topic)
    stats = msg.decode_stats(subscribed).withWatermark("msg_time", lateness).dropDuplicates([*POSITION, "msg_time"])
    periods = closed_periods(stats, "msg_time", period, F.struct(*STATS_ORDER), formula)
    q1 = start(periods.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/periods")
               .option("checkpointLocation", f"{checkpoint}/periods"), trigger)
    wait_for(q1, trigger)
    q2 = start_period_signals(spark, f"{out_dir}/periods", out_dir, f"{checkpoint}/signals", threshold, trigger)
    rejects = msg.bad_stat_messages(subscribed).dropDuplicates(POSITION)
    q3 = start(rejects.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/rejects")
               .option("checkpointLocation", f"{checkpoint}/rejects"), trigger)
    return [q1, q2, q3]


def read_signals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Signals written by ``start_stat_signals``."""
    return read_batches(spark, f"{out_dir}/signals", _schema(spark, SIGNAL_SCHEMA)).drop("batch_id")


# --------------------------------------------------------------------------
# The flagship as a stream: closed hours, then per-symbol daily state
# --------------------------------------------------------------------------

def start_quotes_to_signals(quotes: DataFrame, spark: SparkSession, out_dir: str, threshold: float = 0.05,
                            lateness: str = "1 hour", formula: str = CORRECTED,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """The flagship as chained queries: closed hourly summaries, closed days of those, daily signals with state."""
    checkpoints = f"{out_dir}/checkpoints"
    q1 = start_hourly_closed(quotes, f"{out_dir}/hourly", f"{checkpoints}/hourly", lateness, trigger)
    wait_for(q1, trigger)
    hours = spark.readStream.schema(_schema(spark, HOURLY_SCHEMA)).parquet(f"{out_dir}/hourly")
    days = closed_periods(hours.withWatermark("hour_start", "0 seconds"), "hour_start", "1 day", "hour_start", formula)
    q2 = start(days.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/daily")
               .option("checkpointLocation", f"{checkpoints}/daily"), trigger)
    wait_for(q2, trigger)
    return [q1, q2, start_period_signals(spark, f"{out_dir}/daily", out_dir, f"{checkpoints}/signals", threshold, trigger)]


def stream_quotes_to_signals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship over the quote stream (event-time hours, 1-hour lateness, per-symbol state); signals so far."""
    out_dir = out_dir or new_work_dir(spark, "stream_flagship")
    qs = start_quotes_to_signals(stream_table(spark, base_dir, "quotes"), spark, out_dir)
    run_to_end(qs)
    return read_daily_signals(spark, out_dir)


def read_daily_signals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Signals written by ``start_quotes_to_signals``."""
    signals = read_signals(spark, out_dir).withColumnRenamed("period", "trade_day")
    return signals.withColumn("trade_day", F.to_date("trade_day"))
