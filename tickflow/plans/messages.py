"""Jobs over the two message logs: the price topics and the stats topics.

Stage two of the pipeline reads quote messages from every topic whose whole
name matches a case-insensitive pattern, summarises them per symbol in
5-second batches of broker time and publishes the summaries as stats
messages. Stage three reads one stats topic by exact name, rolls the
summaries up per symbol and hour and emits signals. Bad messages (invalid
JSON, a member missing or null) are quarantined with ``reason = 'bad_message'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.functions.signal_math import AS_WRITTEN, CORRECTED, signal_line
from tickflow.functions.time import floor_time, hour_start, parse_duration
from tickflow.operators import messages as msg
from tickflow.operators.rollup import rollup_summaries
from tickflow.operators.signals import signals_from_periods
from tickflow.operators.summaries import partition_stats_as_written as _partition_stats
from tickflow.operators.summaries import summarize_quotes
from tickflow.plans.flagship import signal_lines, stat_messages_of
from tickflow.plans.ingest import lenient_sql
from tickflow.sources.sinks import write_and_reload, write_table, write_text_lines
from tickflow.sources.tables import read_quote_messages, read_stat_messages
from tickflow.sources.topics import subscribe_pattern, subscribe_topic, write_topic_folder

PRICE_PATTERN = "prices"
STATS_TOPIC = "stats"
STAGE_THREE_THRESHOLD = 0.5
MERGED_LABEL = "QQZX"


# --------------------------------------------------------------------------
# Decoding and quarantine
# --------------------------------------------------------------------------

def decode_quote_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct good price message (all topics) as a typed quote."""
    return msg.decode_quotes(read_quote_messages(spark, base_dir)).distinct()


def _json_good_sql(members) -> str:
    checks = " AND ".join(f"json_type(j, '$.\"{m}\"') IS NOT NULL AND json_type(j, '$.\"{m}\"') <> 'NULL'" for m in members)
    return f"(j IS NOT NULL AND json_type(j) = 'OBJECT' AND {checks})"


_QUOTE_GOOD = _json_good_sql(["timestamp", "open", "high", "low", "close", "volume"])


def _member_text(m: str) -> str:
    return f"json_extract_string(j, '$.\"{m}\"')"


def _decoded_quotes_cte(where: str = "") -> str:
    """Reference SQL: distinct messages, parsed; ``d`` holds the good ones as typed quotes."""
    return f"""
WITH m AS (SELECT DISTINCT * FROM quote_messages {where}),
p AS (SELECT *, try_cast(value AS JSON) AS j FROM m),
g AS (SELECT * FROM p WHERE {_QUOTE_GOOD}),
d AS (
  SELECT topic, partition, "offset", key AS symbol, msg_time, {_member_text('timestamp')} AS timestamp,
         {lenient_sql(_member_text('open'))} AS open, {lenient_sql(_member_text('high'))} AS high,
         {lenient_sql(_member_text('low'))} AS low, {lenient_sql(_member_text('close'))} AS close,
         {lenient_sql(_member_text('volume'))} AS volume
  FROM g
)"""


_DECODED_QUOTES_CTE = _decoded_quotes_cte()
_PRICE_TOPICS = "WHERE regexp_full_match(topic, '(?i)prices')"

DECODE_QUOTE_MESSAGES_SQL = _DECODED_QUOTES_CTE + "\nSELECT * FROM d\n"


def quote_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct price messages that cannot be decoded, with ``reason = 'bad_message'``."""
    return msg.bad_quote_messages(read_quote_messages(spark, base_dir)).distinct()


QUOTE_MESSAGE_REJECTS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM quote_messages),
p AS (SELECT *, try_cast(value AS JSON) AS j FROM m)
SELECT topic, partition, "offset", key, value, 'bad_message' AS reason
FROM p WHERE NOT coalesce({_QUOTE_GOOD}, false)
"""

_STATS_MEMBERS = ["lastTimestamp", "meanHigh", "meanLow", "meanOpen", "meanClose", "meanVolume", "lastClose"]
_STATS_GOOD = _json_good_sql(_STATS_MEMBERS)


def decode_stat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct good stats message (all topics) as a typed summary."""
    return msg.decode_stats(read_stat_messages(spark, base_dir)).distinct()


def _decoded_stats_cte(where: str = "") -> str:
    return f"""
WITH m AS (SELECT DISTINCT * FROM stat_messages {where}),
p AS (SELECT *, try_cast(value AS JSON) AS j FROM m),
g AS (SELECT * FROM p WHERE {_STATS_GOOD}),
d AS (
  SELECT topic, partition, "offset", key AS symbol, msg_time,
         {_member_text('lastTimestamp')} AS last_timestamp,
         {lenient_sql(_member_text('meanHigh'))} AS mean_high, {lenient_sql(_member_text('meanLow'))} AS mean_low,
         {lenient_sql(_member_text('meanOpen'))} AS mean_open, {lenient_sql(_member_text('meanClose'))} AS mean_close,
         {lenient_sql(_member_text('meanVolume'))} AS mean_volume, {lenient_sql(_member_text('lastClose'))} AS last_close
  FROM g
)"""


DECODE_STAT_MESSAGES_SQL = _decoded_stats_cte() + "\nSELECT * FROM d\n"


def stat_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stats messages that cannot be decoded (the null-keyed zero summaries included)."""
    return msg.bad_stat_messages(read_stat_messages(spark, base_dir)).distinct()


STAT_MESSAGE_REJECTS_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM stat_messages),
p AS (SELECT *, try_cast(value AS JSON) AS j FROM m)
SELECT topic, partition, "offset", key, value, 'bad_message' AS reason
FROM p WHERE NOT coalesce({_STATS_GOOD}, false)
"""


# --------------------------------------------------------------------------
# Subscription, deduplication, positions
# --------------------------------------------------------------------------

def subscribe_price_topics(spark: SparkSession, base_dir: str, pattern: str = PRICE_PATTERN) -> DataFrame:
    """Rows of every price topic whose whole name matches ``pattern`` ignoring case."""
    return subscribe_pattern(read_quote_messages(spark, base_dir), pattern)


SUBSCRIBE_PRICE_TOPICS_SQL = """
SELECT * FROM quote_messages WHERE regexp_full_match(topic, '(?i)prices')
"""


def dedupe_quote_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price log with redelivered copies removed, written to a table and returned."""
    out_dir = out_dir or new_work_dir(spark, "dedupe_quote_messages")
    deduped = msg.dedupe_positions(read_quote_messages(spark, base_dir))
    return write_and_reload(spark, deduped, f"{out_dir}/messages")


DEDUPE_QUOTE_MESSAGES_SQL = "SELECT DISTINCT * FROM quote_messages"


def topic_partition_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, topic and partition of both logs: counts, offsets seen, resume position."""
    q = msg.log_positions(read_quote_messages(spark, base_dir)).withColumn("source", F.lit("quote_messages"))
    s = msg.log_positions(read_stat_messages(spark, base_dir)).withColumn("source", F.lit("stat_messages"))
    cols = ["source", "topic", "partition", "rows", "messages", "redelivered", "min_offset",
            "max_offset", "next_offset", "first_time", "last_time"]
    return q.select(*cols).unionByName(s.select(*cols))


TOPIC_PARTITION_POSITIONS_SQL = """
WITH u AS (
  SELECT 'quote_messages' AS source, * FROM quote_messages
  UNION ALL
  SELECT 'stat_messages' AS source, * FROM stat_messages
)
SELECT source, topic, partition, count(*) AS rows, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS redelivered,
       min("offset") AS min_offset, max("offset") AS max_offset, max("offset") + 1 AS next_offset,
       min(msg_time) AS first_time, max(msg_time) AS last_time
FROM u GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Stage two: 5-second batch summaries
# --------------------------------------------------------------------------

#: Arrival order of messages across topics and partitions.
ARRIVAL = ["msg_time", "topic", "partition", "offset"]


def batch_summaries(decoded: DataFrame, batch="5 seconds", batch_col: str = "batch_start") -> DataFrame:
    """Per symbol and broker-time batch: the quote summary of distinct decoded messages.

    Deduplication shuffles by the whole decoded row, which spreads even a
    symbol whose messages crowd one batch over all reducers; the summary then
    aggregates partially on each reducer before its own, much smaller, shuffle.
    """
    keyed = decoded.withColumn(batch_col, floor_time("msg_time", parse_duration(batch)))
    return summarize_quotes(keyed.distinct(), ["symbol", batch_col], F.struct(*ARRIVAL))


def price_summaries(spark: SparkSession, base_dir: str, pattern: str = PRICE_PATTERN,
                    batch="5 seconds") -> DataFrame:
    """Summaries per symbol and broker-time batch of the price topics matching ``pattern``."""
    envelopes = subscribe_pattern(read_quote_messages(spark, base_dir), pattern)
    return batch_summaries(msg.decode_quotes(envelopes), batch)


def summarize_quote_messages(spark: SparkSession, base_dir: str, pattern: str = PRICE_PATTERN,
                             batch="5 seconds", out_topic: str = STATS_TOPIC,
                             out_dir: str | None = None) -> DataFrame:
    """Stage two: summaries per symbol and 5-second batch, published as stats messages.

    Writes ``<out_dir>/summaries``, the stats messages to an Envelope folder
    ``<out_dir>/topics`` under ``out_topic`` (keyed by symbol) and the bad
    messages to ``<out_dir>/rejects``; returns the written summaries.
    """
    out_dir = out_dir or new_work_dir(spark, "summarize_quote_messages")
    summaries = write_and_reload(spark, price_summaries(spark, base_dir, pattern, batch), f"{out_dir}/summaries")
    stats = stat_messages_of(summaries, "batch_start").withColumn("hour", hour_start("batch_start"))
    write_topic_folder(stats, f"{out_dir}/topics", ["hour"], ["batch_start", "key"], out_topic)
    envelopes = subscribe_pattern(read_quote_messages(spark, base_dir), pattern)
    write_table(msg.bad_quote_messages(envelopes).distinct(), f"{out_dir}/rejects")
    return summaries


_SUMMARY_CTE = _decoded_quotes_cte(_PRICE_TOPICS) + """,
s AS (
  SELECT symbol, to_timestamp((epoch_us(msg_time) // 5000000) * 5) AS batch_start,
         count(*) AS n, avg(open) AS mean_open, avg(high) AS mean_high, avg(low) AS mean_low,
         avg(close) AS mean_close,
         CAST(sum(CAST(trunc(volume) AS BIGINT)) // count(*) AS DOUBLE) AS mean_volume,
         arg_max(timestamp, (msg_time, topic, partition, "offset")) AS last_timestamp,
         arg_max(close, (msg_time, topic, partition, "offset")) AS last_close
  FROM d GROUP BY ALL
)"""

SUMMARIZE_QUOTE_MESSAGES_SQL = _SUMMARY_CTE + "\nSELECT * FROM s\n"


def partition_stats_as_written(spark: SparkSession, base_dir: str, pattern: str = PRICE_PATTERN,
                               batch="5 seconds") -> DataFrame:
    """Stage two in its per-partition form: per batch and log partition, sums over the whole batch's count."""
    envelopes = subscribe_pattern(read_quote_messages(spark, base_dir), pattern)
    decoded = msg.decode_quotes(envelopes).distinct()
    keyed = decoded.withColumn("batch_start", floor_time("msg_time", parse_duration(batch)))
    return _partition_stats(keyed, "batch_start")


PARTITION_STATS_AS_WRITTEN_SQL = _decoded_quotes_cte(_PRICE_TOPICS) + """,
b AS (SELECT *, to_timestamp((epoch_us(msg_time) // 5000000) * 5) AS batch_start FROM d),
bn AS (SELECT batch_start, count(*) AS total FROM b GROUP BY ALL),
pp AS (
  SELECT batch_start, topic, partition, arg_max_null(symbol, "offset") AS symbol,
         sum(open) AS so, sum(high) AS sh, sum(low) AS sl, sum(close) AS sc,
         sum(CAST(trunc(volume) AS BIGINT)) AS sv,
         arg_max(timestamp, "offset") AS last_timestamp, arg_max(close, "offset") AS last_close
  FROM b GROUP BY ALL
)
SELECT pp.batch_start, topic, partition, symbol, so / total AS mean_open, sh / total AS mean_high,
       sl / total AS mean_low, sc / total AS mean_close, CAST(sv // total AS DOUBLE) AS mean_volume,
       last_timestamp, last_close
FROM pp JOIN bn USING (batch_start)
"""


def messages_to_signals(spark: SparkSession, base_dir: str, pattern: str = PRICE_PATTERN,
                        batch="5 seconds", period="1 hour", threshold: float = STAGE_THREE_THRESHOLD,
                        formula: str = CORRECTED) -> DataFrame:
    """Stages two and three chained: batch summaries rolled up per symbol and hour into signals."""
    summaries = price_summaries(spark, base_dir, pattern, batch)
    keyed = summaries.withColumn("period", floor_time("batch_start", parse_duration(period)))
    rollup = rollup_summaries(keyed, ["symbol", "period"], "batch_start", formula)
    return signals_from_periods(rollup, ["symbol"], "period", threshold)


def _signals_sql(rollup_cte: str, keys: str, t: float, label: str | None = None) -> str:
    """Reference SQL of period signals over a roll-up CTE ``r`` (H, L, O, C, V, ts, last_close)."""
    part = f"PARTITION BY {keys}" if keys else ""
    head = f"period, '{label}' AS symbol" if label else "symbol, period"
    return rollup_cte + f""",
st AS (SELECT *, V * ((H + L + O + C) / 4.0) AS statistic FROM r),
pv AS (SELECT *, coalesce(lag(statistic) OVER ({part} ORDER BY period), 0.0) AS prev FROM st),
dl AS (
  SELECT *, CASE WHEN 100 * V = 0
                 THEN CASE WHEN statistic - prev > 0 THEN 'Infinity'::DOUBLE
                           WHEN statistic - prev < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
                 ELSE (statistic - prev) / (100 * V) END AS delta
  FROM pv WHERE prev <> 0
),
ac AS (
  SELECT *, CASE WHEN isnan(delta) THEN NULL WHEN delta > {t} THEN 'sell'
                 WHEN delta >= 0 AND delta <= {t} THEN 'hold'
                 WHEN delta < 0 AND delta < {t} THEN 'buy' END AS action
  FROM dl
)
SELECT {head}, ts AS timestamp, last_close, statistic, delta, action
FROM ac WHERE action IS NOT NULL
"""


MESSAGES_TO_SIGNALS_SQL = _signals_sql(_SUMMARY_CTE + """,
r AS (
  SELECT symbol, to_timestamp((epoch_us(batch_start) // 3600000000) * 3600) AS period,
         avg(mean_high) AS H, avg(mean_low) AS L, avg(mean_open) AS O, avg(mean_close) AS C,
         avg(mean_volume) AS V, arg_max(last_timestamp, batch_start) AS ts,
         arg_max(last_close, batch_start) AS last_close
  FROM s GROUP BY ALL
)""", "symbol", STAGE_THREE_THRESHOLD)


# --------------------------------------------------------------------------
# Stage three: stats messages to signals
# --------------------------------------------------------------------------

#: Order of summaries within a period: broker time, then log position.
STATS_ORDER = ["msg_time", "partition", "offset"]


def stats_of_topic(spark: SparkSession, base_dir: str, topic: str = STATS_TOPIC) -> DataFrame:
    """Distinct good summaries of one stats topic, chosen by exact name."""
    envelopes = subscribe_topic(read_stat_messages(spark, base_dir), topic)
    return msg.decode_stats(envelopes).distinct()


def period_signals(stats: DataFrame, period="1 hour", threshold: float = STAGE_THREE_THRESHOLD,
                   formula: str = CORRECTED) -> DataFrame:
    """Roll summaries up per symbol and broker-time period and classify the statistic's change."""
    keyed = stats.withColumn("period", floor_time("msg_time", parse_duration(period)))
    rollup = rollup_summaries(keyed, ["symbol", "period"], F.struct(*STATS_ORDER), formula)
    return signals_from_periods(rollup, ["symbol"], "period", threshold)


def signals_from_stat_messages(spark: SparkSession, base_dir: str, topic: str = STATS_TOPIC,
                               threshold: float = STAGE_THREE_THRESHOLD, period="1 hour",
                               formula: str = CORRECTED, out_dir: str | None = None) -> DataFrame:
    """Stage three: per symbol and hour of a stats topic, signals; lines and rejects written.

    Writes ``<out_dir>/signals`` (rows), ``<out_dir>/lines`` (text lines
    ``timestamp,symbol,last_close,delta,action``) and ``<out_dir>/rejects``.
    """
    out_dir = out_dir or new_work_dir(spark, "signals_from_stat_messages")
    signals = period_signals(stats_of_topic(spark, base_dir, topic), period, threshold, formula)
    written = write_and_reload(spark, signals, f"{out_dir}/signals")
    write_text_lines(signal_lines(written, "period"), "line", f"{out_dir}/lines")
    envelopes = subscribe_topic(read_stat_messages(spark, base_dir), topic)
    write_table(msg.bad_stat_messages(envelopes).distinct(), f"{out_dir}/rejects")
    return written


def signal_lines_from_stat_messages(spark: SparkSession, base_dir: str, topic: str = STATS_TOPIC,
                                    threshold: float = STAGE_THREE_THRESHOLD) -> DataFrame:
    """Stage three's output as text: one ``timestamp,symbol,last_close,delta,action`` line per signal."""
    signals = period_signals(stats_of_topic(spark, base_dir, topic), "1 hour", threshold, CORRECTED)
    return signal_lines(signals, "period")


SIGNALS_FROM_STAT_MESSAGES_SQL = _signals_sql(_decoded_stats_cte("WHERE topic = 'stats'") + """,
r AS (
  SELECT symbol, to_timestamp((epoch_us(msg_time) // 3600000000) * 3600) AS period,
         avg(mean_high) AS H, avg(mean_low) AS L, avg(mean_open) AS O, avg(mean_close) AS C,
         avg(mean_volume) AS V, arg_max(last_timestamp, (msg_time, partition, "offset")) AS ts,
         arg_max(last_close, (msg_time, partition, "offset")) AS last_close
  FROM d GROUP BY ALL
)""", "symbol", STAGE_THREE_THRESHOLD)


def merged_signals_as_written(spark: SparkSession, base_dir: str, topic: str = STATS_TOPIC,
                              label: str = MERGED_LABEL, threshold: float = STAGE_THREE_THRESHOLD,
                              period="1 hour") -> DataFrame:
    """Stage three run as one series over a shared topic: keys ignored, as-written roll-up.

    All summaries of a period form one group whatever their symbol, and the
    series is labelled with ``label``. The series has one row per period, so
    the comparison with the previous period orders only the periods.
    """
    stats = stats_of_topic(spark, base_dir, topic).withColumn("symbol", F.lit(label))
    return period_signals(stats, period, threshold, AS_WRITTEN).select(
        "period", "symbol", "timestamp", "last_close", "statistic", "delta", "action"
    )


def merged_signal_lines_as_written(spark: SparkSession, base_dir: str, topic: str = STATS_TOPIC,
                                   label: str = MERGED_LABEL, threshold: float = STAGE_THREE_THRESHOLD) -> DataFrame:
    """The one-series stage three as text lines, every line labelled with ``label``."""
    signals = merged_signals_as_written(spark, base_dir, topic, label, threshold)
    return signals.select(
        "period",
        signal_line("timestamp", "symbol", "last_close", "delta", "action").alias("line"),
    )


MERGED_SIGNALS_AS_WRITTEN_SQL = _signals_sql(_decoded_stats_cte("WHERE topic = 'stats'") + """,
r0 AS (
  SELECT to_timestamp((epoch_us(msg_time) // 3600000000) * 3600) AS period,
         avg(mean_high) AS H, avg(mean_low) AS L,
         arg_max(last_timestamp, (msg_time, partition, "offset")) AS ts,
         arg_max(last_close, (msg_time, partition, "offset")) AS last_close
  FROM d GROUP BY ALL
),
r AS (SELECT period, H, L, H AS O, L AS C, H AS V, ts, last_close FROM r0)""", "", STAGE_THREE_THRESHOLD,
    label=MERGED_LABEL)
