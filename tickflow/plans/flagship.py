"""From quotes to signals: hourly summaries, daily roll-up, previous day, delta, action.

The flagship job. Per symbol (exact text) and UTC event-time hour, quotes are
summarised; the hours of a UTC day are rolled up into volume times average
price (the *statistic*); each day is compared with the symbol's previous day
with quotes, and the relative change is classified ``buy``, ``hold`` or
``sell`` against a threshold.

Plan shape: one aggregation over the quotes (partial aggregation before the
shuffle, so a busy symbol is combined map-side), a second over the hourly
rows, and a window over the daily rows. Each window partition holds one
symbol's days, bounded by the calendar rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.functions.codec import encode_stats
from tickflow.functions.signal_math import AS_WRITTEN, CORRECTED, classify, ieee_divide, signal_line
from tickflow.functions.time import MICROS_PER_DAY, floor_time, parse_duration, utc_date
from tickflow.operators.rollup import rollup_summaries
from tickflow.operators.signals import signals_from_periods, with_delta
from tickflow.operators.summaries import summarize_quotes
from tickflow.sources.sinks import write_and_reload, write_text_lines
from tickflow.sources.tables import read_quotes
from tickflow.sources.topics import write_topic_folder

FLAGSHIP_THRESHOLD = 0.05
SWEEP_THRESHOLDS = (-0.5, 0.0, 0.05, 0.5)


# --------------------------------------------------------------------------
# DataFrame steps
# --------------------------------------------------------------------------

def batch_stats(quotes: DataFrame, batch="1 hour", batch_col: str = "hour_start") -> DataFrame:
    """Per symbol and event-time batch (UTC, floored): the quote summary.

    Quotes without an event time are left out; replayed quotes count. The
    last quote is the one that arrived last (largest ``seq``), so a late
    quote can be last.
    """
    timed = quotes.filter(F.col("event_time").isNotNull()).withColumn(
        batch_col, floor_time("event_time", parse_duration(batch))
    )
    return summarize_quotes(timed, ["symbol", batch_col], "seq")


def hourly_stats(quotes: DataFrame) -> DataFrame:
    """Per symbol and UTC event-time hour: the quote summary (``hour_start`` key)."""
    return batch_stats(quotes, "1 hour", "hour_start")


def period_rollup(batches: DataFrame, batch_col: str = "hour_start", period="1 day",
                  formula: str = CORRECTED) -> DataFrame:
    """Roll batch summaries up per symbol and period.

    A one-day period is keyed by ``trade_day`` (a UTC date); any other period
    length by ``period_start`` (a timestamp).
    """
    micros = parse_duration(period)
    if micros == MICROS_PER_DAY:
        period_col, period_expr = "trade_day", utc_date(batch_col)
    else:
        period_col, period_expr = "period_start", floor_time(batch_col, micros)
    # One shuffle by symbol serves both the roll-up and the later comparison
    # window over a symbol's periods; a symbol has at most one row per batch
    # of the calendar here, however busy it is.
    keyed = batches.repartition("symbol").withColumn(period_col, period_expr)
    return rollup_summaries(keyed, ["symbol", period_col], batch_col, formula)


def daily_rollup_of(hourly: DataFrame, formula: str = CORRECTED) -> DataFrame:
    """Hourly summaries rolled up per symbol and UTC day (``trade_day`` key)."""
    return period_rollup(hourly, "hour_start", "1 day", formula)


def signal_rows(rollup: DataFrame, period_col: str, threshold: float) -> DataFrame:
    """Signals of a per-symbol period roll-up (statistic, mean_volume, last values)."""
    return signals_from_periods(rollup, ["symbol"], period_col, threshold)


def signals_of_quotes(quotes: DataFrame, threshold: float = FLAGSHIP_THRESHOLD, batch="1 hour",
                      period="1 day", formula: str = CORRECTED) -> DataFrame:
    """The flagship pipeline over a typed quote DataFrame."""
    batches = batch_stats(quotes, batch, "batch_start")
    rollup = period_rollup(batches, "batch_start", period, formula)
    period_col = "trade_day" if "trade_day" in rollup.columns else "period_start"
    return signal_rows(rollup, period_col, threshold)


# --------------------------------------------------------------------------
# Jobs over the tables
# --------------------------------------------------------------------------

def hourly_quote_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and UTC event-time hour: count, means, truncated mean volume, last quote."""
    return hourly_stats(read_quotes(spark, base_dir))


HOURLY_QUOTE_STATS_SQL = """
SELECT symbol,
       to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour_start,
       count(*) AS n,
       avg(open) AS mean_open, avg(high) AS mean_high, avg(low) AS mean_low, avg(close) AS mean_close,
       CAST(sum(CAST(trunc(volume) AS BIGINT)) // count(*) AS DOUBLE) AS mean_volume,
       arg_max(timestamp, seq) AS last_timestamp,
       arg_max(close, seq) AS last_close
FROM quotes
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

_HOURLY_CTE = "WITH hourly AS (" + HOURLY_QUOTE_STATS_SQL + ")"

_DAILY_CTE = _HOURLY_CTE + """,
daily AS (
  SELECT symbol,
         DATE '1970-01-01' + CAST(epoch_us(hour_start) // 86400000000 AS INTEGER) AS trade_day,
         count(*) AS m,
         avg(mean_high) AS mean_high, avg(mean_low) AS mean_low,
         avg(mean_open) AS mean_open, avg(mean_close) AS mean_close,
         avg(mean_volume) AS mean_volume,
         arg_max(last_timestamp, hour_start) AS last_timestamp,
         arg_max(last_close, hour_start) AS last_close
  FROM hourly GROUP BY ALL
),
rolled AS (
  SELECT *, mean_volume * ((mean_high + mean_low + mean_open + mean_close) / 4.0) AS statistic
  FROM daily
)"""


def daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and UTC day: unweighted means of the hourly means, statistic, last values."""
    r = daily_rollup_of(hourly_quote_stats(spark, base_dir), CORRECTED)
    return r.select(
        "symbol", "trade_day", "m", "mean_high", "mean_low", "mean_open", "mean_close",
        "mean_volume", "statistic", "last_timestamp", "last_close",
    )


DAILY_ROLLUP_SQL = _DAILY_CTE + """
SELECT symbol, trade_day, m, mean_high, mean_low, mean_open, mean_close, mean_volume,
       statistic, last_timestamp, last_close
FROM rolled
"""


def daily_rollup_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily roll-up under the as-written formula: only highs and lows count."""
    r = daily_rollup_of(hourly_quote_stats(spark, base_dir), AS_WRITTEN)
    return r.select(
        "symbol", "trade_day", "m", "mean_high", "mean_low", "statistic", "last_timestamp", "last_close"
    )


_DAILY_AS_WRITTEN_CTE = _HOURLY_CTE + """,
daily AS (
  SELECT symbol,
         DATE '1970-01-01' + CAST(epoch_us(hour_start) // 86400000000 AS INTEGER) AS trade_day,
         count(*) AS m, avg(mean_high) AS mean_high, avg(mean_low) AS mean_low,
         arg_max(last_timestamp, hour_start) AS last_timestamp,
         arg_max(last_close, hour_start) AS last_close
  FROM hourly GROUP BY ALL
),
rolled AS (
  SELECT *, mean_high AS mean_volume,
         mean_high * ((mean_high + mean_low + mean_high + mean_low) / 4.0) AS statistic
  FROM daily
)"""

DAILY_ROLLUP_AS_WRITTEN_SQL = _DAILY_AS_WRITTEN_CTE + """
SELECT symbol, trade_day, m, mean_high, mean_low, statistic, last_timestamp, last_close FROM rolled
"""


def _daily_with_previous(spark: SparkSession, base_dir: str, formula: str = CORRECTED) -> DataFrame:
    rollup = daily_rollup_of(hourly_quote_stats(spark, base_dir), formula)
    w = Window.partitionBy("symbol").orderBy("trade_day")
    return (
        rollup.withColumn("prev_statistic", F.lag("statistic", 1, 0.0).over(w))
        .withColumn("_prev_day", F.lag("trade_day", 1).over(w))
    )


def previous_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and day: the statistic of the symbol's previous day with quotes (0.0 for the first)."""
    d = _daily_with_previous(spark, base_dir)
    return d.select(
        "symbol", "trade_day", "statistic", "prev_statistic",
        F.datediff("trade_day", "_prev_day").alias("gap_days"),
    )


_PREV_CTE = _DAILY_CTE + """,
prev AS (
  SELECT *,
         coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY trade_day), 0.0) AS prev_statistic,
         lag(trade_day) OVER (PARTITION BY symbol ORDER BY trade_day) AS prev_day
  FROM rolled
)"""

PREVIOUS_STATISTIC_SQL = _PREV_CTE + """
SELECT symbol, trade_day, statistic, prev_statistic,
       CAST(trade_day - prev_day AS INTEGER) AS gap_days
FROM prev
"""


def signal_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and day after warm-up: the statistic's change, before classification (NaN kept)."""
    d = with_delta(_daily_with_previous(spark, base_dir))
    return d.select("symbol", "trade_day", "statistic", "prev_statistic", "mean_volume", "delta")


_IEEE_DELTA = """CASE WHEN 100 * mean_volume = 0
            THEN CASE WHEN statistic - prev_statistic > 0 THEN 'Infinity'::DOUBLE
                      WHEN statistic - prev_statistic < 0 THEN '-Infinity'::DOUBLE
                      ELSE 'NaN'::DOUBLE END
            ELSE (statistic - prev_statistic) / (100 * mean_volume) END"""

_DELTAS_CTE = _PREV_CTE + f""",
deltas AS (
  SELECT *, {_IEEE_DELTA} AS delta
  FROM prev WHERE prev_statistic <> 0
)"""

SIGNAL_DELTAS_SQL = _DELTAS_CTE + """
SELECT symbol, trade_day, statistic, prev_statistic, mean_volume, delta FROM deltas
"""


def _action_sql(t: float) -> str:
    return f"""CASE WHEN isnan(delta) THEN NULL
            WHEN delta > {t} THEN 'sell'
            WHEN delta >= 0 AND delta <= {t} THEN 'hold'
            WHEN delta < 0 AND delta < {t} THEN 'buy' END"""


def quotes_to_signals(spark: SparkSession, base_dir: str, threshold: float = FLAGSHIP_THRESHOLD,
                      batch="1 hour", period="1 day", formula: str = CORRECTED) -> DataFrame:
    """Flagship: hourly summaries rolled up per symbol and UTC day, compared day to day, classified."""
    return signals_of_quotes(read_quotes(spark, base_dir), threshold, batch, period, formula)


QUOTES_TO_SIGNALS_SQL = _DELTAS_CTE + f""",
acted AS (SELECT *, {_action_sql(FLAGSHIP_THRESHOLD)} AS action FROM deltas)
SELECT symbol, trade_day, last_timestamp AS timestamp, last_close, statistic, delta, action
FROM acted WHERE action IS NOT NULL
"""


def quotes_to_signals_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship under the as-written roll-up: open and volume means from highs, close from lows."""
    return quotes_to_signals(spark, base_dir, formula=AS_WRITTEN)


QUOTES_TO_SIGNALS_AS_WRITTEN_SQL = _DAILY_AS_WRITTEN_CTE + f""",
prev AS (
  SELECT *, coalesce(lag(statistic) OVER (PARTITION BY symbol ORDER BY trade_day), 0.0) AS prev_statistic
  FROM rolled
),
deltas AS (SELECT *, {_IEEE_DELTA} AS delta FROM prev WHERE prev_statistic <> 0),
acted AS (SELECT *, {_action_sql(FLAGSHIP_THRESHOLD)} AS action FROM deltas)
SELECT symbol, trade_day, last_timestamp AS timestamp, last_close, statistic, delta, action
FROM acted WHERE action IS NOT NULL
"""


def signal_threshold_sweep(spark: SparkSession, base_dir: str,
                           thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Count buys, holds, sells and silent rows of every flagship delta per threshold.

    One pass over the deltas: each threshold is a set of conditional counts in
    a single aggregate, then the counts are unpivoted to one row per threshold.
    """
    deltas = signal_deltas(spark, base_dir)
    aggs = []
    for i, t in enumerate(thresholds):
        action = classify("delta", t)
        aggs += [
            F.count(F.when(action == "buy", 1)).alias(f"b{i}"),
            F.count(F.when(action == "hold", 1)).alias(f"h{i}"),
            F.count(F.when(action == "sell", 1)).alias(f"s{i}"),
            F.count(F.when(action.isNull(), 1)).alias(f"x{i}"),
        ]
    counts = deltas.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"b{i}").alias("buys"),
            F.col(f"h{i}").alias("holds"),
            F.col(f"s{i}").alias("sells"),
            F.col(f"x{i}").alias("silent"),
        )
        for i, t in enumerate(thresholds)
    ])
    return counts.select(F.inline(rows))


SIGNAL_THRESHOLD_SWEEP_SQL = _DELTAS_CTE + """,
ts(threshold) AS (VALUES (-0.5), (0.0), (0.05), (0.5)),
acted AS (
  SELECT threshold,
         CASE WHEN isnan(delta) THEN NULL
              WHEN delta > threshold THEN 'sell'
              WHEN delta >= 0 AND delta <= threshold THEN 'hold'
              WHEN delta < 0 AND delta < threshold THEN 'buy' END AS action
  FROM deltas, ts
)
SELECT threshold::DOUBLE AS threshold,
       count(*) FILTER (WHERE action = 'buy') AS buys,
       count(*) FILTER (WHERE action = 'hold') AS holds,
       count(*) FILTER (WHERE action = 'sell') AS sells,
       count(*) FILTER (WHERE action IS NULL) AS silent
FROM acted GROUP BY threshold
"""


def signal_counts_by_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol with signals: how many flagship buys, holds and sells."""
    s = quotes_to_signals(spark, base_dir)
    return s.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(F.when(F.col("action") == "buy", 1)).alias("buys"),
        F.count(F.when(F.col("action") == "hold", 1)).alias("holds"),
        F.count(F.when(F.col("action") == "sell", 1)).alias("sells"),
    )


_SIGNALS_CTE = "WITH sig AS (" + QUOTES_TO_SIGNALS_SQL + ")"

SIGNAL_COUNTS_BY_ACTION_SQL = _SIGNALS_CTE + """
SELECT symbol, count(*) AS signals,
       count(*) FILTER (WHERE action = 'buy') AS buys,
       count(*) FILTER (WHERE action = 'hold') AS holds,
       count(*) FILTER (WHERE action = 'sell') AS sells
FROM sig GROUP BY symbol
"""


def signal_action_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert feed: signals whose action differs from the symbol's previous signal."""
    s = quotes_to_signals(spark, base_dir)
    w = Window.partitionBy("symbol").orderBy("trade_day")
    prev = s.select(
        "symbol", "trade_day", "action",
        F.lag("trade_day").over(w).alias("previous_day"),
        F.lag("action").over(w).alias("previous_action"),
    )
    return prev.filter(F.col("previous_action").isNotNull() & (F.col("action") != F.col("previous_action")))


SIGNAL_ACTION_CHANGES_SQL = _SIGNALS_CTE + """,
p AS (
  SELECT symbol, trade_day, action,
         lag(trade_day) OVER (PARTITION BY symbol ORDER BY trade_day) AS previous_day,
         lag(action) OVER (PARTITION BY symbol ORDER BY trade_day) AS previous_action
  FROM sig
)
SELECT * FROM p WHERE previous_action IS NOT NULL AND action <> previous_action
"""


def signal_backtest_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close return from each signal to the symbol's next one, signed by the action."""
    s = quotes_to_signals(spark, base_dir)
    w = Window.partitionBy("symbol").orderBy("trade_day")
    nxt = s.select(
        "symbol", "trade_day", "action", "last_close",
        F.lead("trade_day").over(w).alias("next_day"),
        F.lead("last_close").over(w).alias("next_close"),
    ).filter(F.col("next_day").isNotNull())
    ret = ieee_divide("next_close", "last_close") - F.lit(1.0)
    position = (
        F.when(F.col("action") == "buy", F.lit(1.0))
        .when(F.col("action") == "sell", F.lit(-1.0))
        .otherwise(F.lit(0.0))
    )
    return nxt.withColumn("ret", ret).withColumn("pnl", position * F.col("ret")).select(
        "symbol", "trade_day", "action", "last_close", "next_day", "next_close", "ret", "pnl"
    )


SIGNAL_BACKTEST_RETURNS_SQL = _SIGNALS_CTE + """,
n AS (
  SELECT symbol, trade_day, action, last_close,
         lead(trade_day) OVER (PARTITION BY symbol ORDER BY trade_day) AS next_day,
         lead(last_close) OVER (PARTITION BY symbol ORDER BY trade_day) AS next_close
  FROM sig
),
r AS (
  SELECT *, CASE WHEN last_close = 0
                 THEN CASE WHEN next_close > 0 THEN 'Infinity'::DOUBLE
                           WHEN next_close < 0 THEN '-Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END
                 ELSE next_close / last_close END - 1 AS ret
  FROM n WHERE next_day IS NOT NULL
)
SELECT symbol, trade_day, action, last_close, next_day, next_close, ret,
       CASE action WHEN 'buy' THEN 1.0 WHEN 'sell' THEN -1.0 ELSE 0.0 END * ret AS pnl
FROM r
"""


def signal_lines(signals: DataFrame, period_col: str = "trade_day") -> DataFrame:
    """Signals rendered as ``timestamp,symbol,last_close,delta,action`` text lines."""
    return signals.select(
        "symbol",
        period_col,
        signal_line("timestamp", "symbol", "last_close", "delta", "action").alias("line"),
    )


def signal_lines_from_quotes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship signals as comma-separated text lines, written to a text folder.

    The lines are written under ``out_dir`` (default: a new folder in the
    shared working folder) and the written rows are returned.
    """
    lines = signal_lines(quotes_to_signals(spark, base_dir))
    out_dir = out_dir or new_work_dir(spark, "signal_lines")
    table = write_and_reload(spark, lines, f"{out_dir}/rows")
    write_text_lines(table, "line", f"{out_dir}/text")
    return table


def stat_messages_of(hourly: DataFrame, batch_col: str = "hour_start") -> DataFrame:
    """Summaries encoded as stats messages: key = symbol, seven-member JSON value."""
    return hourly.select(
        F.col("symbol").alias("key"),
        batch_col,
        encode_stats(
            "last_timestamp", "mean_high", "mean_low", "mean_open", "mean_close", "mean_volume", "last_close"
        ).alias("value"),
    )


def quotes_to_stat_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            topic: str = "stats") -> DataFrame:
    """Hourly summaries of the quote table published as stats messages to a topic folder."""
    msgs = stat_messages_of(hourly_quote_stats(spark, base_dir))
    out_dir = out_dir or new_work_dir(spark, "stat_messages")
    written = write_and_reload(spark, msgs, f"{out_dir}/rows")
    write_topic_folder(written, f"{out_dir}/topics", ["hour_start"], ["key"], topic)
    return written
