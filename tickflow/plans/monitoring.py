"""Feed monitoring over the quote table: snapshots, late and impossible quotes, replays.

These jobs watch the raw feed that the signal pipeline consumes: which quote
is current per symbol, which quotes arrived late or were delivered twice,
which prices cannot be right, how busy each symbol and hour is, and where
the hourly series has holes that the day-to-day comparison reaches across.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, hour_start, utc_date
from tickflow.operators.ordering import DEFAULT_BLOCK, max_before
from tickflow.plans.flagship import hourly_quote_stats
from tickflow.sources.tables import read_quotes

LATE_AFTER_SECONDS = 300


def latest_quote_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's most recently arrived quote (largest ``seq``), whatever its event time."""
    q = read_quotes(spark, base_dir)
    last = q.groupBy("symbol").agg(
        F.max_by(F.struct("seq", "timestamp", "event_time", "close", "volume"), "seq").alias("_q")
    )
    return last.select("symbol", "_q.seq", "_q.timestamp", "_q.event_time", "_q.close", "_q.volume")


LATEST_QUOTE_PER_SYMBOL_SQL = """
SELECT symbol, max(seq) AS seq, arg_max(timestamp, seq) AS timestamp,
       arg_max_null(event_time, seq) AS event_time, arg_max(close, seq) AS close,
       arg_max(volume, seq) AS volume
FROM quotes GROUP BY symbol
"""


def late_quotes(spark: SparkSession, base_dir: str, late_after_seconds: float = LATE_AFTER_SECONDS,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Quotes more than ``late_after_seconds`` behind the event time their symbol had reached.

    ``reached`` is the largest event time among the symbol's earlier-arrived
    quotes. It is computed per block of sequence numbers and accumulated
    across blocks, so a symbol with most of the feed is still spread over
    many tasks.
    """
    q = read_quotes(spark, base_dir).filter(F.col("event_time").isNotNull()).select(
        "seq", "symbol", "event_time"
    )
    return flag_late(max_before(q, ["symbol"], "event_time", "seq", block_size, "reached"), late_after_seconds)


def flag_late(quotes: DataFrame, late_after_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Of quotes with the event time ``reached`` before them, those more than ``late_after_seconds`` behind it."""
    lateness = (F.unix_micros("reached") - F.unix_micros("event_time")) / F.lit(float(MICROS_PER_SECOND))
    out = quotes.withColumn("lateness_seconds", lateness)
    return out.filter(F.col("lateness_seconds") > F.lit(float(late_after_seconds))).select(
        "seq", "symbol", "event_time", "reached", "lateness_seconds"
    )


LATE_QUOTES_SQL = """
WITH r AS (
  SELECT seq, symbol, event_time,
         max(event_time) OVER (PARTITION BY symbol ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM quotes WHERE event_time IS NOT NULL
)
SELECT seq, symbol, event_time, reached,
       (epoch_us(reached) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
FROM r WHERE (epoch_us(reached) - epoch_us(event_time)) / 1000000.0 > 300
"""


def quote_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes with an impossible price: non-positive, high below low, open or close outside the range."""
    q = read_quotes(spark, base_dir)
    flags = q.select(
        "seq",
        "symbol",
        ((F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0)).alias("nonpositive"),
        (F.col("high") < F.col("low")).alias("high_below_low"),
        ((F.col("open") < F.col("low")) | (F.col("open") > F.col("high"))).alias("open_outside"),
        ((F.col("close") < F.col("low")) | (F.col("close") > F.col("high"))).alias("close_outside"),
    )
    return flags.filter("nonpositive OR high_below_low OR open_outside OR close_outside")


QUOTE_RANGE_VIOLATIONS_SQL = """
WITH f AS (
  SELECT seq, symbol,
         open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS nonpositive,
         high < low AS high_below_low,
         open < low OR open > high AS open_outside,
         close < low OR close > high AS close_outside
  FROM quotes
)
SELECT * FROM f WHERE nonpositive OR high_below_low OR open_outside OR close_outside
"""

_CONTENT = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]


def replayed_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of quotes with identical content under several sequence numbers."""
    q = read_quotes(spark, base_dir)
    groups = q.groupBy(*_CONTENT).agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return groups.filter(F.col("copies") >= 2)


REPLAYED_QUOTES_SQL = """
SELECT symbol, timestamp, open, high, low, close, volume, count(*) AS copies,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM quotes GROUP BY ALL HAVING count(*) >= 2
"""


def upper_simple(text: Column) -> Column:
    """Upper case character by character; one whose upper case is longer (such as the sharp s) stays as it is."""
    def one(c: Column) -> Column:
        return F.when(F.char_length(F.upper(c)) == 1, F.upper(c)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def symbol_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols spelled several ways (letter case, surrounding spaces) that the jobs keep apart.

    Quotes are first counted per exact spelling (partial aggregation keeps
    this cheap however busy a symbol is); only the few spellings are then
    grouped by their normalised form.
    """
    per_spelling = read_quotes(spark, base_dir).groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    normalized = upper_simple(F.trim(F.col("symbol")))
    grouped = per_spelling.groupBy(normalized.alias("normalized")).agg(
        F.array_sort(F.collect_list("symbol")).alias("spellings"),
        F.sum("_n").alias("quotes"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return grouped.filter(F.col("_spellings") >= 2).select("normalized", "spellings", "quotes")


SYMBOL_CASE_VARIANTS_SQL = """
WITH s AS (SELECT symbol, count(*) AS n FROM quotes GROUP BY symbol)
SELECT upper(trim(symbol, ' ')) AS normalized, list_sort(list(symbol)) AS spellings, sum(n)::BIGINT AS quotes
FROM s GROUP BY 1 HAVING count(*) >= 2
"""


def symbol_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and UTC day: quotes, traded volume, price range, first and last event times."""
    q = read_quotes(spark, base_dir).filter(F.col("event_time").isNotNull())
    return q.groupBy("symbol", utc_date("event_time").alias("trade_day")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("volume").alias("total_volume"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


SYMBOL_DAILY_ACTIVITY_SQL = """
SELECT symbol, DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS trade_day,
       count(*) AS quotes, sum(volume) AS total_volume, min(low) AS min_low, max(high) AS max_high,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM quotes WHERE event_time IS NOT NULL GROUP BY ALL
"""


def period_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a symbol's hourly summaries skip hours: the previous hour present and the empty hours between."""
    hours = hourly_quote_stats(spark, base_dir).select("symbol", "hour_start")
    w = Window.partitionBy("symbol").orderBy("hour_start")
    prev = hours.withColumn("previous_hour", F.lag("hour_start").over(w))
    empty = (
        (F.unix_micros("hour_start") - F.unix_micros("previous_hour")) / F.lit(MICROS_PER_HOUR)
    ).cast("long") - F.lit(1)
    return prev.withColumn("empty_hours", empty).filter(F.col("empty_hours") >= 1)


PERIOD_GAPS_SQL = """
WITH h AS (
  SELECT DISTINCT symbol, to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour_start
  FROM quotes WHERE event_time IS NOT NULL
),
p AS (SELECT *, lag(hour_start) OVER (PARTITION BY symbol ORDER BY hour_start) AS previous_hour FROM h)
SELECT symbol, hour_start, previous_hour,
       (epoch_us(hour_start) - epoch_us(previous_hour)) // 3600000000 - 1 AS empty_hours
FROM p WHERE previous_hour IS NOT NULL AND (epoch_us(hour_start) - epoch_us(previous_hour)) // 3600000000 - 1 >= 1
"""


def approx_distinct_symbols_per_hour(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols quoted per UTC event-time hour (HyperLogLog++, ``rsd`` relative error)."""
    q = read_quotes(spark, base_dir).filter(F.col("event_time").isNotNull())
    return q.groupBy(hour_start("event_time").alias("hour_start")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols")
    )


APPROX_DISTINCT_SYMBOLS_PER_HOUR_EXACT_SQL = """
SELECT to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour_start,
       count(DISTINCT symbol)::DOUBLE AS symbols
FROM quotes WHERE event_time IS NOT NULL GROUP BY 1
"""


def approx_volume_quantiles_per_symbol(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th-percentile volume per symbol, with the exact quote count.

    ``percentile_approx`` keeps a bounded quantile sketch per symbol, merged
    across partitions, so a busy symbol never gathers its volumes in one place.
    """
    q = read_quotes(spark, base_dir)
    agg = q.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("symbol", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


APPROX_VOLUME_QUANTILES_PER_SYMBOL_EXACT_SQL = """
WITH r AS (
  SELECT symbol, volume, row_number() OVER (PARTITION BY symbol ORDER BY volume) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM quotes
)
SELECT symbol, any_value(n) AS n,
       min(volume) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       min(volume) FILTER (WHERE rn = ceil(0.9 * n)) AS p90
FROM r GROUP BY symbol
"""
