"""How symbols trade over time: bursts of activity, and how strongly prices move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.time import floor_time, parse_duration
from tickflow.plans.curation import CLEAN_QUOTES_CTE, clean_quotes, judge_quotes
from tickflow.sources.tables import read_quotes


def bursts(quotes: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Stretches in which a symbol never paused for ``pause``, from its quotes in order of event time.

    Quotes in one slot as long as the pause always belong together, so they are added
    up first. Only slots are put in order, and a symbol has no more of them than the calendar.
    """
    micros, order = parse_duration(pause), F.struct("event_time", "seq")
    slots = quotes.groupBy("symbol", floor_time("event_time", micros).alias("slot")).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count("*").alias("quotes"),
        F.sum("volume").alias("volume"), F.min_by("open", order).alias("open"), F.max_by("close", order).alias("close"))
    by_slot = Window.partitionBy("symbol").orderBy("slot")
    waited = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_slot))
    slots = slots.withColumn("fresh", F.coalesce(waited >= micros, F.lit(True)).cast("int"))
    return slots.withColumn("burst", F.sum("fresh").over(by_slot)).groupBy("symbol", "burst").agg(
        F.min("start").alias("burst_start"), F.max("end").alias("burst_end"), F.sum("quotes").alias("quotes"),
        F.sum("volume").alias("volume"), (F.max_by("close", "slot") / F.min_by("open", "slot") - 1).alias("price_change")).drop("burst")


def trading_bursts(spark: SparkSession, base_dir: str, pause: str = "30 minutes") -> DataFrame:
    """When each symbol was active without a pause, how much was traded and how far the price went."""
    return bursts(clean_quotes(judge_quotes(read_quotes(spark, base_dir))), pause)


TRADING_BURSTS_SQL = CLEAN_QUOTES_CTE + """,
w AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time, seq) AS waited FROM c
),
b AS (
  SELECT *, count(*) FILTER (WHERE waited IS NULL OR waited >= INTERVAL 30 MINUTE)
            OVER (PARTITION BY symbol ORDER BY event_time, seq) AS burst
  FROM w
)
SELECT symbol, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS quotes, sum(volume) AS volume,
       arg_max(close, (event_time, seq)) / arg_min(open, (event_time, seq)) - 1 AS price_change
FROM b GROUP BY symbol, burst
"""


def volatility(quotes: DataFrame, span: str = "30 minutes") -> DataFrame:
    """``quotes`` and ``volatility`` of the ``span`` that ends at each quote.

    Time is cut into slots as long as the span, so a quote's window covers the part of
    its own slot up to it, and what is left of the slot before. Every quote is therefore
    dealt to its own slot and, as a past one, to the next, with the moment ``t`` from which
    it is in windows or out of them. All sums run once through one slot; none is ever taken back.
    """
    micros = parse_duration(span)
    dealt = quotes.withColumn("past", F.explode(F.array(F.lit(0), F.lit(1))))
    rows = dealt.select("seq", "symbol", "close", "past", (F.unix_micros("event_time") + F.col("past") * micros).alias("t"),
                        (F.expr(f"unix_micros(event_time) div {micros}") + F.col("past")).alias("slot"))
    slot = Window.partitionBy("symbol", "slot")
    in_order = slot.orderBy(F.desc("past"), "t", "seq")
    upto, later = (slot.orderBy(F.col("t")).rangeBetween(Window.unboundedPreceding, 0),
                   slot.orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1))

    def move(a: str, b: str):
        return F.pow(F.log(F.col(b) / F.col(a)), 2)

    rows = rows.withColumns({
        "before": F.lag("close").over(in_order), "after": F.lead("close").over(in_order),
        "past_before": F.lag("past", 1, 0).over(in_order), "past_after": F.lead("past", 1, 0).over(in_order)})
    own, opens = F.col("past") == 0, F.col("past_before") == 1
    rows = rows.withColumns({
        "n": F.count(F.when(own, 1)).over(upto), "n_left": F.count(F.when(~own, 1)).over(later),
        "moved": F.coalesce(F.sum(F.when(own & ~opens, move("before", "close"))).over(upto), F.lit(0.0)),
        "left": F.coalesce(F.sum(F.when(F.col("past_after") == 1, move("close", "after"))).over(later), F.lit(0.0)),
        "joined": F.max(F.when(own & opens, move("before", "close"))).over(upto)})
    n = F.col("n") + F.col("n_left")
    from_past = F.when(F.col("n_left") > 0, F.col("left") + F.col("joined")).otherwise(0.0)
    return rows.where(own).select("seq", "symbol", F.timestamp_micros("t").alias("event_time"), n.alias("quotes"),
                                  F.when(n > 1, F.sqrt(F.col("moved") + from_past)).alias("volatility"))


def rolling_volatility(spark: SparkSession, base_dir: str, span: str = "30 minutes") -> DataFrame:
    """At every clean quote, how strongly the symbol's price moved in the last 30 minutes."""
    return volatility(clean_quotes(judge_quotes(read_quotes(spark, base_dir)).drop("timestamp")), span)
