"""Message-log steps: deduplicate redelivered copies, decode values, quarantine bad ones.

A log position ``(topic, partition, offset)`` identifies a message; a
redelivered copy repeats the whole row. Deduplication is therefore a
``distinct`` over the row, which aggregates partially before the shuffle.
Values are parsed once per row, on the map side, so the shuffle moves the
decoded narrow columns rather than the raw JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.codec import BAD_MESSAGE, is_good, parse_members, quote_value, stats_value
from tickflow.schemas import QUOTE_FIELDS, STATS_FIELDS

POSITION = ["topic", "partition", "offset"]


def dedupe_positions(envelopes: DataFrame) -> DataFrame:
    """One row per log position; copies at a position are identical rows."""
    return envelopes.distinct()


def _parsed(envelopes: DataFrame, members: list[str]) -> DataFrame:
    """Envelopes with the value parsed once into a ``_parsed`` struct column.

    The struct is produced by a generator (``inline`` of a one-element array)
    so that later filters and projections read the parsed columns instead of
    the optimizer copying the ``from_json`` call into every predicate.
    """
    one = F.array(F.struct(parse_members("value", members).alias("_parsed")))
    return envelopes.select(*envelopes.columns, F.inline(one))


def _decode(envelopes: DataFrame, members: list[str], value_cols) -> DataFrame:
    parsed = _parsed(envelopes, members)
    return parsed.select(
        *POSITION,
        F.col("key").alias("symbol"),
        "msg_time",
        is_good("_parsed", members).alias("_good"),
        *value_cols("_parsed"),
    )


def decode_quotes(envelopes: DataFrame) -> DataFrame:
    """Typed quotes of the good messages (duplicates not removed here).

    Columns: topic, partition, offset, symbol, msg_time, timestamp, open,
    high, low, close, volume.
    """
    d = _decode(envelopes, QUOTE_FIELDS, quote_value)
    return d.filter("_good").drop("_good")


def decode_stats(envelopes: DataFrame) -> DataFrame:
    """Typed summaries of the good stats messages (duplicates not removed here)."""
    d = _decode(envelopes, STATS_FIELDS, stats_value)
    return d.filter("_good").drop("_good")


def bad_messages(envelopes: DataFrame, members: list[str]) -> DataFrame:
    """Messages whose value is not a JSON object or misses a member: ``reason = 'bad_message'``."""
    parsed = _parsed(envelopes, members)
    return parsed.filter(~is_good("_parsed", members)).select(
        *POSITION, "key", "value", F.lit(BAD_MESSAGE).alias("reason")
    )


def bad_quote_messages(envelopes: DataFrame) -> DataFrame:
    """Price messages that cannot be decoded as quotes."""
    return bad_messages(envelopes, QUOTE_FIELDS)


def bad_stat_messages(envelopes: DataFrame) -> DataFrame:
    """Stats messages that cannot be decoded as summaries."""
    return bad_messages(envelopes, STATS_FIELDS)


def log_positions(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, redeliveries, offset range, resume position.

    Two balanced aggregations instead of one ``count(distinct offset)``: the
    first groups by the full position, which spreads a busy log partition over
    all reducers; the second combines the per-offset rows map-side.
    """
    per_offset = envelopes.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("msg_time").alias("_first"),
        F.max("msg_time").alias("_last"),
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    )
    return agg.select(
        "topic", "partition", F.col("rows").cast("long").alias("rows"), "messages",
        (F.col("rows") - F.col("messages")).cast("long").alias("redelivered"),
        "min_offset", "max_offset", (F.col("max_offset") + F.lit(1)).alias("next_offset"),
        "first_time", "last_time",
    )
