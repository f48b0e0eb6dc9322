"""Explicit schemas of every record the jobs read or write.

Nothing is inferred: each source is read with the schema below, so a changed
upstream file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

#: Typed quote ticks: one row per quote, ``seq`` gives arrival order.
QUOTES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

#: A message-log row as read from a broker topic (both the price and the
#: stats topics use it). ``(topic, partition, offset)`` is the log position.
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

#: Uploaded CSV files: the symbol and target topic given with each upload.
QUOTE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

#: Raw text lines of the uploaded files, numbered from 1 within each file.
QUOTE_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

#: Members of a quote message's JSON value, all carried as text on the wire.
QUOTE_FIELDS = ["timestamp", "open", "high", "low", "close", "volume"]

#: Members of a stats message's JSON value, in wire order.
STATS_FIELDS = [
    "lastTimestamp",
    "meanHigh",
    "meanLow",
    "meanOpen",
    "meanClose",
    "meanVolume",
    "lastClose",
]

TABLES = {
    "quotes": QUOTES,
    "quote_messages": ENVELOPE,
    "stat_messages": ENVELOPE,
    "quote_files": QUOTE_FILES,
    "quote_lines": QUOTE_LINES,
}
