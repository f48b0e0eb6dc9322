"""The historical quote table sent again as a price topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.functions.codec import encode_quote
from tickflow.functions.csv_fields import LETTER
from tickflow.sources.sinks import write_table
from tickflow.sources.tables import read_quotes
from tickflow.sources.topics import envelopes_of, kafka_records, with_key_partition

NUMBERS = ["open", "high", "low", "close", "volume"]


def plain_decimal(number: str) -> Column:
    """A finite double as digits without an exponent, which read back as the same double."""
    text = F.abs(number).cast("string")
    digits = F.replace(F.substring_index(text, "E", 1), F.lit("."), F.lit(""))
    power = F.substring_index(text, "E", -1).try_cast("int")
    whole = F.rpad(digits, power + 1, F.lit("0"))
    rest = F.substr(digits, power + 2)
    large = F.when(F.length(digits) > power + 1, F.concat(whole, F.lit("."), rest)).otherwise(whole)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.when(~text.contains("E"), text).when(power >= 0, large).otherwise(small)
    return F.concat(F.when(F.col(number) < 0, "-").otherwise(""), plain)


def in_key_order(messages: DataFrame) -> DataFrame:
    """Messages dealt so that one task sends all of a key, by offset: a broker then receives them in order."""
    return messages.repartition("key").sortWithinPartitions("offset")


def republish_quotes(spark: SparkSession, base_dir: str, topic: str = "prices", out_dir: str | None = None,
                     kafka: dict[str, str] | None = None) -> DataFrame:
    """One JSON message per quote, keyed by symbol, in arrival order; the published rows.

    A message's offset is its quote's sequence number, so that it stays the same
    however often the table is sent. Messages go to the topic folder
    ``<out_dir>/topics`` and, with ``kafka`` (the options of Spark's Kafka sink), to a
    broker too. There one task sends all messages of a symbol, in order. Quotes that ingestion would
    discard, with a letter in their time text or a number that isn't finite, are
    written to ``<out_dir>/rejects``.
    """
    out_dir = out_dir or new_work_dir(spark, "republish_quotes")
    bad = F.coalesce(F.col("timestamp").rlike(LETTER), F.lit(False))
    for number in NUMBERS:
        bad = bad | F.isnan(number) | (F.abs(number) == float("inf"))
    quotes = read_quotes(spark, base_dir)
    write_table(quotes.where(bad), f"{out_dir}/rejects")
    messages = quotes.where(~bad).select(
        "seq", F.col("seq").alias("offset"), F.lit(topic).alias("topic"), F.col("symbol").alias("key"),
        encode_quote("timestamp", *map(plain_decimal, NUMBERS)).alias("value"))
    write_table(envelopes_of(with_key_partition(messages), ("seq",)), f"{out_dir}/topics", ["topic"])
    published = spark.read.parquet(f"{out_dir}/topics")
    if kafka:
        kafka_records(in_key_order(published), topic).write.format("kafka").options(**kafka).save()
    return published.select("seq", F.col("topic").cast("string").alias("topic"), "key", "offset", "value")
