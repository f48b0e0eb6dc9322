"""Topic logs kept as Envelope folders, and topic subscription.

A topic log is a DataFrame with the Envelope columns ``topic, partition,
offset, key, value, msg_time``. Stored as files, a log is a Parquet folder
partitioned by ``topic``, so selecting topics prunes whole directories.
With a Kafka connector on the classpath, ``kafka_options`` gives the same
subscription for ``spark.readStream.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.ordering import rank_in_blocks
from tickflow.schemas import ENVELOPE

#: Partitions of a topic written by ``write_topic_folder``.
DEFAULT_TOPIC_PARTITIONS = 12


def whole_name_pattern(pattern: str) -> str:
    """A regex that matches a topic name only when ``pattern`` matches all of it, ignoring case."""
    return rf"(?i)\A(?:{pattern})\z"


def subscribe_pattern(envelopes: DataFrame, pattern: str) -> DataFrame:
    """Rows of every topic whose whole name matches ``pattern`` case-insensitively.

    Nothing else is filtered: repeated rows stay repeated.
    """
    return envelopes.filter(F.col("topic").rlike(whole_name_pattern(pattern)))


def subscribe_topic(envelopes: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic, chosen by exact name."""
    return envelopes.filter(F.col("topic") == F.lit(topic))


def kafka_options(pattern: str | None = None, topic: str | None = None) -> dict[str, str]:
    """Source options selecting the same topics on a Kafka broker."""
    if pattern is not None:
        return {"subscribePattern": f"(?i){pattern}"}
    return {"subscribe": topic}


def with_key_partition(messages: DataFrame, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """Add a log ``partition`` chosen from the key, so one key always lands in one partition."""
    return messages.withColumn(
        "partition", F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int")
    )


#: Offsets that one write can use in each partition of a topic.
OFFSETS_A_WRITE = 1 << 40


def with_offsets(messages: DataFrame, blocks: list[str], order_by: list[str], write: int = 0) -> DataFrame:
    """Add ``offset``: the message's place in its ``topic`` and ``partition``, by ``blocks``, then ``order_by``.

    Together these columns must tell messages of one partition apart. Then offsets depend
    on the messages and the number of the write alone, not on how Spark deals rows to
    tasks, so a repeated write gives each message its former offset. Those of a later
    ``write`` are larger. Only rows that are equal in ``blocks`` are sorted in one task.
    """
    ranked = rank_in_blocks(messages, ["topic", "partition"], blocks, blocks, order_by, "offset")
    return ranked.withColumn("offset", F.col("offset") + F.lit(int(write) * OFFSETS_A_WRITE))


def envelopes_of(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Messages with ``topic, partition, offset, key, value`` as Envelope rows, with the ``extra`` columns."""
    return messages.select(
        F.col("topic").cast("string").alias("topic"),
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.current_timestamp().alias("msg_time"),
        *extra,
    )


def published(messages: DataFrame, blocks: list[str], order_by: list[str], topic: str | None = None,
              write: int = 0, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """Keyed messages (``key``, ``value``) as Envelope rows, with positions in the order of ``with_offsets``.

    The topic is ``topic`` or, when that is None, each message's own ``topic`` column.
    """
    if topic is not None:
        messages = messages.withColumn("topic", F.lit(topic))
    return envelopes_of(with_offsets(with_key_partition(messages, partitions), blocks, order_by, write))


def write_topic_folder(messages: DataFrame, path: str, blocks: list[str], order_by: list[str], topic: str | None = None,
                       write: int = 0, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> None:
    """Publish keyed messages (``key``, ``value``) to an Envelope folder; see ``published``.

    Number the writes to one folder from 0; repeating a write replaces it.
    """
    rows = published(messages, blocks, order_by, topic, write, partitions).withColumn("write", F.lit(int(write)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "write").parquet(path))


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read an Envelope folder written by ``write_topic_folder``."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE.fieldNames())


def envelope_from_kafka(records: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value, broker timestamp) as Envelope rows."""
    return records.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_time"),
    )


def stream_kafka(spark: SparkSession, bootstrap_servers: str, pattern: str | None = None,
                 topic: str | None = None, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Envelope stream from a Kafka broker (needs the Spark Kafka connector on the classpath).

    ``pattern`` subscribes to every topic whose whole name matches it,
    ignoring case; ``topic`` subscribes to one topic by exact name. The
    query's checkpoint records the offsets, so a restarted job resumes where
    it stopped.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets))
    for k, v in kafka_options(pattern, topic).items():
        reader = reader.option(k, v)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return envelope_from_kafka(reader.load())


def kafka_records(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Keyed messages shaped for the Kafka sink: ``key``, ``value`` and, when given, ``topic``."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    elif "topic" in messages.columns:
        cols.append(F.col("topic").cast("string").alias("topic"))
    return messages.select(*cols)
