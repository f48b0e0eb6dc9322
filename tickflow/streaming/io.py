"""Streaming sources and sinks: table streams, idempotent batch folders, upsert logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickflow import schemas
from tickflow.sources.paths import is_directory, matching_paths

AVAILABLE_NOW = {"availableNow": True}


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or one Parquet file) read as a stream of newly landed files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One of the quote tables (``<base_dir>/<name>.parquet``) read as a stream."""
    return stream_parquet(spark, f"{base_dir.rstrip('/')}/{name}.parquet", schemas.TABLES[name], max_files_per_trigger)


def start(writer, trigger: dict | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with ``trigger`` (default: all data now, then stop)."""
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()


def wait_for(query: StreamingQuery, trigger: dict | None) -> None:
    """Let ``query`` work off what is there before a query on its output starts."""
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
    else:
        query.processAllAvailable()


def batch_folder(path: str, batch_id: int) -> str:
    """The folder one micro-batch writes; rewriting it on replay keeps the output exactly-once."""
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch so that a replay of the same batch replaces, not repeats, it.

    Without ``partition_by`` the batch goes to ``<path>/batch_id=<id>``. With
    it, the layout is ``<path>/<col>=<value>/.../batch_id=<id>`` (for
    instance a folder per topic) and only the partitions this batch writes
    are overwritten.
    """
    if partition_by:
        (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").parquet(path))
    else:
        df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The rows one micro-batch wrote with ``write_batch``."""
    return spark.read.parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``path``, with their ``batch_id``."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    if not is_directory(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).select(*full.fieldNames())


#: Micro-batches between two snapshots of an upserted table.
SNAPSHOT_EVERY = 20


def upsert_batch(df: DataFrame, path: str, batch_id: int, keys: list[str], every: int = SNAPSHOT_EVERY) -> None:
    """Write the new rows of the keys that a micro-batch changed; every so often, also the whole table.

    Such a snapshot holds one row per key as of its micro-batch, and depends on that
    and earlier ones only, so a repeated micro-batch writes the same one again.
    """
    write_batch(df, path, batch_id)
    if (batch_id + 1) % every == 0:
        rows = read_upserted(df.sparkSession, path, df.schema, keys, batch_id)
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_snapshots/{int(batch_id):012d}")


def last_snapshot(spark: SparkSession, path: str, before: int) -> int | None:
    """The micro-batch of the newest complete snapshot earlier than ``before``."""
    done = matching_paths(spark, f"{path.rstrip('/')}/_snapshots/*/_SUCCESS")
    found = [int(p.split("/")[-2]) for p in done]
    return max((n for n in found if n < before), default=None)


def read_upserted(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                  upto: int | None = None) -> DataFrame:
    """Current rows of an upserted table: per key, the row of the latest micro-batch (up to ``upto``).

    Reads the newest snapshot and the micro-batches after it.
    """
    rows = read_batches(spark, path, schema)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    snapshot = last_snapshot(spark, path, upto if upto is not None else 1 << 62)
    if snapshot is not None:
        base = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/_snapshots/{snapshot:012d}")
        rows = rows.where(F.col("batch_id") > snapshot).unionByName(base.withColumn("batch_id", F.lit(snapshot)))
    value_cols = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
