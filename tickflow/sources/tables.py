"""Read the quote tables with their explicit schemas.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reading with
a fixed schema keeps column pruning and filter push-down working: only the
columns a job selects are read from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one quote table by name (see ``tickflow.schemas.TABLES``)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed quote ticks."""
    return read_table(spark, base_dir, "quotes")


def read_quote_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price-topic message log."""
    return read_table(spark, base_dir, "quote_messages")


def read_stat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stats-topic message log."""
    return read_table(spark, base_dir, "stat_messages")


def read_quote_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded CSV files: symbol, target topic and upload time per file."""
    return read_table(spark, base_dir, "quote_files")


def read_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text lines of the uploaded files."""
    return read_table(spark, base_dir, "quote_lines")

