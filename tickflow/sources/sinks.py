"""Writers for job outputs: tables, text lines and topic folders.

Outputs are written as Parquet (or text) folders. A job that writes and then
reads back its result also cuts its lineage: a lost executor then re-reads
the written files instead of recomputing the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet under ``path``, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, columns in their original order."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_text_lines(df: DataFrame, line_col: str, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row (no header, no quoting)."""
    df.select(line_col).write.mode(mode).text(path)
