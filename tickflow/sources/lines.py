"""Scan raw CSV quote files into lines.

Files are read in splits, so one large file is worked on by many tasks. Lines
are numbered in two levels: within a split, then by the line counts of the splits
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickflow.operators.ordering import rank_in_blocks


def scan_quote_lines(spark: SparkSession, path: str, line_end: str | None = "\n") -> DataFrame:
    """Lines of every file under ``path`` (a folder or glob): ``path, line_no, line``.

    Lines end at ``line_end`` only, so a carriage return before a line feed stays; with
    None they end at a line feed, a carriage return or both. A file's last line end
    does not start another line. Folders named ``column=value`` add that column.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    lines = reader.text(path).withColumns({
        "path": F.col("_metadata.file_path"), "_split": F.col("_metadata.file_block_start"),
        "_row": F.monotonically_increasing_id()})
    ranked = rank_in_blocks(lines, ["path"], ["_split"], ["_split"], ["_row"], "line_no")
    rest = [c for c in lines.columns if c not in ("path", "value", "_split", "_row")]
    return ranked.select("path", (F.col("line_no") + 1).cast("int").alias("line_no"), F.col("value").alias("line"), *rest)


def stream_quote_lines(spark: SparkSession, path: str, line_end: str | None = "\n",
                       columns: tuple[StructField, ...] = ()) -> DataFrame:
    """Lines of new files under ``path`` as a stream, not numbered: ``line`` and the folders' ``columns``."""
    reader = spark.readStream.schema(StructType([StructField("value", StringType()), *columns]))
    reader = reader if line_end is None else reader.option("lineSep", line_end)
    return reader.text(path).withColumnRenamed("value", "line")
