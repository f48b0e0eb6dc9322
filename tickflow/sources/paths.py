"""File-system checks through Spark's Hadoop configuration (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a glob pattern."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [status.getPath().toString() for status in found or ()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, with all it holds; nothing happens if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
