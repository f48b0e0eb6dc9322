"""Document lengths from flat token files that have no index.

A token file is one long run of token ids in which an end-of-document id closes
each document. Files are read in blocks that are cut without regard to documents.
Each block is searched on its own for end ids; a prefix scan over the blocks'
small summaries then gives every block its place in the file and the last
document end before it, so documents that run across blocks come out whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import stored

BLOCK_TOKENS = 1 << 20


def open_file(path: str) -> pa.NativeFile:
    """A local or remote file, for reads at any place."""
    local = re.fullmatch(r"(?:file:/*(?=/))?(/.*)", path)
    if local:
        return pa.OSFile(local[1])
    system, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return system.open_input_file(name)


def file_blocks(spark: SparkSession, path: str, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of all token files that ``path`` (a file, folder or glob) names: ``file, block, tokens``.

    Each task reads only the byte ranges of its own blocks, so one large file keeps many
    tasks busy. Bytes after a file's last whole token are left out; empty files have no blocks.
    """
    width = np.dtype(dtype).itemsize
    size = block_tokens * width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with open_file(file) as source:
                    tokens = source.read_at(min(size, length - block * size), block * size)
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([tokens])],
                                                 ["file", "block", "tokens"])

    files = spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("file"), (F.col("length") - F.col("length") % width).alias("length")).where("length > 0")
    last = F.floor((F.col("length") - 1) / size)
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), "length")
    return blocks.repartition("file", "block").mapInArrow(read, "file string, block long, tokens binary")


def _same(a: DataFrame, b: DataFrame, *names: str) -> Column:
    """Whether rows agree in the columns ``names``, null being a value like others."""
    both = F.lit(True)
    for name in names:
        both &= a[name].eqNullSafe(b[f"_{name}"])
    return both


def document_lengths(blocks: DataFrame, end_id: int, dtype: str = "<u2", keys: str | None = None) -> DataFrame:
    """One row for each document: ``file, document`` (from 0)``, start, n_tokens, closed, key``.

    ``blocks`` has ``file``, ``block`` (its order in the file) and ``tokens`` (ids
    as binary numbers of ``dtype``). ``start`` counts tokens from the start of the
    file; ``n_tokens`` leaves out the end id. Two end ids in a row enclose an empty
    document. Tokens after a file's last end id form a document that isn't closed.
    A block without tokens (null or empty) is skipped, and a repeated one counts
    once. A missing ``file`` is a file like others, and a missing ``block`` its first
    one. ``keys`` names a column that lists a key for each end id of the block, where
    the makers of the files noted them; otherwise, and for documents that aren't
    closed, ``key`` is null. Other columns are ignored.
    """
    listed = F.col(keys) if keys else F.lit(None).cast("array<long>")
    blocks = blocks.select("file", "block", "tokens", listed.alias("keys"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for data in batch.column(2):
                ids = np.frombuffer(data.as_py() or b"", dtype)
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == end_id))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(sizes, pa.int64()),
                 pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "keys", "size", "ends"])

    given = ", ".join(f"{c} {blocks.schema[c].dataType.simpleString()}" for c in ("file", "block", "keys"))
    found = stored(blocks.mapInArrow(search, f"{given}, size long, ends array<long>").where("size > 0")
                   .dropDuplicates(["file", "block"]), "ends")

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    place = found.select("file", "block", "size", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    place = place.withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    place = place.select(
        F.col("file").alias("_file"), F.col("block").alias("_block"), "offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max(F.col("offset") + F.col("last")).over(earlier), F.lit(-1)).alias("previous_end"))
    ends = found.join(place, _same(found, place, "file", "block")).select(
        "file", "offset", "before", "previous_end", "ends", "keys", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("previous_end")).otherwise(
        F.col("offset") + F.get("ends", F.col("k") - 1)) + 1
    closed = ends.select("file", (F.col("before") + F.col("k")).alias("document"), start.alias("start"),
                         (F.col("offset") + F.col("end") - start).alias("n_tokens"), F.lit(True).alias("closed"),
                         F.get("keys", F.col("k")).alias("key"))
    sizes = found.groupBy("file").agg(F.sum("size").alias("size"), F.sum(F.size("ends")).alias("document"))
    done = closed.groupBy(F.col("file").alias("_file")).agg(F.max(F.col("start") + F.col("n_tokens") + 1).alias("start"))
    tails = sizes.join(done, _same(sizes, done, "file"), "left")
    tails = tails.withColumn("start", F.coalesce("start", F.lit(0))).where("size > start")
    return closed.union(tails.select(
        "file", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False), F.lit(None)))
