"""Exact top-k search by inner product with a uniform threshold in three phases.

A vector's score is the sum of the scores of a few slices of its components.

1. Each slice's best candidates are gathered; the k-th best whole score among
   them is a cutoff that the true k-th best can't fall below.
2. The cutoff goes back to all data. A vector that reaches it must reach an equal
   share of it in at least one slice, so only such entries are collected.
3. The missing slices of those candidates are added, and they are ranked exactly.

Queries and vectors travel in blocks, so every step is a few matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import read_corpus, stored

SLICES = 4
QUERY_BLOCK = 1_024
VECTOR_BLOCK = 4_096

BLOCK = "ids binary, matrix binary, width long"


def block(ids: np.ndarray, vectors: pa.Array) -> dict[str, object]:
    """One row that holds many vectors; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    matrix = np.zeros((len(ids), width))
    matrix[np.arange(width)[None, :] < sizes[:, None]] = vectors.flatten().to_numpy()
    return {"ids": ids.astype(np.int64).tobytes(), "matrix": matrix.tobytes(), "width": width}


def unblock(ids: bytes, matrix: bytes, width: int, full: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.pad(np.frombuffer(matrix).reshape(len(ids), width), ((0, 0), (0, full - width)))


def slice_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products by slice: slices x queries x vectors."""
    bounds = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return np.stack([queries[:, i:j] @ vectors[:, i:j].T for i, j in pairwise(bounds)])


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best entries; ties go to smaller ids."""
    order = np.lexsort((ids, -score, query))
    run = query[order]
    first = np.searchsorted(run, run)
    return order[np.arange(len(run)) - first < k]


def gather(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Phase 1: ``(query, vector)`` places that are among the ``k`` best of some slice."""
    chosen = np.zeros(scores.shape[1:], bool)
    for part in scores:
        top = np.argpartition(-part, min(k, part.shape[1] - 1), axis=1)[:, :k]
        np.put_along_axis(chosen, top, True, axis=1)
    return np.nonzero(chosen)


def collect(scores: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phase 2: places whose score in some slice reaches an equal share of the cutoff."""
    return np.nonzero((scores * SLICES >= cutoff[None, :, None]).any(axis=0))


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Each query's ``k`` best vectors: ``query_id, rank`` (from 1)``, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles); queries are
    the rows where ``is_query`` holds. Candidates are all rows with another id; ties
    go to smaller ids, and repeated rows are candidates of their own. Scores are
    exact up to 2**53. Rows without id or vector take no part, nor do vectors with
    missing or non-finite components. With fewer than ``k`` candidates, all are returned.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = stored(vectors.select("vec_id", "vector", is_query.alias("_query"))
                     .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite), "vectors")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), VECTOR_BLOCK):
                part = batch.slice(i, VECTOR_BLOCK)
                yield pa.RecordBatch.from_pylist([block(part.column(0).to_numpy(), part.column(1))])

    queries = vectors.where("_query").dropDuplicates(["vec_id"])
    groups = -(-queries.count() // QUERY_BLOCK)
    # Every block of vectors meets every block of queries.
    blocks = (vectors.select("vec_id", "vector").mapInArrow(pack, BLOCK)
              .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))) if groups else None)

    def meet(queries: DataFrame, resolve: bool) -> DataFrame:
        def pack_queries(table: pa.Table) -> pa.Table:
            row = block(table["vec_id"].to_numpy(), table["vector"])
            return pa.Table.from_pylist([{"group": table["group"][0].as_py(), "cutoffs": table["cutoff"].to_numpy().tobytes()}
                                         | {f"q_{name}": value for name, value in row.items()}])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                full = max(row["q_width"], row["width"])
                query_ids, query = unblock(row["q_ids"], row["q_matrix"], row["q_width"], full)
                ids, matrix = unblock(row["ids"], row["matrix"], row["width"], full)
                cutoffs = np.frombuffer(row["cutoffs"])
                for i in range(0, len(query_ids), 128):
                    part = query_ids[i:i + 128]
                    scores = slice_scores(query[i:i + 128], matrix)
                    scores[:, part[:, None] == ids[None, :]] = -np.inf
                    q, v = collect(scores, cutoffs[i:i + 128]) if resolve else gather(scores, k)
                    total = scores[:, q, v].sum(axis=0)  # phase 3: the remaining slices
                    there = total > -np.inf
                    q, v, total = q[there], v[there], total[there]
                    kept = best(q, ids[v], total, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[q[kept]]), pa.array(ids[v[kept]]), pa.array(total[kept].astype(np.int64))],
                        ["query_id", "vec_id", "score"])

        packed = queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).groupBy(
            "group").applyInArrow(pack_queries, "group long, cutoffs binary, q_ids binary, q_matrix binary, q_width long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (blocks.join(packed, "group").drop("group").mapInArrow(run, "query_id long, vec_id long, score long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    if not groups:
        return vectors.where("false").select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                                             F.lit(0).cast("long").alias("score"))
    cutoffs = (meet(queries.withColumn("cutoff", F.lit(0.0)), False).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff")))
    none = F.lit(float("-inf"))  # fewer than k candidates: all are collected
    found = meet(queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", none)), True)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """For each embedding whose id is divisible by ``every``, the ``k`` others with the highest scores.

    Components are scaled to whole numbers, ``floor(256 * x)``.
    """
    vectors = read_corpus(spark, base_dir, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))).alias("vector"))
    return top_k(vectors, F.col("vec_id") % every == 0, k)
