"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint condenses a text's word shingles into 64 bits; similar texts
differ in few bits. To find all pairs within a few bits, a vantage-point tree
splits the fingerprints: each node keeps those within a radius of its vantage
point on one side and the rest on the other. By the triangle inequality a search
must visit both sides only if its own distance lies next to the radius, so each
fingerprint is sent to the shard that it belongs to and to the few shards whose
border it touches. Within a shard the same search goes on in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.components import local_components, smallest_reachable
from tickflow.llm.tables import read_corpus, stored, temporary_tables

SHARD_SIZE = 16_384
SAMPLE_SIZE = 65_536
LEAF_SIZE = 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 if it has no words.

    Bit i is set if it is set in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(
        starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(bits), 255):  # so many rows add up within a byte
        ones += bits[i:i + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """``(id_col, text_hash, fingerprint)`` of each row; null counts as empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], [id_col, "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, text_hash long, fingerprint long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits."""
    return np.bitwise_count(a ^ b).astype(np.int16)


def split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and a radius that leave points on both sides; None if all are equal."""
    for vantage in (points[0], points[-1]):
        far = distance(points, vantage)
        radius = int(np.median(far))
        if radius == far.max():
            radius -= 1
        if (far <= radius).any() and (far > radius).any():
            return vantage, radius
    return None


def build_tree(sample: np.ndarray, depth: int) -> list:
    """Vantage-point tree as ``[vantage, radius, inner, outer]``; a leaf is ``[]``."""
    cut = split(sample) if depth and len(sample) > 1 else None
    if cut is None:
        return []
    inside = distance(sample, cut[0]) <= cut[1]
    return [*cut, build_tree(sample[inside], depth - 1), build_tree(sample[~inside], depth - 1)]


def visits(tree: list, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(leaf, rows, whether the row belongs there)`` for all leaves within ``reach`` of a point."""
    todo = [(tree, 1, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, name, rows, own = todo.pop()
        if not node:
            yield name, rows, own
            continue
        vantage, radius, inner, outer = node
        far = distance(points[rows], vantage)
        near, away = far <= radius + reach, far > radius - reach
        todo.append((inner, 2 * name, rows[near], own[near] & (far[near] <= radius)))
        todo.append((outer, 2 * name + 1, rows[away], own[away] & (far[away] > radius)))


def shard_links(points: np.ndarray, own: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``reach`` bits: an own point and any other one.

    Not every close pair is returned, but pairs that connect the same points.
    """
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    todo = [(np.flatnonzero(own), np.arange(len(points)))]
    while todo:
        home, seek = todo.pop()
        cut = split(points[home]) if len(home) > LEAF_SIZE else None
        if cut:
            far, away = distance(points[home], cut[0]), distance(points[seek], cut[0])
            todo.append((home[far <= cut[1]], seek[away <= cut[1] + reach]))
            todo.append((home[far > cut[1]], seek[away > cut[1] - reach]))
            continue
        for i in range(0, len(seek), 4096):
            rows = seek[i:i + 4096]
            close = np.bitwise_count(points[rows][:, None] ^ points[home][None, :]) <= reach
            close &= rows[:, None] != home[None, :]
            rows, close = rows[some := close.any(axis=1)], close[some]
            if not len(rows):
                continue
            first = close.argmax(axis=1)  # a row hangs on its first neighbour, and so do its other ones
            a.append(rows)
            b.append(home[first])
            for k in np.unique(first):
                others = np.flatnonzero(close[first == k].any(axis=0))
                a.append(home[others])
                b.append(np.full(len(others), home[k]))
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 2, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Group rows whose fingerprints are linked, directly or through others.

    Two fingerprints are linked if they differ in at most ``max_distance`` bits.
    Returns one row for each row of ``docs``: ``id_col``, ``text_hash``,
    ``fingerprint`` (16 hexadecimal digits), ``component_id``, the group's
    smallest id, and ``group``, a number that tells groups apart. Null and blank texts have fingerprint zero, which is linked like
    any other; a row without an id is grouped, but never gives its group a name.
    Other columns are ignored. Equal fingerprints are merged before any search.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    size = prints.agg(F.approx_count_distinct("fingerprint")).first()[0]
    sample = points.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_SIZE).select("fingerprint")
    depth = max(0, int(np.ceil(np.log2(max(1, size) / shard_size))))
    tree = build_tree(sample.toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64), depth) if depth else []

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64)
            for shard, rows, own in visits(tree, values.view(np.uint64), max_distance):
                yield pd.DataFrame({"shard": shard, "fingerprint": values[rows], "own": own})

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        values = frame["fingerprint"].to_numpy(np.int64)
        found = shard_links(values.view(np.uint64), frame["own"].to_numpy(bool), max_distance)
        label = local_components(len(values), *found)
        joined = np.flatnonzero(label != np.arange(len(values)))
        return pd.DataFrame({"a": values[joined], "b": values[label[joined]]})

    links = (points.select("fingerprint").mapInPandas(deal, "shard long, fingerprint long, own boolean")
             .groupBy("shard").applyInPandas(link, "a long, b long"))
    with temporary_tables(docs.sparkSession) as keep:
        roots = keep(smallest_reachable(links).withColumnRenamed("node", "fingerprint"), "roots")
    points = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = points.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = points.join(named, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return prints.join(named, "fingerprint").select(
        id_col, "text_hash", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "group")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_corpus(spark, base_dir, "documents")).drop("text_hash", "group")
