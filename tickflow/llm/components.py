"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import stored


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0..size-1`` joined by ``a[i] - b[i]``: each node's smallest reachable node."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node on an edge ``(a, b)``; root: its smallest reachable node.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Both take
    a minimum per node, combined before the shuffle, and a join; no node's
    neighbours are ever gathered in one place. The number of passes grows with
    the logarithm of the graph's size. Each pass is written to the shared folder.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = stored(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct())
