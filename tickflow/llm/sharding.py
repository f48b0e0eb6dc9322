"""Balanced shards by longest-processing-time scheduling.

Rows that must stay together form a group. Groups go, largest first, to the
shard with the least load so far. To do this for any number of groups, only
groups that are large against the whole are scheduled one by one; the many small
ones are first bundled by hash into a fixed number of bundles of near equal size.
So the schedule has a bounded number of entries whatever the size of the table.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import read_corpus, stored

BUNDLES = 16_384
SLOT_BLOCKS = 1_024


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Give every unit, largest first (ties: smaller number first), to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        load, shard = heapq.heappop(heap)
        out[unit] = shard
        heapq.heappush(heap, (load + sizes[unit], shard))
    return out


def assign_shards(rows: DataFrame, group: Column, size: Column, shards: int, order_by: str,
                  bundles: int = BUNDLES) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Rows with equal ``group`` (a 64-bit number, never null) stay in one shard;
    ``size`` is a row's non-negative load. A group of more than one shard's fair
    share still stays whole, and the other shards are kept even. An empty table
    gives an empty result. Slots follow ``order_by`` within blocks of a shard.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"_group": group, "_size": size})
    groups = rows.groupBy("_group").agg(F.sum("_size").alias("_size"))
    groups = stored(groups, "groups")
    total = groups.agg(F.sum("_size")).first()[0] or 0
    # At most ``bundles`` groups can be so large.
    large = [tuple(r) for r in groups.where(F.col("_size") * bundles > total).collect()]
    bundle = F.pmod(F.xxhash64("_group"), F.lit(bundles))
    small = (groups.where(F.col("_size") * bundles <= total).groupBy(bundle.alias("b"))
             .agg(F.sum("_size").alias("s")).collect())
    sizes = {k: s for k, (_, s) in enumerate(large, bundles)} | {r["b"]: r["s"] for r in small}
    placed = schedule(sizes, shards)
    single = spark.createDataFrame(
        [(g, placed[k]) for k, (g, _) in enumerate(large, bundles)], "_group long, _single int")
    bundled = spark.createDataFrame([(r["b"], placed[r["b"]]) for r in small], "_bundle long, _bundled int")
    # Both tables have at most ``bundles`` rows, so they can go to every worker.
    rows = (rows.join(F.broadcast(single), "_group", "left").withColumn("_bundle", bundle)
            .join(F.broadcast(bundled), "_bundle", "left")
            .withColumn("shard", F.coalesce("_single", "_bundled")))
    return with_slots(rows, order_by).drop("_group", "_size", "_single", "_bundle", "_bundled")


def with_slots(rows: DataFrame, order_by: str, blocks: int = SLOT_BLOCKS) -> DataFrame:
    """Number the rows of each ``shard`` from 0 in two levels, so that no task sorts a whole shard."""
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(order_by), F.lit(blocks)))
    counts = rows.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(order_by))
    return (rows.withColumn("_own", own).join(counts, ["shard", "_block"])
            .withColumn("slot", F.col("_before") + F.col("_own") - 1).drop("_block", "_own", "_before"))


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Put all documents into shards of near equal bytes, equal texts together.

    A document's size is its text's UTF-8 bytes (null: none) plus 8 for its id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_corpus(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    rows = stored(rows, "sizes")
    rows = assign_shards(rows, F.col("_text"), F.col("size"), shards, "doc_id")
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
