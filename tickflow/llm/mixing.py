"""Choose how much of each document enters a training mix, so that sources get their target shares.

Sources may overlap: a document can belong to several. Documents are first added up
by the set of sources that they belong to, their pattern. A min-cost flow then
routes words from patterns to the sources' quotas. Taking a pattern's words again
costs more each time, and nothing else costs anything, so the cheapest paths are
those from the least repeated patterns: the flow is built in rounds, one for each
repetition. Last, every pattern's share is taken from its documents in a seeded
random order, the last one only in part.

Only the patterns' totals reach the driver; a mix has as many as it has
combinations of named sources. Documents are put in order in many small ranges of
their hashes, so no source is ever sorted in one task.
"""

from __future__ import annotations

from collections import deque
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import read_corpus, stored

#: No document is taken more often than this.
REPEATS = 3

SEED = 42

Source = str | None
Pattern = tuple[Source, ...]


def by_name(sources: set[Source]) -> list[Source]:
    """Sources by code point, the missing name last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def shares(sizes: dict[Source, int], weights: dict[Source, int], total: int, repeats: int = REPEATS) -> dict[Source, Fraction]:
    """``total`` words dealt out by weight; what a source can't give in ``repeats`` copies goes to the others."""
    open_, out, left = set(sizes), dict.fromkeys(sizes, Fraction(0)), Fraction(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > repeats * sizes[s]}
        for s in full or open_:
            out[s] = Fraction(repeats * sizes[s]) if full else weights[s] * unit
        if not full:
            break
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def augment(start: Pattern, room: int, quota: dict[Source, int], flow: dict[Source, dict[Pattern, int]]) -> int:
    """Route up to ``room`` more words from one pattern along a shortest free path; how many it took.

    A full source can pass words of another pattern on to that one's other sources.
    """
    came: dict[Source, tuple[Source, Pattern] | None] = dict.fromkeys(start)
    queue = deque(start)
    while queue:
        source = queue.popleft()
        if quota[source]:
            path, at = [], source
            while came[at]:
                path.append((at, *came[at]))
                at = came[at][0]
            amount = min([room, quota[source], *(flow[before][pattern] for _, before, pattern in path)])
            for to, before, pattern in path:
                flow[before][pattern] -= amount
                flow[to][pattern] = flow[to].get(pattern, 0) + amount
            flow[at][start] = flow[at].get(start, 0) + amount
            quota[source] -= amount
            return amount
        for pattern, amount in flow[source].items():
            for to in pattern if amount else ():
                if to not in came:
                    came[to] = source, pattern
                    queue.append(to)
    return 0


def route(sizes: dict[Pattern, int], quotas: dict[Source, int], repeats: int = REPEATS) -> dict[Pattern, int]:
    """Words to take from each pattern: as much of the quotas as can be met, with the fewest repetitions."""
    quota, flow = dict(quotas), {s: {} for s in quotas}
    taken = dict.fromkeys(sizes, 0)
    for _ in range(repeats):
        for pattern, size in sizes.items():
            room = size
            while room and (amount := augment(pattern, room, quota, flow)):
                room -= amount
                taken[pattern] += amount
    return taken


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, sources: Column, weights: list[int], id_col: str = "doc_id", seed: int = SEED,
        repeats: int = REPEATS) -> tuple[DataFrame, dict[Source, int], dict[Source, Fraction]]:
    """How many words of each document a mix takes; and each source's size and target.

    ``sources`` is an array with the names of a document's sources; null is a name too, and
    an empty array belongs nowhere, so nothing is taken. Sources get ``weights`` in the
    order of their names, over and over. Returns ``id, sources, size, taken`` for each row: ``taken``
    counts repetitions, so a document of ten words with 14 taken enters once whole and once with
    its first four. Null and empty texts have size 0. The choice depends on ids, texts and
    ``seed`` alone; of fully equal rows any may be the one that is taken.
    """
    names = F.coalesce(F.array_sort(F.array_distinct(sources)), F.array().cast("array<string>"))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), names.alias("sources"), word_count("text").alias("size"),
        F.xxhash64(F.lit(seed), id_col, "text").alias("place")), "sizes")
    totals = rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    patterns = {tuple(r["sources"]): r["size"] for r in sorted(totals, key=repr) if r["sources"]}
    sizes = {s: sum(size for p, size in patterns.items() if s in p) for s in {s for p in patterns for s in p}}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(by_name(set(sizes)))}
    targets = shares(sizes, weight, sum(patterns.values()), repeats)
    taken = route(patterns, {s: round(t) for s, t in targets.items()}, repeats)

    plan = docs.sparkSession.createDataFrame(
        [(list(p), n // max(1, patterns[p]), n % max(1, patterns[p])) for p, n in taken.items()],
        "sources array<string>, whole long, rest long")
    ranged = rows.withColumn("range", F.shiftright("place", 52))  # one of 4,096
    before = Window.partitionBy("sources").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("sources", "range").agg(F.sum("size").alias("all")).select(
        "sources", "range", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("sources", "range").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("_before")))
    out = (ranged.join(ranges, ["sources", "range"]).withColumn("_before", ahead).join(plan, "sources", "left")
           .select("id", "sources", "size", F.coalesce(F.col("whole") * F.col("size") + part, F.lit(0)).alias("taken")))
    return out, sizes, targets


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text", "source")
    rows, sizes, targets = mix(docs, F.array("source"), [1, 2, 3])
    goals = spark.createDataFrame([([s], sizes[s], float(targets[s])) for s in sizes],
                                  "sources array<string>, source_size long, target double")
    return rows.join(goals, "sources").select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
