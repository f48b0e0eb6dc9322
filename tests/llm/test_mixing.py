"""Source mixes: targets, routes over overlapping sources, and the documents taken."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import product

from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_texts
from tickflow.llm import mixing


def test_targets_stop_at_three_copies():
    sizes = {"a": 10, "b": 1000, None: 1, "c": 0}
    order = mixing.by_name(set(sizes))
    assert order == ["a", "b", "c", None]
    got = mixing.shares(sizes, dict(zip(order, [1, 2, 3, 1], strict=True)), 1011)
    assert got == {"a": 30, "b": 978, "c": 0, None: 3}
    assert mixing.shares({"a": 0}, {"a": 1}, 0) == {"a": 0} and mixing.shares({}, {}, 0) == {}
    assert mixing.shares({"a": 5, "b": 5}, {"a": 1, "b": 2}, 10) == {"a": Fraction(10, 3), "b": Fraction(20, 3)}


def test_routes_cost_least():
    """The flow meets as much as any choice does, and no choice that meets as much repeats less."""
    r = random.Random(3)
    for _ in range(60):
        patterns = {p: r.randint(1, 2) for p in r.sample([("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "b", "c")], 3)}
        quotas = {s: r.randint(0, 5) for s in "abc"}

        def cost(words: int, size: int) -> int:
            return sum(max(0, words - k * size) for k in (1, 2))

        ways = []
        for amounts in product(*(range(3 * size + 1) for size in patterns.values())):
            # Quotas can take these amounts if every set of sources has room for the patterns within it.
            fits = all(sum(n for p, n in zip(patterns, amounts, strict=True) if set(p) <= set(s)) <= sum(quotas[x] for x in s)
                       for s in ("a", "b", "c", "ab", "bc", "ac", "abc"))
            if fits:
                ways.append((-sum(amounts), sum(cost(n, size) for n, size in zip(amounts, patterns.values(), strict=True))))
        taken = mixing.route(patterns, quotas)
        assert (-sum(taken.values()), sum(cost(taken[p], size) for p, size in patterns.items())) == min(ways)


def test_documents_reach_their_sources_targets(spark, tmp_path):
    texts = odd_texts()
    rows = [(i, texts[i % len(texts)] if i % 3 else "few words"[i % 2 * 4:], [None, "b", "a", "é", "b", "b"][i % 6]) for i in range(400)]
    df = spark.createDataFrame([*rows, (None, "no id here", "b"), rows[1], rows[1]], "doc_id long, text string, source string")
    outs = []
    for parts in (1, 7):
        folder = f"{tmp_path}/{parts}"
        df.repartition(parts).write.parquet(f"{folder}/documents.parquet")
        outs.append(mixing.source_mix(spark, folder).toPandas())
    out = outs[0]
    assert sorted(map(repr, outs[0].to_numpy().tolist())) == sorted(map(repr, outs[1].to_numpy().tolist()))
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0d]+", t or "")) for i, t, _ in rows}
    assert len(out) == 403 and all(sizes.get(r.doc_id, 3) == r.size for r in out.itertuples())
    assert ((out.taken >= 0) & (out.taken <= 3 * out["size"])).all()
    for target, group in out.groupby("target"):
        assert abs(group.taken.sum() - target) <= 1 and group["size"].sum() == group.source_size.iloc[0]
    assert abs(out.taken.sum() - out["size"].sum()) <= 4


def test_overlapping_sources(spark):
    df = documents(spark, odd_texts())
    both = F.when(F.col("doc_id") % 2 == 0, F.array(F.lit("a"), F.lit("b"))).when(F.col("doc_id") < 15, F.array(F.lit("b")))
    rows, sizes, targets = mixing.mix(df, both, [1])
    rows = rows.toPandas()
    assert len(rows) == df.count() and rows[rows.sources.map(len) == 0].taken.sum() == 0
    assert abs(rows.taken.sum() - float(sum(targets.values()))) <= 2 and sizes["b"] > sizes["a"]


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert mixing.source_mix(spark, str(tmp_path)).count() == 0
