"""SimHash fingerprints and groups against plain loops over all pairs."""

from __future__ import annotations

import numpy as np
import xxhash

from tests.llm.corpus import documents, odd_texts, words
from tickflow.llm.components import local_components, smallest_reachable
from tickflow.llm.simhash import build_tree, near_duplicates, shard_links, visits


def plain_fingerprint(text: str | None) -> int:
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], reach: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= reach and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    texts = odd_texts() + [words(400, 50).replace(" a", " b", k) for k in range(40)]
    docs = documents(spark, texts)
    prints = [plain_fingerprint(t) for t in texts]
    want = groups_of(prints, 2)
    for shard_size in (16_384, 8):
        rows = [r for r in near_duplicates(docs, shard_size=shard_size).collect() if r["doc_id"] is not None]
        assert len(rows) == len(texts) + 1
        for r in rows:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", want[r["doc_id"]])


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_shards_lose_no_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 400, np.uint64)
    near = np.repeat(centres, 5) ^ (np.uint64(1) << rng.integers(0, 64, 2000).astype(np.uint64))
    points = np.unique(np.concatenate([centres, near]))
    close = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    want = local_components(len(points), *np.nonzero(close))
    a, b = [], []
    for _, rows, own in visits(build_tree(points[::3], 4), points, 2):
        left, right = shard_links(points[rows], own, 2)
        a.append(rows[left])
        b.append(rows[right])
    a, b = np.concatenate(a), np.concatenate(b)
    assert close[a, b].sum() > 0
    assert (local_components(len(points), a, b) == want).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 200), (7, 3)]
    got = dict(map(tuple, smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
