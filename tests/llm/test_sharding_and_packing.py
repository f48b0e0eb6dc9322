"""Shards keep groups together and loads even; packed sequences hold every token once."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, odd_texts, words
from tickflow.llm.packing import byte_tokens, pack, pack_documents
from tickflow.llm.sharding import assign_shards, schedule


def sharded(docs, bundles=16_384):
    return assign_shards(docs.withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")),
                         F.xxhash64("text"), F.col("size"), 5, "doc_id", bundles)


def test_groups_stay_together_and_slots_have_no_gaps(spark):
    docs = documents(spark, [t for t in odd_texts() if len(t or "") < 5000] + [words(100 + k, k) for k in range(200)])
    for bundles in (16_384, 16):
        rows = sharded(docs, bundles).collect()
        assert len(rows) == docs.count()
        shards, slots, loads = defaultdict(set), defaultdict(list), defaultdict(int)
        for r in rows:
            shards[r["text"]].add(r["shard"])
            slots[r["shard"]].append(r["slot"])
            loads[r["shard"]] += r["size"]
        assert all(len(s) == 1 for s in shards.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(loads.values()) - min(loads.values()) < (5_000 if bundles > 16 else 60_000)


def test_longest_first():
    assert schedule({1: 7, 2: 6, 3: 5, 4: 4, 5: 3}, 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_no_rows(spark):
    assert sharded(documents(spark, [])).count() == 0
    assert pack_documents(documents(spark, []), byte_tokens()).count() == 0


@given(st.lists(st.integers(0, 100), max_size=60))
def test_pack_fits_and_downsizes(sizes):
    bins, offsets, final = pack(sizes, (10, 40, 100))
    filled = defaultdict(list)
    for size, b, offset in zip(sizes, bins, offsets, strict=True):
        filled[b].append((offset, offset + size))
    for b, spans in filled.items():
        spans.sort()
        assert all(x[1] == y[0] for x, y in zip(spans, spans[1:], strict=False))
        assert final[b] == next(n for n in (10, 40, 100) if n >= max(end for _, end in spans))


def test_pieces_cover_documents(spark):
    docs = documents(spark, odd_texts())
    pieces = defaultdict(list)
    for r in pack_documents(docs, byte_tokens(), lengths=(64, 1024), batch_pieces=50).collect():
        assert 0 <= r["sequence_start"] <= r["sequence_start"] + r["piece_size"] <= r["sequence_length"]
        pieces[r["doc_id"]].append((r["piece"], r["piece_start"], r["piece_size"]))
    for i, text in enumerate(odd_texts()[:-1]):
        size = len((text or "").encode()) + 1
        want = [(k, k * 1024, min(1024, size - k * 1024)) for k in range(-(-size // 1024))]
        assert sorted(pieces[i]) == want
