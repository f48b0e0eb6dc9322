"""Benchmark passages against a lookup of every window."""

from __future__ import annotations

import re

from tests.llm.corpus import documents, odd_texts, words
from tickflow.llm.decontamination import find_passages

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def test_equals_lookup_of_every_window(spark):
    long_item, short_item = words(40, 71), words(4, 72)
    texts = odd_texts() + [
        words(50, 73) + " " + long_item.upper() + " " + words(50, 74), f"{short_item}, {short_item}!",
        words(30, 75) + " " + " ".join(long_item.split()[5:18]), " ".join(long_item.split()[5:17]), words(9, 76) + ". one"]
    docs = documents(spark, texts)
    items = [(1, long_item), (2, short_item), (3, None), (4, "?!"), (5, "One"), (10, long_item), (1, long_item), (None, words(13, 9))]
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows: dict[tuple[bytes, ...], set[str]] = {}
    for key, text in items:
        w = split(text)
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).update([] if key is None else [str(key)])
    assert len(found) == docs.count()
    hits = 0
    for r in found:
        w = split(texts[r["doc_id"]] if r["doc_id"] is not None else "a text without id")
        covered, ids = set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if (same := windows.get(tuple(w[k:k + size]))) is not None:
                    covered.update(range(k, k + size))
                    ids |= same
        assert (r["n_words"], r["n_hit"], set(r["item_ids"])) == (len(w), len(covered), ids)
        hits += bool(covered)
    assert hits >= 6


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(documents(spark, []), items).count() == 0
    assert {r["n_hit"] for r in find_passages(documents(spark, odd_texts()), items).collect()} == {0}
