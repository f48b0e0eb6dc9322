"""Scores of texts: exact base counts, a filter that gives counts back, and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_texts, words
from tickflow.llm import lm_scoring, toxicity


def split(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.mark.parametrize("common", [1 << 19, 40])
def test_base_score_equals_plain_counts(spark, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", common)
    docs = documents(spark, odd_texts())
    training = docs.where("doc_id % 3 != 1")
    counts = Counter(w for r in training.collect() for w in split(r["text"]))
    size = sum(counts.values()) + len(counts) + 1
    texts = odd_texts()
    rows = lm_scoring.score_texts(docs, training).collect()
    assert len(rows) == docs.count()
    for r in rows:
        w = split(texts[r["doc_id"]] if r["doc_id"] is not None else "a text without id")
        assert (r["n_tokens"], r["n_known"]) == (len(w), sum(x in counts for x in w))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[x] + 1) / size) for x in w), abs=1e-6)
        assert r["score"] < 0


def test_no_training_texts(spark):
    docs = documents(spark, ["some words"])
    assert {r["n_known"] for r in lm_scoring.score_texts(docs, docs.where("false")).collect()} == {0}
    assert lm_scoring.score_texts(docs.where("false"), docs).count() == 0


def test_pairs_improve_held_out_texts_and_chances_add_up(spark):
    r = random.Random(3)
    follow = {w: r.sample("abcdefghij", 2) for w in "abcdefghij"}  # made-up language: two words can follow each

    def text(n):
        out = ["a"]
        while len(out) < n:
            out.append(r.choice(follow[out[-1]]))
        return " ".join(out)

    docs = documents(spark, [text(80) for _ in range(60)])
    rows = lm_scoring.score_texts(docs.where("doc_id >= 50"), docs.where("doc_id < 50")).toPandas()
    assert (rows["score"] > rows["base_score"] + 10).all()


def test_every_pair_counts(spark, monkeypatch):
    """Pairs seen once and pairs of rare words raise a text's score, however many segments there are."""
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 40)
    texts = [" ".join(f"w{k}x{i}" for i in range(50)) for k in range(400)]
    training = documents(spark, texts)
    mixed_up = [" ".join(f"w{k}x{i * 7 % 50}" for i in range(50)) for k in range(400)]
    rows = {}
    for size in (16_000_000, 1_000):
        monkeypatch.setattr(lm_scoring, "SEGMENT_BYTES", size)
        same, other = (lm_scoring.score_texts(documents(spark, t), training).dropna(subset="doc_id").toPandas()
                       .sort_values("doc_id") for t in (texts, mixed_up))
        assert (same["score"].to_numpy() > other["score"].to_numpy() + 50).all()
        rows[size] = same["score"].tolist()
    assert rows[1_000] == pytest.approx(rows[16_000_000], rel=0.01)


def test_rows_follow_the_keys_not_the_segments():
    keys = np.arange(1, 301, dtype=np.uint64) * np.uint64(977)
    for segments in (7, 100_000):
        rows = lm_scoring.dealt(segments, pairs=(keys, keys.view(np.int64)), words=(keys[:5], keys[:5].view(np.int64)))
        assert len(rows) <= min(segments, len(keys)) and sorted(rows["pairs"].flatten().to_pylist()) == keys.tolist()
        assert sorted(rows["words"].flatten().to_pylist()) == keys[:5].tolist()
    assert len(lm_scoring.dealt(9, pairs=(keys[:0], keys[:0]))) == 0


def test_filter_returns_levels():
    cells = np.zeros(lm_scoring.SEGMENTS * lm_scoring.CELLS, np.uint64)
    pairs = np.arange(1, 2001, dtype=np.uint64) * np.uint64(12_345)
    want = np.arange(2000) % 7
    for level in range(1, 7):
        cell, mask = lm_scoring.probe(pairs[want >= level], level)
        np.bitwise_or.at(cells, cell, mask)
    assert (lm_scoring.levels(cells, pairs) == want).mean() > 0.999


def test_toxic_texts_are_found(spark):
    r = random.Random(5)

    def text(k):  # made-up insults that share a stem
        w = words(80, k).split()
        if k % 4 == 0:
            for _ in range(5):
                w.insert(r.randrange(len(w)), "grumpf" + r.choice("abcdefgh") + r.choice("xyz"))
        return " ".join(w)

    docs = documents(spark, [*odd_texts()[:6], *(text(k) for k in range(6, 600))])
    labels = [(k, int(k % 4 == 0 and k > 5)) for k in range(400)] + [(None, 1), (3, None), (399, 0)]
    fitted = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = toxicity.with_toxicity(docs, fitted)
    assert set(rows.columns) == set(docs.columns)
    rows = rows.toPandas().dropna(subset="doc_id")
    assert rows["score"].between(0, 1).all()
    held = rows[rows["doc_id"] >= 400]
    assert ((held["score"] >= toxicity.THRESHOLD) == (held["doc_id"] % 4 == 0)).mean() > 0.97


def test_toxic_pairs_of_ordinary_words(spark):
    """Made-up texts: two words are toxic side by side only."""
    r = random.Random(8)
    ordinary = words(300, 8).split()

    def text(k):
        w = r.choices(ordinary, k=60)
        for _ in range(4):
            for part in (["get", "lost"],) if k % 2 else (["get"], ["lost"]):
                i = r.randrange(0, len(w), 3)
                w[i:i] = part
        return " ".join(w)

    docs = documents(spark, [text(k) for k in range(600)]).dropna(subset="doc_id")
    fitted = toxicity.fit(docs, spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, toxic int"))
    rows = toxicity.with_toxicity(docs.where("doc_id >= 400"), fitted).toPandas()
    assert ((rows["score"] >= 0.5) == (rows["doc_id"] % 2 == 1)).mean() > 0.9
    pair, apart = toxicity.with_toxicity(documents(spark, ["you get lost now", "lost you now get"]).dropna(
        subset="doc_id").dropDuplicates(["doc_id"]), fitted).orderBy("doc_id").toPandas()["score"]
    assert pair > apart


def test_toxicity_without_labels(spark):
    docs = documents(spark, odd_texts())
    fitted = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(docs, fitted).toPandas()["score"].max() < 1e-6
    assert toxicity.with_toxicity(docs.where("false"), fitted).count() == 0
