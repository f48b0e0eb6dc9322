"""Distances between sources against plain counting, over odd and random texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpus import documents, odd_texts
from tickflow.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least=3, top=200):
    counts, texts, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in ((r[0] or "", r[1] or "", r[2] or "") for r in rows):
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        texts[lang].update(set(terms))
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in texts[lang].items() if n >= least]
        whole = sum((c for k, c in counts.items() if k[0] == lang), Counter())

        def chances(c, kept=kept):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p = {s: chances(c) for (x, s), c in counts.items() if x == lang}
        q = chances(whole)
        for s in p:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in p if o != s]
            marks = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", marks, top)):
                order = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)]
    return sorted(out)


def test_equals_plain_counts(spark, monkeypatch):
    r = random.Random(8)
    words = ["a", "ab", "é", "ABCDEFGH", "abcdefghi", "sixteen" * 2 + "xy", "seventeenletters" + "z", "überüberüber", "x" * 3000, "don't", "Z9z"]
    words += ["".join(r.choices("abcß", k=r.randint(1, 20))) for _ in range(60)]
    rows = [(r.choice(["en", "d:e", None, ""]), r.choice(["s1", "s2", "é", None]),
             "".join(r.choice(words) + r.choice([" ", "-", "\n", "_1"]) for _ in range(r.randint(0, 60)))) for _ in range(250)]
    rows += [("fr", "s1", "rare words"), ("fr", "s2", None), ("it", "alone", "one one one")] + rows[:2]
    rows += [(None, None, t) for t in odd_texts()]
    df = spark.createDataFrame(rows, "lang string, source string, text string").repartition(6)
    want = brute_force(rows)
    assert {x[2] for x in want} == {"pair", "term"} and len(want) > 300
    assert sorted(map(tuple, divergence.compare_sources(df).collect())) == want
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 50)
    assert sorted(map(tuple, divergence.compare_sources(df, 2, 3).collect())) == brute_force(rows, 2, 3)


def test_terms_of_a_small_chunk():
    data = np.frombuffer(b"A b ab", np.uint8)
    terms, group, n, texts = divergence.count_terms(data, np.array([0, 2, 6]), np.array([1, 0]))
    assert sorted(zip(terms.to_pylist(), group.tolist(), n.tolist(), texts.tolist(), strict=True)) == [
        ("a", 1, 1, 1), ("ab", 0, 1, 1), ("b", 0, 1, 1)]


def test_no_documents(spark):
    assert divergence.compare_sources(documents(spark, [])).count() == 0
