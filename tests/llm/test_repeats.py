"""Repeated passages against a search of every window, and the merge of sorted runs."""

from __future__ import annotations

import hashlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, odd_texts
from tickflow.llm.repeats import agreeing, document_repeats, front_coded, merge, without_later_repeats, without_repeats


def brute_force(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        out.append((bytes(c for c, x in zip(t, gone, strict=True) if not x),
                    len([run for run in bytes(gone).split(b"\0") if run])))
    return out


def check(spark, texts, length, crowd=20_000):
    docs = documents(spark, texts)
    rows = [r["text"] for r in docs.select("text").collect()]
    want = Counter(brute_force([(t or "").encode() for t in rows], length))
    got = without_repeats(docs, length, crowd=crowd)
    assert set(got.columns) == set(docs.columns) - {"text"} | {"_kept", "_removed", "_bytes"}
    assert Counter((bytes(r["_kept"]), len(r["_removed"])) for r in got.collect()) == want


def test_equals_brute_force(spark):
    for length in (1, 7, 50, 400):
        check(spark, [t for t in odd_texts() if len(t or "") < 20_000], length)


def test_crowded_runs_give_the_same_result(spark):
    """Windows of runs at many places are counted one by one."""
    for length, crowd in ((50, 1), (50, 3), (400, 2)):
        check(spark, [t for t in odd_texts() if len(t or "") < 20_000], length, crowd)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=12), st.integers(2, 9))
def test_equals_brute_force_on_two_letters(spark, texts, length):
    check(spark, texts, length)


def without_later(texts: list[str], length: int) -> dict[int, str]:
    """Each text without the strings that an earlier text has, or the same text further ahead."""
    seen, want = set(), {}
    for k, text in enumerate(texts):
        gone = set()
        for p in range(len(text) - length + 1):
            if text[p:p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(text[p:p + length])
        want[k] = "".join(c for p, c in enumerate(text) if p not in gone)
    return want


def first_copies(spark, texts, length, **options) -> dict[int, str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r["doc_id"]: r["text"] for r in without_later_repeats(docs, length, **options).collect()}


def test_first_copies_stay(spark):
    texts = ["xabcdefgh", "abcdefghy", "zzzzzzzz", "qabcdezzzzz", "xabcdefgh", "new"]
    assert first_copies(spark, texts, 4) == without_later(texts, 4)


def test_first_copies_of_crowded_runs_stay(spark):
    texts = ["qq" + "abcdefghij" * 3 + str(k % 7) + "klmnopqrst" * (k % 3) for k in range(40)]
    assert first_copies(spark, texts, 10, crowd=3) == without_later(texts, 10)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=12), st.integers(2, 9))
def test_first_copies_of_two_letters_stay(spark, texts, length):
    assert first_copies(spark, texts, length) == without_later(texts, length)


def test_short_and_odd_repeats(spark):
    """Stretches of few words stay, and names, nulls and equal rows change nothing."""
    passage = " ".join(f"w{k}" for k in range(12))
    rows = [(1, "a " + passage, 0), (2, "b " + passage, 0), (2, "b " + passage, 0), (None, passage, 0), (None, passage, 0), (4, None, 0),
            (3, "c w1 w2 w3 w4 d", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int")
    got = sorted((r["doc_id"] or 0, r["text"]) for r in without_later_repeats(docs, 10, 8).collect())
    assert got == [(0, ""), (0, ""), (1, "a " + passage), (2, "b"), (2, "b"), (3, "c w1 w2 w3 w4 d"), (4, "")]


def test_whole_characters(spark):
    docs = documents(spark, ["é" * 30 + "x", "y" + "é" * 31, "é" * 29])
    for r in without_repeats(docs, 21, whole_characters=True).collect():
        bytes(r["_kept"]).decode()


def test_empty_table(spark):
    assert without_repeats(documents(spark, []), 5).count() == 0


@given(st.lists(st.lists(st.binary(max_size=6), max_size=8), min_size=1, max_size=9))
def test_merge_sorts_and_keeps_shared_lengths(runs):
    runs = [sorted(run) for run in runs]
    got = list(merge([front_coded(run) for run in runs]))
    suffixes = [s for _, _, _, s in got]
    assert suffixes == sorted(s for run in runs for s in run)
    assert [k for _, _, k, _ in got] == front_coded(suffixes)[0] if suffixes else not got
    assert all(runs[r][k] == s for r, k, _, s in got)


def test_agreeing_neighbours():
    assert sorted(agreeing([0, 5, 3, 3, 1], 2)) == [(0, 1, 5), (0, 3, 3)]


def test_digest_of_documents(spark, small_dir):
    rows = document_repeats(spark, small_dir).toPandas()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").toPandas()
    want = brute_force([(t or "").encode() for t in docs["text"]], 400)
    got = rows.set_index("doc_id").loc[docs["doc_id"]]
    assert got["kept_sha256"].tolist() == [hashlib.sha256(kept).hexdigest() for kept, _ in want]
    assert got["n_spans"].tolist() == [n for _, n in want]
    assert (got["n_bytes"] - got["n_removed"]).tolist() == [len(kept) for kept, _ in want]
