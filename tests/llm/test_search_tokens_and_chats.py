"""Top-k search, token files and chat turns against plain loops and known answers."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
from pyspark.sql import functions as F

from tickflow.llm.chat_formatting import FEATURES, format_transcripts, learn, likeliest_states, line_features, turns
from tickflow.llm.token_counts import document_lengths, file_blocks
from tickflow.llm.topk_search import top_k


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = {k: rng.integers(-9, 9, 6).astype(float).tolist() for k in range(300)}
    vectors |= {k: vectors[0] for k in range(300, 400)}  # ties
    vectors |= {400: [1.0, 2.0], 401: []}
    odd = [(500, None), (505, [1.0, None]), (510, [float("nan")] * 6), (515, [float("inf")] * 6), (None, [9.0] * 6)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<double>").withColumn("group", F.lit(1))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k(rows, F.col("vec_id") % 5 == 0, 4).collect()}
    want = {}
    for q in range(0, 401, 5):
        scores = sorted((-int(sum(a * b for a, b in zip(vectors[q], v, strict=False))), k) for k, v in vectors.items() if k != q)
        want |= {(q, rank): (k, -s) for rank, (s, k) in enumerate(scores[:4], 1)}
    assert got == want


def test_fewer_vectors_than_asked_for(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-3.0])], "vec_id long, vector array<double>")
    got = top_k(rows, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, 2), (2, -3)]
    assert top_k(rows.where("false"), F.col("vec_id") == 0, 5).count() == 0
    assert top_k(rows, F.col("vec_id") == 9, 5).count() == 0


def test_document_lengths_across_blocks(spark):
    rng = np.random.default_rng(4)
    rows, want = [], set()
    for file in ("a", "b", None, "open"):
        ids, start = [], 0
        for k, n in enumerate(rng.choice([0, 0, 1, 5, 200], 40)):
            ids += [1] * int(n) + [9]
            want.add((file, k, start, int(n), True, None))
            start += int(n) + 1
        if file == "open":
            ids += [2, 2, 2]
            want.add((file, 40, start, 3, False, None))
        blocks = [np.array(ids[i:i + 16], "<u2").tobytes() for i in range(0, len(ids), 16)]
        rows += [(file, k, bytearray(b), "x") for k, b in enumerate(blocks)]
    rows += [rows[3], ("a", 999, None, "x"), ("empty", 0, bytearray(), "x")]
    blocks = spark.createDataFrame(rows, "file string, block long, tokens binary, size string")
    assert {tuple(r) for r in document_lengths(blocks, 9).collect()} == want
    assert document_lengths(blocks.where("false"), 9).count() == 0


def test_documents_of_token_files(spark, tmp_path):
    """Files are read in ranges that cut documents; the last byte of one file is half a token."""
    rng, want = np.random.default_rng(6), set()
    for name, extra in (("a.bin", b""), ("b c.bin", b"x")):
        sizes = [*rng.integers(0, 30, 25).tolist(), 300]
        data = np.concatenate([[1] * n + [9] for n in sizes]).astype("<u2").tobytes()
        (tmp_path / name).write_bytes(data + extra)
        want |= {(name, k, n) for k, n in enumerate(sizes)}
    (tmp_path / "empty.bin").write_bytes(b"")
    blocks = file_blocks(spark, str(tmp_path), block_tokens=16)
    got = document_lengths(blocks, 9).where("closed").collect()
    assert {(r["file"].rsplit("/", 1)[1], r["document"], r["n_tokens"]) for r in got} == want and len(got) == len(want)


def test_keys_follow_their_documents(spark):
    rows = [("a", 0, [1, 9, 9, 2], [70, 71]), ("a", 1, [2, 2], []), ("a", 2, [9, 5], [72]), (None, 0, [9, 3], [73])]
    rows = [(file, k, bytearray(np.array(ids, "<u2").tobytes()), keys) for file, k, ids, keys in rows]
    blocks = spark.createDataFrame(rows, "file string, block long, tokens binary, ids array<long>")
    got = {(r["file"], r["key"], r["n_tokens"], r["closed"]) for r in document_lengths(blocks, 9, keys="ids").collect()}
    assert got == {("a", 70, 1, True), ("a", 71, 0, True), ("a", 72, 3, True), ("a", None, 1, False),
                   (None, 73, 0, True), (None, None, 1, False)}


def test_roles_of_unseen_transcripts(spark):
    # Made-up chats: the user asks briefly, the assistant answers at length.
    def chat(k):
        user, bot = [("User: ", "Assistant: "), ("Q: ", "A: "), ("Kim: ", "Lee: "), ("", "")][k % 4]
        lines = []
        for turn in range(1 + k % 3):
            lines += [(f"{user}Why {turn}?", 1), (f"{bot}Because " + "of many reasons " * 8, 2), ("and more of them " * 6, 5)]
        return "\n".join(line for line, _ in lines), [state for _, state in lines]

    rows = [(k, *chat(k)) for k in range(80)] + [(80, None, [1]), (81, "x", None), (82, "x", [1, 2]), (83, "", [1])]
    chats = spark.createDataFrame(rows, "conv_id long, text string, states array<int>").withColumn("roles", F.lit("x"))
    model = learn(chats.where("conv_id < 40 or conv_id >= 80"))
    got = {r["conv_id"]: r for r in format_transcripts(chats, model).collect()}
    assert len(got) == len(rows)
    for k in range(40, 80):
        assert got[k]["roles"] == ["user", "assistant"] * (1 + k % 3)
        assert got[k]["texts"][0] == "Why 0?"
    assert got[80]["chat"] == got[83]["chat"] == ""
    assert got[41]["chat"].startswith("<|user|>\nWhy 0?\n<|end|>\n<|assistant|>\nBecause")
    assert format_transcripts(chats.where("false"), learn(chats.where("false"))).count() == 0


def test_viterbi_finds_the_likeliest_path():
    r = np.random.default_rng(2)
    lines = ["User: hi", "Bot: no", "x" * 40, "why?"]
    for _ in range(20):
        first, then = np.log(r.dirichlet(np.ones(6))), np.log(r.dirichlet(np.ones(6), 6))
        features = [np.log(r.dirichlet(np.ones(n), 6)) for n in FEATURES]

        def chance(path):
            seen = sum(features[k][s, f] for s, line in zip(path, lines, strict=True) for k, f in enumerate(line_features(line)))
            return first[path[0]] + sum(then[a, b] for a, b in pairwise(path)) + seen

        assert likeliest_states(lines, (first, then, features)) == list(max(product(range(6), repeat=4), key=chance))


def test_colons_in_texts_stay(spark):
    """Made-up chats in which turns start like speaker marks."""
    known = [("User: Why?\nAssistant: Because of many things and more\nof them", [1, 2, 5])] * 5 + [("Kim: Why?\nLee: Because of many things", [1, 2])] * 5
    model = learn(spark.createDataFrame(known, "text string, states array<int>"))
    chat = turns("User: Note: keep the old file?\nAssistant: Here is the code:\nx = 1", model)
    assert [t for _, t in chat] == ["Note: keep the old file?", "Here is the code:\nx = 1"]
    assert turns("Here is the code:", model)[0][1] == "Here is the code:"
    assert turns("One more thing: keep the old file", model)[0][1] == "One more thing: keep the old file"
    names = "Kim: Why so?\nLee: Because of many things\nKim: Why now?\nLee: Because of other things"
    assert [t for _, t in turns(names, model)] == ["Why so?", "Because of many things", "Why now?", "Because of other things"]
