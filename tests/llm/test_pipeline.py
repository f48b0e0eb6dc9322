"""The corpus pipeline removes what it should and nothing else."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, odd_texts, words
from tickflow.llm.tables import stored


def test_stages_keep_clean_documents(spark, tmp_path):
    passage, item = words(90, 30), words(40, 31)
    clean = [words(200 + k, 100 + k) for k in range(30)]
    copies = [clean[0], clean[0].replace(" ", "\n"), clean[0]]
    shared = [words(80, 40) + " " + passage + " " + words(80, 41), words(80, 42) + " " + passage + " " + words(80, 43)]
    leaked = [words(60, 50) + " " + item + " " + words(60, 51)]
    toxic = [words(50, 60 + k) + " grumpf " * 4 + words(20, 90 + k) for k in range(40)]  # a made-up insult
    docs = documents(spark, clean + copies + shared + leaked + toxic).drop("text_hash", "score", "row")
    spark.createDataFrame([(k, int(k >= 36)) for k in range(70)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        docs = stored(kept, "documents")
    left = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}
    assert set(left) == {*range(30), 33, 34}
    assert all(left[k] == clean[k] for k in range(30))
    assert left[33] == shared[0]  # the first copy of a shared passage stays
    assert passage[20:80] not in left[34] and len(left[34]) > 500
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*left, None}


def test_odd_and_missing_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for texts in (odd_texts(), []):
        docs = documents(spark, texts).drop("text_hash", "score", "row")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
        assert docs.count() <= len(texts) + 1


def test_names_that_stages_use_and_missing_ids(spark, tmp_path):
    """Columns with a stage's own names pass through, and one of several near copies without ids stays."""
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    text = words(300, 70)
    rows = [(None, text, 1, 2, 3, 4), (None, text + " end", 1, 2, 3, 4), (None, text.replace(" ", "  "), 1, 2, 3, 4), (7, words(200, 71), 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, text_hash int, row int, score int").withColumn("n_chars", F.lit(0).cast("long"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = stored(kept, "documents")
    assert sorted(tuple(r)[2:6] for r in docs.collect()) == [(1, 2, 3, 4), (5, 6, 7, 8)]
