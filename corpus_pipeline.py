"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. All but the last return documents with the same
columns; between stages they are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import decontamination, packing, repeats, simhash, toxicity
from tickflow.llm.tables import read_corpus, temporary_tables


#: A repeated passage has at least so many words, which take up at least so many bytes.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 200


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row``, so that none of their names clashes with a stage's own; and what stages look at."""
    return docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    labels = read_corpus(spark, sf_dir, "labels").where(~toxicity.held_out())
    scored = toxicity.with_toxicity(_packed(docs), toxicity.fit(docs, labels), "score")
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Ids that are missing come last, and a hash of the text decides between equal ones.
    Repeated rows count as one.
    """
    first = simhash.near_duplicates(docs).groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "text_hash")).alias("first"))
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return _packed(docs).join(first, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that occur before, so that one copy stays; those of which nothing is left go."""
    kept = repeats.without_later_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS)
    kept = kept.where(F.col("_kept").isNull() | (F.col("_kept") != ""))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which benchmark passages make up less than one word in twenty."""
    found = decontamination.find_passages(docs, read_corpus(spark, sf_dir, "benchmark"))
    bad = found.where(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select(
        "text_hash").distinct()
    return _packed(docs).join(bad, "text_hash", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packing.pack_documents(docs, packing.byte_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def documents_after(spark: SparkSession, sf_dir: str, stages: int) -> DataFrame:
    """What the first ``stages`` stages keep of the table ``documents``, stored; all that was stored on the way is removed."""
    if not stages:
        return read_corpus(spark, sf_dir, "documents")
    with temporary_tables(spark) as keep:
        docs = documents_after(spark, sf_dir, stages - 1)
        return keep(STAGES[stages - 1][1](spark, docs, sf_dir), "documents")


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` to the packed sequences."""
    return STAGES[-1][1](spark, documents_after(spark, sf_dir, len(STAGES) - 1), sf_dir)
