"""Find benchmark passages in documents by winnowed word fingerprints.

Any ``WINDOW`` consecutive words of an item that occur in a document make a hit.
Winnowing finds them without comparing every window: of the hashes of all short
word runs within a window only the smallest is kept. Equal windows keep equal
hashes, so joining the kept hashes of documents and items misses no shared
window. Neighbouring windows mostly keep the same hash, so few are joined. The
windows around a joined hash are then compared word by word, and overlapping
hits grow into longer spans. All of this uses built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import read_corpus, stored

WINDOW = 13
RUN = 6
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Item fingerprints up to this number are sent to every worker (16 MB); beyond it both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    lower = (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
             .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def window_prints(word: Column, length: int) -> Column:
    """For each window of ``length`` words its smallest hash of a run of words."""
    run = min(RUN, length)
    runs = F.transform(F.sequence(F.lit(1), F.size(word) - run + 1),
                       lambda i: F.xxhash64(F.lit(length), F.slice(word, i, F.lit(run))))
    prints = let(runs, lambda r: F.transform(F.sequence(F.lit(1), F.size(word) - length + 1),
                                             lambda i: F.array_min(F.slice(r, i, F.lit(length - run + 1)))))
    return F.when(F.size(word) >= length, prints).otherwise(F.array().cast("array<bigint>"))


def text_windows(word: Column, length: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """``(start, length, text)`` of the windows whose fingerprint passes ``keep``."""
    def window(i: Column) -> Column:
        return F.struct(i.alias("start"), F.lit(length).alias("length"),
                        F.concat_ws(" ", F.slice(word, i + 1, F.lit(length))).alias("window"))

    def chosen(prints: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(prints) - 1)
        if keep is not None:
            starts = F.filter(starts, lambda i: keep(F.get(prints, i)))
        return F.when(F.size(prints) > 0, F.transform(starts, window)).otherwise(
            F.array().cast("array<struct<start:int,length:int,window:string>>"))

    return let(window_prints(word, length), chosen)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark each document's words that lie in a window of an item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. An item of fewer words than ``window`` is one window,
    an item without words has none. Returns one row for each row of ``docs``:
    ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words within hits),
    ``spans`` (``start`` and ``length`` in words of each hit window) and
    ``item_ids`` (distinct, as text; an item without an id gives hits, but no id).
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("word"))
    items = stored(items.where(F.size("word") > 0).distinct(), "items")
    length = F.least(F.size("word"), F.lit(window))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect())  # at most ``window`` numbers
    if not lengths:
        lengths = [window]

    def per_length(word: Column, make: Callable[[Column, int], Column], whole: bool) -> Column:
        """``make`` for each length; an item has windows of its own length only."""
        parts = [make(word, n) for n in lengths]
        if not whole:
            parts = [F.when(F.least(F.size(word), F.lit(window)) == n, p).otherwise(F.slice(p, 1, 0))
                     for n, p in zip(lengths, parts, strict=True)]
        return F.concat(*parts)

    item_prints = stored(items.select(F.explode(per_length(F.col("word"), window_prints, False)).alias("print"))
                         .distinct(), "item-prints")
    few = item_prints.count() <= BROADCAST_ROWS
    item_windows = items.select("item_id", F.explode(per_length(F.col("word"), text_windows, False)).alias("w")).select(
        "item_id", "w.window", "w.length").distinct()

    # Hits depend on the text alone, so of equal texts only one row is looked up. Rows are dealt by
    # their own hash, as a text with very many copies would otherwise land in one task.
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").withColumn(
        "row", F.xxhash64("doc_id", "text_hash"))
    prints = docs.select("doc_id", "text_hash", "row", let(words(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.array_distinct(per_length(w, window_prints, True)).alias("prints"))).alias("d"))
    prints = stored(prints.select("doc_id", "text_hash", "row", "d.*"), "prints")
    shared = (prints.select("text_hash", "row", F.explode("prints").alias("print"))
              .join(F.broadcast(item_prints) if few else item_prints, "print")
              .groupBy("text_hash").agg(F.collect_set("print").alias("shared"), F.min("row").alias("row")))

    near = docs.select("row", "text").join(shared, "row").dropDuplicates(["row"]).select("text_hash", F.explode(let(
        words(F.col("text")), lambda w: F.concat(*[
            text_windows(w, n, lambda p: F.array_contains(F.col("shared"), p)) for n in lengths]))).alias("w"))
    hits = near.select("text_hash", "w.*").join(item_windows, ["window", "length"]).groupBy("text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item_id").alias("item_ids"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    hits = hits.withColumn("n_hit", F.size(F.array_distinct(covered)))
    return prints.select("doc_id", "text_hash", "n_words").join(hits, "text_hash", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "spans",
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in all documents, in windows of 13 words."""
    found = find_passages(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("item_ids")), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
