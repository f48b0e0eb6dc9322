"""Which sources of a language use other words than the rest, and which words they are.

Terms are counted in bulk within each task. A term of up to eight bytes is packed
into one 64-bit word and one of up to sixteen into two; these are radix-sorted
together with the number of their language and source, and equal neighbours
counted. Longer terms are sorted as bytes, those of each length by themselves. Only
these counts are shuffled.

Every source then gives each term of its language a whole-number probability,
one part in a thousand million, so all sums are exact and don't depend on
the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.spans import LOWER, text_chunks
from tickflow.llm.tables import read_corpus, stored, temporary_tables

#: Bytes of terms: ASCII letters, and all of characters beyond ASCII.
TERM_BYTE = np.zeros(256, bool)
TERM_BYTE[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SCALE = 1_000_000_000
CHUNK_BYTES = 8_000_000

#: Probabilities that one task compares at a time.
BLOCK_CELLS = 400_000


def term_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of term bytes within one text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = TERM_BYTE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[bounds] = True
    return (np.flatnonzero(inside[1:] & (~inside[:-1] | fresh)), np.flatnonzero(inside[:-1] & (~inside[1:] | fresh)))


def packed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The first eight bytes from each start as a number, without those behind the term's end."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[np.minimum(starts, len(data) - 8)].astype(np.uint64)
    unused = (8 - np.clip(sizes, 0, 8)).astype(np.uint64) * np.uint64(8)
    return np.where(sizes > 0, words >> np.minimum(unused, 63), 0)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned ``keys``, the last one first: a pass for each 16 bits in use."""
    order = np.arange(len(keys[0]))
    for key in keys:
        top = int(key.max(initial=0))
        for shift in range(0, top.bit_length(), 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def runs(keys: list[np.ndarray], text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each different row of ``keys``: a place that has it, how many do, and in how many texts."""
    order = radix_order(keys)
    change = np.ones(len(order), bool)
    change[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    first = np.flatnonzero(change)
    in_text = change.copy()
    in_text[1:] |= text[order][1:] != text[order][:-1]
    return order[first], np.diff(first, append=len(order)), np.add.reduceat(in_text, first, dtype=np.int64) if len(first) else first


def count_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case terms of texts, counted by the texts' ``group``: term, group, occurrences, texts."""
    starts, ends = term_spans(data, bounds)
    data = np.concatenate([LOWER[data], np.zeros(16, np.uint8)])
    text = np.searchsorted(bounds, starts, "right") - 1
    sizes, owner, found = ends - starts, group[text].astype(np.uint64), []

    def add(rows: np.ndarray, *words: np.ndarray) -> None:
        place, n, texts = runs([*words, owner[rows]], text[rows])
        found.append((rows[place], n, texts))

    rows = np.flatnonzero(sizes <= 8)
    add(rows, packed(data, starts[rows], sizes[rows]))
    rows = np.flatnonzero((sizes > 8) & (sizes <= 16))
    add(rows, packed(data, starts[rows] + 8, sizes[rows] - 8), packed(data, starts[rows], sizes[rows]))
    rows = np.flatnonzero(sizes > 16)
    rows = rows[np.argsort(sizes[rows], kind="stable")]
    for same in np.split(rows, np.flatnonzero(np.diff(sizes[rows])) + 1):
        if len(same):
            size = int(sizes[same[0]])
            terms = np.ndarray(len(data) - size + 1, f"S{size}", data, strides=(1,))[starts[same]]
            add(same, np.unique(terms, return_inverse=True)[1].astype(np.uint64))

    place, n, texts = (np.concatenate(x) for x in zip(*found, strict=True))
    offsets = np.concatenate([[0], np.cumsum(sizes[place])])
    letters = data[np.repeat(starts[place] - offsets[:-1], sizes[place]) + np.arange(offsets[-1])]
    terms = pa.Array.from_buffers(pa.large_string(), len(place), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return terms.cast(pa.string()), owner[place].astype(np.int64), n, texts


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, texts``: occurrences of each term, and documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_row = batch.column(0).dictionary_encode()
            group = of_row.indices.to_numpy()
            for first, data, bounds in text_chunks(batch.column(1), CHUNK_BYTES):
                terms, owner, n, texts = count_terms(data, bounds, group[first:first + len(bounds) - 1])
                yield pa.RecordBatch.from_arrays(
                    [of_row.dictionary.take(pa.array(owner)), terms, pa.array(n, pa.int64()), pa.array(texts, pa.int64())],
                    ["group", "term", "n", "texts"])

    # The lengths tell where the language ends, whatever letters the two names hold.
    key = F.concat(F.char_length("lang"), F.lit(":"), "lang", "source")
    size = F.substring_index("group", ":", 1)
    names = F.substr("group", F.length(size) + 2)
    return docs.select(key, "text").mapInArrow(count, "group string, term string, n long, texts long").groupBy("group", "term").agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts")).select(
        F.substr(names, F.lit(1), size.cast("int")).alias("lang"), F.substr(names, size.cast("int") + 1).alias("source"),
        "term", "n", "texts")


def probability(n: Column, total: Column, terms: Column) -> Column:
    """One more than the thousand-millionth parts that ``n`` of ``total`` occurrences make, each term counted once more."""
    parts = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", parts, (total + terms).cast("decimal(19,0)"))


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def pair_sums(rows: pa.Table) -> pa.Table:
    """Each pair of sources with its divergence over the terms in ``rows``.

    Rows without a term hold the probability that a source gives to terms it lacks.
    """
    term, sources = rows["term"].combine_chunks(), rows["source"].combine_chunks().dictionary_encode()
    source, p, lacking = sources.indices.to_numpy(), rows["p"].to_numpy(), term.is_null().to_numpy(False)
    place = term.filter(pa.array(~lacking)).dictionary_encode()
    known = np.zeros((len(sources.dictionary), 1), np.int64)
    known[source[lacking], 0] = p[lacking]
    table = np.repeat(known, len(place.dictionary), axis=1)
    table[source[~lacking], place.indices.to_numpy()] = p[~lacking]
    sums = np.stack([divergence(row, table).sum(axis=1) for row in table])
    a, b = np.nonzero(~np.eye(len(table), dtype=bool))
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(a), pa.string()), "source": sources.dictionary.take(pa.array(a)),
                     "item": sources.dictionary.take(pa.array(b)), "value": pa.array(sums[a, b], pa.int64())})


def compare_sources(docs: DataFrame, least_texts: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source's terms are from those of other sources and of its whole language.

    Compares terms that at least ``least_texts`` documents of a language hold. Returns
    ``lang, source, part, item, value, rank``. In part ``pair``, ``item`` is another source of the
    language and ``value`` sums (p - q)**2 / q over all terms, p and q being the two sources'
    probabilities. In part ``term``, ``item`` is one of the ``top_terms`` terms that the source uses
    more than its language does, with the same measure. A null text, language or source counts as
    empty, and repeated rows as several documents. A source without terms is compared too.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    with temporary_tables(docs.sparkSession) as keep:
        counts = stored(term_counts(docs), "term-counts")
        terms = stored(counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("n").alias("n_lang")).where(
            F.col("texts") >= least_texts).drop("texts"), "kept-terms")
        used = stored(counts.drop("texts").join(terms, ["lang", "term"]), "used-terms")
        langs = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n_lang").alias("lang_total"))
        groups = stored(docs.select("lang", "source").distinct().join(
            used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left").select(
            "lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "v", "lang_total"))), "groups")
        rated = stored(used.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", probability(F.col("n"), F.col("total"), F.col("v")).alias("p"),
            probability(F.col("n_lang"), F.col("lang_total"), F.col("v")).alias("q")), "rated-terms")

        blocks = 1 + (groups.agg(F.sum("v")).first()[0] or 0) // BLOCK_CELLS
        empty = F.when(F.col("v") > 0, probability(F.lit(0), F.col("total"), F.col("v"))).otherwise(1)
        lacking = groups.select("lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "source",
                                F.lit(None).cast("string").alias("term"), empty.alias("p"))
        dealt = rated.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), "source", "term", "p")
        pairs = dealt.union(lacking).groupBy("lang", "block").applyInArrow(
            pair_sums, "lang string, source string, item string, value long").groupBy(
            "lang", "source", "item").agg(F.sum("value").alias("value"))
        p, q = F.col("p"), F.col("q")
        over = rated.where(p > q).select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

        def ranked(rows: DataFrame, part: str) -> DataFrame:
            order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
            return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

        return keep(ranked(pairs, "pair").union(ranked(over, "term").where(F.col("rank") <= top_terms)), "divergence")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source's distance from the others of its language, and the 200 terms that mark it most."""
    return compare_sources(read_corpus(spark, base_dir, "documents"))
