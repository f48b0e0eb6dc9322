"""Language-model scores of texts, with word-pair counts in a log-frequency Bloom filter.

The model mixes two estimates of each word: how often it follows the word before
it, and how often it occurs at all. Every pair of the training texts counts, also
one seen once. Pair counts are rounded to a logarithmic scale and kept in a Bloom
filter: a pair of level 3 is entered as (pair, 1), (pair, 2) and (pair, 3). A count
is read back by probing rising levels until one is missing.

The filter grows with the texts. It is cut into segments by the pairs' hashes, and
no worker holds more than one of them: groups of documents send each segment the
pairs they need, once each, and get the levels back.

Single-word counts are exact for every word. The most frequent words' counts go
to every worker; all others lie in the segments too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tickflow.llm.spans import BASE, SpanHasher, mixed, text_chunks, word_spans
from tickflow.llm.tables import read_corpus, stored, temporary_tables

#: Words whose counts every worker holds (8 MB).
COMMON_WORDS = 1 << 19

#: The least number of segments, and the bytes of text from which there are more.
SEGMENTS = 64
SEGMENT_BYTES = 16_000_000

#: The most 64-bit cells of a segment's filter: at 16 bits an entry, room for all pairs of so much text.
CELLS = 1 << 21

#: Bytes of text, about, that ask for their counts together.
GROUP_BYTES = 1_000_000

#: Each level stands for counts 1.5 times as high as the one below.
STEP = 1.5

#: A frequent word's weight as a history, and how often a word must occur to have half of it.
PAIR_WEIGHT = 0.8
HALF_WEIGHT = 20

#: The end of a text, counted as a word.
END = np.uint64(0x0E4D0F7E87A5C3B1)


def tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, rows, token hashes, row of each token)``: each text's words in order, then its end."""
    for first, data, bounds in text_chunks(texts):
        starts, ends = word_spans(data, bounds)
        rows = np.searchsorted(bounds, starts, "right") - 1
        last = np.searchsorted(rows, np.arange(len(bounds) - 1), "right")
        yield (first, len(bounds) - 1, np.insert(SpanHasher(data, lower=True).spans(starts, ends), last, END),
               np.insert(rows, last, np.arange(len(bounds) - 1)))


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def history(token: np.ndarray, rows: np.ndarray, values: np.ndarray, start: int) -> np.ndarray:
    """``values`` of the token before each one, and ``start`` at the start of a text."""
    before = np.roll(values, 1)
    before[np.flatnonzero(np.diff(rows, prepend=-1))] = start
    return before


def probe(pair: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and bit mask of an entry; five bits of one cell. Smaller filters use the cell's low bits."""
    h = mixed(pair + np.uint64(level * BASE % 2**64))
    mask = np.zeros(len(h), np.uint64)
    for shift in range(22, 52, 6):
        mask |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return (h & np.uint64(CELLS - 1)).astype(np.int64), mask


def levels(cells: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """The highest level found for each pair, probing upwards until one is missing."""
    out, left, level = np.zeros(len(pair), np.int64), np.arange(len(pair)), 0
    while len(left):
        level += 1
        cell, mask = probe(pair[left], level)
        left = left[(cells[cell & (len(cells) - 1)] & mask) == mask]
        out[left] = level
    return out


def level_of(n: np.ndarray) -> np.ndarray:
    """The level of each count; 1 for a count of one."""
    return np.floor(np.log(n) / np.log(STEP) + 1e-9).astype(np.int64) + 1


def count_of(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that have a level; 0 for level 0."""
    return np.where(level > 0, (np.ceil(STEP ** (level - 1.0)) + np.ceil(STEP ** level) - 1) / 2, 0)


def filled(pair: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A filter of the pairs' levels, as large as they need."""
    level = level_of(n)
    cells = np.zeros(min(CELLS, 1 << (int(level.sum()) // 4).bit_length()), np.uint64)
    for k in range(1, level.max(initial=0) + 1):
        cell, mask = probe(pair[level >= k], k)
        np.bitwise_or.at(cells, cell & (len(cells) - 1), mask)
    return cells


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(BASE) + word)


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def by_segment(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by segment, and where each segment starts and the last one ends."""
    segment = mixed(keys) % np.uint64(segments)
    order = np.argsort(segment, kind="stable")
    return order, np.searchsorted(segment[order], np.arange(segments + 1, dtype=np.uint64)).astype(np.int32)


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    """All values of a column of lists, one list after the other."""
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks)])


def like(lists: pa.ChunkedArray, values: np.ndarray) -> pa.Array:
    """``values`` in lists as long as those of ``lists``."""
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values))


def short(pair: np.ndarray) -> np.ndarray:
    """What tells pairs of one segment apart: 32 bits, which mix up fewer of them than the filter does."""
    return (pair >> np.uint64(32)).astype(np.uint32).view(np.int32)


def dealt(segments: int, **lists: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Lists of ``(keys, what is sent of each)`` in one row for each segment that gets any.

    There are never more rows than keys, however many segments the texts fill.
    """
    columns, some = [], np.zeros(segments, bool)
    for keys, sent in lists.values():
        order, bounds = by_segment(keys, segments)
        columns.append(pa.ListArray.from_arrays(bounds, pa.array(sent[order])))
        some |= np.diff(bounds) > 0
    return pa.RecordBatch.from_arrays([pa.array(np.arange(segments)), *columns], ["segment", *lists]).filter(pa.array(some))


def counted(training: DataFrame, counts: DataFrame, segments: int) -> DataFrame:
    """``(segment, pairs, words, n)``: parts of the counts of all word pairs, and those of single words."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair_key(history(token, rows, token, END), token) for _, _, token, rows in tokens(batch.column(0))]
            pair, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield dealt(segments, pairs=(pair, short(pair)), n=(pair, n))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = (c.to_numpy() for c in batch.columns)
            yield dealt(segments, words=(word.view(np.uint64), word), n=(word.view(np.uint64), n))

    return training.mapInArrow(pairs, "segment long, pairs array<int>, n array<long>").unionByName(
        counts.select("word", "n").mapInArrow(words, "segment long, words array<long>, n array<long>"), True)


def answers(model: pa.Table, asked: pa.Table) -> pa.Table:
    """Fill one segment's filter, and look up the pairs and words that groups of documents ask it for."""
    (pair, times), (words, n) = (summed(flat(part[name]).view(np.uint64), flat(part["n"])) for name in (
        "pairs", "words") for part in [model.filter(pc.is_valid(model[name]))])
    level = levels(filled(pair, times), flat(asked["pairs"]).view(np.uint64)).astype(np.int8)
    at = find(words, flat(asked["words"]).view(np.uint64))
    count = np.where(at >= 0, n[at] if len(n) else 0, 0)
    return pa.table({"group": asked["group"], "segment": asked["segment"],
                     "levels": like(asked["pairs"], level), "counts": like(asked["words"], count)})


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` with a model of the texts of ``training``.

    Both have a column ``text``; null counts as an empty text, which is only its
    end. Returns ``docs`` without ``text`` and with ``n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability from single-word counts plus one) and ``score`` (the model's log10
    probability); columns of ``docs`` with these names are replaced. Words are told
    apart by 64-bit hashes. Both tables are read more than once and must give the same
    rows each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [token for _, _, token, _ in tokens(batch.column(0))]
            word, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rest = [c for c in docs.columns if c not in ("text", *results)]
    training = training.select("text")
    with temporary_tables(docs.sparkSession) as keep:
        counts = stored(training.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
        known, known_n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
        order = np.argsort(known)
        known, known_n = known[order], known_n[order]
        size = total + distinct + 1
        text_bytes = sum(t.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] for t in (training, docs))
        segments = max(SEGMENTS, text_bytes // SEGMENT_BYTES)
        # Groups depend on the rows alone, so they are the same whenever the rows are read.
        content = F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind])
        docs = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("rest"), "text",
                           F.pmod(content, F.lit(text_bytes // GROUP_BYTES + 1)).alias("group"))

        def needed(texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
            """Tokens and their rows, the different words and pairs, and each token's place among both."""
            parts = [(token, first + rows) for first, _, token, rows in tokens(texts)]
            token, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
            return (token, rows, *np.unique(token, return_inverse=True),
                    *np.unique(pair_key(history(token, rows, token, END), token), return_inverse=True))

        def ask(table: pa.Table) -> pa.Table:
            _, _, words, _, pairs, _ = needed(table["text"])
            rare = words[find(known, words) < 0]
            rows = dealt(segments, pairs=(pairs, short(pairs)), words=(rare, rare.view(np.int64)))
            return pa.table({"group": pa.array(np.full(len(rows), table["group"][0].as_py())), **{
                c: rows[c] for c in ("segment", "pairs", "words")}})

        def score(table: pa.Table, answer: pa.Table) -> pa.Table:
            token, rows, words, word, pairs, pair = needed(table["text"])
            answer = answer.sort_by("segment")
            level = np.zeros(len(pairs), np.int64)
            level[by_segment(pairs, segments)[0]] = flat(answer["levels"])
            at = find(known, words)
            n = np.where(at >= 0, known_n[at] if len(known) else 0, 0)
            rare = np.flatnonzero(at < 0)
            n[rare[by_segment(words[rare], segments)[0]]] = flat(answer["counts"])
            before = history(token, rows, n[word], n[find(words, np.array([END]))[0]])
            base = (n[word] + 1) / size
            weight = PAIR_WEIGHT * before / (before + HALF_WEIGHT)
            follows = np.minimum(count_of(level)[pair], before) / np.maximum(before, 1)
            chance = weight * follows + (1 - weight) * base
            return pa.table({
                "rest": table["rest"], "n_tokens": np.bincount(rows), "n_known": np.bincount(rows, n[word] > 0).astype(np.int64),
                "base_score": np.bincount(rows, np.log10(base)), "score": np.bincount(rows, np.log10(chance))})

        asked = docs.groupBy("group").applyInArrow(ask, "group long, segment long, pairs array<int>, words array<long>")
        answered = counted(training, counts, segments).groupBy("segment").cogroup(asked.groupBy("segment")).applyInArrow(
            answers, "group long, segment long, levels array<tinyint>, counts array<long>")
        kind = StructType([docs.schema["rest"], *(StructField(c, LongType()) for c in ("n_tokens", "n_known")),
                           *(StructField(c, DoubleType()) for c in ("base_score", "score"))])
        scored = keep(docs.groupBy("group").cogroup(answered.groupBy("group")).applyInArrow(
            score, kind), "scores")
    return scored.select(*[F.col("rest")[c].alias(c) for c in rest], "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """The seventh of all documents that the model doesn't learn from."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out seventh."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return score_texts(docs, docs.where("not held_out"))
