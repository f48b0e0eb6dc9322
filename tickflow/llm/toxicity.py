"""Toxicity of texts from class-conditional Kneser-Ney language models.

One model is learnt from texts marked toxic and one from ordinary texts. A word
may be seen as a whole or by its first letters only. At each level a unit counts
by how many different longer units it occurs in, so copied texts and repeated
words weigh nothing extra; counts are discounted in the manner of Kneser and Ney,
and what that frees goes to the next shorter unit, the shortest ones backing off
to counts shared by both classes. A rare expression that shares its stem with
known ones is judged by that stem, and a wholly unknown one speaks for neither
class. A word is judged by the one before it where the pair is known from many
places, so ordinary words can make up a toxic expression.

Toxic texts consist mostly of ordinary words, so a toxic text is modelled as
ordinary text with a small share of the toxic model mixed in. The score compares
the two log-likelihoods for each word of the text, and a logistic curve fitted on
texts that the models have not seen turns the difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.spans import SpanHasher, mixed, text_chunks, word_spans
from tickflow.llm.tables import read_corpus

#: The models are fitted on at most so many texts of each class; longer texts than this take no part in the fit.
SAMPLE_ROWS = 2_500
SAMPLE_TEXT_BYTES = 65_536

#: Units of a word: its first bytes, and all of it.
STEMS = (4, 5, 6, 1 << 40)
DISCOUNT = 0.75
#: Pairs that occur before no more different words than this are too rare to speak for a class.
PAIR_DISCOUNT = 8
TOXIC_SHARE = 0.01
THRESHOLD = 0.3


def word_units(texts: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray]]:
    """``(first row, rows, hashes of each word at every level, row of each word)``; A-Z count as lower case."""
    for first, data, bounds in text_chunks(texts):
        starts, ends = word_spans(data, bounds)
        hasher = SpanHasher(data, lower=True)
        units = [hasher.spans(starts, np.minimum(ends, starts + stem)) for stem in STEMS]
        yield first, len(bounds) - 1, units, np.searchsorted(bounds, starts, "right") - 1


def words_before(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The word before each word in its text; 0 for the first."""
    before = np.roll(words, 1)
    before[np.flatnonzero(np.diff(rows, prepend=-1))] = 0
    return before


def phrases(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each word hashed together with what stands before it."""
    return mixed(before * np.uint64(3) + words)


class ClassModels:
    """Log-likelihood ratio, toxic against ordinary, of the words of any text."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        words, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        stems = [np.zeros((len(STEMS), 0), np.uint64)]
        for first, _, units, row in word_units(texts):
            words.append(units[-1])
            rows.append(first + row)
            stems.append(np.stack(units)[:, np.unique(units[-1], return_index=True)[1]])
        words, rows, stems = np.concatenate(words), np.concatenate(rows), np.concatenate(stems, axis=1)
        triples = phrases(words, words_before(phrases(words, words_before(words, rows)), rows))
        # Only different phrases of each class count, so the rest goes before more is made of it.
        _, kept = np.unique(triples * np.uint64(2) + toxic[rows], return_index=True)
        before, mark = words_before(words, rows)[kept], toxic[rows[kept]]
        words, triples = words[kept], triples[kept]
        pairs = phrases(words, before)
        vocabulary, one = np.unique(stems[-1], return_index=True)
        stems, place = stems[:, one], np.searchsorted(vocabulary, words)
        self.keys, self.ratios = [], []
        shorter = None
        for level in range(len(STEMS)):
            unit, longer = stems[level][place], stems[level + 1][place] if level + 1 < len(STEMS) else pairs
            keys, at = np.unique(unit, return_inverse=True)
            if not len(keys):
                continue

            def variety(chosen: np.ndarray, longer=longer, at=at, size=len(keys)) -> np.ndarray:
                """In how many different longer units each unit occurs."""
                _, first = np.unique(longer[chosen], return_index=True)
                return np.bincount(at[chosen][first], minlength=size)

            counts = [variety(mark), variety(~mark)]
            kept = [np.maximum(n - DISCOUNT, 0) for n in counts]
            freed = 1 - sum(k.sum() for k in kept) / sum(n.sum() for n in counts)
            shared = variety(np.ones(len(mark), bool)).astype(float)
            shared /= shared.sum()
            if shorter is None:
                backoff = [shared, shared]
            else:
                parent = np.zeros(len(keys), np.int64)
                parent[at] = shorter[1]
                within = shared / np.bincount(parent, shared)[parent]
                backoff = [p[parent] * within for p in shorter[0]]
            chance = [(1 - freed) * k / max(k.sum(), 1) + freed * b for k, b in zip(kept, backoff, strict=True)]
            self.keys.append(keys)
            self.ratios.append(chance[0] / chance[1])
            shorter = chance, at
        if shorter is not None:
            self._learn_pairs(pairs, before, triples, mark, *shorter)

    def _learn_pairs(self, pairs: np.ndarray, before: np.ndarray, triples: np.ndarray, mark: np.ndarray,
                     chance: list[np.ndarray], word: np.ndarray) -> None:
        """Chances of a word after the one before it, for pairs that a class has in many different triples.

        What the others free goes to the word on its own, in a share that is the same for both classes.
        """
        keys, first, at = np.unique(pairs, return_index=True, return_inverse=True)
        counts = []
        for chosen in (mark, ~mark):
            _, one = np.unique(triples[chosen], return_index=True)
            counts.append(np.bincount(at[chosen][one], minlength=len(keys)))
        del at, chosen, one
        known = np.maximum(*counts) > PAIR_DISCOUNT
        kept = [np.maximum(n[known] - PAIR_DISCOUNT, 0) for n in counts]
        _, context = np.unique(before[first], return_inverse=True)
        size = np.bincount(context, sum(counts))
        context, first = context[known], first[known]
        totals = [np.bincount(context, k)[context] for k in kept]
        freed = 1 - sum(totals) / size[context]
        after = [(1 - freed) * k / np.maximum(total, 1) + freed * p[word[first]]
                 for k, total, p in zip(kept, totals, chance, strict=True)]
        self.keys.append(keys[known])
        self.ratios.append(after[0] / after[1])

    def difference(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood under the toxic mixture less that under the ordinary model, for each word; 0 without words."""
        out = np.zeros(len(texts))
        for first, rows, units, at in word_units(texts):
            ratio = np.ones(len(at))
            units.append(phrases(units[-1], words_before(units[-1], at)))
            for unit, keys, ratios in zip(units, self.keys, self.ratios, strict=False):
                if not len(keys):
                    continue
                k = np.minimum(np.searchsorted(keys, unit), len(keys) - 1)
                ratio = np.where(keys[k] == unit, ratios[k], ratio)
            gain = np.log1p(TOXIC_SHARE * (ratio - 1))
            out[first:first + rows] = np.bincount(at, gain, rows) / np.maximum(np.bincount(at, minlength=rows), 1)
        return out


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the weighted, lightly regularised logistic fit of ``y`` on ``x``."""
    scale = x.std() or 1.0
    design, beta = np.column_stack([np.ones(len(x)), x / scale]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.01 * beta
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1] / scale)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[ClassModels, float, float]:
    """Models and curve from the labelled documents: ``doc_id, text`` and ``doc_id, toxic`` (0 or 1).

    At most ``sample_rows`` documents of each class take part, chosen by a hash of
    their id, and of these only texts of up to ``SAMPLE_TEXT_BYTES``; three quarters of them train the models, the rest the curve, in which
    each class has its share in ``labels``. Rows without id or label are left out.
    Without labelled texts of both classes every text gets the share of toxic labels.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    chosen = [r for toxic in (0, 1) for r in labels.where(F.col("toxic") == toxic).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_rows).collect()]
    # At most twice ``sample_rows`` small rows, so they can go to every worker.
    chosen = spark.createDataFrame(chosen, labels.schema)
    rows = docs.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES).select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id").withColumn("order", F.xxhash64("doc_id", "text")).toArrow().sort_by("order")
    texts, toxic = rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    held = np.arange(len(toxic)) % 4 == 3
    prior = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    models = ClassModels(texts.filter(pa.array(~held)), toxic[~held])
    if len(set(toxic[held])) < 2:
        return models, prior, 0.0
    weight = np.where(toxic[held], share / toxic[held].mean(), (1 - share) / (~toxic[held]).mean())
    return models, *logistic_curve(models.difference(texts.filter(pa.array(held))), toxic[held], weight)


def with_toxicity(docs: DataFrame, fitted: tuple[ClassModels, float, float], column: str = "score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each ``text`` is toxic; null counts as empty text.

    A column that already has the name ``column`` is replaced.
    """
    models, base, slope = fitted
    docs = docs.drop(column)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = 1 / (1 + np.exp(-np.clip(base + slope * models.difference(batch.column(text)), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, column])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents whose labels are kept from the fit."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 4 == 2


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with models fitted on the labelled ones outside the held-out quarter."""
    docs = read_corpus(spark, base_dir, "documents")
    fitted = fit(docs, read_corpus(spark, base_dir, "labels").where(~held_out()))
    return with_toxicity(docs.select("doc_id", "text"), fitted).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
