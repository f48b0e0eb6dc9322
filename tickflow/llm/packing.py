"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacities: pieces are taken largest first, and each goes
to the open sequence that it fills best. If none has room, a new one is opened
with the length whose cost for each token expected in it is least, given what is
still to be packed. At the end every sequence is cut down to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import read_corpus, stored

LENGTHS = (4_096, 16_384, 65_536)
BATCH_PIECES = 8_192


def token_cost(length: int) -> float:
    """Relative cost of one sequence: linear work, attention, and a fixed share for starting it."""
    return length * (1 + length / 262_144) + 256


def pack(sizes: Sequence[int], lengths: Sequence[int],
         cost: Callable[[int], float] = token_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its bin and its offset there, and for each bin its final length.

    Every size must be between 0 and the largest permitted length.
    """
    lengths = sorted(lengths)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free: list[tuple[int, int]] = []  # (room, bin), sorted
    used: list[int] = []
    left = int(sum(sizes))
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = int(sizes[i])
        k = bisect_left(free, (size, -1))
        if k < len(free):
            room, b = free.pop(k)
        else:
            room = min((x for x in lengths if x >= size), key=lambda x: (cost(x) / max(1, min(x, left)), x))
            b = len(used)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += size
        left -= size
        if room > size:
            insort(free, (room - size, b))
    return bins, offsets, np.array([next(x for x in lengths if x >= u) for u in used], np.int64)


def pack_documents(docs: DataFrame, size: Column, id_col: str = "doc_id", lengths: Sequence[int] = LENGTHS,
                   batch_pieces: int = BATCH_PIECES) -> DataFrame:
    """Where each piece of each document lies: one row for each piece.

    ``size`` is a document's length in tokens (null: none). Documents longer than
    the largest permitted length are cut into pieces of that length and a rest; a
    document without tokens is one piece of size 0. Returns ``id_col``, ``piece``
    (from 0), ``piece_start`` and ``piece_size`` within the document,
    ``sequence_id``, ``sequence_start`` (the piece's offset there) and
    ``sequence_length``. Pieces are packed in independent random batches of about
    ``batch_pieces``, whose number grows with the table; the loss against one
    large batch is about one sequence for each batch. Other columns are ignored.
    """
    largest = max(lengths)
    docs = docs.select(F.col(id_col), F.coalesce(size, F.lit(0)).cast("long").alias("_size"),
                       F.monotonically_increasing_id().alias("_row"))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("_size") - 1, F.lit(0)), F.lit(largest)))
    pieces = stored(docs.withColumn("piece_start", starts), "pieces")
    batches = max(1, round(pieces.count() / batch_pieces))
    pieces = pieces.select(
        F.pmod(F.xxhash64("_row", "piece_start"), F.lit(batches)).alias("batch"), id_col,
        (F.col("piece_start") / largest).cast("int").alias("piece"), F.col("piece_start").cast("long"),
        F.least(F.col("_size") - F.col("piece_start"), F.lit(largest)).cast("long").alias("piece_size"))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["piece_size", id_col, "piece"], ascending=[False, True, True])
        bins, offsets, final = pack(frame["piece_size"].tolist(), lengths)
        return frame.drop(columns="batch").assign(
            sequence_id=frame["batch"] * 2**32 + bins, sequence_start=offsets, sequence_length=final[bins])

    kind = pieces.schema[id_col].dataType.simpleString()
    return pieces.groupBy("batch").applyInPandas(
        run, f"`{id_col}` {kind}, piece int, piece_start long, piece_size long, "
             "sequence_id long, sequence_start long, sequence_length long")


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents, counted in UTF-8 bytes plus one end mark each."""
    return pack_documents(read_corpus(spark, base_dir, "documents"), byte_tokens())


def byte_tokens(text_col: str = "text") -> Column:
    """Tokens of a byte-level vocabulary: the text's UTF-8 bytes and one end mark."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
