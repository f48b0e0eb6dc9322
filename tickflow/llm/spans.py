"""Vectorised work on the bytes of many texts at once.

An Arrow text column already keeps all its texts in one byte buffer. The
functions here cut that buffer into chunks of whole texts, find words in it and
hash arbitrary byte spans, all with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 500_000

#: Bytes that separate words: space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Each byte with A-Z in lower case.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: An odd multiplier with no short cycle modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as ``(first row, bytes, bounds)``; null counts as empty.

    Text ``i`` of a run is ``bytes[bounds[i]:bounds[i + 1]]``. A run has about
    ``chunk_bytes`` bytes, or one text if that is longer.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes that are not white space, within each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~WHITE_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
    return starts, ends


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random 64-bit number for each byte, the same in every process."""
    return np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    out = []
    for factor in (BASE, pow(BASE, -1, 2**64)):
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class SpanHasher:
    """64-bit polynomial hashes of any spans of one byte array, from prefix sums."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        size = 1 << max(12, int(len(data)).bit_length())
        power, self.inverse = _powers(size)
        table = _letters()[LOWER] if lower else _letters()
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * power[:len(data)], out=self.prefix[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.prefix[ends] - self.prefix[starts]) * self.inverse[starts]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed(self.raw(starts, ends))

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position that has so many."""
        n = len(self.prefix) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self.prefix[length:] - self.prefix[:n]) * self.inverse[:n])
