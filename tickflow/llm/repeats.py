"""Remove long repeated passages, found by a distributed merge sort of text suffixes.

Two equal passages of ``length`` bytes hold the same smallest hash of a shorter
byte run, at the same place. So it is enough to sort the suffixes that start at
such places, and only those whose run occurs more than once. Each comes with the
few bytes before it that windows around its start can reach.

Every task sorts its own suffixes and sends them front-coded: the length of the
prefix shared with the one before, and the rest. The receiver merges these sorted
runs with a loser tree that remembers how much each contender shares with the
last suffix written. Contenders that share different lengths are ordered by that
alone, and others are compared only from there on; no known prefix is compared
again. The shared lengths then show which suffixes agree for how long.

Suffixes that start with the same run meet in one task. For the few runs that are
in too many texts for that, such as a passage that a third of all texts quote,
each window is hashed and counted by itself, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickflow.llm.spans import SpanHasher, text_chunks
from tickflow.llm.tables import read_corpus, stored, temporary_tables

LENGTH = 400
BUCKET_BYTES = 16_000_000

#: A byte run in more different texts than this has its windows counted one by one instead of merged in one task.
CROWD = 20_000


def run_length(length: int) -> int:
    """Bytes of the hashed runs: long enough to be rare by chance, short enough to leave many places."""
    return max(1, length * 2 // 5)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring windows of ``length`` bytes that share their smallest run.

    Returns each group's text, the start of its first window in that text, how many
    windows it has, how far after that start the run lies, and the run's hash.
    """
    run = run_length(length)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = SpanHasher(data).windows(run)
    low = np.uint64((1 << max(22, len(data).bit_length())) - 1)
    place = sliding_minimum((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - run + 1) & low
    place = place.astype(np.int64)
    step = np.zeros(len(place) + 1, np.int8)
    starts, ends = bounds[:-1], bounds[1:] - length + 1
    step[starts[starts < ends]] += 1
    step[ends[starts < ends]] -= 1
    whole = np.cumsum(step[:-1], dtype=np.int8).astype(bool)  # windows within one text
    fresh = np.flatnonzero(whole & (np.diff(place, prepend=-1) | ~np.concatenate([[False], whole[:-1]])).astype(bool))
    over = np.flatnonzero(whole & (np.diff(place, append=-1) | ~np.concatenate([whole[1:], [False]])).astype(bool))
    text = np.searchsorted(bounds, fresh, "right") - 1
    return text, fresh - bounds[text], over - fresh + 1, place[fresh] - fresh, hashes[place[fresh]].view(np.int64)


def shared_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that are known to agree up to ``start``."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Each sorted suffix as the length it shares with the one before, and the rest."""
    shared = [shared_prefix(a, b) for a, b in zip([b"", *suffixes], suffixes, strict=False)]
    return shared, [s[k:] for s, k in zip(suffixes, shared, strict=True)]


def merge(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs: ``(run, place in it, length shared with the previous suffix, suffix)`` in order.

    Each inner node of the tree keeps the loser of its match and how much that one
    shares with the last suffix written.
    """
    width = 1 << max(0, (len(runs) - 1).bit_length())
    at, current = [0] * width, [b""] * width

    def advance(r: int) -> tuple[int, int]:
        """The run's next suffix, as (shared length, run); -1 when the run is over."""
        if r >= len(runs) or at[r] == len(runs[r][0]):
            return -1, r
        shared = runs[r][0][at[r]]
        current[r] = current[r][:shared] + runs[r][1][at[r]]
        at[r] += 1
        return shared, r

    def match(x: tuple[int, int], y: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser."""
        if x[0] != y[0]:
            return (x, y) if x[0] > y[0] else (y, x)
        if x[0] < 0:
            return x, y
        a, b = current[x[1]], current[y[1]]
        k = shared_prefix(a, b, x[0])
        return (x, (k, y[1])) if a[k:k + 1] <= b[k:k + 1] else (y, (k, x[1]))

    losers: list[tuple[int, int]] = [(-1, 0)] * width

    def play(node: int) -> tuple[int, int]:
        if node >= width:
            return advance(node - width)
        winner, losers[node] = match(play(2 * node), play(2 * node + 1))
        return winner

    best = play(1)
    while best[0] >= 0:
        r = best[1]
        yield r, at[r] - 1, best[0], current[r]
        best, node = advance(r), (r + width) // 2
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2


def agreeing(shared: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """All ``(first, last, length)`` of neighbours in sorted order that share at least ``least`` bytes."""
    open_: list[tuple[int, int]] = []
    for i, k in enumerate([*shared[1:], -1]):
        first = i
        while open_ and open_[-1][1] > k:
            first, length = open_.pop()
            yield first, i, length
        if k >= least and (not open_ or open_[-1][1] < k):
            open_.append((first, k))


def shared_with_earlier(same: list[int], age: list) -> list[int]:
    """For each of several sorted strings, the longest prefix it shares with one of a smaller ``age``; -1 if there is none.

    ``same`` holds what each shares with the one before it.
    """
    longest = [-1] * len(age)
    for places, between in ((range(len(age)), same), (range(len(age) - 1, -1, -1), [*same[1:], -1])):
        older: list[tuple[object, int]] = []
        for i in places:
            least = between[i]
            while older and older[-1][0] >= age[i]:
                least = min(least, older.pop()[1])
            if older:
                longest[i] = max(longest[i], least)
            older.append((age[i], least))
    return longest


def repeated_windows(entries: list[tuple[bytes, bytes, int, int]], shared: list[int], length: int,
                     age: list | None = None) -> Iterator[tuple[int, int, int]]:
    """``(entry, first, last)``: windows that start ``first`` to ``last`` bytes before an entry's suffix and occur again.

    ``entries`` are ``(suffix, bytes before it in reverse, number of windows, times seen)``,
    sorted by suffix. A window occurs again if another entry agrees with both parts of it;
    with ``age``, only entries of a smaller age count.
    """
    longest = max(len(before) for _, before, _, _ in entries)
    for i, (_, before, windows, times) in enumerate(entries):
        if times > 1 and age is None:
            yield i, len(before) - windows + 1, len(before)
    for first, last, agreed in agreeing(shared, length - longest):
        order = sorted(range(first, last + 1), key=lambda i: entries[i][1])
        same = [-1, *(shared_prefix(entries[i][1], entries[j][1]) for i, j in zip(order, order[1:], strict=False)), -1]
        if age is None:
            again = [max(k) for k in pairwise(same)]
        else:
            again = shared_with_earlier(same[:-1], [age[i] for i in order])
        for k, i in enumerate(order):
            before, windows = entries[i][1:3]
            low, high = max(len(before) - windows + 1, length - agreed), min(len(before), again[k])
            if low <= high:
                yield i, low, high


def counted_windows(rows: DataFrame, length: int, first_stays: bool) -> DataFrame:
    """``(text_hash, start, end)`` of the windows at ``places`` that occur more than once, by their hashes.

    With ``first_stays`` the first one is left out, by ``age`` of the text and place.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(*batch.columns, strict=True):
                windows = SpanHasher(np.frombuffer(text.as_py().encode(), np.uint8)).windows(length)
                start = np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in places.as_py()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[start].view(np.int64)), pa.array(np.full(len(start), key.as_py())), pa.array(start)],
                    ["window", "text_hash", "start"])

    # Rows of one text can come from several copies of it.
    windows = stored(rows.select("text_hash", "text", "places").mapInArrow(
        hashed, "window long, text_hash long, start long").distinct(), "windows")
    place = F.struct("text_hash", "start")
    if first_stays:
        windows = windows.join(rows.select("text_hash", "age").distinct(), "text_hash")
        place = F.struct("age", "text_hash", "start")
    often = stored(windows.groupBy("window").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").select(
        "window", "first"), "repeated-windows")
    again = windows.join(often, "window")
    return (again.where(place != F.col("first")) if first_stays else again).select(
        "text_hash", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD, ages: DataFrame | None = None) -> DataFrame:
    """``(text_hash, start, end)``: byte ranges of texts covered by strings that occur elsewhere.

    Strings are ``length`` bytes long and lie within one text; occurrences may
    overlap, and may lie in the same text. Ranges may overlap, and may end behind a
    text's end. With ``ages`` (``text_hash, age``), each string's first occurrence is left
    out, by age, hash and place, and whole copies of a text aren't looked at.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, data, bounds in text_chunks(batch.column(1)):
                text, *rest, run = anchors(data, bounds, length)
                yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(keys[first + text]), *(
                    pa.array(x.astype(np.int32)) for x in rest)], ["run", "text_hash", "start", "windows", "back"])

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    found = stored(texts.mapInArrow(find, "run long, text_hash long, start int, windows int, back int"), "anchors")
    # Stored, so that the join below has its own shuffle, of which Spark can split a very frequent run.
    often = stored(found.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "repeated-runs")
    live = stored(found.join(often, "run").groupBy("text_hash").agg(
        F.collect_set(F.struct("run", "start", "windows", "back")).alias("places")), "live-anchors")
    places = live.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0]
    buckets = max(1, places * length // BUCKET_BYTES)

    def aged(rows: DataFrame) -> DataFrame:
        """Texts with their places, and their age if that counts."""
        rows = rows.withColumn("age", F.lit(None).cast("int")) if ages is None else rows.join(ages, "text_hash")
        return texts.join(rows, "text_hash").select("text_hash", "text", "places", "age")

    single = live.select("text_hash", F.explode("places").alias("place")).select("text_hash", "place", "place.run")
    crowded = stored(live.select(F.explode(F.array_distinct("places.run")).alias("run")).groupBy("run").agg(
        F.count("*").alias("n")).where(F.col("n") > crowd).select("run"), "crowded")
    counted, first_stays = [], ages is not None
    if not crowded.isEmpty():
        def of_each_text(rows: DataFrame) -> DataFrame:
            return rows.groupBy("text_hash").agg(F.collect_list("place").alias("places"))

        live = of_each_text(single.join(crowded, "run", "left_anti"))
        counted.append(counted_windows(aged(of_each_text(single.join(crowded, "run", "left_semi"))), length, first_stays))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            by_bucket: dict[int, dict[tuple[bytes, bytes], list]] = {}
            for row in range(len(batch)):
                key = batch.column(0)[row].as_py()
                if key in done:
                    continue
                done.add(key)
                data = texts[row].as_py()
                for place in batch.column(2)[row].as_py():
                    start, windows, at = place["start"], place["windows"], place["start"] + place["back"]
                    entry = data[at:start + windows - 1 + length], data[start:at][::-1]
                    owners = by_bucket.setdefault(place["run"] % buckets, {}).setdefault(entry, [windows, [], [], []])
                    owners[1].append(key)
                    owners[2].append(at)
                    owners[3].append(batch.column(3)[row].as_py())
            for bucket, entries in by_bucket.items():
                order = sorted(entries)
                shared, rest = front_coded([suffix for suffix, _ in order])
                columns = {"shared": shared, "rest": rest, "before": [before for _, before in order],
                           "windows": [entries[e][0] for e in order], "texts": [entries[e][1] for e in order],
                           "places": [entries[e][2] for e in order], "ages": [entries[e][3] for e in order]}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket]), *(pa.array([columns[n]], t) for n, t in kinds.items())], ["bucket", *kinds])

    whole, live = pa.list_(pa.int64()), aged(live)
    age = live.schema["age"].dataType
    kinds = {"shared": whole, "rest": pa.list_(pa.binary()), "before": pa.list_(pa.binary()), "windows": whole,
             "texts": pa.list_(whole), "places": pa.list_(whole), "ages": pa.list_(pa.list_(to_arrow_type(age)))}
    runs = live.mapInArrow(
        sort_runs, "bucket long, shared array<long>, rest array<binary>, before array<binary>, windows array<long>, "
                   f"texts array<array<long>>, places array<array<long>>, ages array<array<{age.simpleString()}>>")

    def combine(table: pa.Table) -> pa.Table:
        rows = table.drop_columns("bucket").to_pylist()
        out: tuple[list[int], list[int], list[int]] = [], [], []
        group: list[tuple[bytes, bytes, int, int]] = []
        owners: list[list[tuple[bool, object, int, int]]] = []  # no age, age, text, place
        shared: list[int] = []
        known: dict[tuple[bytes, bytes], int] = {}

        def add(owner: tuple[bool, object, int, int], low: int, high: int) -> None:
            out[0].append(owner[2])
            out[1].append(owner[3] - high)
            out[2].append(owner[3] - low + length)

        def close() -> None:
            if not group:
                return
            if not first_stays:
                for i, low, high in repeated_windows(group, shared, length):
                    for owner in owners[i]:
                        add(owner, low, high)
                return
            oldest = [min(of) for of in owners]
            for (_, before, windows, _), first, of in zip(group, oldest, owners, strict=True):
                for owner in set(of) - {first}:
                    add(owner, len(before) - windows + 1, len(before))
            for i, low, high in repeated_windows(group, shared, length, oldest):
                add(oldest[i], low, high)

        for r, k, same, suffix in merge([(row["shared"], row["rest"]) for row in rows]):
            row = rows[r]
            if same < run_length(length):  # another run of bytes: nothing before can agree with what follows
                close()
                group, owners, shared, known = [], [], [], {}
            entry, times = (suffix, row["before"][k]), len(row["texts"][k])
            of = [(age is None, age, text, at) for age, text, at in zip(row["ages"][k], row["texts"][k], row["places"][k], strict=True)]
            if entry in known:
                i = known[entry]
                group[i] = (*group[i][:3], group[i][3] + times)
                owners[i] += of
                continue
            known[entry] = len(group)
            group.append((*entry, row["windows"][k], times))
            owners.append(of)
            shared.append(same)
        close()
        return pa.table({n: pa.array(v, pa.int64()) for n, v in zip(("text_hash", "start", "end"), out, strict=True)})

    merged = runs.groupBy("bucket").applyInArrow(combine, "text_hash long, start long, end long")
    if first_stays:
        return reduce(DataFrame.union, [merged, *counted])
    # A text that occurs more than once as a whole is repeated from end to end.
    copied = (found.where("start = 0").groupBy("text_hash").agg(F.count("*").alias("n")).where("n > 1")
              .select("text_hash", F.lit(0).cast("long"), F.lit(2**40)))
    return reduce(DataFrame.union, [merged, copied, *counted])


def union_of(spans: list[dict[str, int]], data: bytes, whole_characters: bool) -> list[tuple[int, int]]:
    """Disjoint spans in order, within ``data``; cut back to whole UTF-8 characters if asked for."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], min(s["end"], len(data))) for s in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    if whole_characters:
        for span in out:
            while span[0] < len(data) and data[span[0]] & 0xC0 == 0x80:
                span[0] += 1
            while span[1] < len(data) and data[span[1]] & 0xC0 == 0x80:
                span[1] -= 1
    return [(start, end) for start, end in out if start < end]


def holds_passage(data: bytes, words: int) -> bool:
    """Whether a removed stretch has so many words; one of ``LENGTH`` bytes counts however it is written."""
    return len(data) >= LENGTH or len(data.split()) >= words


def without_later_repeats(docs: DataFrame, length: int = LENGTH, words: int = 0, id_col: str = "doc_id",
                          crowd: int = CROWD) -> DataFrame:
    """``docs`` with each ``text`` freed of strings of ``length`` bytes that occur before, so that one copy stays.

    Rows are ordered by id, those without one last, then by a hash of the text, and places by
    their offset. Equal rows count as one. A stretch of fewer than ``words`` words stays, unless it has
    ``LENGTH`` bytes. No UTF-8 character is cut. Adds ``_kept``: the new text of rows with
    repeats, empty if only white space is left; null for others. A null text counts as empty.
    """
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("_rest")
    rows = docs.select(rest, F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"), F.col(id_col).alias("_age"))
    with temporary_tables(docs.sparkSession) as keep:
        # Null ids are skipped here, so a text has none only if none of its rows has one.
        texts = rows.groupBy("text_hash").agg(F.min("_age").alias("age"))
        spans = repeated_spans(docs, length, crowd, stored(texts, "ages")).groupBy("text_hash").agg(
            F.collect_set(F.struct("start", "end")).alias("_spans"))
        copied = rows.where(F.octet_length("text") >= length).groupBy("text_hash").agg(
            F.min("_age").alias("_oldest"), (F.count_distinct("_age") + F.max(F.isnull("_age").cast("int"))).alias("n")).where("n > 1")
        marks = keep(spans.join(copied, "text_hash", "full"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                data = text.as_py()
                gone = [(i, j) for i, j in union_of(spans.as_py() or [], data, True) if holds_passage(data[i:j], words)]
                edges = [0, *(x for span in gone for x in span), len(data)]
                left = b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True))
                kept.append((left if left.strip() else b"").decode() if gone else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kept, pa.string())], ["_rest", "text", "_kept"])

    # A later copy of a whole text goes from end to end.
    copy = F.col("n").isNotNull() & ~F.col("_age").eqNullSafe(F.col("_oldest"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(2**40).alias("end")))
    marked = rows.join(marks, "text_hash", "left").select("_rest", "text", F.when(copy, whole).otherwise(F.col("_spans")).alias("_spans"))
    done = marked.mapInArrow(cut, f"_rest {marked.schema['_rest'].dataType.simpleString()}, text string, _kept string")
    return done.select(*(F.coalesce("_kept", "text").alias(c) if c == "text" else F.col("_rest")[c].alias(c) for c in docs.columns), "_kept")


def without_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False,
                    crowd: int = CROWD) -> DataFrame:
    """``docs`` with each ``text`` freed of all strings of ``length`` bytes that occur elsewhere.

    Returns the other columns, and ``_kept`` (the remaining bytes), ``_removed`` (the
    disjoint byte ranges taken out) and ``_bytes`` (the text's former length). All
    occurrences go, the first one too. A null text counts as empty. With
    ``whole_characters`` no UTF-8 character is cut, so ``_kept`` is valid text.
    """
    # Stored, so that Spark can split the join below where one text has very many copies.
    with temporary_tables(docs.sparkSession) as keep:
        spans = keep(repeated_spans(docs, length, crowd).groupBy("text_hash").agg(
            F.collect_set(F.struct("start", "end")).alias("_spans")), "spans")
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("_rest"), "text", F.xxhash64("text").alias("text_hash")).join(
        spans, "text_hash", "left").select("_rest", F.coalesce("text", F.lit("")).alias("text"), "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, sizes = [], [], []
            for data, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                data = data.as_py()
                gone = union_of(spans.as_py() or [], data, whole_characters)
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept.append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": i, "end": j} for i, j in gone])
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64())]))), pa.array(sizes, pa.int64())],
                ["_rest", "_kept", "_removed", "_bytes"])

    kind = rows.schema["_rest"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"_rest {kind}, _kept binary, _removed array<struct<start:long,end:long>>, _bytes long").select(
        *[F.col("_rest")[c].alias(c) for c in rest], "_kept", "_removed", "_bytes")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document lies in strings of 400 bytes that occur elsewhere, and a digest of the rest."""
    docs = without_repeats(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("_removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return docs.select("doc_id", F.col("_bytes").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("_removed").cast("long").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))
