"""Whiten embeddings: independent components of unit variance, the strongest first.

Every task reduces its centred rows to a small triangle, block by block, with QR
factorisations, and triangles are stacked and reduced again until one is left. The
covariance is never formed, so its small variances keep their digits. That triangle,
as wide as one vector, is made bidiagonal by Householder reflections. The qd
algorithm then finds its singular values to high relative accuracy, and twisted
factorisations their directions.

Vectors hold whole numbers, so their sums, and with them the centre, are exact and
don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import read_corpus, stored, temporary_tables

EPS = np.finfo(float).eps

#: Triangles that one task stacks.
FAN = 16


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` vectors with component sums ``sums``.

    A centred row times ``directions`` gives its whitened components. ``explained`` are
    their shares of the total variance, null if that is 0.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float | None]

    def distances(self, vectors: pa.Array) -> np.ndarray:
        """``vectors`` less their mean: the whole part exactly, then its fraction."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (matrix(vectors, len(self.sums)) - whole) - rest


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width)[None, :] < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def component_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors, and each component's exact sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = int(np.diff(batch.column(0).offsets.to_numpy()).max(initial=0))
            sums = [len(batch), *matrix(batch.column(0), width).sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, width), pa.int32()), pa.array(sums, pa.int64())], ["at", "total"])

    rows = vectors.mapInArrow(add, "at int, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    n, *sums = [int(r["total"]) for r in rows.orderBy("at").collect()] or [0]
    return n, sums


def triangle(rows: DataFrame, model: Whitening) -> np.ndarray:
    """The triangular factor of all centred rows, of which the covariance is a product."""
    width = len(model.sums)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r, at = np.zeros((0, width)), 0
        for batch in batches:
            at = batch.column(0)[0].as_py() if len(batch) else at
            r = np.linalg.qr(np.vstack([r, model.distances(batch.column(1))]), "r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([at // FAN]), pa.array([r.tobytes()], pa.binary())], ["at", "r"])

    def stack(table: pa.Table) -> pa.Table:
        r = np.zeros((0, width))
        for part in table["r"]:
            r = np.linalg.qr(np.vstack([r, np.frombuffer(part.as_py()).reshape(-1, width)]), "r")
        return pa.table({"at": [table["at"][0].as_py() // FAN], "r": pa.array([r.tobytes()], pa.binary())})

    parts = stored(rows.select(F.spark_partition_id().cast("long"), "vector").mapInArrow(reduce, "at long, r binary"), "triangles")
    while parts.count() > 1:
        parts = stored(parts.groupBy("at").applyInArrow(stack, "at long, r binary"), "triangles")
    r = np.frombuffer(parts.first()["r"]).reshape(-1, width)
    return np.vstack([r, np.zeros((width - len(r), width))])


def reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of ``r`` after reflections from both sides; those from the right."""
    a, right = r.copy(), []
    for k in range(len(a)):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < len(a):
            right.append(reflector(a[k, k + 1:]))
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ right[-1], right[-1])
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, largest first, of a bidiagonal matrix with squares ``q`` on and ``e`` above its diagonal.

    Every sweep takes a shift off that is safely below the smallest value. Where an
    entry above the diagonal has vanished, the matrix falls into two.
    """
    todo, done = [(list(map(float, q)), list(map(float, e)), 0.0)], []
    while todo:
        q, e, taken = todo.pop()
        shift = 0.0
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (10 * EPS) ** 2 * (taken + q[i + 1]) or not e[i]), None)
            if cut is not None:
                todo.append((q[:cut + 1], e[:cut], taken))
                q, e, shift = q[cut + 1:], e[cut + 1:], 0.0
                continue
            new_q, new_e, d, inverse = [], [], q[0] - shift, 0.0
            for i, above in enumerate(e):
                if d < 0:
                    break
                inverse += 1 / d if d else np.inf
                new_q.append(d + above)
                new_e.append(above * (q[i + 1] / new_q[-1]))
                d = d * (q[i + 1] / new_q[-1]) - shift
            if d < 0:
                shift = shift / 2 if shift > EPS * taken else 0.0
                continue
            inverse += 1 / d if d else np.inf
            q, e, taken = [*new_q, d], new_e, taken + shift
            # The inverse's trace bounds the smallest value from below.
            shift = (1 - 1e-12) / inverse
        done += [v + taken for v in q]
    return np.sort(done)[::-1]


def twisted_directions(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, of the bidiagonal matrix with ``a`` on and ``b`` above its diagonal.

    For each squared singular value the matrix is factorised from both ends, and the
    vector read off where the two meet with the smallest remainder.
    """
    n, tiny = len(a), EPS ** 2 * max(values.max(initial=0.0), 1e-300)

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < tiny, tiny, x)

    down, up = np.empty((n, len(values))), np.empty((n, len(values)))
    to_above, to_below = np.zeros((n, len(values))), np.zeros((n, len(values)))
    down[0], up[-1] = -values, a[-1] ** 2 - values
    for i in range(n - 1):
        pivot = safe(down[i] + a[i] ** 2)
        to_above[i] = -a[i] * b[i] / pivot
        down[i + 1] = b[i] ** 2 * (down[i] / pivot) - values
    for i in range(n - 2, -1, -1):
        pivot = safe(b[i] ** 2 + up[i + 1])
        to_below[i + 1] = -a[i] * b[i] / pivot
        up[i] = up[i + 1] * (a[i] ** 2 / pivot) - values
    twist = np.abs(down + up + values).argmin(axis=0)
    z = (np.arange(n)[:, None] == twist).astype(float)
    for i in range(n - 2, -1, -1):
        z[i] += np.where(i < twist, to_above[i] * z[i + 1], 0)
    for i in range(1, n):
        z[i] += np.where(i > twist, to_below[i] * z[i - 1], 0)
    return z / np.linalg.norm(z, axis=0)


def orthogonal(z: np.ndarray, a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``z`` with directions of nearly equal values made orthogonal; one that repeats another is found anew."""
    b = np.append(b, 0.0)
    product = np.diag(a ** 2 + np.roll(b, 1) ** 2) + np.diag(a[:-1] * b[:-1], 1) + np.diag(a[:-1] * b[:-1], -1)
    random, out = np.random.default_rng(7), np.zeros_like(z)

    def projected(v: np.ndarray, j: int) -> np.ndarray:
        for _ in range(2):
            v = v - out[:, :j] @ (out[:, :j].T @ v)
        return v / (np.linalg.norm(v) or 1.0)

    for j, v in enumerate(z.T):
        if np.linalg.norm(out[:, :j].T @ v) > 0.5:
            near = product - (values[j] + 1e-8 * values[0]) * np.eye(len(a))
            v = random.normal(size=len(a))
            for _ in range(3):
                v = np.linalg.solve(near, projected(v, j))
        out[:, j] = projected(v, j)
    return out


def principal_axes(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest squared singular values of a square matrix, at most ``most``; their directions; the sum of all."""
    scale = np.abs(r).max(initial=0) or 1.0
    a, b, right = bidiagonal(r / scale)
    values = qd_values(a ** 2, b ** 2)
    total, values = values.sum(), values[:most]
    z = orthogonal(twisted_directions(a, b, values), a, b, values) if values[0] else np.eye(len(a))[:, :most]
    for k in range(len(right) - 1, -1, -1):
        z[k + 1:] -= 2 * np.outer(right[k], right[k] @ z[k + 1:])
    return values * scale ** 2, z, total * scale ** 2


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn to whiten the arrays of whole numbers in ``vector``; null without any.

    Shorter arrays are filled up with zeros. There are as many components as the
    longest array has entries, but ``components`` at most. Those without variance have
    NaN directions.
    """
    with temporary_tables(vectors.sparkSession):
        n, sums = component_sums(vectors.select("vector"))
        if not n or not sums:
            return None
        found, directions, total = principal_axes(triangle(vectors, Whitening(n, sums, np.zeros((0, 0)), [])), components)
    variance, total = found / n, total / n
    flat = np.sqrt(found) <= 8 * len(sums) * EPS * np.sqrt(found[0])
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.where(flat, np.nan, directions / np.sqrt(variance))
    return Whitening(n, sums, scaled, [float(v / total) if total else None for v in np.where(flat, 0, variance)])


def whiten(model: Whitening) -> Column:
    """``vector`` whitened: its ``components`` and ``deviation``, the squared distance from the mean times ``n`` squared.

    The deviation is exact, and null if it doesn't fit in 64 bits.
    """
    @F.arrow_udf("components array<double>, deviation long")
    def apply(vectors: pa.Array) -> pa.Array:
        centred = model.distances(vectors)
        # Both sides may wrap around, but their difference is small wherever the result fits.
        sums = np.array([s % 2 ** 64 for s in model.sums], np.uint64).view(np.int64)
        scaled = matrix(vectors, len(model.sums)) * np.int64(model.n) - sums
        fits = ((centred * model.n) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        white = centred @ model.directions
        white = pa.array(white.ravel(), from_pandas=True)  # NaN becomes null
        offsets = pa.array(np.arange(len(vectors) + 1) * model.directions.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, white), pa.array((scaled * scaled).sum(axis=1), mask=~fits)], ["components", "deviation"])

    return apply("vector")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened rows' covariance less the identity, over components with variance."""
    live = model.directions[:, ~np.isnan(model.directions).any(axis=0)]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((live.shape[1], live.shape[1]))
        for batch in batches:
            white = model.distances(batch.column(0)) @ live
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    sums = vectors.select("vector").mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    wanted = F.when(F.col("at") % (live.shape[1] + 1) == 0, 1.0).otherwise(0.0)
    return sums.agg(F.max(F.abs(F.col("total") / model.n - wanted))).first()[0] or 0.0


def fixed_point(vector: str, parts: int = 64, most: int = 1 << 40) -> Column:
    """Each component times ``parts``, rounded down and held within ``most``; null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-float(most)), F.least(F.lit(float(most)), x.cast("double") * parts)))))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, by component.

    Embeddings are rounded to 64ths. Null ones, and those that hold a null or an entry
    that isn't finite, are left out. ``whitened`` is null for a component that no embedding varies in.
    """
    rows = read_corpus(spark, base_dir, "embeddings").select("vec_id", fixed_point("embedding").alias("vector")).where("vector is not null")
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    model = fit(rows, 32)
    if model is None:
        kind = rows.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = identity_error(rows, model)
    explained = F.array(*(F.lit(x).cast("double") for x in model.explained))
    return rows.select("vec_id", whiten(model).alias("w")).select(
        "vec_id", F.col("w.deviation").alias("deviation"), F.posexplode("w.components").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")).select(*columns)
