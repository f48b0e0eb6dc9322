"""Whitened embeddings against dense linear algebra over small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm import whitening


def written(spark, folder, vectors):
    rows = [(i, v, 1, 2.0) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, whitened double").repartition(5).write.parquet(
        f"{folder}/embeddings.parquet")
    return str(folder)


def test_equals_eigenvectors_of_the_covariance(spark, tmp_path):
    r = random.Random(5)
    vectors = [[r.gauss(0.1 * k, 1 + k) for k in range(40)] for _ in range(300)]
    odd = [None, [None] * 40, [1.0] * 39 + [math.nan], [math.inf] + [0.0] * 39]
    out = whitening.whitened_embeddings(spark, written(spark, tmp_path, [*vectors, vectors[0], *odd])).toPandas()
    x = np.floor(64 * np.array([*vectors, vectors[0]], np.float32).astype(float)).astype(int)
    n = len(x)
    assert len(out) == n * 32 and set(out.vec_id) == set(range(n)) and set(out.n) == {n}
    white = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    wanted *= np.sign((wanted * white).sum(axis=0))
    assert np.abs(white - wanted).max() < 1e-9
    assert np.abs(white.T @ white / n - np.eye(32)).max() < 1e-9 and out.identity_error.max() < 1e-9
    by_component = out.groupby("component").explained.first().to_numpy()
    assert by_component == pytest.approx(values[::-1][:32] / values.sum())
    deviation = ((n * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert out.groupby("vec_id").deviation.first().tolist() == list(deviation)


def test_components_without_variance(spark, tmp_path):
    rows = written(spark, tmp_path, [[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [3.0, 6.0, 5.0], [3.0, 6.0, 5.0]])
    out = whitening.whitened_embeddings(spark, rows).toPandas()
    assert len(out) == 12 and out[out.component > 1].whitened.isna().all() and out[out.component == 1].whitened.notna().all()
    assert out.groupby("component").explained.first().tolist() == pytest.approx([1, 0, 0])


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None], 0), ([[]], 0), ([[3.0]], 1), ([[1.0], [2.0, 1.0]], 4), ([[3e38], [-3e38]], 2)])
def test_few_and_uneven_vectors(spark, tmp_path, vectors, rows):
    out = whitening.whitened_embeddings(spark, written(spark, tmp_path, vectors)).collect()
    assert len(out) == rows
    assert all(r.deviation is None for r in out) == (not rows or vectors[0] == [3e38])


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 12).flatmap(lambda n: st.lists(st.lists(st.sampled_from([0, 0, 1, 1, 2, -1, 1e-6, 300]), min_size=n, max_size=n),
                                                     min_size=n, max_size=n)))
def test_axes_of_any_matrix(rows):
    r = np.array(rows, float)
    values, z, total = whitening.principal_axes(r, 8)
    want = np.linalg.svd(r, compute_uv=False) ** 2
    assert np.sqrt(values) == pytest.approx(np.sqrt(want[:8]), abs=1e-13 * np.sqrt(want[0]) + 1e-300, rel=1e-9)
    assert np.abs(z.T @ z - np.eye(z.shape[1])).max() < 1e-9
    assert np.abs(r.T @ (r @ z) - z * values).max() <= 1e-9 * max(want[0], 1e-300)
