"""Whitening against a dense eigenvalue solver and exact integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crecer.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_counts_eigenvalues_above():
    draw = np.random.default_rng(3)
    for size in (1, 2, 9, 30):
        a = draw.standard_normal((size, size))
        a = a + a.T
        np.fill_diagonal(a, 0)  # single pivots alone would fail here
        values = np.linalg.eigvalsh(a)
        for shift in (-1.0, 0.1, 2.0):
            assert whitening.count_above(a, shift) == (values > shift).sum()


@pytest.mark.parametrize("spectrum", [np.geomspace(1e6, 1e-3, 40), np.linspace(1, 1.2, 40), np.r_[[5.0] * 3, [1.0] * 37], np.r_[9.0, 4.0, 1.0, [0.0] * 37]])
def test_eigenvectors(spectrum):
    turn = np.linalg.qr(np.random.default_rng(4).standard_normal((40, 40)))[0]
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenvectors(matrix, 8)
    kept = min(8, (spectrum > 0).sum())
    assert np.allclose(values, np.sort(spectrum)[::-1][:kept], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(kept), atol=1e-8)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * spectrum.max())


def test_same_as_dense_solver(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((700, 12)) * np.linspace(2, 0.1, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [], 0), (902, [None] + [0.0] * 11, 0), (903, [math.inf] * 12, 0), (904, [math.nan] * 12, 0)]
    found = whitening.whiten(spark.createDataFrame([*rows, rows[5], (None, rows[6][1], 0), *odd], SCHEMA)).toPandas()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100000
    x = np.vstack([x, x[5], x[6]])
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert len(found) == 702 * 8 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    once = found[found["vec_id"] == 17].sort_values("component")
    assert set(once["deviation"]) == {sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[17], x.sum(axis=0), strict=True))}
    assert np.allclose(np.abs(once["whitened"]), np.abs(white[17]), atol=1e-8)
    assert np.allclose(once["explained"], values[::-1][:8] / values.sum())
    signs = found[found["component"] == 1].set_index("vec_id")["whitened"]
    assert abs(np.corrcoef(signs.loc[range(700)].drop(5), np.delete(white[:700, 0], 5))[0, 1]) > 0.999999


def test_odd_tables(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, [7.0], 0)], SCHEMA)).collect()
    assert sorted((r["vec_id"], r["component"], r["deviation"], r["whitened"]) for r in same) == [(1, 1, 0, None), (1, 2, 0, None), (2, 1, 0, None), (2, 2, 0, None), (3, 1, 0, None)]
    huge = whitening.whiten(spark.createDataFrame([(1, [3e38, 0.0], 0), (2, [-3e38, 1.0], 0)], SCHEMA)).collect()
    assert len(huge) == 4 and all(r["deviation"] == 2**63 - 1 for r in huge)
