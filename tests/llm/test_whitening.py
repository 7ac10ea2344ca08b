"""Exact whitening against numpy and against whole-number arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from sessionspark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, explained string"  # the last name clashes with a result


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def on_grid(vectors):
    return [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]


def whitened(df, model):
    rows = whitening.whiten(df, model, "vec_id").collect()
    return np.array([r["whitened"] for r in rows]), [r["deviation"] for r in rows]


def test_components_equal_numpy(spark):
    dice = np.random.default_rng(1)
    vectors = (dice.normal(size=(300, 12)) @ dice.normal(size=(12, 12))).tolist()
    df = rows_of(spark, vectors)
    model = whitening.fit_whitening(df, components=5)
    x = on_grid(vectors)
    values, axes = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    want = (np.array(x, float) - np.mean(x, axis=0)) @ axes / np.sqrt(values)
    got, deviation = whitened(df, model)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(model.explained, values / np.trace(np.cov(np.array(x, float).T, bias=True)), rtol=1e-12)
    sums = [sum(c) for c in zip(*x)]
    assert deviation == [sum((300 * c - s) ** 2 for c, s in zip(row, sums)) for row in x]


def test_polynomial_and_roots_are_exact(spark):
    # (x - 9)(x - 9)(x - 4)x: a repeated root and one of nothing.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    matrix = turn @ np.diag(np.array([9, 9, 4, 0], object)) @ turn.T  # four times the roots
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -88, 2448, -20736, 0]
    found = [whitening.enclose_root(polynomial, k) for k in range(3)]
    assert [(times, over) for _, times, over in found] == [(2, 0), (2, 0), (1, 2)]
    assert all(abs(root - want) < Fraction(1, 1 << 90) for (root, *_), want in zip(found, (36, 36, 16)))
    vectors = np.array([whitening.null_vector(matrix, root, times, k - over) for k, (root, times, over) in enumerate(found)])
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    assert np.allclose(vectors @ matrix.astype(float), np.diag([36, 36, 16]) @ vectors, atol=1e-13)


def test_products_of_large_numbers_are_exact():
    grid = np.array([[2**61, -(2**61) + 3, 5], [-7, 2**40 + 1, -(2**15)]])
    whole = grid.astype(object)
    assert (whitening.exact_products(grid) == whole.T @ whole).all()


def test_odd_rows_take_no_part(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [3.0, 3.0], [3.0, 3.0]]
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    df = rows_of(spark, good + odd)
    model = whitening.fit_whitening(df)
    got, _ = whitened(df, model)
    assert model.n == 4 and got.shape == (4, 2)
    assert np.allclose(got.T @ got / 4, np.eye(2)) and (got[2] == got[3]).all()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[0.5, 0.5]] * 3])
def test_vectors_without_variance_give_no_rows(spark, tmp_path, vectors):
    rows_of(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whitened_vectors(spark, str(tmp_path)).collect() == []


def test_result_has_a_row_for_every_component(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(50, 40)).round(2).tolist()
    rows_of(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = whitening.whitened_vectors(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"], r["component"]) for r in rows) == [(i, k) for i in range(50) for k in range(1, 33)]
    assert {r["n"] for r in rows} == {50} and max(r["identity_error"] for r in rows) < 1e-9
    shares = [r["explained"] for r in rows if r["vec_id"] == 0]
    assert shares == sorted(shares, reverse=True) and sum(shares) < 1
