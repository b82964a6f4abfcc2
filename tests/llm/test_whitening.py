"""Embedding whitening against NumPy's eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostwell.llm import queries, whitening


def _frame(spark, rows: list) -> object:
    vectors = spark.createDataFrame(list(enumerate(rows)), "id long, raw array<double>")
    return whitening.usable_vectors(vectors.select("id", whitening.fixed_point(F.col("raw"), 1000, 7).alias("vector")), "vector")


def _fixed(rows: list) -> np.ndarray:
    return np.floor(np.array(rows) * 1000).astype(np.int64) + 7


@pytest.mark.parametrize("scales", [np.ones(12), np.logspace(0, 3, 12)])
def test_components_match_eigenvectors(spark, scales):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * scales).tolist()
    frame, x = _frame(spark, rows), _fixed(rows)
    model = whitening.fit_whitening(frame, "vector", 8)
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    variances, axes = variances[::-1][:8], axes[:, ::-1][:, :8]
    assert np.allclose(model.variances, variances, rtol=1e-9)
    assert np.allclose(np.abs(np.sum(model.components * axes, axis=0)), 1, atol=1e-9)
    assert model.identity_error < 1e-9
    found = {r.id: r for r in whitening.whiten(frame, "id", "vector", model).collect()}
    white = np.array([found[i].whitened for i in range(len(x))])
    assert np.allclose(white.T @ white / len(x), np.eye(8), atol=1e-9)
    sums = x.sum(axis=0)
    assert all(found[i].deviation == sum(int(d) ** 2 for d in len(x) * x[i] - sums) for i in range(len(x)))


def test_unusable_vectors_are_left_out(spark):
    rows = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0], [0.0, 1.0, 2.0], [3.0, 1.0, 0.5], [3.0, 1.0, 0.5]]
    assert sorted(r.id for r in _frame(spark, rows).collect()) == [6, 7, 8]


def test_fewer_directions_give_fewer_components(spark):
    rng = np.random.default_rng(6)
    flat = np.round(rng.normal(size=(60, 2)), 1)
    rows = np.c_[flat, flat.sum(axis=1), flat[:, 0] * 2, np.full(60, 4.0)].tolist()
    # Halves and doubles of tenths are exact in thousandths but for rounding down, so two directions hold nearly all.
    model = whitening.fit_whitening(_frame(spark, rows), "vector", 8)
    assert model.variances[:2].sum() / model.total_variance > 0.999
    assert model.identity_error < 1e-4 and len(model.variances) < 5


def test_equal_vectors_and_no_vectors(spark):
    same = whitening.fit_whitening(_frame(spark, [[1.0, 2.0]] * 5), "vector", 8)
    assert same.n == 5 and same.components.shape == (2, 0)
    frame = _frame(spark, [[1.0, 2.0]] * 5)
    assert all(r.whitened == [] and r.deviation == 0 for r in whitening.whiten(frame, "id", "vector", same).collect())
    assert whitening.fit_whitening(_frame(spark, [None]), "vector", 8) is None


def test_query_returns_eight_rows_for_each_vector(spark, data_dir):
    found = queries.whitened_embeddings(spark, f"{data_dir}/sf0.001")
    vectors = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").count()
    assert found.count() == 8 * vectors
    first = found.where("component = 1").agg(F.avg("whitened"), F.var_pop("whitened"), F.max("identity_error")).first()
    assert abs(first[0]) < 1e-9 and abs(first[1] - 1) < 1e-9 and first[2] < 1e-9
