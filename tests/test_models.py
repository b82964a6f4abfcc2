"""Least squares and folds against NumPy; split and forest by their properties."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostwell.operators import models


def _frame(spark, x: np.ndarray, y: np.ndarray):
    cols = [f"f{i}" for i in range(x.shape[1])]
    start = dt.date(2015, 1, 1)
    rows = [(start + dt.timedelta(days=i), *map(float, x[i]), float(y[i])) for i in range(len(y))]
    schema = "date date, " + ", ".join(f"{c} double" for c in cols) + ", y double"
    return spark.createDataFrame(rows, schema), cols


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 5)) * [1, 10, 100, 0.01, 3] + [0, 50, 3e4, 30, -2]
    y = x @ [2.0, -0.5, 0.01, 40.0, 1.5] + 7.0 + rng.normal(size=300)
    df, cols = _frame(spark, x, y)
    fit = models.fit_linear(df, cols, "y")
    want, *_ = np.linalg.lstsq(np.hstack([x, np.ones((300, 1))]), y, rcond=None)
    assert np.allclose(fit.coefficients, want[:-1], rtol=1e-8)
    assert fit.intercept == pytest.approx(want[-1], rel=1e-8)


def test_collinear_fit_is_minimum_norm(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=200)
    x = np.column_stack([a, 2 * a, rng.normal(size=200)])
    y = 3 * a + x[:, 2] + 1.0
    df, cols = _frame(spark, x, y)
    fit = models.fit_linear(df, cols, "y")
    want, *_ = np.linalg.lstsq(np.hstack([x, np.ones((200, 1))]), y, rcond=None)
    assert np.allclose(fit.coefficients, want[:-1], atol=1e-8)
    assert fit.intercept == pytest.approx(want[-1], abs=1e-8)


def test_kfold_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n = 57
    x = rng.normal(size=(n, 3))
    y = x @ [1.0, -2.0, 0.5] + rng.normal(size=n) * 0.5
    df, cols = _frame(spark, x, y)
    got = {r.fold: r for r in models.kfold_linear_scores(df, cols, "y", "date", 5).collect()}
    sizes = [n // 5 + (1 if f < n % 5 else 0) for f in range(5)]
    assert [got[f].n_rows for f in range(5)] == sizes
    bounds = np.cumsum([0, *sizes])
    for f in range(5):
        test = np.arange(bounds[f], bounds[f + 1])
        train = np.setdiff1d(np.arange(n), test)
        a = np.hstack([x, np.ones((n, 1))])
        beta, *_ = np.linalg.lstsq(a[train], y[train], rcond=None)
        pred = a[test] @ beta
        r2 = 1 - ((y[test] - pred) ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum()
        assert got[f].r2 == pytest.approx(r2, rel=1e-8)


def test_fold_sizes_for_twelve_rows(spark):
    df = spark.range(12).select(F.col("id").alias("d"))
    sizes = sorted(r[1] for r in models.contiguous_folds(df, "d").groupBy("fold").count().collect())
    assert sorted(sizes, reverse=True) == [3, 3, 2, 2, 2]


def test_r2_can_be_negative(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "y double, p double")
    assert models.r2_score(df, "y", F.col("p")).first().r2 == pytest.approx(-3.0)


def test_holdout_split_share_and_stability(spark):
    df = spark.range(1000).select((F.lit(dt.date(2015, 1, 1)) + F.col("id").cast("int")).alias("date"))
    a = {r.date: r.is_test for r in models.holdout_split(df, "date").collect()}
    b = {r.date: r.is_test for r in models.holdout_split(df.repartition(7).orderBy(F.rand(1)), "date").collect()}
    assert a == b
    assert abs(sum(a.values()) / 1000 - 0.25) <= 0.03
    small = models.holdout_split(df.limit(4), "date").collect()
    assert {r.is_test for r in small} == {True, False}
    other = {r.date: r.is_test for r in models.holdout_split(df, "date", seed=5).collect()}
    assert other != a


def test_forest_beats_the_mean_on_planted_signal(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, size=(400, 3))
    y = np.where(x[:, 0] > 0, 10.0, -10.0) + x[:, 1] + rng.normal(size=400) * 0.1
    df, cols = _frame(spark, x, y)
    rows = models.holdout_split(df, "date")
    _, r2 = models.forest_model(rows.where(~F.col("is_test")), rows.where(F.col("is_test")), cols, "y")
    assert r2 > 0.8


def test_production_model_matches_numpy_on_tables(spark, data_dir):
    import os

    from frostwell.plans import jobs
    from frostwell.plans import modeling as md
    from frostwell.sources.tables import Tables

    rows = md.production_model_features(jobs._features(Tables(spark, os.path.join(data_dir, "sf0.01"))))
    coef, score = md.production_model_linear(spark, rows)
    pdf = rows.toPandas()
    x = np.hstack([pdf[md.PREDICTORS].to_numpy(float), np.ones((len(pdf), 1))])
    y = pdf["production"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r.coefficient for r in coef.collect()}
    for term, b in zip([*md.PREDICTORS, "intercept"], beta):
        assert got[term] == pytest.approx(b, rel=1e-8, abs=1e-8)
    split = md.model_holdout_split(rows).toPandas().set_index("date")
    test = split.loc[pdf["date"], "is_test"].to_numpy()
    bt, *_ = np.linalg.lstsq(x[~test], y[~test], rcond=None)
    pred = x[test] @ bt
    r2 = 1 - ((y[test] - pred) ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum()
    row = score.first()
    assert row.n_test == int(test.sum()) and row.r2 == pytest.approx(r2, rel=1e-8)


def test_fit_merges_partials_across_tasks(spark):
    # Values far from zero, spread over several tasks and a grouping key:
    # per-task summaries must merge to the single-pass NumPy answer.
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=(n, 3)) + np.array([1e6, -5e5, 2e4])
    y = 4.0 + x @ np.array([0.5, -1.5, 3.0]) + rng.normal(scale=0.1, size=n)
    rows = [(i % 3, *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, y double").repartition(7)
    fit = models.fit_linear(df, ["a", "b", "c"], "y")
    design = np.hstack([x, np.ones((n, 1))])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(fit.coefficients, want[:3], rtol=1e-6)
    assert fit.intercept == pytest.approx(want[3], rel=1e-4, abs=1e-3)
    per = models.collect_moments(df, ["a", "b", "c"], "y", keys=("g",))
    assert sorted(k[0] for k in per) == [0, 1, 2]
    total = per[(0,)].combine(per[(1,)]).combine(per[(2,)])
    assert total.n == n
    assert np.allclose(total.mean, np.append(x.mean(axis=0), y.mean()), rtol=1e-12)
    centred = np.hstack([x, y[:, None]]) - np.append(x.mean(axis=0), y.mean())
    assert np.allclose(total.s, centred.T @ centred, rtol=1e-8)


def test_linear_model_without_rows(spark):
    from frostwell.plans import modeling

    schema = ", ".join(["date date", f"{modeling.LABEL} double", *(f"{c} double" for c in modeling.PREDICTORS)])
    coefficients, score = modeling.production_model_linear(spark, spark.createDataFrame([], schema))
    assert coefficients.collect() == [] and score.first().r2 is None
