"""Regression models of a label on weather predictors.

Least squares is solved from sufficient statistics: one distributed pass
produces the count, means and centred sums of products of all predictor and
label pairs, and only that (p+1) x (p+1) summary reaches the Spark driver,
where a p x p system is solved.  Scoring is another
distributed pass.  Five-fold scores reuse one aggregate grouped by fold: all
folds share one centre, so a training set's sums are the other folds' sums
added up.  The
forest is MLlib's random forest, trained on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



@dataclass
class Moments:
    """Sums of shifted values ``d = x - shift`` of ``names`` (label last).

    ``n``, ``sx = sum(d)`` and ``pxx = sum(d d')``; the shift is a common
    centre (the overall means), so sums from disjoint row sets simply add.
    """

    n: float
    sx: np.ndarray
    pxx: np.ndarray
    shift: np.ndarray
    names: list[str]

    def combine(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.sx + other.sx, self.pxx + other.pxx, self.shift,
                       self.names)

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.sx / self.n

    @property
    def s(self) -> np.ndarray:
        """Centred cross-product matrix ``sum((x - mean)(x - mean)')``."""
        return self.pxx - np.outer(self.sx, self.sx) / self.n


def collect_moments(df: DataFrame, features: Sequence[str], label: str,
                    keys: Sequence[str] = ()) -> dict[tuple, Moments]:
    """Per key, the moments of the complete rows, in one distributed pass.

    Each task reduces its rows to a count, mean vector and centred
    cross-product matrix per key with NumPy; the partials are merged per key
    (see :func:`frostwell.operators.stats.comoments`).  Only one summary per
    key, ``1 + p + p^2`` numbers, reaches the Spark driver, where the keys'
    summaries are re-expressed about their pooled mean so that they add.
    """
    from frostwell.operators.stats import comoments

    names = [*features, label]
    rows = df.na.drop(subset=names)
    group = list(keys) or ["_all"]
    if not keys:
        rows = rows.withColumn("_all", F.lit(0))
    summaries = comoments(rows, names, group).collect()
    if not summaries:
        return {}
    p = len(names)
    n = np.array([float(r["n"]) for r in summaries])
    means = np.array([np.asarray(r["mean"], dtype=float) for r in summaries])
    shift = (n[:, None] * means).sum(axis=0) / n.sum()
    out = {}
    for r, n_k, mean_k in zip(summaries, n, means):
        d = mean_k - shift
        m2 = np.asarray(r["m2"], dtype=float).reshape(p, p)
        key = tuple(r[k] for k in keys)
        out[key] = Moments(n_k, n_k * d, m2 + n_k * np.outer(d, d), shift, names)
    return out


def solve_least_squares(m: Moments, tol: float = 1e-10) -> tuple[np.ndarray, float]:
    """Coefficients and intercept of the least-squares fit with intercept.

    The centred system ``S_xx b = S_xy`` is solved by eigen-decomposition.
    When predictors are collinear the minimum-norm solution of the full
    problem (coefficients and intercept together) is returned.
    """
    p = len(m.names) - 1
    if m.n == 0:
        return np.full(p, np.nan), float("nan")
    sxx, sxy = m.s[:p, :p], m.s[:p, p]
    xbar, ybar = m.mean[:p], m.mean[p]
    vals, vecs = np.linalg.eigh(sxx)
    keep = vals > tol * max(vals.max(initial=0.0), 1e-300)
    vk = vecs[:, keep]
    b0 = vk @ ((vk.T @ sxy) / vals[keep])
    null = vecs[:, ~keep]
    e = ybar - xbar @ b0
    if null.shape[1]:
        w = null.T @ xbar
        z = e * w / (1.0 + w @ w)
        b = b0 + null @ z
        c = e - w @ z
    else:
        b, c = b0, e
    return b, float(c)


def prediction(features: Sequence[str], coef: np.ndarray, intercept: float) -> Column:
    out = F.lit(float(intercept))
    for f, c in zip(features, coef):
        out = out + F.lit(float(c)) * F.col(f).cast("double")
    return out


def r2_score(df: DataFrame, label: str, predicted: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Held-out ``1 - SSE/SST`` with SST about the scored rows' own mean; may be negative.

    Null when SST is 0 or no rows are scored.  Unlike ``regr_r2`` it does not
    refit a line through the predictions.
    """
    y = F.col(label).cast("double")
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.pow(y - predicted, 2)).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.select(*keys, "n_rows", r2.alias("r2"))


def holdout_split(df: DataFrame, key: str, test_fraction: float = 0.25, seed: int = 21) -> DataFrame:
    """Adds ``is_test``: a seeded split that depends only on the key and the seed.

    Rows are ordered by a 64-bit hash of ``(seed, key)`` and the first
    ``round(test_fraction * n)`` are held out (at least one of each kind once
    there are two rows), so the share is exact and the split is the same for
    any row order or partitioning.  The model rows are one per day, which the
    calendar bounds, so the numbering runs as one ordered window.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    w = Window.orderBy(h, F.col(key))
    whole = Window.partitionBy()
    n = F.count(F.lit(1)).over(whole)
    k = F.round(F.lit(test_fraction) * n)
    k = F.when(n >= 2, F.greatest(F.lit(1), F.least(k, n - 1))).otherwise(k)
    return df.withColumn("is_test", F.row_number().over(w) <= k)


def contiguous_folds(df: DataFrame, order: str, k: int = 5, out: str = "fold") -> DataFrame:
    """Fold 0..k-1 of contiguous, unshuffled blocks; the first ``n mod k`` folds hold one more."""
    return df.withColumn(out, (F.ntile(k).over(Window.orderBy(order)) - 1).cast("int"))


@dataclass
class LinearFit:
    features: list[str]
    coefficients: np.ndarray
    intercept: float

    def table(self, spark) -> DataFrame:
        rows = [(f, float(c)) for f, c in zip(self.features, self.coefficients)]
        rows.append(("intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "term string, coefficient double")

    def predict(self) -> Column:
        return prediction(self.features, self.coefficients, self.intercept)


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Unregularized least squares with intercept, from one moment aggregate."""
    m = collect_moments(df, features, label).get((), None)
    if m is None:
        return LinearFit(list(features), np.full(len(features), np.nan), float("nan"))
    b, c = solve_least_squares(m)
    return LinearFit(list(features), b, c)


def kfold_linear_scores(df: DataFrame, features: Sequence[str], label: str, order: str,
                        k: int = 5) -> DataFrame:
    """R² of the linear model on each of ``k`` contiguous folds, fitted on the others.

    One aggregate grouped by fold gives every fold's moments; each training
    set's moments are the exact combination of the other folds'.  Scoring is
    one more grouped pass.  Output: ``fold, n_rows, first_date, last_date, r2``.
    """
    rows = contiguous_folds(df.na.drop(subset=[*features, label]), order, k)
    per_fold = collect_moments(rows, features, label, keys=("fold",))
    fits = {}
    for f in range(k):
        train = None
        for g, m in per_fold.items():
            if g[0] != f:
                train = m if train is None else train.combine(m)
        if train is not None:
            fits[f] = solve_least_squares(train)
    pred = F.lit(None).cast("double")
    for f, (b, c) in sorted(fits.items(), reverse=True):
        pred = F.when(F.col("fold") == f, prediction(features, b, c)).otherwise(pred)
    scored = r2_score(rows, label, pred, keys=("fold",))
    span = rows.groupBy("fold").agg(F.min(order).alias("first_date"), F.max(order).alias("last_date"))
    return scored.join(span, "fold").select("fold", "n_rows", "first_date", "last_date", "r2")


def assemble_features(df: DataFrame, features: Sequence[str], label: str,
                      out: str = "features") -> DataFrame:
    """Predictors as one vector column beside the label (MLlib input form)."""
    from pyspark.ml.feature import VectorAssembler

    va = VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="skip")
    return va.transform(df.select(*features, F.col(label).cast("double").alias(label),
                                  *[c for c in df.columns if c not in (*features, label)]))


def forest_model(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                 seed: int = 21, num_trees: int = 10, max_depth: int = 30):
    """Random-forest regression with every feature considered at each split.

    Returns ``(model, r2)`` with R² scored on the held-out rows.
    """
    from pyspark.ml.regression import RandomForestRegressor

    rf = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=num_trees,
                               featureSubsetStrategy="all", maxDepth=max_depth, seed=seed)
    model = rf.fit(assemble_features(train, features, label))
    scored = model.transform(assemble_features(test, features, label))
    r2 = r2_score(scored, label, F.col("prediction")).first()
    return model, (None if r2 is None else r2["r2"])
