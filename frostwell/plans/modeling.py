"""How well does daily weather predict field production?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.functions.text import decimal_strict, replace_whole
from frostwell.operators.models import (
    LinearFit, collect_moments, forest_model, holdout_split, kfold_linear_scores, r2_score,
    solve_least_squares,
)

LABEL = "production"
# The 16 weather predictors of the production models.
PREDICTORS = [
    "max_temperature", "mean_temperature", "min_temperature", "max_dew_point", "meandew_point",
    "min_dewpoint", "max_humidity", "mean_humidity", "min_humidity", "max_sea_level_pressurein",
    "mean_sea_level_pressurein", "min_sea_level_pressurein", "max_wind_speedmph",
    "mean_wind_speedmph", "precipitationin", "temp_trend",
]

FOREST_PARTITIONS = 4


def production_model_features(features: DataFrame) -> DataFrame:
    """Label and predictors as doubles; trace precipitation is 0; incomplete rows dropped."""
    cols = []
    for c in [LABEL, *PREDICTORS]:
        if c == "precipitationin":
            cols.append(decimal_strict(replace_whole(c, "T", "0")).alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return features.select("date", *cols).na.drop(subset=[LABEL, *PREDICTORS])


def model_holdout_split(model_rows: DataFrame, test_fraction: float = 0.25, seed: int = 21) -> DataFrame:
    """``date, is_test``: about a quarter of the days held out, fixed by the seed."""
    return holdout_split(model_rows, "date", test_fraction, seed).select("date", "is_test")


def _split(model_rows: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = model_rows.join(split, "date", "inner")
    return rows.where(~F.col("is_test")), rows.where(F.col("is_test"))


def production_model_linear(spark: SparkSession, model_rows: DataFrame,
                            split: DataFrame | None = None):
    """Least squares of production on the 16 predictors.

    Returns ``(coefficients, holdout)``: the ``term, coefficient`` table of
    the fit on all rows, and a one-row table with the R² of a fit on the
    training rows scored on the held-out rows.  One moment aggregate grouped
    by ``is_test`` serves both fits: all rows' moments are the sum of the
    two groups'.  Without rows there are no coefficients, and the score is null.
    """
    split = split if split is not None else model_holdout_split(model_rows)
    rows = model_rows.join(split, "date", "inner")
    groups = collect_moments(rows, PREDICTORS, LABEL, keys=("is_test",))
    train, test = groups.get((False,)), groups.get((True,))
    parts = [m for m in (train, test) if m is not None]
    if not parts:
        score = spark.createDataFrame([("linear", 0, None)], "model string, n_test long, r2 double")
        return spark.createDataFrame([], "term string, coefficient double"), score
    full = LinearFit(list(PREDICTORS), *solve_least_squares(parts[0].combine(parts[1])
                                                            if len(parts) == 2 else parts[0]))
    if train is not None:
        part = LinearFit(list(PREDICTORS), *solve_least_squares(train))
        score = r2_score(rows.where(F.col("is_test")), LABEL, part.predict())
    else:
        score = rows.where(F.lit(False)).groupBy().agg(F.count(F.lit(1)).alias("n_rows"),
                                                       F.lit(None).cast("double").alias("r2"))
    score = score.select(F.lit("linear").alias("model"), F.col("n_rows").alias("n_test"), "r2")
    return full.table(spark), score


def production_model_forest(spark: SparkSession, model_rows: DataFrame,
                            split: DataFrame | None = None, seed: int = 21,
                            num_trees: int = 10, max_depth: int = 30) -> DataFrame:
    """Random forest of production on the 16 predictors, scored on held-out rows.

    One row: ``model, n_train, n_test, num_trees, max_depth, r2``.
    """
    split = split if split is not None else model_holdout_split(model_rows, seed=seed)
    train, test = _split(model_rows, split)
    # The forest draws its samples partition by partition; with the days always dealt and
    # sorted alike it is the same forest whatever layout the rows come in.
    train = train.repartition(FOREST_PARTITIONS, "date").sortWithinPartitions("date").persist()
    test = test.persist()
    _, r2 = forest_model(train, test, PREDICTORS, LABEL, seed, num_trees, max_depth)
    n_train, n_test = train.count(), test.count()
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        [("random_forest", n_train, n_test, num_trees, max_depth, r2)],
        "model string, n_train long, n_test long, num_trees int, max_depth int, r2 double")


def production_model_kfold(model_rows: DataFrame, k: int = 5) -> DataFrame:
    """R² of the linear model on five contiguous, unshuffled folds in date order."""
    return kfold_linear_scores(model_rows, PREDICTORS, LABEL, "date", k)
