"""Field-wide daily output against daily weather: feature table, effects, correlation.

The field series has one row per calendar day, so its ordered windows (fills,
lags, rolling frames) run as single ordered windows whose size the calendar
bounds (about 365 rows a year).  Whole-table statistics are aggregates read
as scalar subqueries, and pair statistics are partial aggregates.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.functions.dates import as_date, parse_month_day_year_strict
from frostwell.functions.text import decimal_strict, null_if_equals, replace_whole
from frostwell.operators.cleaning import normalize_headers, season_filter
from frostwell.operators.joins import join_daily_series
from frostwell.operators.stats import (
    correlation_pairwise, fit_line, kernel_density, scatter_bins, standardize,
)
from frostwell.operators.windows import (
    day_index, fill_gaps, first_difference, lagged_difference, rolling_mean, rolling_min,
    rolling_slope,
)
from frostwell.sources.files import csv_scan_strings
from frostwell.sources.schemas import FEATURE_TABLE_SCHEMA, FIELD_WEATHER_DOUBLES, TABLE_SCHEMAS

DAILY_COLUMNS = ["date", "production", "day_count", *FIELD_WEATHER_DOUBLES, "mean_temperature",
                 "precipitationin"]
FEATURE_COLUMNS = FEATURE_TABLE_SCHEMA.fieldNames()
WINTER = (12, 1, 2, 3)

# Columns of the scatter matrix and its density diagonal.
SCATTER_COLUMNS = ["production", "max_temperature", "min_temperature", "max_dew_point",
                   "meandew_point", "min_dewpoint"]
# Columns that are standardized for the winter heat map.
STANDARDIZED_COLUMNS = [*SCATTER_COLUMNS, "temp_trend"]
# Numeric feature columns of the winter correlation matrix.
CORRELATION_COLUMNS = ["production", "day_count", *FIELD_WEATHER_DOUBLES, "mean_temperature",
                       "temp_trend", "temp_diff", "prod_diff"]


def daily_weather_typed(weather: DataFrame) -> DataFrame:
    """Typed field weather: ``-`` -> null mean temperature, ``T`` (trace) -> 0 precipitation.

    Every other text is read strictly, so an unreadable value fails the job.
    """
    mean_t = null_if_equals("mean_temperature", "-").cast("int")
    precip = decimal_strict(replace_whole("precipitationin", "T", "0"))
    cols = [F.col(c) for c in weather.columns]
    return weather.select(*[
        mean_t.alias(c) if c == "mean_temperature" else precip.alias(c) if c == "precipitationin"
        else col for c, col in zip(weather.columns, cols)
    ])


def field_daily_table(volumes: DataFrame, weather: DataFrame,
                      before: dt.date | str = dt.date(2018, 1, 1)) -> DataFrame:
    """Field daily gas joined to daily weather, day-numbered and gap-filled.

    Exact repeated rows count once.  Volumes before ``before`` with a value
    join the weather of the same day; ``day_count`` counts days from the
    first joined day; ``-`` mean temperatures become null; every column is
    forward-filled in date order and then backward-filled at the start; the
    mean temperature is finally a whole number.
    """
    v = (volumes.distinct()
         .select(parse_month_day_year_strict("volume_date").alias("date"),
                 F.col("volume").alias("production"))
         .where(F.col("production").isNotNull() & (F.col("date") < as_date(before))))
    w = weather.distinct().withColumn("mean_temperature", null_if_equals("mean_temperature", "-"))
    joined = day_index(join_daily_series(v, w, "date"), "date", "day_count")
    filled = fill_gaps(joined, [c for c in DAILY_COLUMNS if c != "date"], order=["date"])
    return filled.select(*[
        F.trim(F.col(c)).cast("int").alias(c) if c == "mean_temperature" else F.col(c)
        for c in DAILY_COLUMNS
    ])


def load_field_files(spark: SparkSession, volumes: str, weather: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """The feature table from the field's two text exports.

    Volumes are a date and a volume column under any headings.  Weather
    headings become column names in lower case, without a unit in brackets.
    """
    v = csv_scan_strings(spark, volumes, encoding).toDF("volume_date", "volume")
    w = csv_scan_strings(spark, weather, encoding)
    w = normalize_headers(w.toDF(*[re.sub(r"\s*\([^()]*\)$", "", c) for c in w.columns]))
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["field_weather_daily"]]
    return field_feature_table(field_daily_table(v.withColumn("volume", F.col("volume").cast("double")), w.select(*typed)))


def field_feature_table(daily: DataFrame) -> DataFrame:
    """Adds ``temp_trend`` (two-day slope of mean temperature on day number, 0 on
    the first row), ``temp_diff`` and ``prod_diff`` (the production change one
    row before ``temp_diff``)."""
    df = rolling_slope(daily, "mean_temperature", "day_count", "temp_trend", n=2, order=["date"])
    df = first_difference(df, "mean_temperature", "temp_diff", order=["date"])
    df = lagged_difference(df, "production", "prod_diff", lag=1, order=["date"])
    return df.select(*FEATURE_COLUMNS)


def winter_rows(features: DataFrame, months=WINTER) -> DataFrame:
    return season_filter(features, "date", months)


def production_series(features: DataFrame, months=WINTER) -> DataFrame:
    """The winter daily series of field production."""
    return winter_rows(features, months).select("date", "production")


def _effect(features: DataFrame, x: str, y: str, months) -> DataFrame:
    rows = winter_rows(features, months).na.drop(how="any")
    fitted = fit_line(rows, x, y)
    return fitted.select("date", F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y),
                         "fitted", "slope", "intercept")


def temperature_change_effect(features: DataFrame, months=WINTER) -> DataFrame:
    """Winter points and least-squares line of ``prod_diff`` on ``temp_diff``."""
    return _effect(features, "temp_diff", "prod_diff", months)


def temperature_level_effect(features: DataFrame, months=WINTER) -> DataFrame:
    """Winter points and least-squares line of production on mean temperature."""
    return _effect(features, "mean_temperature", "production", months)


def winter_correlation(features: DataFrame, months=WINTER) -> DataFrame:
    """Pairwise Pearson correlation of every numeric feature in winter."""
    return correlation_pairwise(winter_rows(features, months), CORRELATION_COLUMNS)


def standardized_features(features: DataFrame, months=WINTER) -> DataFrame:
    """Winter z-scores (population deviation) of production, temperatures, dew points, trend."""
    rows = winter_rows(features, months).select("date", *STANDARDIZED_COLUMNS)
    return standardize(rows, STANDARDIZED_COLUMNS).select("date", *STANDARDIZED_COLUMNS)


def feature_scatter_bins(features: DataFrame, bins: int = 10) -> DataFrame:
    """Binned joint counts of each ordered pair of scatter-matrix columns."""
    return scatter_bins(features, SCATTER_COLUMNS, bins)


def feature_density(features: DataFrame, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of each scatter-matrix column on a 1000-point grid."""
    return kernel_density(features, SCATTER_COLUMNS, points)


def temperature_windows(weather: DataFrame, n: int = 5) -> DataFrame:
    """Daily temperatures and dew points with five-row rolling min of the high and
    rolling mean of the mean temperature (null until five complete rows)."""
    df = weather.distinct().select(
        "date", "max_temperature",
        null_if_equals("mean_temperature", "-").cast("double").alias("mean_temperature"),
        "min_temperature", "max_dew_point", "meandew_point", "min_dewpoint")
    df = rolling_min(df, "max_temperature", n, "max_temp_wind", order=["date"])
    return rolling_mean(df, "mean_temperature", n, "mean_temp_wind", order=["date"])
