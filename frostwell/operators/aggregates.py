"""Grouped aggregates.  All are hash aggregates with a map-side partial step,
so a hot key is pre-combined in every task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostwell.functions.dates import month_index


def monthly_mean(df: DataFrame, keys: Sequence[str], value: str = "gas", date_col: str = "date",
                 origin: str = "2015-01") -> DataFrame:
    """Mean of ``value`` per key and calendar month; months with a null mean are removed.

    Adds ``month`` (first day of the month) and ``month_index`` (months since ``origin``).
    """
    return (
        df.groupBy(*keys, F.trunc(date_col, "month").alias("month"))
        .agg(F.avg(value).alias(f"mean_{value}"))
        .where(F.col(f"mean_{value}").isNotNull())
        .withColumn("month_index", month_index("month", origin))
        .select(*keys, "month", "month_index", f"mean_{value}")
    )


def cohort_means(cohorts: DataFrame, keys: Sequence[str], value: str = "gas",
                 cohort_col: str = "cohort") -> DataFrame:
    """Mean of ``value`` per key and cohort (null when the cohort has no value)."""
    return cohorts.groupBy(*keys, cohort_col).agg(F.avg(value).alias(f"mean_{value}"))


def cohort_moments(cohorts: DataFrame, keys: Sequence[str], value: str = "gas",
                   cohort_col: str = "cohort") -> DataFrame:
    """Row count, non-null count, mean and sample variance of each key's cohorts."""
    return cohorts.groupBy(*keys, cohort_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(value).alias(f"n_{value}"),
        F.avg(value).alias(f"mean_{value}"),
        F.var_samp(value).alias(f"var_{value}"),
    )


def facility_rollup(well_changes: DataFrame, facility: str = "facility_name",
                    change: str = "change") -> DataFrame:
    """Per facility: mean latitude, mean longitude, sum of non-null changes and well count."""
    return well_changes.groupBy(facility).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.sum(change).alias("change_sum"),
        F.count(F.lit(1)).alias("n_wells"),
    )


def distinct_wells(df: DataFrame, key: str = "well_id", attrs: Sequence[str] = ("well_name", "api"),
                   order: str = "well_key") -> DataFrame:
    """One row per key, its attributes taken from the row with the smallest ``order``."""
    pick = F.min_by(F.struct(*attrs), F.col(order)).alias("_pick")
    return df.groupBy(key).agg(pick).select(key, *[F.col(f"_pick.{a}").alias(a) for a in attrs])


def change_range(df: DataFrame, col: str = "change_sum") -> DataFrame:
    """Exactly one row: min, max, range and where zero falls in it (``abs(min / range)``)."""
    vals = df.where(F.col(col).isNotNull())
    out = vals.agg(F.min(col).alias("min_change"), F.max(col).alias("max_change"))
    rng = F.col("max_change") - F.col("min_change")
    return out.select(
        "min_change", "max_change", rng.alias("range"),
        F.abs(F.try_divide(F.col("min_change"), rng)).alias("zero_position"),
    )


def site_day_sums(readings: DataFrame) -> DataFrame:
    """Counts, temperature sum and extremes per site and GMT day, in a form that :func:`merge_site_days` can add up.

    Each row of ``readings`` counts, so repeated ones must be gone.  Temperatures are summed to ten decimals.
    """
    temp = F.col("temp_f")
    return readings.groupBy("site", F.to_date("observed_at").alias("date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count(temp).alias("n_temps"),
        F.sum(temp.try_cast("decimal(28,10)")).alias("sum_temp"), F.min(temp).alias("min_temp_f"), F.max(temp).alias("max_temp_f"),
        F.min("wind_chill_f").alias("min_wind_chill_f"), F.max("wind_gusts_mph").alias("max_wind_gusts_mph"))


def merge_site_days(days: DataFrame) -> DataFrame:
    """One row per site and day from several of :func:`site_day_sums`."""
    totals = [F.sum(c).cast(days.schema[c].dataType).alias(c) for c in ("n_readings", "n_temps", "sum_temp")]
    lowest = [F.min(c).alias(c) for c in ("min_temp_f", "min_wind_chill_f")]
    highest = [F.max(c).alias(c) for c in ("max_temp_f", "max_wind_gusts_mph")]
    return days.groupBy("site", "date").agg(*totals, *lowest, *highest)


def site_day_weather(days: DataFrame) -> DataFrame:
    """The daily weather of a site: ``n_readings``, lowest, mean and highest temperature, wind chill and gusts."""
    mean = F.try_divide(F.col("sum_temp").cast("double"), F.col("n_temps"))
    return days.select("site", "date", "n_readings", "min_temp_f", mean.alias("mean_temp_f"), "max_temp_f",
                       "min_wind_chill_f", "max_wind_gusts_mph")
