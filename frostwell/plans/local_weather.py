"""Every well with the weather of its nearest site, in place of one airport's weather for all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostwell.functions.dates import in_months, month_index
from frostwell.operators.aggregates import site_day_sums, site_day_weather
from frostwell.operators.joins import current_production
from frostwell.operators.nearest import nearest_sites
from frostwell.session import written


def well_sites(wells: DataFrame, site_weather: DataFrame) -> DataFrame:
    """``well_key``, ``site`` and ``distance_km``: the nearest site of every well, null without coordinates."""
    parts = F.split("site", ",")
    sites = site_weather.select("site").distinct().select(
        "site", F.trim(parts[0]).try_cast("double").alias("latitude"), F.trim(F.get(parts, F.lit(1))).try_cast("double").alias("longitude"))
    near = nearest_sites(wells, sites)
    return written(wells.join(near, ["latitude", "longitude"], "left").select("well_key", "site", "distance_km"), "well-sites")


def daily_weather(site_weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily weather of the given sites; a re-sent reading counts once."""
    readings = site_weather.join(sites.select("site").distinct(), "site", "left_semi")
    readings = readings.select("site", "observed_at", "temp_f", "wind_chill_f", "wind_gusts_mph").dropDuplicates(["site", "observed_at"])
    return site_day_weather(site_day_sums(readings))


def local_weather_panel(well_daily: DataFrame, wells: DataFrame, site_weather: DataFrame) -> DataFrame:
    """Current production of every known well with that day's weather at the well's nearest site.

    A day without readings has none and null temperatures, as has a well without coordinates.
    """
    sites = well_sites(wells, site_weather)
    production = current_production(well_daily).select("well_key", "date", "gas").join(sites, "well_key")
    return production.join(daily_weather(site_weather, sites), ["site", "date"], "left").select(
        "well_key", "date", "gas", "site", "distance_km", F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        "min_temp_f", "mean_temp_f", "max_temp_f")


def winter_output_forecast(panel: DataFrame, start: dt.date = dt.date(2017, 10, 1), origin: str = "2015-01") -> DataFrame:
    """Monthly gas of every well from ``start`` on: forecast from its earlier days, and actual.

    ``panel`` is the local weather panel.  ``gas = a + b * ln(months since origin) + c * mean temperature`` is fitted per well by
    least squares on the days before ``start``.  ``forecast_gas`` and ``temp_effect`` (``c``) are null where those days do not
    determine the three numbers.
    """
    rows = panel.select("well_key", "date", "gas", F.col("mean_temp_f").alias("t"), month_index("date", origin).alias("m"))
    rows = rows.where("gas is not null and t is not null and m > 0").withColumn("x", F.ln("m"))
    var = {"xx": F.var_pop("x"), "tt": F.var_pop("t"), "xt": F.covar_pop("x", "t"), "xg": F.covar_pop("x", "gas"), "tg": F.covar_pop("t", "gas")}
    fits = rows.where(F.col("date") < F.lit(start)).groupBy("well_key").agg(
        F.avg("x").alias("mean_x"), F.avg("t").alias("mean_t"), F.avg("gas").alias("mean_gas"), *[v.alias(k) for k, v in var.items()])
    # The determinant is zero, but for rounding, if the predictors are constant or lie on one line.
    spread = F.col("xx") * F.col("tt") - F.col("xt") ** 2
    spread = F.when(spread > 1e-12 * F.col("xx") * F.col("tt"), spread)
    b = (F.col("xg") * F.col("tt") - F.col("tg") * F.col("xt")) / spread
    c = (F.col("tg") * F.col("xx") - F.col("xg") * F.col("xt")) / spread
    fits = fits.select("well_key", "mean_x", "mean_t", "mean_gas", b.alias("b"), c.alias("temp_effect"))
    months = rows.where(F.col("date") >= F.lit(start)).groupBy("well_key", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("x").alias("x"), F.avg("t").alias("t"), F.sum("gas").alias("actual_gas"))
    mean = F.col("mean_gas") + F.col("b") * (F.col("x") - F.col("mean_x")) + F.col("temp_effect") * (F.col("t") - F.col("mean_t"))
    return months.join(fits, "well_key", "left").select(
        "well_key", "month", "n_days", (F.col("n_days") * mean).alias("forecast_gas"), "actual_gas", "temp_effect")


def _day_changes(days: DataFrame, key: str, value: str) -> DataFrame:
    """Change of ``value`` since the calendar day before, where both days have one; ``days`` has a row per key and date."""
    last = Window.partitionBy(key).orderBy("date")
    change = F.when(F.date_diff("date", F.lag("date").over(last)) == 1, F.col(value) - F.lag(value).over(last))
    return days.select("*", change.alias("change")).where("change is not null")


def temperature_lag_response(well_daily: DataFrame, wells: DataFrame, site_weather: DataFrame, longest: int = 7) -> DataFrame:
    """Correlation of each well's daily change of winter gas with its site's change of temperature 0 to ``longest`` days before.

    Every well that has a nearest site gets a row per lag.  ``r`` is null with fewer than two pairs, or if either change is the
    same throughout (apart from rounding).  ``strongest`` marks the largest absolute ``r``, the smallest lag among equals.
    """
    sites = well_sites(wells, site_weather).where("site is not null").select("well_key", "site")
    # One row per site and date with all changes that may act on it, so that production is joined once for all lags.
    temps = _day_changes(daily_weather(site_weather, sites), "site", "mean_temp_f")
    temps = temps.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(longest))))
    temps = temps.groupBy("site", F.expr("date_add(date, lag)").alias("date")).agg(
        F.collect_list(F.struct("lag", F.col("change").alias("temp"))).alias("temps"))
    winter = current_production(well_daily.where(in_months("date", (11, 12, 1, 2, 3)))).select("well_key", "date", "gas")
    gas = _day_changes(winter, "well_key", "gas").where(in_months("date")).join(sites, "well_key")
    pairs = gas.join(temps, ["site", "date"]).select("well_key", F.col("change").alias("gas"), F.inline("temps"))
    sums = pairs.groupBy("well_key", "lag").agg(F.count(F.lit(1)).alias("n"), F.covar_pop("gas", "temp").alias("both"),
                                                F.stddev_pop("gas").alias("dev_gas"), F.stddev_pop("temp").alias("dev_temp"))
    varied = (F.col("dev_gas") > 1e-9) & (F.col("dev_temp") > 1e-9)
    r = F.when(varied, F.col("both") / F.when(varied, F.col("dev_gas") * F.col("dev_temp")))
    grid = sites.select("well_key", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lag"))
    found = grid.join(sums, ["well_key", "lag"], "left").select("well_key", "lag", F.coalesce("n", F.lit(0)).alias("n"), r.alias("r"))
    well = Window.partitionBy("well_key")
    found = found.withColumn("_top", F.abs("r") >= F.max(F.abs("r")).over(well) - 1e-9)
    first = F.min(F.when(F.col("_top"), F.col("lag"))).over(well)
    return found.select("well_key", "lag", "n", "r", F.coalesce(F.col("lag") == first, F.lit(False)).alias("strongest"))
