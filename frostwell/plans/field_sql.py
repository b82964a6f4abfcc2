"""Reference SQL (DuckDB dialect) for the field daily series, used as test oracles."""

from __future__ import annotations

from frostwell.plans.field import CORRELATION_COLUMNS, SCATTER_COLUMNS, STANDARDIZED_COLUMNS
from frostwell.sources.schemas import FIELD_WEATHER_DOUBLES

_FILLED = ["production", "day_count", *FIELD_WEATHER_DOUBLES, "mean_temperature", "precipitationin"]


def _fill(c: str) -> str:
    return (f"coalesce({c}, last_value({c} IGNORE NULLS) OVER before, "
            f"first_value({c} IGNORE NULLS) OVER whole)")


_DAILY = f"""vol AS (
  SELECT CAST(strptime(trim(volume_date), '%m/%d/%Y') AS DATE) AS date, volume AS production
  FROM (SELECT DISTINCT * FROM field_volumes) AS v WHERE volume IS NOT NULL),
joined AS (
  SELECT v.date, v.production, w.* EXCLUDE (date, mean_temperature),
         CASE WHEN trim(w.mean_temperature) = '-' THEN NULL ELSE trim(w.mean_temperature) END AS mean_temperature
  FROM vol AS v JOIN (SELECT DISTINCT * FROM field_weather_daily) AS w USING (date)
  WHERE v.date < DATE '2018-01-01'),
numbered AS (
  SELECT *, CAST(date - (SELECT min(date) FROM joined) AS INTEGER) AS day_count FROM joined),
filled AS (
  SELECT date, {", ".join(f"{_fill(c)} AS {c}" for c in _FILLED)}
  FROM numbered
  WINDOW before AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         whole AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
field_daily_table AS (
  SELECT date, production, day_count, {", ".join(FIELD_WEATHER_DOUBLES)},
         CAST(trim(mean_temperature) AS INTEGER) AS mean_temperature, precipitationin
  FROM filled),
field_feature_table AS (
  SELECT *,
         CASE WHEN lag(date) OVER o IS NULL THEN 0.0
              ELSE CAST(mean_temperature - lag(mean_temperature) OVER o AS DOUBLE)
                   / nullif(CAST(day_count - lag(day_count) OVER o AS DOUBLE), 0) END AS temp_trend,
         CAST(mean_temperature - lag(mean_temperature) OVER o AS DOUBLE) AS temp_diff,
         lag(production, 1) OVER o - lag(production, 2) OVER o AS prod_diff
  FROM field_daily_table WINDOW o AS (ORDER BY date)),
winter AS (SELECT * FROM field_feature_table WHERE month(date) IN (12, 1, 2, 3))"""

DAILY_WEATHER_TYPED_SQL = """SELECT date, max_temperature,
       CASE WHEN trim(mean_temperature) = '-' THEN NULL ELSE CAST(trim(mean_temperature) AS INTEGER) END AS mean_temperature,
       min_temperature, max_dew_point, meandew_point, min_dewpoint, max_humidity, mean_humidity,
       min_humidity, max_sea_level_pressurein, mean_sea_level_pressurein, min_sea_level_pressurein,
       max_wind_speedmph, mean_wind_speedmph,
       CASE WHEN trim(precipitationin) = 'T' THEN 0.0 ELSE CAST(trim(precipitationin) AS DOUBLE) END AS precipitationin
FROM field_weather_daily"""

FIELD_DAILY_TABLE_SQL = f"WITH {_DAILY}\nSELECT * FROM field_daily_table"

FIELD_FEATURE_TABLE_SQL = f"WITH {_DAILY}\nSELECT * FROM field_feature_table"

PRODUCTION_SERIES_SQL = f"WITH {_DAILY}\nSELECT date, production FROM winter"


def _effect(x: str, y: str) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in
                            ["date", "production", "day_count", *FIELD_WEATHER_DOUBLES,
                             "mean_temperature", "precipitationin", "temp_trend", "temp_diff",
                             "prod_diff"])
    return f"""WITH {_DAILY},
pts AS (SELECT date, CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM winter WHERE {complete}),
coef AS (SELECT CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
                CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
         FROM pts)
SELECT date, x AS {x}, y AS {y}, slope * x + intercept AS fitted, slope, intercept
FROM pts, coef"""


TEMPERATURE_CHANGE_EFFECT_SQL = _effect("temp_diff", "prod_diff")
TEMPERATURE_LEVEL_EFFECT_SQL = _effect("mean_temperature", "production")


def _pair(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return (f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
            f"AND regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) "
            f"END AS r, regr_count({y}, {x}) AS n FROM winter")


WINTER_CORRELATION_SQL = f"WITH {_DAILY}\n" + "\nUNION ALL\n".join(
    _pair(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

STANDARDIZED_FEATURES_SQL = f"""WITH {_DAILY},
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in STANDARDIZED_COLUMNS)} FROM winter)
SELECT date, {", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in STANDARDIZED_COLUMNS)}
FROM winter, s"""


def _bin(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} > lo_{c} THEN "
            f"CAST(least(floor(10.0 * ({c} - lo_{c}) / (hi_{c} - lo_{c})) + 1, 10) AS INTEGER) ELSE 1 END")


FEATURE_SCATTER_BINS_SQL = f"""WITH {_DAILY},
rng AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCATTER_COLUMNS)} FROM field_feature_table),
binned AS (SELECT {", ".join(f"{_bin(c)} AS b_{c}" for c in SCATTER_COLUMNS)} FROM field_feature_table, rng),
cells AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, b_{a} AS x_bin, b_{b} AS y_bin FROM binned"
    for a in SCATTER_COLUMNS for b in SCATTER_COLUMNS if a != b)})
SELECT x, y, x_bin, y_bin, count(*) AS n FROM cells
WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL"""

FEATURE_DENSITY_SQL = f"""WITH {_DAILY},
vals AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM field_feature_table WHERE {c} IS NOT NULL"
    for c in SCATTER_COLUMNS)}),
st AS (SELECT column_name, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi
       FROM vals GROUP BY 1 HAVING count(*) >= 2 AND max(v) > min(v)),
grid AS (SELECT column_name, CAST(g.i AS INTEGER) AS point,
                CASE WHEN g.i = 999 THEN hi ELSE g.i * ((hi - lo) / 999.0) + lo END AS x,
                s * pow(n, -0.2) AS h, n
         FROM st, range(0, 1000) AS g(i))
SELECT g.column_name AS "column", g.point, g.x,
       sum(exp(-pow(g.x - v.v, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid AS g JOIN vals AS v USING (column_name)
GROUP BY g.column_name, g.point, g.x, g.n, g.h"""

TEMPERATURE_WINDOWS_SQL = """WITH w AS (
  SELECT date, max_temperature,
         CAST(CASE WHEN trim(mean_temperature) = '-' THEN NULL ELSE trim(mean_temperature) END AS DOUBLE) AS mean_temperature,
         min_temperature, max_dew_point, meandew_point, min_dewpoint
  FROM (SELECT DISTINCT * FROM field_weather_daily) AS d)
SELECT *,
       CASE WHEN count(max_temperature) OVER f = 5 THEN min(max_temperature) OVER f END AS max_temp_wind,
       CASE WHEN count(mean_temperature) OVER f = 5 THEN avg(mean_temperature) OVER f END AS mean_temp_wind
FROM w WINDOW f AS (ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

PRODUCTION_MODEL_FEATURES_SQL = f"""WITH {_DAILY},
m AS (
  SELECT date, production, max_temperature, CAST(mean_temperature AS DOUBLE) AS mean_temperature,
         min_temperature, max_dew_point, meandew_point, min_dewpoint, max_humidity, mean_humidity,
         min_humidity, max_sea_level_pressurein, mean_sea_level_pressurein, min_sea_level_pressurein,
         max_wind_speedmph, mean_wind_speedmph,
         CASE WHEN trim(precipitationin) = 'T' THEN 0.0 ELSE CAST(trim(precipitationin) AS DOUBLE) END AS precipitationin,
         temp_trend
  FROM field_feature_table)
SELECT * FROM m WHERE COLUMNS(*) IS NOT NULL"""
