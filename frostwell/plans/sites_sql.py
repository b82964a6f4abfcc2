"""Reference SQL (DuckDB dialect) for the per-site weather analyses, used as test oracles."""

from __future__ import annotations

from frostwell.plans.sites import SITE_CORRELATION_MEASURES
from frostwell.plans.winterization_sql import _current_production, _p_value
from frostwell.sources.schemas import SITE_MEASURES

_M = ", ".join(SITE_MEASURES)

_LINKED = f"""site_weather_linked AS (
  SELECT s.site, p.api, CAST(trim(split_part(s.site, ',', 1)) AS DOUBLE) AS latitude,
         CAST(trim(split_part(s.site, ',', 2)) AS DOUBLE) AS longitude, s.observed_at, {", ".join("s." + m for m in SITE_MEASURES)}
  FROM (SELECT DISTINCT * FROM site_weather) AS s LEFT JOIN site_wells AS p ON p.site = s.site)"""

_HISTORY = f"""{_current_production()},
well_history AS (
  SELECT p.well_key, w.well_id, w.well_name, w.api, p.date, p.oil, p.gas, p.water, p.line_pressure,
         p.tubing_pressure, p.casing_pressure
  FROM current_production AS p JOIN well_header AS w ON w.well_key = p.well_key
  WHERE w.api IN (SELECT api FROM site_wells))"""

_LINK = f"""{_LINKED},
{_HISTORY},
link_hourly_weather AS (
  SELECT l.api, h.well_id, l.observed_at, h.date, {", ".join("l." + m for m in SITE_MEASURES)},
         h.gas, h.oil, h.water, h.line_pressure, h.tubing_pressure, h.casing_pressure
  FROM site_weather_linked AS l
  JOIN well_history AS h ON h.api = l.api AND h.date = CAST(l.observed_at AS DATE)
  WHERE l.api IS NOT NULL)"""

_COMPLETE = f"""{_LINK},
windowed AS (SELECT * FROM link_hourly_weather WHERE date >= DATE '2017-03-31'),
present AS (
  SELECT api, {", ".join(f"count({m}) > 0 AS has_{m}" for m in SITE_CORRELATION_MEASURES)}
  FROM windowed GROUP BY api),
complete AS (
  SELECT w.* FROM windowed AS w JOIN present AS p USING (api)
  WHERE {" AND ".join(f"(w.{m} IS NOT NULL OR NOT p.has_{m})" for m in SITE_CORRELATION_MEASURES)})"""

SITE_WEATHER_LINKED_SQL = f"WITH {_LINKED}\nSELECT * FROM site_weather_linked"

EMPTY_SITE_COLUMNS_SQL = f"""WITH c AS (
  SELECT site, count(*) AS n_rows, {", ".join(f"count({m}) AS c_{m}" for m in SITE_MEASURES)}
  FROM site_weather GROUP BY site)
{" UNION ALL ".join(f"SELECT site, '{m}' AS measure, n_rows FROM c WHERE c_{m} = 0" for m in SITE_MEASURES)}"""

WELL_HISTORY_SQL = f"WITH {_HISTORY}\nSELECT * FROM well_history"

LINK_HOURLY_WEATHER_SQL = f"WITH {_LINK}\nSELECT * FROM link_hourly_weather"


def _pair(a: str, b: str) -> str:
    return f"""SELECT p.api, '{a}' AS x, '{b}' AS y,
       CASE WHEN count(c.api) >= 2 AND var_pop(c.{a}) > 0 AND var_pop(c.{b}) > 0
            THEN covar_pop(c.{a}, c.{b}) / sqrt(var_pop(c.{a}) * var_pop(c.{b})) END AS r,
       count(c.api) AS n
FROM present AS p LEFT JOIN complete AS c USING (api)
WHERE p.has_{a} AND p.has_{b} GROUP BY p.api"""


SITE_CORRELATION_SQL = f"WITH {_COMPLETE}\n" + "\nUNION ALL\n".join(
    _pair(a, b) for a in SITE_CORRELATION_MEASURES for b in SITE_CORRELATION_MEASURES)

SITE_STANDARDIZED_MEASURES_SQL = f"""WITH {_COMPLETE},
s AS (SELECT api, {", ".join(f"avg({m}) AS m_{m}, stddev_pop({m}) AS s_{m}" for m in SITE_CORRELATION_MEASURES)}
      FROM complete GROUP BY api)
{" UNION ALL ".join(
    f"SELECT c.api, c.observed_at, '{m}' AS measure, CAST(c.{m} AS DOUBLE) AS value, "
    f"CASE WHEN s.s_{m} = 0 THEN 0.0 ELSE (c.{m} - s.m_{m}) / s.s_{m} END AS z "
    f"FROM complete AS c JOIN s USING (api) WHERE c.{m} IS NOT NULL"
    for m in SITE_CORRELATION_MEASURES)}"""


def _yoy(source: str) -> str:
    a = "gas IS NOT NULL AND date BETWEEN DATE '2016-10-01' AND DATE '2016-12-31'"
    b = "gas IS NOT NULL AND date BETWEEN DATE '2017-10-01' AND DATE '2017-12-31'"
    return f"""moments AS (
  SELECT api, count(*) FILTER (WHERE {a}) AS n_a, avg(gas) FILTER (WHERE {a}) AS m_a,
         var_samp(gas) FILTER (WHERE {a}) AS v_a, count(*) FILTER (WHERE {b}) AS n_b,
         avg(gas) FILTER (WHERE {b}) AS m_b, var_samp(gas) FILTER (WHERE {b}) AS v_b
  FROM {source} GROUP BY api),
tested AS (
  SELECT api, n_a AS n_baseline, n_b AS n_treatment,
         CASE WHEN n_a >= 2 AND n_b >= 2 AND v_a / n_a + v_b / n_b > 0
              THEN (m_a - m_b) / sqrt(v_a / n_a + v_b / n_b) END AS t,
         CASE WHEN n_a >= 2 AND n_b >= 2 AND v_a / n_a + v_b / n_b > 0
              THEN (v_a / n_a + v_b / n_b) * (v_a / n_a + v_b / n_b)
                   / ((v_a / n_a) * (v_a / n_a) / (n_a - 1) + (v_b / n_b) * (v_b / n_b) / (n_b - 1)) END AS dof
  FROM moments)
SELECT api, n_baseline, n_treatment, t, -t AS t_cal, dof,
       CASE WHEN t IS NOT NULL THEN {_p_value('t', 'dof')} END AS p_two_sided
FROM tested"""


YEAR_OVER_YEAR_TEST_SQL = f"WITH {_LINK},\n{_yoy('link_hourly_weather')}"
YEAR_OVER_YEAR_TEST_DAILY_SQL = f"WITH {_HISTORY},\n{_yoy('well_history')}"

SITE_DAILY_WEATHER_SQL = """
SELECT site, CAST(observed_at AS DATE) AS date, count(*) AS n_readings, min(temp_f) AS min_temp_f, avg(temp_f) AS mean_temp_f,
       max(temp_f) AS max_temp_f, min(wind_chill_f) AS min_wind_chill_f, max(wind_gusts_mph) AS max_wind_gusts_mph
FROM (SELECT DISTINCT ON (site, observed_at) * FROM site_weather)
GROUP BY ALL"""
