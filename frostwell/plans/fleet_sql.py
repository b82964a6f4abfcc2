"""Reference SQL (DuckDB dialect) for the fleet and local weather analyses, used as test oracles."""

from __future__ import annotations

from frostwell.plans.sites_sql import SITE_DAILY_WEATHER_SQL
from frostwell.plans.winterization_sql import _current_production, _p_value, _panel, _roster, _star, _station, _study

_FREEZING = "freezing AS (SELECT DISTINCT date FROM station_daily_clean WHERE maximumdrybulbtemp <= 32)"

_LISTED = """listed AS (
  SELECT DISTINCT CASE WHEN length(trim(api)) >= 10 THEN trim(api) ELSE lpad(trim(api), 10, '0') END AS api FROM well_roster)"""

WINTERIZATION_DISCOVERIES_SQL = f"""{_study()},
tests AS (SELECT test_name, well_id, t, p_two_sided AS p FROM study),
ratios AS (
  SELECT a.test_name, a.p, (SELECT count(p) FROM tests AS m WHERE m.test_name = a.test_name) * a.p / count(*) AS ratio
  FROM (SELECT DISTINCT test_name, p FROM tests WHERE p IS NOT NULL) AS a
  JOIN tests AS b ON a.test_name = b.test_name AND b.p <= a.p GROUP BY a.test_name, a.p),
adjusted AS (
  SELECT t.test_name, t.well_id, t.t, t.p AS p_two_sided,
         (SELECT min(ratio) FROM ratios AS r WHERE r.test_name = t.test_name AND r.p >= t.p) AS q_value
  FROM tests AS t)
SELECT *, coalesce(q_value <= 0.05, false) AS discovered FROM adjusted"""

WINTERIZATION_CONTROL_STUDY_SQL = f"""WITH {_current_production()},
{_star()},
{_station()},
{_FREEZING},
{_roster('2018-02-07').replace('roster_as_of AS', 'early AS')},
{_roster('2018-02-22').replace('roster_as_of AS', 'late AS')},
means AS (
  SELECT well_key, well_id, api, avg(gas) FILTER (WHERE date <= DATE '2017-03-31') AS pre_gas,
         avg(gas) FILTER (WHERE date BETWEEN DATE '2018-02-07' AND DATE '2018-02-22') AS gas
  FROM production_star_join WHERE date IN (SELECT date FROM freezing) GROUP BY ALL),
changes AS (
  SELECT well_key, well_id, api IN (SELECT api FROM early) AS winterized, pre_gas, gas, (gas - pre_gas) / pre_gas AS change
  FROM means WHERE pre_gas <> 0 AND gas IS NOT NULL AND (api IN (SELECT api FROM early) OR api NOT IN (SELECT api FROM late))),
moments AS (
  SELECT count(*) FILTER (WHERE winterized) AS n_a, avg(change) FILTER (WHERE winterized) AS m_a,
         var_samp(change) FILTER (WHERE winterized) / count(*) FILTER (WHERE winterized) AS u_a,
         count(*) FILTER (WHERE NOT winterized) AS n_b, avg(change) FILTER (WHERE NOT winterized) AS m_b,
         var_samp(change) FILTER (WHERE NOT winterized) / nullif(count(*) FILTER (WHERE NOT winterized), 0) AS u_b
  FROM changes),
stat AS (
  SELECT m_b, CASE WHEN n_a > 1 AND n_b > 1 AND u_a + u_b > 0 THEN (m_a - m_b) / sqrt(u_a + u_b) END AS t,
         CASE WHEN n_a > 1 AND n_b > 1 AND u_a + u_b > 0
              THEN pow(u_a + u_b, 2) / (pow(u_a, 2) / (n_a - 1) + pow(u_b, 2) / (n_b - 1)) END AS dof
  FROM moments)
SELECT c.*, m_b AS control_change, change - m_b AS adjusted_change, t,
       CASE WHEN t IS NOT NULL THEN {_p_value('t', 'dof')} END AS p_two_sided
FROM changes AS c, stat"""


def _curve(source: str, fitted: str = "true") -> str:
    """Per well_key the decline curve a + b * ln(m) over the fitted rows of ``source``."""
    return f"""months AS (
  SELECT well_key, m, avg(gas) AS mean_gas FROM {source} WHERE gas <> 0 AND {fitted} GROUP BY ALL),
curves AS (
  SELECT well_key, CASE WHEN count(*) > 1 THEN regr_intercept(mean_gas, ln(m)) ELSE avg(mean_gas) END AS a,
         CASE WHEN count(*) > 1 THEN regr_slope(mean_gas, ln(m)) ELSE 0 END AS b FROM months GROUP BY well_key)"""


_MONTH = "12 * (year(date) - 2015) + month(date) - 1"

WINTERIZATION_CANDIDATES_SQL = f"""WITH {_current_production()},
{_star()},
{_station()},
{_FREEZING},
{_LISTED},
dated AS (
  SELECT *, {_MONTH} AS m FROM production_star_join
  WHERE api NOT IN (SELECT api FROM listed) AND gas IS NOT NULL AND {_MONTH} > 0),
{_curve('dated')},
lost AS (
  SELECT well_key, well_id, well_name, facility_name, count(*) AS n_days, sum(a + b * ln(m)) AS expected_gas, sum(gas) AS actual_gas
  FROM dated JOIN curves USING (well_key) WHERE date IN (SELECT date FROM freezing) GROUP BY ALL)
SELECT *, expected_gas - actual_gas AS lost_gas, row_number() OVER (ORDER BY expected_gas - actual_gas DESC, well_key) - 1 AS position
FROM lost"""

WINTERIZATION_SAVINGS_SQL = f"""WITH {_panel('2018-02-07')},
{_FREEZING},
dated AS (
  SELECT p.*, r.functioning_date AS start, {_MONTH} AS m FROM winterized_production AS p JOIN roster_as_of AS r USING (api)
  WHERE gas IS NOT NULL AND {_MONTH} > 0),
{_curve('dated', 'date < start')},
sums AS (
  SELECT well_key, well_id, start, count(*) FILTER (WHERE date < start) AS n_before, count(*) FILTER (WHERE date >= start) AS n_after,
         sum(gas) FILTER (WHERE date < start) AS gas_before, sum(a + b * ln(m)) FILTER (WHERE date < start) AS curve_before,
         sum(gas) FILTER (WHERE date >= start) AS gas_after, sum(a + b * ln(m)) FILTER (WHERE date >= start) AS curve_after
  FROM dated JOIN curves USING (well_key) WHERE date IN (SELECT date FROM freezing) GROUP BY ALL),
shares AS (SELECT *, CASE WHEN curve_before > 0 THEN gas_before / curve_before END AS kept_share FROM sums WHERE n_before > 0 AND n_after > 0)
SELECT well_key, well_id, start, n_before, n_after, kept_share, kept_share * curve_after AS expected_gas, gas_after AS actual_gas,
       gas_after - kept_share * curve_after AS saved_gas FROM shares"""

ROSTER_RECONCILIATION_SQL = f"""{_study()},
{_LISTED},
days AS (SELECT api, count(*) AS n_days FROM winterized_production GROUP BY api)
SELECT l.api, r.functioning_date,
       CASE WHEN r.api IS NULL THEN 'not_functioning'
            WHEN l.api NOT IN (SELECT api FROM well_header) THEN 'unknown_well'
            WHEN l.api NOT IN (SELECT api FROM well_header WHERE lower(trim(business_unit)) = 'upland') THEN 'other_unit'
            WHEN l.api NOT IN (SELECT api FROM well_header WHERE lower(trim(business_unit)) = 'upland'
                               AND facility_key IN (SELECT facility_key FROM facility)) THEN 'no_facility'
            WHEN d.api IS NULL THEN 'no_production'
            WHEN l.api IN (SELECT p.api FROM winterized_production AS p JOIN day_test AS t USING (well_id)
                           WHERE t.p_two_sided IS NOT NULL) THEN 'tested'
            ELSE 'untested' END AS status,
       coalesce(n_days, 0) AS n_days
FROM listed AS l LEFT JOIN roster_as_of AS r USING (api) LEFT JOIN days AS d USING (api)"""


def _local() -> str:
    """The panel by comparing every well with every site."""
    return f"""{_current_production()},
site_daily_weather AS ({SITE_DAILY_WEATHER_SQL}),
places AS (
  SELECT DISTINCT site, radians(try_cast(split_part(site, ',', 1) AS DOUBLE)) AS lat, radians(try_cast(split_part(site, ',', 2) AS DOUBLE)) AS lon
  FROM site_weather),
distances AS (
  SELECT well_key, site, 2 * 6371 * asin(least(1, sqrt(pow(sin((lat - radians(latitude)) / 2), 2)
           + cos(lat) * cos(radians(latitude)) * pow(sin((lon - radians(longitude)) / 2), 2)))) AS distance_km
  FROM well_header, places WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY well_key ORDER BY round(distance_km, 9), site) = 1),
local_weather_panel AS (
  SELECT p.well_key, p.date, p.gas, n.site, n.distance_km, coalesce(s.n_readings, 0) AS n_readings, s.min_temp_f, s.mean_temp_f, s.max_temp_f
  FROM current_production AS p JOIN well_header AS w USING (well_key) LEFT JOIN near AS n USING (well_key)
  LEFT JOIN site_daily_weather AS s ON s.site = n.site AND s.date = p.date)"""


LOCAL_WEATHER_PANEL_SQL = f"WITH {_local()}\nSELECT * FROM local_weather_panel"

WINTER_OUTPUT_FORECAST_SQL = f"""WITH {_local()},
dated AS (
  SELECT well_key, date, gas, mean_temp_f AS t, ln({_MONTH}) AS x FROM local_weather_panel
  WHERE gas IS NOT NULL AND mean_temp_f IS NOT NULL AND {_MONTH} > 0),
train AS (SELECT * FROM dated WHERE date < DATE '2017-10-01'),
lines AS (
  SELECT well_key, regr_slope(t, x) AS t_slope, regr_intercept(t, x) AS t_base, regr_slope(gas, x) AS gas_slope,
         regr_intercept(gas, x) AS gas_base, var_pop(t) AS t_spread
  FROM train GROUP BY well_key HAVING var_pop(x) > 0),
effects AS (
  SELECT well_key, any_value(t_slope) AS t_slope, any_value(t_base) AS t_base, any_value(gas_slope) AS gas_slope, any_value(gas_base) AS gas_base,
         sum((t - t_base - t_slope * x) * (gas - gas_base - gas_slope * x)) / sum(pow(t - t_base - t_slope * x, 2)) AS c
  FROM train JOIN lines USING (well_key) GROUP BY well_key
  HAVING avg(pow(t - t_base - t_slope * x, 2)) > 1e-12 * any_value(t_spread))
SELECT d.well_key, CAST(date_trunc('month', d.date) AS DATE) AS month, count(*) AS n_days,
       sum(gas_base + gas_slope * x + c * (t - t_base - t_slope * x)) AS forecast_gas, sum(gas) AS actual_gas, any_value(c) AS temp_effect
FROM dated AS d LEFT JOIN effects USING (well_key) WHERE d.date >= DATE '2017-10-01' GROUP BY 1, 2"""

TEMPERATURE_LAG_RESPONSE_SQL = f"""WITH {_local()},
gas_changes AS (
  SELECT a.well_key, a.date, a.gas - b.gas AS gas FROM current_production AS a
  JOIN current_production AS b ON b.well_key = a.well_key AND b.date = a.date - 1 WHERE month(a.date) IN (12, 1, 2, 3)),
temp_changes AS (
  SELECT a.site, a.date, a.mean_temp_f - b.mean_temp_f AS temp FROM site_daily_weather AS a
  JOIN site_daily_weather AS b ON b.site = a.site AND b.date = a.date - 1),
pairs AS (
  SELECT n.well_key, l.lag, g.gas, t.temp FROM near AS n, (SELECT CAST(unnest(range(8)) AS INTEGER) AS lag) AS l
  LEFT JOIN gas_changes AS g ON g.well_key = n.well_key LEFT JOIN temp_changes AS t ON t.site = n.site AND t.date = g.date - l.lag),
found AS (
  SELECT well_key, lag, count(gas + temp) AS n,
         CASE WHEN stddev_pop(gas) FILTER (WHERE temp IS NOT NULL) > 1e-9 AND stddev_pop(temp) FILTER (WHERE gas IS NOT NULL) > 1e-9
              THEN corr(gas, temp) END AS r
  FROM pairs GROUP BY ALL),
top AS (
  SELECT f.well_key, min(lag) AS lag FROM found AS f JOIN (SELECT well_key, max(abs(r)) AS r FROM found GROUP BY ALL) AS m
  ON m.well_key = f.well_key AND abs(f.r) >= m.r - 1e-9 GROUP BY ALL)
SELECT f.*, coalesce(f.lag = t.lag, false) AS strongest FROM found AS f LEFT JOIN top AS t USING (well_key)"""

COLD_SPELL_RECOVERY_SQL = f"""WITH {_current_production()},
{_star()},
{_station()},
{_FREEZING},
firsts AS (SELECT date AS spell_start FROM freezing WHERE date - 1 NOT IN (SELECT date FROM freezing)),
spells AS (
  SELECT spell_start, (SELECT min(date) FROM freezing AS f WHERE f.date >= spell_start AND f.date + 1 NOT IN (SELECT date FROM freezing)) AS spell_end
  FROM firsts),
gas AS (SELECT well_key, date, gas FROM production_star_join WHERE gas IS NOT NULL),
normal AS (
  SELECT well_key, spell_start, spell_end, avg(gas) AS normal_gas FROM gas JOIN spells ON date BETWEEN spell_start - 14 AND spell_start - 1
  WHERE spell_end - spell_start >= 2 AND date NOT IN (SELECT date FROM freezing) GROUP BY ALL HAVING avg(gas) > 0),
lost AS (
  SELECT n.*, count(*) AS n_days, sum(normal_gas - gas) AS lost_gas FROM normal AS n
  JOIN gas AS g ON g.well_key = n.well_key AND g.date BETWEEN spell_start AND spell_end GROUP BY ALL),
back AS (
  SELECT l.well_key, spell_start, min(date) AS recovered_on FROM lost AS l
  JOIN gas AS g ON g.well_key = l.well_key AND g.date > spell_end AND gas >= 0.9 * normal_gas GROUP BY ALL)
SELECT well_key, spell_start, spell_end, CAST(spell_end - spell_start + 1 AS INTEGER) AS spell_days, normal_gas, n_days, lost_gas,
       recovered_on, CAST(recovered_on - spell_end AS INTEGER) AS recovery_days
FROM lost LEFT JOIN back USING (well_key, spell_start)"""
