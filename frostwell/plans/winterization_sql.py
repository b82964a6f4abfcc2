"""Reference SQL (DuckDB dialect) for the winterization study, used as test oracles.

Each constant states, over views named after the input tables, what the
matching job returns.  It is written independently of the Spark plans (row
numbering instead of struct maxima, filtered aggregates instead of
conditional columns, numerical integration instead of the incomplete beta
function) so that agreement means something.
"""

from __future__ import annotations


def _current_production() -> str:
    return """current_production AS (
  SELECT well_key, date, oil, gas, water, line_pressure, tubing_pressure, casing_pressure, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY well_key, date
          ORDER BY loaded_at DESC, gas DESC NULLS LAST, oil DESC NULLS LAST, water DESC NULLS LAST,
                   line_pressure DESC NULLS LAST, tubing_pressure DESC NULLS LAST,
                   casing_pressure DESC NULLS LAST) AS rn
        FROM well_daily) AS ranked
  WHERE rn = 1)"""


def _roster(cutoff: str) -> str:
    return f"""roster_as_of AS (
  SELECT CASE WHEN length(trim(api)) >= 10 THEN trim(api) ELSE lpad(trim(api), 10, '0') END AS api,
         min(CAST(try_strptime(trim(functioning_date), '%m/%d/%Y') AS DATE)) AS functioning_date
  FROM well_roster
  WHERE regexp_full_match(trim(functioning_date), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    AND CAST(try_strptime(trim(functioning_date), '%m/%d/%Y') AS DATE) <= DATE '{cutoff}'
  GROUP BY 1)"""


def _star(unit: str = "upland") -> str:
    return f"""production_star_join AS (
  SELECT p.well_key, w.well_id, w.well_name, w.api, f.facility_name, w.latitude, w.longitude,
         p.date, p.oil, p.gas, p.water, p.line_pressure, p.tubing_pressure, p.casing_pressure
  FROM current_production AS p
  JOIN well_header AS w ON w.well_key = p.well_key
  JOIN facility AS f ON f.facility_key = w.facility_key
  WHERE lower(trim(w.business_unit)) = '{unit}')"""


_NUMERIC = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _num(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '{_NUMERIC}') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END")


def _unflag(col: str) -> str:
    return _num(f"regexp_replace(\"{col}\", 's+$', '')")


def _station() -> str:
    return f"""station_daily_clean AS (
  SELECT CAST(strptime(trim("DATE"), '%Y-%m-%d %H:%M') AS DATE) AS date,
         {_unflag('DAILYMaximumDryBulbTemp')} AS maximumdrybulbtemp,
         {_num('"DAILYMinimumDryBulbTemp"')} AS minimumdrybulbtemp,
         {_unflag('DAILYAverageDryBulbTemp')} AS averagedrybulbtemp,
         {_unflag('DAILYDeptFromNormalAverageTemp')} AS deptfromnormalaveragetemp,
         {_unflag('DAILYHeatingDegreeDays')} AS heatingdegreedays,
         {_num('"DAILYCoolingDegreeDays"')} AS coolingdegreedays,
         {_unflag('DAILYPrecip')} AS precip,
         {_num('"DAILYSnowfall"')} AS snowfall,
         {_unflag('DAILYPeakWindSpeed')} AS peakwindspeed,
         {_unflag('PeakWindDirection')} AS peakwinddirection
  FROM station_export
  WHERE "HOURLYDRYBULBTEMPF" IS NULL AND "DAILYAverageDryBulbTemp" IS NOT NULL)"""


def _panel(cutoff: str) -> str:
    return ",\n".join([
        _current_production(), _roster(cutoff), _star(), _station(),
        """winterized_production AS (
  SELECT * FROM production_star_join WHERE api IN (SELECT api FROM roster_as_of))""",
        """attach_daily_weather AS (
  SELECT p.*, s.maximumdrybulbtemp, s.minimumdrybulbtemp, s.averagedrybulbtemp
  FROM winterized_production AS p LEFT JOIN station_daily_clean AS s ON s.date = p.date)""",
        """well_names AS (
  SELECT well_id, arg_min(well_name, well_key) AS well_name, arg_min(api, well_key) AS api
  FROM well_header GROUP BY well_id)""",
    ])


def _p_value(t: str, dof: str, steps: int = 2000) -> str:
    """Two-sided Student-t p by Simpson's rule on the angle form of the density."""
    return f"""(SELECT 1 - 2 * exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt(pi())
                 * (atan(abs({t}) / sqrt({dof})) / {steps}) / 3
                 * sum(CASE WHEN k = 0 OR k = {steps} THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                       * pow(cos(k * atan(abs({t}) / sqrt({dof})) / {steps}), {dof} - 1))
           FROM range(0, {steps} + 1) AS g(k))"""


def _welch(source: str, a: str, b: str, key: str = "well_id", propagate: bool = True) -> str:
    """Per key Welch statistics from filtered aggregates of ``source``."""
    if not propagate:
        a, b = f"({a}) AND gas IS NOT NULL", f"({b}) AND gas IS NOT NULL"
    complete = "AND g_a = n_a AND g_b = n_b" if propagate else ""
    return f"""moments AS (
  SELECT {key},
         count(*) FILTER (WHERE {a}) AS n_a, count(gas) FILTER (WHERE {a}) AS g_a,
         avg(gas) FILTER (WHERE {a}) AS m_a, var_samp(gas) FILTER (WHERE {a}) AS v_a,
         count(*) FILTER (WHERE {b}) AS n_b, count(gas) FILTER (WHERE {b}) AS g_b,
         avg(gas) FILTER (WHERE {b}) AS m_b, var_samp(gas) FILTER (WHERE {b}) AS v_b
  FROM {source} GROUP BY {key}),
stat AS (
  SELECT *, v_a / n_a + v_b / n_b AS se2,
         (n_a >= 2 AND n_b >= 2 AND v_a / n_a + v_b / n_b > 0) AS ok FROM moments),
tested AS (
  SELECT {key}, n_a AS n_baseline, n_b AS n_treatment,
         CASE WHEN ok {complete} THEN (m_a - m_b) / sqrt(se2) END AS t,
         CASE WHEN ok THEN (m_b - m_a) / sqrt(se2) END AS t_cal,
         CASE WHEN ok {complete} THEN se2 * se2 / ((v_a / n_a) * (v_a / n_a) / (n_a - 1)
                                                  + (v_b / n_b) * (v_b / n_b) / (n_b - 1)) END AS dof
  FROM stat),
with_p AS (
  SELECT *, CASE WHEN t IS NOT NULL THEN {_p_value('t', 'dof')} END AS p_two_sided FROM tested)"""


def _verdict_select(source: str = "with_p") -> str:
    return f"""SELECT x.well_id, n.well_name, n.api, x.n_baseline, x.n_treatment, x.t, x.t_cal, x.dof,
       x.p_two_sided, x.p_two_sided / 2 AS p_value,
       CASE WHEN x.p_two_sided <= 0.05 AND x.t > 0 THEN 'yes' ELSE 'no' END AS significant
FROM {source} AS x LEFT JOIN well_names AS n ON n.well_id = x.well_id"""


COLD = "maximumdrybulbtemp <= 32"
BASE = f"{COLD} AND date <= DATE '2017-03-31'"


def _treat(cutoff: str, end: str) -> str:
    return f"{COLD} AND date BETWEEN DATE '{cutoff}' AND DATE '{end}'"


def _flags() -> str:
    return """cold_spell_flags AS (
  SELECT well_key, well_id, date, gas, maximumdrybulbtemp,
         CASE WHEN count(maximumdrybulbtemp) OVER w3 = 3 THEN max(maximumdrybulbtemp) OVER w3 END AS max_3_day,
         CASE WHEN count(maximumdrybulbtemp) OVER w5 = 5 THEN max(maximumdrybulbtemp) OVER w5 END AS max_5_day
  FROM attach_daily_weather
  WINDOW w3 AS (PARTITION BY well_key ORDER BY date, maximumdrybulbtemp NULLS FIRST
                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY well_key ORDER BY date, maximumdrybulbtemp NULLS FIRST
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))"""


def _decline() -> str:
    return """well_monthly_gas AS (
  SELECT well_id, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(12 * (year(date_trunc('month', date)) - 2015) + month(date_trunc('month', date)) - 1 AS INTEGER) AS month_index,
         avg(gas) AS mean_gas
  FROM attach_daily_weather WHERE gas IS DISTINCT FROM 0
  GROUP BY 1, 2, 3 HAVING avg(gas) IS NOT NULL),
curve_fit AS (
  SELECT well_id, regr_count(mean_gas, ln(month_index)) AS n, regr_sxx(mean_gas, ln(month_index)) AS sxx,
         regr_slope(mean_gas, ln(month_index)) AS b, regr_intercept(mean_gas, ln(month_index)) AS a,
         avg(mean_gas) AS m
  FROM well_monthly_gas WHERE month_index > 0 GROUP BY well_id),
decline_curves AS (
  SELECT g.well_id, g.month, g.month_index, g.mean_gas,
         CASE WHEN c.n >= 2 AND c.sxx > 0 THEN c.a ELSE c.m END
           + CASE WHEN c.n >= 2 AND c.sxx > 0 THEN c.b ELSE 0 END * ln(g.month_index) AS fitted,
         CASE WHEN c.n >= 2 AND c.sxx > 0 THEN c.b ELSE 0 END AS slope,
         CASE WHEN c.n >= 2 AND c.sxx > 0 THEN c.a ELSE c.m END AS intercept
  FROM well_monthly_gas AS g JOIN curve_fit AS c USING (well_id) WHERE g.month_index > 0),
decay_steps AS (
  SELECT well_id, (lag(fitted) OVER w - fitted) / nullif(lag(fitted) OVER w, 0) AS step
  FROM decline_curves WINDOW w AS (PARTITION BY well_id ORDER BY month)),
well_decay_table AS (SELECT well_id, avg(step) AS decay FROM decay_steps GROUP BY well_id)"""


def _impact_rows(cutoff: str, end: str) -> str:
    return f"""impact_rows AS (
  SELECT p.*, d.decay,
         CASE WHEN p.date <= DATE '2017-03-31' THEN 'baseline' ELSE 'treatment' END AS cohort
  FROM attach_daily_weather AS p LEFT JOIN well_decay_table AS d USING (well_id)
  WHERE p.{COLD} AND p.well_name IS NOT NULL AND p.facility_name IS NOT NULL
    AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND d.decay IS NOT NULL
    AND (p.date <= DATE '2017-03-31' OR p.date BETWEEN DATE '{cutoff}' AND DATE '{end}')),
paired AS (
  SELECT well_id,
         avg(gas) FILTER (WHERE cohort = 'baseline') AS pre_gas,
         avg(gas) FILTER (WHERE cohort = 'treatment') AS gas,
         arg_min(facility_name, well_key) AS facility_name, arg_min(latitude, well_key) AS latitude,
         arg_min(longitude, well_key) AS longitude, arg_min(decay, well_key) AS decay
  FROM impact_rows GROUP BY well_id
  HAVING count(*) FILTER (WHERE cohort = 'baseline') > 0 AND count(*) FILTER (WHERE cohort = 'treatment') > 0)"""


def _facility(cutoff: str, end: str) -> str:
    return _impact_rows(cutoff, end) + """,
changes AS (
  SELECT *, CASE WHEN pre_gas = 0 THEN NULL
                 ELSE (gas * (1 + CASE WHEN decay < 0 THEN 0 ELSE decay END) - pre_gas) / pre_gas END AS change
  FROM paired),
rolled AS (
  SELECT facility_name, avg(latitude) AS latitude, avg(longitude) AS longitude,
         sum(change) AS change_sum, count(*) AS n_wells
  FROM changes GROUP BY facility_name),
facility_impact AS (
  SELECT r.*, coalesce(r.facility_name = (SELECT facility_name FROM rolled WHERE change_sum IS NOT NULL
                                          ORDER BY change_sum, facility_name LIMIT 1), false) AS worst
  FROM rolled AS r)"""


def _study(cutoff: str = "2018-02-07") -> str:
    day = _welch("attach_daily_weather", BASE, _treat(cutoff, "2018-02-22")).replace(
        "moments AS", "day_moments AS").replace("FROM moments", "FROM day_moments").replace(
        "stat AS", "day_stat AS").replace("FROM stat", "FROM day_stat").replace(
        "tested AS", "day_tested AS").replace("FROM tested", "FROM day_tested").replace(
        "with_p AS", "day_test AS")
    spell_a = "max_3_day <= 32 AND date BETWEEN DATE '2016-12-01' AND DATE '2017-02-22'"
    spell_b = "max_3_day <= 32 AND date BETWEEN DATE '2017-12-01' AND DATE '2018-02-22'"
    spell = _welch("cold_spell_flags", spell_a, spell_b).replace(
        "moments AS", "spell_moments AS").replace("FROM moments", "FROM spell_moments").replace(
        "stat AS", "spell_stat AS").replace("FROM stat", "FROM spell_stat").replace(
        "tested AS", "spell_tested AS").replace("FROM tested", "FROM spell_tested").replace(
        "with_p AS", "spell_test AS")
    return f"""WITH {_panel(cutoff)},
{_flags()},
{day},
{spell},
study AS (
  SELECT 'extreme_temp_test_32_all' AS test_name, * FROM ({_verdict_select('day_test')}) AS d
  UNION ALL
  SELECT 'rolling3_temp_test_32' AS test_name, * FROM ({_verdict_select('spell_test')}) AS s)"""


ROSTER_AS_OF_SQL = f"WITH {_roster('2018-02-07')}\nSELECT * FROM roster_as_of"

PRODUCTION_STAR_JOIN_SQL = f"WITH {_current_production()},\n{_star()}\nSELECT * FROM production_star_join"

WINTERIZED_PRODUCTION_SQL = f"WITH {_panel('2018-02-07')}\nSELECT * FROM winterized_production"

STATION_DAILY_CLEAN_SQL = f"WITH {_station()}\nSELECT * FROM station_daily_clean"

ATTACH_DAILY_WEATHER_SQL = f"WITH {_panel('2018-02-07')}\nSELECT * FROM attach_daily_weather"

DISTINCT_WELLS_SQL = f"""WITH {_panel('2018-02-07')}
SELECT d.well_id, n.well_name, n.api, d.n_days
FROM (SELECT well_id, count(*) AS n_days FROM winterized_production GROUP BY well_id) AS d
LEFT JOIN well_names AS n USING (well_id)"""

COLD_DAY_COHORTS_SQL = f"""WITH {_panel('2018-02-07')}
SELECT well_key, well_id, date,
       CASE WHEN date <= DATE '2017-03-31' THEN 'baseline' ELSE 'treatment' END AS cohort,
       gas, maximumdrybulbtemp
FROM attach_daily_weather
WHERE {BASE} OR {_treat('2018-02-07', '2018-02-22')}"""

COLD_COHORT_MOMENTS_SQL = f"""WITH cohorts AS ({COLD_DAY_COHORTS_SQL})
SELECT well_id, cohort, count(*) AS n_rows, count(gas) AS n_gas, avg(gas) AS mean_gas,
       var_samp(gas) AS var_gas
FROM cohorts GROUP BY well_id, cohort"""

COLD_DAY_TEST_SQL = f"""WITH {_panel('2018-02-07')},
{_welch('attach_daily_weather', BASE, _treat('2018-02-07', '2018-02-22'))}
{_verdict_select()}"""

COLD_SPELL_FLAGS_SQL = f"WITH {_panel('2018-02-07')},\n{_flags()}\nSELECT * FROM cold_spell_flags"

COLD_SPELL_TEST_SQL = f"""WITH {_panel('2018-02-07')},
{_flags()},
{_welch('cold_spell_flags',
        "max_3_day <= 32 AND date BETWEEN DATE '2016-12-01' AND DATE '2017-02-22'",
        "max_3_day <= 32 AND date BETWEEN DATE '2017-12-01' AND DATE '2018-02-22'")}
{_verdict_select()}"""

WELL_MONTHLY_GAS_SQL = f"WITH {_panel('2018-02-07')},\n{_decline()}\nSELECT * FROM well_monthly_gas"

DECLINE_CURVES_SQL = f"WITH {_panel('2018-02-07')},\n{_decline()}\nSELECT * FROM decline_curves"

DECLINE_CURVES_EARLY_CUTOFF_SQL = f"WITH {_panel('2018-01-01')},\n{_decline()}\nSELECT * FROM decline_curves"

WELL_DECAY_SQL = f"""WITH {_panel('2018-02-07')},
{_decline()}
SELECT p.well_key, p.well_id, p.date, p.gas, p.maximumdrybulbtemp, d.decay
FROM attach_daily_weather AS p LEFT JOIN well_decay_table AS d USING (well_id)"""

COLD_COHORT_MEANS_SQL = f"""WITH {_panel('2018-02-07')},
{_decline()},
{_impact_rows('2018-02-07', '2018-03-01')}
SELECT well_id, cohort, avg(gas) AS mean_gas FROM impact_rows GROUP BY well_id, cohort"""

FACILITY_IMPACT_SQL = f"""WITH {_panel('2018-02-07')},
{_decline()},
{_facility('2018-02-07', '2018-03-01')}
SELECT * FROM facility_impact"""

FACILITY_MAP_WELLS_SQL = f"""WITH {_panel('2018-02-07')},
{_decline()},
{_facility('2018-02-07', '2018-03-01')}
SELECT well_id, facility_name, latitude, longitude, decay, pre_gas, gas, change FROM changes"""

FACILITY_IMPACT_EARLY_CUTOFF_SQL = f"""WITH {_panel('2018-01-01')},
{_decline()},
{_facility('2018-01-01', '2018-03-01')}
SELECT * FROM facility_impact"""

FACILITY_CHANGE_RANGE_SQL = f"""WITH {_panel('2018-02-07')},
{_decline()},
{_facility('2018-02-07', '2018-03-01')},
r AS (SELECT min(change_sum) AS min_change, max(change_sum) AS max_change FROM facility_impact
      WHERE change_sum IS NOT NULL)
SELECT min_change, max_change, max_change - min_change AS range,
       abs(min_change / nullif(max_change - min_change, 0)) AS zero_position FROM r"""

WELL_IMPACT_SQL = f"""WITH {_panel('2018-02-07')},
{_decline()},
{_impact_rows('2018-02-07', '2018-02-22')}
SELECT well_id, pre_gas, gas, gas - pre_gas AS difference, coalesce(gas - pre_gas >= 0, false) AS increased,
       row_number() OVER (ORDER BY gas - pre_gas ASC NULLS LAST, well_id) - 1 AS position
FROM paired"""

WINTERIZATION_STUDY_SQL = f"""{_study()}
SELECT test_name, well_id, well_name, api, t, p_two_sided, p_value, significant FROM study"""

SIGNIFICANT_WELLS_SQL = f"""{_study()}
SELECT DISTINCT test_name, well_name FROM study WHERE p_two_sided <= 0.05"""

PRODUCTION_LOAD_UPSERT_SQL = f"WITH {_current_production()}\nSELECT * FROM current_production"
