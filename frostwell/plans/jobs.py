"""Jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

These bind the input tables to the analyses with the study's default
parameters.  Jobs that write tables write into fresh folders below the
session's work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.operators.aggregates import distinct_wells as _distinct_wells
from frostwell.operators.cleaning import roster_as_of as _roster_as_of
from frostwell.operators.joins import production_star_join as _star
from frostwell.operators.joins import well_history as _well_history
from frostwell.plans import cold_spells as cs
from frostwell.plans import day_types as dy
from frostwell.plans import field as fd
from frostwell.plans import fleet as fl
from frostwell.plans import local_weather as lw
from frostwell.plans import modeling as md
from frostwell.plans import sites as st
from frostwell.plans import winterization as wz
from frostwell.session import fresh_path, written
from frostwell.sources import sinks
from frostwell.sources.tables import Tables
from frostwell.streaming import production_upsert as up
from frostwell.streaming import site_days as sd


# --- winterization study -------------------------------------------------

def _station_daily(t: Tables) -> DataFrame:
    return wz.clean_station_daily(t.text("station_export"))


def _panel(t: Tables, p: wz.StudyPeriods = wz.DEFAULT) -> DataFrame:
    return wz.winterization_panel(t.well_daily, t.well_header, t.facility, t.well_roster,
                                  _station_daily(t), p)


def _freezing_panel(t: Tables, p: wz.StudyPeriods = wz.DEFAULT) -> DataFrame:
    return wz.freezing_panel(t.well_daily, t.well_header, t.facility, t.well_roster,
                             _station_daily(t), p)


def _panel_wells(t: Tables, p: wz.StudyPeriods = wz.DEFAULT) -> DataFrame:
    return wz.winterized_wells(t.well_daily, t.well_header, t.facility, t.well_roster, p)


def _shared_panel(t: Tables, p: wz.StudyPeriods = wz.DEFAULT) -> DataFrame:
    """The panel, materialized once for analyses that read it in several branches.

    Decay, cohort means and the two tests each start from the panel; without a
    cut every branch would repeat the fact-table scan, de-duplicating shuffle
    and dimension joins.  Writing it once as a table in the session's shared
    folder runs them once, survives the loss of an executor, and lets each
    branch read only its columns with its filters pushed into the scan.
    """
    panel = _panel(t, p)
    path = fresh_path(t.spark, "winterization_panel")
    panel.write.parquet(path)
    return t.spark.read.parquet(path)


def station_daily_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans the station export into typed daily summaries and writes the daily table."""
    t = Tables(spark, folder)
    return sinks.write_daily_table(_station_daily(t), fresh_path(spark, "station_daily"))


def roster_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Roster wells functioning by the study cutoff, with their earliest functioning date."""
    return _roster_as_of(Tables(spark, folder).well_roster, wz.DEFAULT.cutoff)


def production_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily production joined to wells and facilities of the study's business unit."""
    t = Tables(spark, folder)
    return _star(t.well_daily, t.well_header, t.facility, wz.DEFAULT.business_unit)


def winterized_production(spark: SparkSession, folder: str) -> DataFrame:
    """Full production history of roster wells functioning by the cutoff."""
    t = Tables(spark, folder)
    return wz.winterized_production(t.well_daily, t.well_header, t.facility, t.well_roster)


def distinct_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct wells of the winterization panel with name, number and day count."""
    t = Tables(spark, folder)
    prod = wz.winterized_production(t.well_daily, t.well_header, t.facility, t.well_roster)
    days = prod.groupBy("well_id").agg(F.count(F.lit(1)).alias("n_days"))
    names = _distinct_wells(t.well_header, "well_id", ("well_name", "api"), "well_key")
    return days.join(names, "well_id", "left").select("well_id", "well_name", "api", "n_days")


def attach_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The winterization panel: production rows with the day's station summary."""
    return _panel(Tables(spark, folder))


def cold_day_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Freezing-day panel rows labelled baseline or treatment."""
    return wz.cold_day_cohorts(_freezing_panel(Tables(spark, folder)))


def cold_cohort_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Moments of freezing-day gas per well and cohort."""
    return wz.cold_cohort_moments(_freezing_panel(Tables(spark, folder)))


def cold_day_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per-well Welch test of freezing-day gas, before winterization against after."""
    t = Tables(spark, folder)
    return wz.cold_day_test(_freezing_panel(t), t.well_header, panel_wells=_panel_wells(t))


def cold_spell_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 3- and 5-row maxima of the daily high per well."""
    return wz.cold_spell_flags(_panel(Tables(spark, folder)))


def cold_spell_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per-well Welch test of gas on days ending a three-day freezing spell."""
    t = Tables(spark, folder)
    return wz.cold_spell_test(_panel(t), t.well_header, panel_wells=_panel_wells(t))


def well_monthly_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily gas per well and month over producing days."""
    return wz.well_monthly_gas(_panel(Tables(spark, folder)))


def decline_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Per well and month: actual mean gas and the fitted logarithmic decline curve."""
    return wz.decline_curves(wz.well_monthly_gas(_panel(Tables(spark, folder))))


def well_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with each well's mean monthly decline of its fitted curve."""
    return wz.well_decay(_shared_panel(Tables(spark, folder)))


def decline_curves_early_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Decline curves of the wells on the roster as of the earlier cutoff (2018-01-01)."""
    p = wz.EARLY
    return wz.decline_curves(wz.well_monthly_gas(_panel(Tables(spark, folder), p), p))


def cold_cohort_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean freezing-day gas per well and cohort, for the impact comparisons."""
    return wz.cold_cohort_means(_shared_panel(Tables(spark, folder)))


def facility_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility summed decline-adjusted freezing-day change, worst flagged."""
    return wz.facility_impact(_shared_panel(Tables(spark, folder)))


def facility_map_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Per-well rows behind the facility map: location, decay, cohort means, change."""
    return wz.facility_map_wells(_shared_panel(Tables(spark, folder)))


def facility_impact_early_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The facility impact with every input built for the earlier roster cutoff."""
    p = wz.EARLY
    return wz.facility_impact(_shared_panel(Tables(spark, folder), p), p)


def facility_change_range(spark: SparkSession, folder: str) -> DataFrame:
    """Range of facility changes and where zero falls in it."""
    return wz.facility_change_range(wz.facility_impact(_shared_panel(Tables(spark, folder))))


def well_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Wells ranked by unadjusted change in mean freezing-day gas."""
    return wz.well_impact(_shared_panel(Tables(spark, folder)))


def _study_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both tests for every panel well, written once so reports reuse the result."""
    t = Tables(spark, folder)
    tests = wz.study_tests(_shared_panel(t), t.well_header)
    path = fresh_path(spark, "winterization_tests")
    tests.write.parquet(path)
    return spark.read.parquet(path)


def winterization_study(spark: SparkSession, folder: str) -> DataFrame:
    """Runs both tests, writes the text reports and the significant well names."""
    tests = _study_table(spark, folder)
    sinks.write_test_reports(wz.test_report_records(tests), fresh_path(spark, "reports"), "append")
    sinks.write_significant_wells(wz.significant_wells(tests), fresh_path(spark, "significant"))
    return tests.select(*wz.STUDY_OUTPUT)


def test_report_text(spark: SparkSession, folder: str, reports: str | None = None, mode: str = "append") -> DataFrame:
    """Per-well text records of both tests, written one folder per test name.

    ``reports`` is the report folder, a new one if not given; ``mode`` appends to
    each test's report there or resets it.
    """
    records = wz.test_report_records(_study_table(spark, folder))
    sinks.write_test_reports(records, reports or fresh_path(spark, "reports"), mode)
    return records


def significant_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Names of wells whose test is significant in either direction, per test."""
    names = wz.significant_wells(_study_table(spark, folder))
    path = fresh_path(spark, "significant")
    sinks.write_significant_wells(names, path)
    return names


def winterization_discoveries(spark: SparkSession, folder: str) -> DataFrame:
    """The study's tests, corrected for the number of wells tested."""
    return fl.winterization_discoveries(_study_table(spark, folder))


def _fleet(t: Tables) -> tuple[DataFrame, ...]:
    return t.well_daily, t.well_header, t.facility, t.well_roster, _station_daily(t)


def winterization_control_study(spark: SparkSession, folder: str) -> DataFrame:
    """Freezing-day change of winterized wells against that of wells not yet winterized."""
    return fl.control_study(*_fleet(Tables(spark, folder)))


def winterization_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Wells off the roster, ranked by the gas they lose on freezing days."""
    return fl.winterization_candidates(*_fleet(Tables(spark, folder)))


def winterization_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Freezing-day gas that winterization saved, per well since its own start."""
    return fl.winterization_savings(*_fleet(Tables(spark, folder)))


def roster_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster well: tested by the study, or the first reason why not."""
    t = Tables(spark, folder)
    production = wz.winterized_production(t.well_daily, t.well_header, t.facility, t.well_roster)
    return fl.roster_reconciliation(production, cold_day_test(spark, folder), t.well_header, t.facility, t.well_roster)


# --- field daily series --------------------------------------------------

def _daily(t: Tables) -> DataFrame:
    return fd.field_daily_table(t.field_volumes, t.field_weather_daily)


def _features(t: Tables) -> DataFrame:
    return fd.field_feature_table(_daily(t))


def daily_weather_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Field daily weather with sentinels resolved and every measure numeric."""
    return fd.daily_weather_typed(Tables(spark, folder).field_weather_daily)


def field_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """Field daily gas joined to daily weather, day-numbered and gap-filled."""
    return _daily(Tables(spark, folder))


def field_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the field feature table, writes it as a headered CSV folder, reads it back."""
    path = fresh_path(spark, "field_features")
    sinks.write_feature_table(_features(Tables(spark, folder)), path)
    return sinks.read_feature_table(spark, path)


def production_series(spark: SparkSession, folder: str) -> DataFrame:
    """Winter daily field production."""
    return fd.production_series(_features(Tables(spark, folder)))


def temperature_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Winter day-to-day temperature change against production change, with fitted line."""
    return fd.temperature_change_effect(_features(Tables(spark, folder)))


def temperature_level_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Winter mean temperature against production, with fitted line."""
    return fd.temperature_level_effect(_features(Tables(spark, folder)))


def winter_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise correlation of the numeric field features in December-March."""
    return fd.winter_correlation(_features(Tables(spark, folder)))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Winter z-scores of production, temperatures, dew points and trend."""
    return fd.standardized_features(_features(Tables(spark, folder)))


def feature_scatter_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Binned joint counts of the scatter-matrix column pairs."""
    return fd.feature_scatter_bins(_features(Tables(spark, folder)))


def feature_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of each scatter-matrix column on an even grid."""
    return fd.feature_density(_features(Tables(spark, folder)))


def temperature_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperatures with five-row rolling minimum high and mean temperature."""
    return fd.temperature_windows(Tables(spark, folder).field_weather_daily)


# --- production models ---------------------------------------------------

def _model_rows(t: Tables, materialize: bool = False) -> DataFrame:
    rows = md.production_model_features(_features(t))
    if materialize:
        # The fits read these rows several times; a table written once in the
        # session's shared folder runs the feature windows once.
        path = fresh_path(t.spark, "model_rows")
        rows.write.parquet(path)
        rows = t.spark.read.parquet(path)
    return rows


def production_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Label and 16 weather predictors of field production."""
    return _model_rows(Tables(spark, folder))


def model_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded split of the model rows into training and held-out rows."""
    return md.model_holdout_split(_model_rows(Tables(spark, folder)))


def production_model_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Linear model coefficients; the held-out R² is written to a score table."""
    coefficients, holdout = md.production_model_linear(spark, _model_rows(Tables(spark, folder), True))
    holdout.write.parquet(fresh_path(spark, "linear_holdout_score"))
    return coefficients


def linear_model_holdout_score(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out R² of the linear model fitted on the training days: ``model, n_test, r2``."""
    _, holdout = md.production_model_linear(spark, _model_rows(Tables(spark, folder), True))
    return holdout


def production_model_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest model of production, scored on held-out rows."""
    return md.production_model_forest(spark, _model_rows(Tables(spark, folder), True))


def production_model_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Linear model R² on five contiguous folds."""
    return md.production_model_kfold(_model_rows(Tables(spark, folder), True))


# --- site weather --------------------------------------------------------

def _history(t: Tables) -> DataFrame:
    return _well_history(t.well_daily, t.well_header, t.site_wells)


def _linked_hourly(t: Tables) -> DataFrame:
    return st.link_hourly_weather(t.site_weather, t.site_wells, _history(t))


def _shared_linked_hourly(t: Tables) -> DataFrame:
    """The readings and production that the site comparisons use, written once
    for their several branches (column emptiness per well, complete rows,
    moments)."""
    rows = st.comparison_rows(_linked_hourly(t))
    return written(rows.select("api", "observed_at", "date", *st.SITE_CORRELATION_MEASURES), "linked_hourly")


def site_weather_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all site weather in one pass and writes it partitioned by site."""
    path = fresh_path(spark, "site_weather")
    t = Tables(spark, folder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sinks.write_site_weather(st.site_weather_linked(t.site_weather, t.site_wells, range_partitions=parts),
                             path)
    return sinks.read_site_weather(spark, path)


def empty_site_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Measures that are missing in every reading of a site."""
    return st.empty_site_columns(Tables(spark, folder).site_weather)


def well_history(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily production of the wells that have a weather site."""
    return _history(Tables(spark, folder))


def link_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly site readings paired with the same day's production of the site's well."""
    return _linked_hourly(Tables(spark, folder))


def site_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-well correlation of production and hourly weather over complete rows."""
    return st.site_correlation(_shared_linked_hourly(Tables(spark, folder)))


def site_standardized_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per-well z-scores of the measures used for the site correlation."""
    return st.site_standardized_measures(_shared_linked_hourly(Tables(spark, folder)))


def _year_over_year(t: Tables) -> DataFrame:
    """The test on hourly-linked rows, from each site-day's production and its number of readings."""
    days = st.site_days(t.site_weather, t.site_wells)
    return st.year_over_year_test(_history(t).join(days, ["api", "date"]), weight="n_readings")


def year_over_year_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per-well autumn-to-autumn gas test on the hourly-linked rows."""
    return _year_over_year(Tables(spark, folder))


def year_over_year_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text record of each site well's year-over-year gas test, appended to the test's report."""
    tests_path = fresh_path(spark, "year_over_year_tests")
    _year_over_year(Tables(spark, folder)).write.parquet(tests_path)
    records = st.year_over_year_report(spark.read.parquet(tests_path))
    sinks.write_test_reports(records, fresh_path(spark, "reports"), "append")
    return records


def year_over_year_test_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The same test on daily production rows."""
    return st.year_over_year_test(_history(Tables(spark, folder)))


# --- weather at every well -----------------------------------------------

def local_weather_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Production of every well with the daily weather of its nearest site."""
    t = Tables(spark, folder)
    return lw.local_weather_panel(t.well_daily, t.well_header, t.site_weather)


def winter_output_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual monthly gas of every well since October 2017."""
    t = Tables(spark, folder)
    return lw.winter_output_forecast(lw.local_weather_panel(t.well_daily, t.well_header, t.site_weather))


def temperature_lag_response(spark: SparkSession, folder: str) -> DataFrame:
    """How each well's winter gas follows changes of temperature, from the same day to a week later."""
    t = Tables(spark, folder)
    return lw.temperature_lag_response(t.well_daily, t.well_header, t.site_weather)


def weather_day_types(spark: SparkSession, folder: str) -> DataFrame:
    """Days at the weather sites, sorted into four types of weather, with the gas of each site's well."""
    t = Tables(spark, folder)
    return dy.weather_day_types(t.site_weather, t.site_wells, _history(t))


def cold_spell_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Gas lost in every cold spell, and the days each well took to recover."""
    t = Tables(spark, folder)
    production = _star(t.well_daily, t.well_header, t.facility, wz.DEFAULT.business_unit)
    return cs.cold_spell_recovery(production, fl.freezing_dates(_station_daily(t)))


# --- tables kept up to date by streams -----------------------------------

def production_load_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the production loads through the keyed merge and returns the merged table."""
    table = fresh_path(spark, "production_current")
    source = f"{folder.rstrip('/')}/well_daily.parquet"
    up.start_upsert(spark, source, table, fresh_path(spark, "upsert_checkpoint")).awaitTermination()
    return up.read_current(spark, table)


def site_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the site readings into the stored daily weather and returns it."""
    table = fresh_path(spark, "site_days")
    source = f"{folder.rstrip('/')}/site_weather.parquet"
    sd.start_site_days(spark, source, table, fresh_path(spark, "site_days_checkpoint")).awaitTermination()
    return sd.read_site_days(spark, table)
