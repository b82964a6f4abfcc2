"""Winterization study: did winterized wells produce differently on freezing days?

Plan shape: the roster and dimensions are filtered first and semi-join the
production fact before its de-duplicating aggregate; the station's daily
summaries join on the day; every per-well statistic is one grouped aggregate
(shuffle by well with map-side partial aggregation), and per-well windows
are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.functions.dates import as_date, in_period
from frostwell.functions.text import decimal_or_null, format_number, strip_trailing
from frostwell.operators.aggregates import change_range, distinct_wells, facility_rollup, monthly_mean
from frostwell.operators.cleaning import (
    daily_summary_rows, key_filter, normalize_headers, producing_days, roster_as_of,
)
from frostwell.operators.joins import attach_daily_weather, production_star_join, star_wells
from frostwell.operators.ordering import flag_minimum, rank_changes
from frostwell.operators.sets import union_results
from frostwell.operators.stats import fit_decline_curve, significance_verdict, welch_test
from frostwell.operators.windows import relative_decay, rolling_max
from frostwell.sources.files import csv_scan_strings

# Daily summary measures, named without the ``daily`` prefix, in output order.

STATION_DAILY_MEASURES = [
    "maximumdrybulbtemp", "minimumdrybulbtemp", "averagedrybulbtemp", "deptfromnormalaveragetemp",
    "heatingdegreedays", "coolingdegreedays", "precip", "snowfall", "peakwindspeed",
    "peakwinddirection",
]
# Measures whose values may carry a trailing ``s`` (suspect) flag.
STATION_FLAGGED = [
    "averagedrybulbtemp", "maximumdrybulbtemp", "deptfromnormalaveragetemp", "heatingdegreedays",
    "precip", "peakwindspeed", "peakwinddirection",
]

TEST_OUTPUT = ["well_id", "well_name", "api", "n_baseline", "n_treatment", "t", "t_cal", "dof",
               "p_two_sided", "p_value", "significant"]

# Report names of the two tests.
COLD_DAY_TEST_NAME = "extreme_temp_test_32_all"
COLD_SPELL_TEST_NAME = "rolling3_temp_test_32"


@dataclass(frozen=True)
class StudyPeriods:
    """Dates and thresholds of the study; every period is inclusive."""

    cutoff: dt.date = dt.date(2018, 2, 7)
    business_unit: str = "Upland"
    threshold: float = 32.0
    temp_col: str = "maximumdrybulbtemp"
    baseline_end: dt.date = dt.date(2017, 3, 31)
    treatment_end: dt.date = dt.date(2018, 2, 22)
    impact_treatment_end: dt.date = dt.date(2018, 3, 1)
    spell_days: int = 3
    spell_baseline: tuple[dt.date, dt.date] = (dt.date(2016, 12, 1), dt.date(2017, 2, 22))
    spell_treatment: tuple[dt.date, dt.date] = (dt.date(2017, 12, 1), dt.date(2018, 2, 22))
    origin: str = "2015-01"
    nulls: str = "propagate"


DEFAULT = StudyPeriods()
EARLY = StudyPeriods(cutoff=dt.date(2018, 1, 1))


def clean_station_daily(raw: DataFrame, flagged=STATION_FLAGGED, trace_precip: float | None = None,
                        fill_departure: float | None = None) -> DataFrame:
    """Typed daily summaries from a mixed hourly/daily/monthly station export.

    Keeps rows with no hourly temperature and a daily average (judged on the
    raw text), strips trailing ``s`` flags from the flagged measures, and
    reads every measure as a plain decimal (``T``, ``M`` and leftover flags
    become null).  ``trace_precip`` is what trace precipitation (``T``) counts
    as; ``fill_departure`` fills a missing departure from normal, but not an
    unreadable one.  One row per summary record; a day with two summaries keeps both.
    """
    df = normalize_headers(raw)
    df = daily_summary_rows(df, "hourlydrybulbtempf", "dailyaveragedrybulbtemp")
    df = df.toDF(*[c.replace("daily", "") for c in df.columns])
    typed = {}
    for c in STATION_DAILY_MEASURES:
        v = F.col(c)
        if c in flagged:
            v = strip_trailing(v, "s")
        typed[c] = decimal_or_null(v)
    if trace_precip is not None:
        is_trace = F.trim(strip_trailing(F.trim("precip"), "s")) == "T"
        typed["precip"] = F.when(is_trace, F.lit(float(trace_precip))).otherwise(typed["precip"])
    if fill_departure is not None:
        c = "deptfromnormalaveragetemp"
        typed[c] = F.when(F.col(c).isNull(), F.lit(float(fill_departure))).otherwise(typed[c])
    day = F.to_date(F.to_timestamp_ntz(F.trim(F.col("date")), F.lit("yyyy-MM-dd HH:mm")))
    return df.select(day.alias("date"), *[typed[c].alias(c) for c in STATION_DAILY_MEASURES])


def load_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed daily summaries from the station's text export; trace precipitation and a missing departure are 0."""
    return clean_station_daily(csv_scan_strings(spark, path, multiline=True), trace_precip=0.0, fill_departure=0.0)


def winterized_production(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame,
                          roster: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """Full current production history of roster wells functioning by the cutoff."""
    return production_star_join(well_daily, wells, facilities, p.business_unit,
                                apis=roster_as_of(roster, p.cutoff))


def winterized_wells(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame,
                     roster: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """``well_id`` of every well in the winterized production, from the fact's key column."""
    return star_wells(well_daily, wells, facilities, p.business_unit,
                      apis=roster_as_of(roster, p.cutoff))


def winterization_panel(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame,
                        roster: DataFrame, station_daily: DataFrame,
                        p: StudyPeriods = DEFAULT) -> DataFrame:
    """Winterized production with each day's station summary attached."""
    return attach_daily_weather(winterized_production(well_daily, wells, facilities, roster, p),
                                station_daily)


def freezing_panel(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame,
                   roster: DataFrame, station_daily: DataFrame,
                   p: StudyPeriods = DEFAULT) -> DataFrame:
    """The panel's rows on days with a freezing summary.

    The date is part of the production de-duplication key, so other days
    leave before that shuffle.  A day with two summaries keeps both rows.
    """
    days = station_daily.where(_cold(p)).select("date")
    return winterization_panel(well_daily.join(days, "date", "left_semi"), wells, facilities,
                               roster, station_daily, p)


def _cold(p: StudyPeriods) -> Column:
    return F.col(p.temp_col) <= F.lit(p.threshold)


def _cohort_conditions(p: StudyPeriods, treatment_end=None) -> tuple[Column, Column]:
    end = treatment_end if treatment_end is not None else p.treatment_end
    return (_cold(p) & in_period("date", None, p.baseline_end),
            _cold(p) & in_period("date", p.cutoff, end))


def label_cohorts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Adds ``cohort``; a row matching several periods appears once per period."""
    labels = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in conditions.items()])
    return df.withColumn("cohort", F.explode(F.filter(labels, lambda x: x.isNotNull())))


def cold_day_cohorts(panel: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """Freezing-day rows of each well labelled ``baseline`` or ``treatment``.

    Only rows inside a period are kept, so the panel is cut at the last
    period day first, a bound that reaches the production scan.
    """
    a, b = _cohort_conditions(p)
    rows = panel.where(F.col("date") <= as_date(max(p.baseline_end, p.treatment_end)))
    return label_cohorts(rows, {"baseline": a, "treatment": b}).select(
        "well_key", "well_id", "date", "cohort", "gas", p.temp_col)


def cold_cohort_moments(panel: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """Row count, non-null count, mean and sample variance of freezing-day gas per cohort."""
    from frostwell.operators.aggregates import cohort_moments

    return cohort_moments(cold_day_cohorts(panel, p), ["well_id"], "gas")


def _finish_test(tests: DataFrame, wells: DataFrame) -> DataFrame:
    names = distinct_wells(wells, "well_id", ("well_name", "api"), "well_key")
    return significance_verdict(tests.join(names, "well_id", "left")).select(*TEST_OUTPUT)


def _through(panel: DataFrame, last, panel_wells: DataFrame | None) -> DataFrame:
    """The panel up to ``last`` when the panel's well list is given, else the whole panel.

    The bound is a filter on a grouping key of the production de-duplication,
    so it reaches the fact scan; later rows belong to no period of the test.
    """
    return panel if panel_wells is None else panel.where(F.col("date") <= as_date(last))


def _every_well(tests: DataFrame, panel_wells: DataFrame | None) -> DataFrame:
    """Gives wells with no row in any period their row back: zero counts, null statistics."""
    if panel_wells is None:
        return tests
    return (panel_wells.join(tests, "well_id", "left")
            .fillna(0, subset=["n_baseline", "n_treatment"]))


def cold_day_test(panel: DataFrame, wells: DataFrame, p: StudyPeriods = DEFAULT,
                  panel_wells: DataFrame | None = None) -> DataFrame:
    """Per well, Welch test of freezing-day gas before winterization against after the cutoff.

    With ``panel_wells`` (the panel's ``well_id`` list, e.g. from
    :func:`winterized_wells`) only rows up to the treatment end are read.
    """
    a, b = _cohort_conditions(p)
    rows = _through(panel, max(p.baseline_end, p.treatment_end), panel_wells)
    tests = _every_well(welch_test(rows, ["well_id"], "gas", a, b, p.nulls), panel_wells)
    return _finish_test(tests, wells)


def cold_spell_flags(panel: DataFrame, p: StudyPeriods = DEFAULT, sizes=(3, 5)) -> DataFrame:
    """Trailing 3- and 5-row maxima of the daily high within each well's rows.

    Rows are ordered by date, then by the high (nulls first) so that a day
    with two summaries has a fixed order.  The windows count rows, not days.
    """
    order = [F.col("date").asc(), F.col(p.temp_col).asc_nulls_first()]
    flagged = rolling_max(panel, p.temp_col, sizes, keys=["well_key"], order=order)
    return flagged.select("well_key", "well_id", "date", "gas", p.temp_col,
                          *[f"max_{n}_day" for n in sizes])


def cold_spell_test(panel: DataFrame, wells: DataFrame, p: StudyPeriods = DEFAULT,
                    panel_wells: DataFrame | None = None) -> DataFrame:
    """Per well, Welch test of gas on days ending a freezing spell, one winter against the next.

    The rolling maxima are taken over the panel before the period filter, so
    a spell can start before its period.  They look only backwards, so with
    ``panel_wells`` the rows after the last period are cut first.
    """
    col = f"max_{p.spell_days}_day"
    last = max(p.spell_baseline[1], p.spell_treatment[1])
    flags = cold_spell_flags(_through(panel, last, panel_wells), p, sizes=(p.spell_days,))
    spell = F.col(col) <= F.lit(p.threshold)
    a = spell & in_period("date", *p.spell_baseline)
    b = spell & in_period("date", *p.spell_treatment)
    tests = _every_well(welch_test(flags, ["well_id"], "gas", a, b, p.nulls), panel_wells)
    return _finish_test(tests, wells)


def well_monthly_gas(panel: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """Mean daily gas per well and calendar month over producing (non-zero) days."""
    return monthly_mean(producing_days(panel, "gas"), ["well_id"], "gas", "date", p.origin)


def decline_curves(monthly: DataFrame) -> DataFrame:
    """Per well, the logarithmic decline curve fitted to its monthly means."""
    return fit_decline_curve(monthly, ["well_id"]).select(
        "well_id", "month", "month_index", "mean_gas", "fitted", "slope", "intercept")


def decay_by_well(curves: DataFrame) -> DataFrame:
    """Mean month-to-month relative decline of each well's fitted curve."""
    steps = relative_decay(curves, "fitted", "step", keys=["well_id"], order=["month"])
    return steps.groupBy("well_id").agg(F.avg("step").alias("decay"))


def well_decay_table(panel: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """One row per well with its decay (wells without a curve are absent)."""
    return decay_by_well(decline_curves(well_monthly_gas(panel, p)))


def well_decay(panel: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """The panel rows with their well's decay (null when the well has no curve)."""
    rows = panel.select("well_key", "well_id", "date", "gas", p.temp_col)
    return rows.join(well_decay_table(panel, p), "well_id", "left").select(
        "well_key", "well_id", "date", "gas", p.temp_col, "decay")


def _impact_rows(panel: DataFrame, p: StudyPeriods, treatment_end) -> DataFrame:
    rows = panel.join(well_decay_table(panel, p), "well_id", "left")
    rows = rows.where(_cold(p)).na.drop(
        subset=["well_name", "facility_name", "latitude", "longitude", "decay"])
    a = in_period("date", None, p.baseline_end)
    b = in_period("date", p.cutoff, treatment_end)
    return label_cohorts(rows, {"baseline": a, "treatment": b})


def cold_cohort_means(panel: DataFrame, p: StudyPeriods = DEFAULT, treatment_end=None) -> DataFrame:
    """Mean freezing-day gas per well before winterization and after the cutoff.

    Rows with a missing name, facility, location or decay are left out, as
    the facility and well comparisons need all of them.
    """
    end = treatment_end if treatment_end is not None else p.impact_treatment_end
    return (_impact_rows(panel, p, end).groupBy("well_id", "cohort")
            .agg(F.avg("gas").alias("mean_gas")))


def _paired_wells(panel: DataFrame, p: StudyPeriods, treatment_end) -> DataFrame:
    rows = _impact_rows(panel, p, treatment_end)
    is_a, is_b = F.col("cohort") == "baseline", F.col("cohort") == "treatment"
    attrs = F.min_by(F.struct("facility_name", "latitude", "longitude", "decay"), F.col("well_key"))
    per_well = rows.groupBy("well_id").agg(
        F.count_if(is_a).alias("_na"), F.count_if(is_b).alias("_nb"),
        F.avg(F.when(is_a, F.col("gas"))).alias("pre_gas"),
        F.avg(F.when(is_b, F.col("gas"))).alias("gas"),
        attrs.alias("_attrs"),
    )
    return per_well.where((F.col("_na") > 0) & (F.col("_nb") > 0)).select(
        "well_id", "pre_gas", "gas", *[F.col(f"_attrs.{c}").alias(c) for c in
                                       ("facility_name", "latitude", "longitude", "decay")])


def facility_map_wells(panel: DataFrame, p: StudyPeriods = DEFAULT, treatment_end=None) -> DataFrame:
    """Per well behind the facility map: facility, location, decay, cohort means and change.

    With ``d = max(decay, 0)`` the change is ``(gas * (1 + d) - pre) / pre``,
    null for a zero or missing baseline.  Only wells with both cohorts.
    """
    end = treatment_end if treatment_end is not None else p.impact_treatment_end
    wells = _paired_wells(panel, p, end)
    d = F.when(F.col("decay") < 0, F.lit(0.0)).otherwise(F.col("decay"))
    change = F.try_divide(F.col("gas") * (F.lit(1.0) + d) - F.col("pre_gas"), F.col("pre_gas"))
    return wells.select("well_id", "facility_name", "latitude", "longitude", "decay", "pre_gas",
                        "gas", change.alias("change"))


def facility_impact(panel: DataFrame, p: StudyPeriods = DEFAULT, treatment_end=None,
                    exclude=()) -> DataFrame:
    """Per facility: mean location, summed decline-adjusted freezing-day change, worst flag.

    Per well, with ``d = max(decay, 0)``: ``(gas * (1 + d) - pre) / pre``
    (null for a zero or missing baseline).  Facilities sharing a name merge.
    """
    changes = key_filter(facility_map_wells(panel, p, treatment_end), "facility_name",
                         exclude=list(exclude))
    rolled = facility_rollup(changes)
    return flag_minimum(rolled, "change_sum", "facility_name").select(
        "facility_name", "latitude", "longitude", "change_sum", "n_wells", "worst")


def facility_change_range(impact: DataFrame) -> DataFrame:
    """Range of the facilities' summed changes and the position of zero in it."""
    return change_range(impact, "change_sum")


def well_impact(panel: DataFrame, p: StudyPeriods = DEFAULT, treatment_end=None) -> DataFrame:
    """Wells ranked by the unadjusted change in mean freezing-day gas."""
    end = treatment_end if treatment_end is not None else p.treatment_end
    wells = _paired_wells(panel, p, end)
    diff = F.col("gas") - F.col("pre_gas")
    out = wells.select("well_id", "pre_gas", "gas", diff.alias("difference"),
                       F.coalesce(diff >= 0, F.lit(False)).alias("increased"))
    return rank_changes(out, "difference", ["well_id"], "position")


def study_tests(panel: DataFrame, wells: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """Both tests' full rows (with ``t_cal``), labelled with their report names."""
    day = cold_day_test(panel, wells, p).withColumn("test_name", F.lit(COLD_DAY_TEST_NAME))
    spell = cold_spell_test(panel, wells, p).withColumn(
        "test_name", F.lit(COLD_SPELL_TEST_NAME))
    return union_results(day, spell)


STUDY_OUTPUT = ["test_name", "well_id", "well_name", "api", "t", "p_two_sided", "p_value", "significant"]


def test_report_records(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One text record per well and test: the well, t, two-sided p, hand-computed t.

    Four lines, then ``Significant p-value!`` when p is at most ``alpha``,
    then two line ends: one blank line after the verdict, two without it.
    Null numbers print as ``nan``.
    """
    sig = F.coalesce(F.col("p_two_sided") <= F.lit(alpha), F.lit(False))
    record = F.concat(
        F.lit("Results for WellFlac: "), F.col("well_id").cast("string"), F.lit(" ("),
        F.coalesce(F.col("well_name"), F.lit("nan")), F.lit(")\n"),
        F.lit("Resulting t-value: "), format_number("t"), F.lit("\n"),
        F.lit("and p-value: "), format_number("p_two_sided"), F.lit("\n"),
        F.lit("and calculated t: "), format_number("t_cal"), F.lit("\n"),
        F.when(sig, F.lit("Significant p-value!")).otherwise(F.lit("")),
        F.lit("\n\n"),
    )
    return tests.select("test_name", "well_id", record.alias("record"))


def significant_wells(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Every distinct name of a well whose test is significant in either direction."""
    return (tests.where(F.col("p_two_sided") <= F.lit(alpha))
            .select("test_name", "well_name").distinct())


__all__ = [n for n in dir() if not n.startswith("_")] + ["as_date"]
