"""Winterization across the fleet: which wells to believe, to compare with, to account for and to do next.

Every analysis starts from production that is cut to its wells and days before the
de-duplicating shuffle, and sums it per well and month in one pass; curves and comparisons then
work on these small sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostwell.functions.dates import in_period, month_index
from frostwell.functions.text import normalize_api
from frostwell.operators.cleaning import roster_as_of
from frostwell.operators.joins import production_star_join, unit_wells
from frostwell.operators.ordering import false_discovery_rates, rank_changes
from frostwell.operators.stats import decline_coefficients, welch_test
from frostwell.plans.winterization import DEFAULT, StudyPeriods, winterized_production
from frostwell.session import written

DISCOVERY_RATE = 0.05


def freezing_dates(station_daily: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """The distinct days with a freezing summary."""
    return station_daily.where(F.col(p.temp_col) <= p.threshold).select("date").distinct()


def winterization_discoveries(tests: DataFrame, rate: float = DISCOVERY_RATE) -> DataFrame:
    """The study's tests with each p-value adjusted for the number of wells tested, and whether it is a discovery at ``rate``."""
    found = false_discovery_rates(tests.select("test_name", "well_id", "t", "p_two_sided"), "test_name", "p_two_sided")
    return found.withColumn("discovered", F.coalesce(F.col("q_value") <= rate, F.lit(False)))


def control_study(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame, roster: DataFrame,
                  station_daily: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """Change of freezing-day gas of winterized wells beside that of wells not yet winterized.

    A well counts as winterized if it functioned by the cutoff, and as a control if it did not by
    the end of the treatment period.  ``t`` tests the winterized wells' changes against the controls' and is positive
    when winterized wells did better; it and ``p_two_sided`` are the same on every row.
    """
    before, after = in_period("date", None, p.baseline_end), in_period("date", p.cutoff, p.treatment_end)
    days = freezing_dates(station_daily, p).where(before | after)
    rows = production_star_join(well_daily.join(days, "date", "left_semi"), wells, facilities, p.business_unit)
    means = rows.groupBy("well_key", "well_id", "api").agg(
        F.avg(F.when(before, F.col("gas"))).alias("pre_gas"), F.avg(F.when(after, F.col("gas"))).alias("gas"))
    early = roster_as_of(roster, p.cutoff).select("api", F.lit(True).alias("_early"))
    late = roster_as_of(roster, p.treatment_end).select("api", F.lit(True).alias("_late"))
    winterized = F.when(F.col("_early"), True).when(F.col("_late").isNull(), False)
    changes = (means.where("pre_gas <> 0 and gas is not null").join(early, "api", "left").join(late, "api", "left")
               .select("well_key", "well_id", winterized.alias("winterized"), "pre_gas", "gas",
                       ((F.col("gas") - F.col("pre_gas")) / F.col("pre_gas")).alias("change"))
               .where("winterized is not null"))
    changes = written(changes, "well-changes")
    control = changes.where("not winterized").agg(F.avg("change")).first()[0]
    test = welch_test(changes, [], "change", F.col("winterized"), ~F.col("winterized")).first()

    def number(value: float | None) -> Column:
        return F.lit(value).cast("double")

    return changes.select("*", number(control).alias("control_change"), (F.col("change") - number(control)).alias("adjusted_change"),
                          number(test["t"]).alias("t"), number(test["p_two_sided"]).alias("p_two_sided"))


def _monthly_sums(rows: DataFrame, days: DataFrame, fitted: Column, periods: dict[str, Column], p: StudyPeriods) -> DataFrame:
    """Per well: the decline curve ``a``, ``b`` over the ``fitted`` rows, and for each period its freezing days.

    A period gives ``n_<name>``, ``gas_<name>`` (their gas) and ``curve_<name>`` (the curve summed over them).  Rows have
    ``well_key``, ``date`` and ``gas``; those without gas or in or before the origin month are left out.
    """
    m = F.col("m")
    cold = days.select("date", F.lit(True).alias("_cold"))
    rows = rows.withColumn("m", month_index("date", p.origin)).where("gas is not null and m > 0").join(cold, "date", "left")
    sums = []
    for name, inside in periods.items():
        own = F.col("_cold") & inside
        sums += [F.count_if(own).alias(f"n_{name}"), F.sum(F.when(own, F.col("gas"))).alias(f"gas_{name}")]
    months = rows.groupBy("well_key", "m").agg(F.avg(F.when(fitted & (F.col("gas") != 0), F.col("gas"))).alias("mean_gas"), *sums)
    a, b = decline_coefficients(m, F.col("mean_gas"))
    totals = [F.sum(f"{kind}_{name}").alias(f"{kind}_{name}") for name in periods for kind in ("n", "gas")]
    logs = [F.sum(F.col(f"n_{name}") * F.ln(m)).alias(f"_log_{name}") for name in periods]
    found = months.groupBy("well_key").agg(a.alias("a"), b.alias("b"), *totals, *logs).where("a is not null")
    return found.withColumns({f"curve_{name}": F.col("a") * F.col(f"n_{name}") + F.col("b") * F.col(f"_log_{name}") for name in periods})


def winterization_candidates(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame, roster: DataFrame,
                             station_daily: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """Wells on no roster row, ranked by the gas that freezing days take from what their decline curve promises."""
    listed = roster.select(normalize_api("api").alias("api")).distinct()
    others = wells.join(listed, "api", "left_anti")
    rows = production_star_join(well_daily, others, facilities, p.business_unit).select("well_key", "date", "gas")
    found = _monthly_sums(rows, freezing_dates(station_daily, p), F.lit(True), {"cold": F.lit(True)}, p).where("n_cold > 0")
    names = unit_wells(others, facilities, p.business_unit).select("well_key", "well_id", "well_name", "facility_name")
    lost = found.join(names, "well_key").select(
        "well_key", "well_id", "well_name", "facility_name", F.col("n_cold").alias("n_days"), F.col("curve_cold").alias("expected_gas"),
        F.col("gas_cold").alias("actual_gas"), (F.col("curve_cold") - F.col("gas_cold")).alias("lost_gas"))
    ranked = rank_changes(lost.withColumn("_gained", -F.col("lost_gas")), "_gained", ["well_key"])
    return ranked.drop("_gained")


def winterization_savings(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame, roster: DataFrame,
                          station_daily: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """Per winterized well, freezing-day gas since its own start against what it would have given as before.

    The decline curve is fitted on the days before the start.  ``kept_share`` is the part of the curve that the well gave on
    freezing days then; the same part of the curve since the start is the gas to expect.
    """
    panel = winterized_production(well_daily, wells, facilities, roster, p)
    starts = roster_as_of(roster, p.cutoff).select("api", F.col("functioning_date").alias("start"))
    rows = panel.join(starts, "api").select("well_key", "date", "gas", "start")
    before = F.col("date") < F.col("start")
    found = _monthly_sums(rows, freezing_dates(station_daily, p), before, {"before": before, "after": ~before}, p)
    kept = F.when(F.col("curve_before") > 0, F.col("gas_before") / F.col("curve_before"))
    wells = wells.join(starts, "api").select("well_key", "well_id", "start")
    return (found.where("n_before > 0 and n_after > 0").join(wells, "well_key").withColumn("kept_share", kept)
            .withColumn("expected_gas", F.col("kept_share") * F.col("curve_after"))
            .select("well_key", "well_id", "start", "n_before", "n_after", "kept_share", "expected_gas",
                    F.col("gas_after").alias("actual_gas"), (F.col("gas_after") - F.col("expected_gas")).alias("saved_gas")))


def roster_reconciliation(production: DataFrame, tests: DataFrame, wells: DataFrame, facilities: DataFrame,
                          roster: DataFrame, p: StudyPeriods = DEFAULT) -> DataFrame:
    """One row per well number on the roster: tested by the study, or the first reason why not.

    ``production`` is the winterized production and ``tests`` the freezing-day test of its wells.
    """
    listed = roster.select(normalize_api("api").alias("api")).distinct()
    unit = F.lower(F.trim("business_unit")) == p.business_unit.strip().lower()
    known = wells.groupBy("api").agg(F.max(F.coalesce(unit, F.lit(False))).alias("_unit"))
    placed = unit_wells(wells, facilities, p.business_unit).select("api", F.lit(True).alias("_placed")).distinct()
    days = production.groupBy("api", "well_id").agg(F.count(F.lit(1)).alias("n"))
    tested = tests.select("well_id", F.col("p_two_sided").isNotNull().alias("_tested"))
    days = days.join(tested, "well_id", "left").groupBy("api").agg(F.sum("n").alias("n_days"), F.max("_tested").alias("_tested"))
    status = (F.when(F.col("functioning_date").isNull(), "not_functioning").when(F.col("_unit").isNull(), "unknown_well")
              .when(~F.col("_unit"), "other_unit").when(F.col("_placed").isNull(), "no_facility")
              .when(F.col("n_days").isNull(), "no_production").when(F.col("_tested"), "tested").otherwise("untested"))
    rows = listed
    for part in (roster_as_of(roster, p.cutoff), known, placed, days):
        rows = rows.join(part, "api", "left")
    return rows.select("api", "functioning_date", status.alias("status"), F.coalesce("n_days", F.lit(0)).alias("n_days"))
