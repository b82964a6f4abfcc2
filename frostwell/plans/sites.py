"""Per-site hourly weather against the production of the well each site stands for.

All sites are handled in one pass: site files are one table, the link to
production joins on ``(api, day)``, and per-well statistics are grouped
aggregates whose partial step pre-combines a high-frequency site's rows in
every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.functions.dates import in_period
from frostwell.functions.text import format_number
from frostwell.operators.joins import link_hourly_weather as _link
from frostwell.operators.stats import correlation_listwise, listwise_rows, standardize, welch_test
from frostwell.session import written
from frostwell.sources.files import site_file_scan
from frostwell.sources.schemas import SITE_MEASURES

# Production measures compared with the weather at a well's site.
SITE_PRODUCTION_MEASURES = ["gas", "oil", "line_pressure", "tubing_pressure", "casing_pressure"]
SITE_CORRELATION_MEASURES = [*SITE_PRODUCTION_MEASURES, *SITE_MEASURES]

COMPARED_FROM = dt.date(2017, 3, 31)

YOY_BASELINE = (dt.date(2016, 10, 1), dt.date(2016, 12, 31))
YOY_TREATMENT = (dt.date(2017, 10, 1), dt.date(2017, 12, 31))
# Report name of the year-over-year test's text records.
YOY_TEST_NAME = "year_over_year_gas"


def site_weather_linked(site_weather: DataFrame, site_wells: DataFrame,
                        dedupe_keys=("site", "observed_at"),
                        range_partitions: int | None = None) -> DataFrame:
    """Vendor site weather, each reading once, with site coordinates and the paired well.

    Re-sent readings are dropped on ``dedupe_keys`` (a reading is identified
    by its site and time); the key spreads a high-frequency site over many
    tasks.  Latitude and longitude are the two numbers of the ``lat,lon`` site
    text.  A site without a pairing has a null ``api``.

    ``range_partitions`` lays readings out in ranges of site and time before
    the de-duplication (the same single shuffle), so that a write partitioned
    by site makes about one file per task and site range instead of one per
    task and site, and a high-frequency site spans several tasks.
    """
    readings = site_weather
    if range_partitions:
        readings = readings.repartitionByRange(range_partitions, *dedupe_keys)
    readings = readings.dropDuplicates(list(dedupe_keys))
    parts = F.split(F.col("site"), ",")
    with_coords = readings.select(
        "site",
        F.trim(parts.getItem(0)).try_cast("double").alias("latitude"),
        F.trim(parts.getItem(1)).try_cast("double").alias("longitude"),
        "observed_at", *SITE_MEASURES)
    pairs = site_wells.select("site", "api")
    return with_coords.join(pairs, "site", "left").select(
        "site", "api", "latitude", "longitude", "observed_at", *SITE_MEASURES)


def load_site_files(spark: SparkSession, path: str, site_wells: DataFrame) -> DataFrame:
    """The vendor's text files of all sites as one table, like :func:`site_weather_linked`."""
    return site_weather_linked(site_file_scan(spark, path), site_wells)


def empty_site_columns(site_weather: DataFrame) -> DataFrame:
    """For each site, the measures that are null in every one of its readings."""
    counts = site_weather.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(m).alias(m) for m in SITE_MEASURES])
    long = counts.select("site", "n_rows", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("n")) for m in SITE_MEASURES
    ])).alias("c"))
    return long.where(F.col("c.n") == 0).select("site", F.col("c.measure").alias("measure"), "n_rows")


def link_hourly_weather(site_weather: DataFrame, site_wells: DataFrame, history: DataFrame) -> DataFrame:
    """Each reading of a paired site, once, with the same GMT day's production of its well."""
    return _link(site_weather, history, site_wells, SITE_MEASURES)


def comparison_rows(rows: DataFrame, start=COMPARED_FROM, end=None) -> DataFrame:
    """The linked rows of the period in which production is compared with the weather."""
    return rows.where(in_period("date", start, end))


def site_correlation(linked_hourly: DataFrame, start=COMPARED_FROM, end=None) -> DataFrame:
    """Per well, Pearson correlation of production and weather measures over complete rows.

    Per api, measures with no value are dropped and then rows with any
    missing remaining measure; ``n`` is the number of complete rows.
    """
    rows = comparison_rows(linked_hourly, start, end)
    return correlation_listwise(rows, SITE_CORRELATION_MEASURES, ["api"])


def site_standardized_measures(linked_hourly: DataFrame, start=COMPARED_FROM, end=None) -> DataFrame:
    """Per well, z-scores of each remaining measure over the complete rows, in long form.

    The complete rows are written once, for their statistics and for their scores.
    """
    rows, _ = listwise_rows(comparison_rows(linked_hourly, start, end), SITE_CORRELATION_MEASURES, ["api"])
    rows = written(rows.select("api", "observed_at", *SITE_CORRELATION_MEASURES), "complete_rows")
    z = standardize(rows, SITE_CORRELATION_MEASURES, ["api"], suffix="__z")
    long = z.select("api", "observed_at", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"),
                 F.col(f"{m}__z").alias("z"))
        for m in SITE_CORRELATION_MEASURES
    ])).alias("m"))
    return long.where(F.col("m.value").isNotNull()).select(
        "api", "observed_at", "m.measure", "m.value", "m.z")


def site_days(site_weather: DataFrame, site_wells: DataFrame) -> DataFrame:
    """``api``, ``date`` and ``n_readings``: how many distinct readings each paired well has on a GMT day."""
    readings = site_weather.select("site", "observed_at").distinct()
    days = readings.groupBy("site", F.to_date("observed_at").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    pairs = site_wells.select("site", "api")
    return days.join(pairs, "site").groupBy("api", "date").agg(F.sum("n").alias("n_readings"))


def year_over_year_test(rows: DataFrame, baseline=YOY_BASELINE, treatment=YOY_TREATMENT,
                        weight: str | None = None) -> DataFrame:
    """Per well, Welch test of gas in one autumn against the next; null gas removed first.

    ``weight`` names a column that says how many equal rows each row stands for.
    """
    a = in_period("date", *baseline)
    b = in_period("date", *treatment)
    return welch_test(rows, ["api"], "gas", a, b, nulls="omit", weight=weight).select(
        "api", "n_baseline", "n_treatment", "t", "t_cal", "dof", "p_two_sided")


def year_over_year_report(tests: DataFrame, test_name: str = YOY_TEST_NAME) -> DataFrame:
    """One text record per well of the year-over-year test: api, t, two-sided p, hand-computed t.

    Four lines and a blank line; null numbers print as ``nan``.  There is no
    verdict line, as this test reports the statistics only.
    """
    record = F.concat(
        F.lit("Results for API: "), F.coalesce(F.col("api"), F.lit("nan")), F.lit("\n"),
        F.lit("Resulting t-value: "), format_number("t"), F.lit("\n"),
        F.lit("and p-value: "), format_number("p_two_sided"), F.lit("\n"),
        F.lit("and calculated t: "), format_number("t_cal"), F.lit("\n"),
        F.lit("\n"),
    )
    return tests.select(F.lit(test_name).alias("test_name"), "api", record.alias("record"))
