"""Joins of the production fact to its dimensions and to weather.

Dimension joins leave the algorithm to Spark: a side under
``spark.sql.autoBroadcastJoinThreshold`` (checked from plan statistics, and
again from runtime sizes by adaptive execution) is broadcast, anything larger
is shuffled and sort-merged, with adaptive skew splitting.  Fact rows are cut
down to the wanted wells *before* the de-duplicating aggregate, so the big
shuffle only carries rows that survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostwell.sources.schemas import PRODUCTION_MEASURES

STAR_COLUMNS = [
    "well_key", "well_id", "well_name", "api", "facility_name", "latitude", "longitude", "date",
    "oil", "gas", "water", "line_pressure", "tubing_pressure", "casing_pressure",
]

# Tie-break order for loads of one well-day that share a load time.
LOAD_TIE_BREAK = ["gas", "oil", "water", "line_pressure", "tubing_pressure", "casing_pressure"]


def current_production(well_daily: DataFrame) -> DataFrame:
    """One current row per ``(well_key, date)``: the load with the latest ``loaded_at``.

    Loads tied on ``loaded_at`` resolve to the largest gas, then oil, water and
    the three pressures, nulls lowest.  Written as ``max`` of a struct, which
    is a partial (map-side) aggregate: repeated and superseded loads collapse
    before the shuffle, and the result does not depend on row order.
    """
    best = F.max(F.struct("loaded_at", *LOAD_TIE_BREAK)).alias("best")
    return (
        well_daily.groupBy("well_key", "date")
        .agg(best)
        .select("well_key", "date", *[F.col(f"best.{m}").alias(m) for m in PRODUCTION_MEASURES],
                F.col("best.loaded_at").alias("loaded_at"))
    )


def unit_wells(wells: DataFrame, facilities: DataFrame, business_unit: str) -> DataFrame:
    """Wells of one business unit (trimmed, case-insensitive) that have a facility."""
    unit = F.lower(F.trim(F.col("business_unit"))) == F.lit(business_unit.strip().lower())
    return (
        wells.where(unit)
        .join(facilities, "facility_key", "inner")
        .select("well_key", "well_id", "well_name", "api", "facility_name", "latitude", "longitude")
    )


def production_star_join(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame,
                         business_unit: str = "Upland", apis: DataFrame | None = None) -> DataFrame:
    """Current daily production joined to wells and facilities for one business unit.

    ``apis`` (a frame with an ``api`` column) further restricts the wells, as
    a semi join on the stored well number.  Output columns: ``STAR_COLUMNS``.
    """
    dims = _star_dims(wells, facilities, business_unit, apis)
    fact = well_daily.join(dims.select("well_key"), "well_key", "left_semi")
    return current_production(fact).join(dims, "well_key", "inner").select(*STAR_COLUMNS)


def _star_dims(wells: DataFrame, facilities: DataFrame, business_unit: str,
               apis: DataFrame | None) -> DataFrame:
    dims = unit_wells(wells, facilities, business_unit)
    if apis is not None:
        dims = dims.join(apis.select("api"), "api", "left_semi")
    return dims


def star_wells(well_daily: DataFrame, wells: DataFrame, facilities: DataFrame,
               business_unit: str = "Upland", apis: DataFrame | None = None) -> DataFrame:
    """``well_id`` of every well that :func:`production_star_join` returns rows for.

    Reads only the fact's key column: its distinct well keys are a partial
    aggregate, so each task sends at most one row per well to the shuffle.
    """
    dims = _star_dims(wells, facilities, business_unit, apis)
    keys = well_daily.select("well_key").distinct()
    return keys.join(dims.select("well_key", "well_id"), "well_key", "inner").select("well_id").distinct()


def roster_semi_join(df: DataFrame, roster: DataFrame, key: str = "api") -> DataFrame:
    """Keeps rows whose key is listed; repeated roster rows do not multiply output."""
    return df.join(roster.select(key), key, "left_semi")


def well_history(well_daily: DataFrame, wells: DataFrame, site_wells: DataFrame) -> DataFrame:
    """Current production of every well that has a weather site, any business unit."""
    dims = (wells.join(site_wells.select("api"), "api", "left_semi")
            .select("well_key", "well_id", "well_name", "api"))
    fact = well_daily.join(dims.select("well_key"), "well_key", "left_semi")
    return (
        current_production(fact).join(dims, "well_key", "inner")
        .select("well_key", "well_id", "well_name", "api", "date",
                "oil", "gas", "water", "line_pressure", "tubing_pressure", "casing_pressure")
    )


def attach_daily_weather(panel: DataFrame, daily: DataFrame,
                         cols: Sequence[str] = ("maximumdrybulbtemp", "minimumdrybulbtemp",
                                                "averagedrybulbtemp"),
                         keys: Sequence[str] = ("date",)) -> DataFrame:
    """Left join of each production row to that day's weather summary.

    A day without a summary keeps one row with null weather; a day with two
    summaries gives two rows.  Extra ``keys`` (e.g. a station) join too.
    """
    weather = daily.select(*keys, *cols)
    return panel.join(weather, list(keys), "left").select(*panel.columns, *cols)


def join_daily_series(left: DataFrame, right: DataFrame, key: str = "date") -> DataFrame:
    """Inner join of two daily series on their day."""
    return left.join(right, key, "inner")


def link_hourly_weather(readings: DataFrame, history: DataFrame, site_wells: DataFrame, measures: Sequence[str],
                        production_cols: Sequence[str] = ("gas", "oil", "water", "line_pressure",
                                                          "tubing_pressure", "casing_pressure")
                        ) -> DataFrame:
    """Each hourly reading, once, joined to the same GMT day's production of the paired well.

    Production, which is far smaller, is put under its site first.  So the
    readings are shuffled only once, by site and day, both to drop re-sent ones
    and to meet production.  A high-frequency site spreads over its days
    instead of landing in one task, and each day's production repeats once per
    reading of that day.
    """
    r = readings.select("site", "observed_at", F.to_date("observed_at").alias("date"), *measures)
    # One sort serves the numbering and the join; an aggregate would hold all measures in memory besides.
    same = Window.partitionBy("site", "date", "observed_at").orderBy("observed_at")
    r = r.repartition("site", "date").withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    h = history.join(site_wells.select("site", "api"), "api").select("site", "api", "date", "well_id", *production_cols)
    return r.join(h, ["site", "date"], "inner").select(
        "api", "well_id", "observed_at", "date", *measures, *production_cols)


def clip_to_span(df: DataFrame, other: DataFrame, col: str = "date", upper: bool = True,
                 other_col: str | None = None) -> DataFrame:
    """Rows within the other table's ``min..max`` of a date (or from its ``min`` only).

    The bounds are a one-row aggregate used as scalar subqueries.
    """
    oc = other_col or col
    span = other.agg(F.min(oc).alias("lo"), F.max(oc).alias("hi"))
    cond = F.col(col) >= span.select("lo").scalar()
    if upper:
        cond = cond & (F.col(col) <= span.select("hi").scalar())
    return df.where(cond)


def pair_cohorts(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of two per-key summaries: a key needs both."""
    return before.join(after, list(keys), "inner")
