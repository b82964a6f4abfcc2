"""Ranking and arg-min over per-well or per-facility summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostwell.session import written


def rank_changes(df: DataFrame, col: str, tiebreak: Sequence[str] = ("well_id",),
                 out: str = "position") -> DataFrame:
    """0-based position in ascending order of ``col`` (nulls last), ties by ``tiebreak``.

    Rows are dealt into ranges of the order and written with their range's
    number.  A row's position is its place in its range plus the rows of all
    ranges before, so no task holds more than one range; only the table of
    range sizes is added up in one place.
    """
    order = [F.col(col).asc_nulls_last(), *[F.col(t).asc() for t in tiebreak]]
    ranged = written(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranked")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranged.withColumn("_place", place).join(starts, "_range")
            .select(*df.columns, (F.col("_start") + F.col("_place")).cast("long").alias(out)))


def false_discovery_rates(tests: DataFrame, group: str, p: str, out: str = "q_value") -> DataFrame:
    """Adds the Benjamini-Hochberg adjusted p-value of each row among the non-null ones of its ``group``.

    It is the least of ``m * p / k`` over all p-values that are at least the row's own, with ``k`` rows up to
    that value and ``m`` in the group; null for a null p-value.

    Distinct p-values are dealt into ranges of their order.  Counts of the ranges before and least ratios of
    the ranges after a row's own complete what it sees in its range, so no task holds a whole group.
    """
    levels = tests.where(F.col(p).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    levels = written(levels.repartitionByRange("_group", "_p").withColumn("_range", F.spark_partition_id()), "p-values")
    whole = Window.partitionBy("_group")
    others = whole.orderBy("_range")
    own = Window.partitionBy("_group", "_range").orderBy("_p")
    starts = levels.groupBy("_group", "_range").agg(F.sum("_n").alias("_rows")).select(
        "_group", "_range", F.sum("_rows").over(whole).alias("_m"), (F.sum("_rows").over(others) - F.col("_rows")).alias("_start"))
    up_to = F.col("_start") + F.sum("_n").over(own)
    ratios = levels.join(starts, ["_group", "_range"]).withColumn("_ratio", F.col("_m") * F.col("_p") / up_to)
    ratios = written(ratios.select("_group", "_range", "_p", "_ratio"), "p-value-ratios")
    later = ratios.groupBy("_group", "_range").agg(F.min("_ratio").alias("_least")).select(
        "_group", "_range", F.min("_least").over(others.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    following = F.min("_ratio").over(Window.partitionBy("_group", "_range").orderBy(F.desc("_p")))
    rates = ratios.join(later, ["_group", "_range"]).select(
        "_group", "_p", F.greatest("_p", F.least(following, "_later")).alias(out))
    return (tests.join(rates, (F.col(group) == F.col("_group")) & (F.col(p) == F.col("_p")), "left")
            .select(*tests.columns, out))


def flag_minimum(df: DataFrame, col: str, name: str, out: str = "worst") -> DataFrame:
    """``out`` is true only on the row with the smallest non-null ``col``; ties go to the
    smallest ``name``.

    The summary is written once; its minimum is one aggregated row, whose
    name the flag compares with.
    """
    df = written(df, "summary")
    key = F.when(F.col(col).isNotNull(), F.struct(F.col(col).alias("v"), F.col(name).alias("k")))
    best = df.agg(F.min(key).alias("best")).first()["best"]
    flag = F.lit(False) if best is None else F.col(name).eqNullSafe(F.lit(best["k"]))
    return df.withColumn(out, flag)


def worst_facility(df: DataFrame, col: str = "change_sum", name: str = "facility_name") -> DataFrame:
    """The one facility with the smallest change (ties to the first name)."""
    return flag_minimum(df, col, name).where(F.col("worst")).drop("worst")
