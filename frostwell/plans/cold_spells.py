"""What each cold spell cost every well, and how long the well took to get back to normal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cold_spells(freezing: DataFrame, shortest: int = 3) -> DataFrame:
    """Longest runs of freezing dates without a calendar gap: ``spell_start``, ``spell_end``, ``spell_days``.

    ``freezing`` has one row per ``date``, so the single ordered window is bounded by the calendar.
    """
    run = F.date_sub("date", F.row_number().over(Window.orderBy("date")))
    runs = freezing.where("date is not null").withColumn("_run", run).groupBy("_run").agg(
        F.min("date").alias("spell_start"), F.max("date").alias("spell_end"), F.count(F.lit(1)).cast("int").alias("spell_days"))
    return runs.where(F.col("spell_days") >= shortest).drop("_run")


def cold_spell_recovery(production: DataFrame, freezing: DataFrame, before: int = 14, share: float = 0.9) -> DataFrame:
    """Per cold spell and well: gas lost, and the first date with ``share`` of the normal gas again.

    Normal gas is the well's mean over the dates without frost among the ``before`` dates ahead of the spell.  A spell that
    finds no such gas, or no gas on its own dates, gives no row for the well.  ``production`` has one row per well and date.
    """
    freezing = freezing.select("date").distinct()
    spells = cold_spells(freezing)
    own = F.col("date") >= F.col("spell_start")
    # Each spell with the dates that matter to it, so that production joins by date and not by range.
    dates = spells.withColumn("date", F.explode(F.sequence(F.date_sub("spell_start", before), "spell_end")))
    dates = dates.join(freezing.withColumn("_cold", F.lit(True)), "date", "left").where(own | F.col("_cold").isNull())
    rows = production.where("gas is not null").select("well_key", "date", "gas")
    lost = rows.join(dates, "date").groupBy("well_key", "spell_start", "spell_end", "spell_days").agg(
        F.avg(F.when(~own, F.col("gas"))).alias("normal_gas"), F.count_if(own).alias("n_days"),
        F.sum(F.when(own, F.col("gas"))).alias("_gas")).where("normal_gas > 0 and n_days > 0")

    # A well's dates, and its spells, are few enough for one row: the calendar bounds both.
    days = rows.groupBy("well_key").agg(F.sort_array(F.collect_list(F.struct("date", "gas"))).alias("_days"))
    spell = F.struct("spell_start", "spell_end", "spell_days", "normal_gas", "n_days",
                     (F.col("n_days") * F.col("normal_gas") - F.col("_gas")).alias("lost_gas"))

    def recovered(s):
        back = F.filter("_days", lambda d: (d.date > s.spell_end) & (d.gas >= share * s.normal_gas))
        return s.withField("recovered_on", F.get(back, F.lit(0)).date)

    found = lost.groupBy("well_key").agg(F.collect_list(spell).alias("_spells")).join(days, "well_key")
    return found.select("well_key", F.inline(F.transform("_spells", recovered))).select(
        "well_key", "spell_start", "spell_end", "spell_days", "normal_gas", "n_days", "lost_gas", "recovered_on",
        F.date_diff("recovered_on", "spell_end").alias("recovery_days"))
