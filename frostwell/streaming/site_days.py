"""Keep one row of daily weather per site as readings arrive, late and re-sent ones included.

A reading is known by its site and time.  The stored table has two parts, both by month:
the readings counted so far, to which every batch adds its new ones, and the daily rows, which
hold sums and extremes that new readings are merged into.  A re-sent reading is thus
recognised however late it comes, and a batch rewrites only the small daily rows of the
months it brings news for.  Temperatures are summed as decimals, so the mean is the same in
any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.operators.aggregates import merge_site_days, site_day_sums, site_day_weather
from frostwell.sources.schemas import TABLE_SCHEMAS
from frostwell.streaming import versions
from frostwell.streaming.source import start_merge, table_stream

READINGS = "site string, observed_at timestamp_ntz, temp_f double, wind_chill_f double, wind_gusts_mph double"
DAYS = ("site string, date date, n_readings long, n_temps long, sum_temp decimal(38,10), min_temp_f double, "
        "max_temp_f double, min_wind_chill_f double, max_wind_gusts_mph double")


def _month() -> Column:
    return F.date_format("observed_at", "yyyy-MM").alias("month")


def _stored(spark: SparkSession, table: str, part: str, current: dict[str, list[str]]) -> DataFrame:
    """Counted readings (all versions of a month) or daily rows (the last one)."""
    schema, first = (READINGS, 0) if part == "readings" else (DAYS, -1)
    paths = [f"{table}/{version}/{part}/month={month}" for month, found in current.items() for version in found[first:]]
    return versions.read_months(spark, paths, schema)


def _write_days(days: DataFrame, table: str, version: str) -> None:
    days.withColumn("month", F.date_format("date", "yyyy-MM")).write.partitionBy("month").parquet(f"{table}/{version}/days")


def merge_readings(table: str):
    """A ``foreachBatch`` function that merges one batch of readings into the table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = [r.month for r in batch.select(_month()).distinct().collect()]
        current, version = versions.month_versions(spark, table, months), versions.new_version()
        known = _stored(spark, table, "readings", current).select("site", "observed_at")
        rows = batch.select(*[c.split()[0] for c in READINGS.split(", ")], _month()).dropDuplicates(["site", "observed_at"])
        rows = rows.join(known, ["site", "observed_at"], "left_anti")
        rows.write.partitionBy("month").parquet(f"{table}/{version}/readings")
        rows = spark.read.schema(f"{READINGS}, month string").parquet(f"{table}/{version}/readings")
        months = [r.month for r in rows.select("month").distinct().collect()]
        if not months:
            return
        current = {month: found for month, found in current.items() if month in months}
        days = site_day_sums(rows).unionByName(_stored(spark, table, "days", current))
        _write_days(merge_site_days(days), table, version)
        versions.commit(spark, table, version, {month: month not in current for month in months})

    return merge


def compact_readings(spark: SparkSession, table: str, most: int = 50) -> None:
    """Writes months whose counted readings are spread over more than ``most`` versions as one; run it between batches."""
    current = {month: found for month, found in versions.month_versions(spark, table).items() if len(found) > most}
    if current:
        version = versions.new_version()
        readings = _stored(spark, table, "readings", current).withColumn("month", _month())
        readings.repartition("month", F.date_trunc("day", "observed_at")).write.partitionBy("month").parquet(f"{table}/{version}/readings")
        _write_days(_stored(spark, table, "days", current), table, version)
        versions.commit(spark, table, version, dict.fromkeys(current, True))


def start_site_days(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Starts the stream of readings under ``source`` into ``table``; the same checkpoint resumes after the last batch."""
    readings = table_stream(spark, source, TABLE_SCHEMAS["site_weather"], max_files_per_trigger)
    return start_merge(readings, merge_readings(table), checkpoint, available_now)


def read_site_days(spark: SparkSession, table: str) -> DataFrame:
    """The stored daily weather: one row per site and GMT day."""
    return site_day_weather(_stored(spark, table, "days", versions.month_versions(spark, table)))
