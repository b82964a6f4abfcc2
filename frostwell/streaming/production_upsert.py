"""Keep one current production row per well and day as loads arrive.

The production fact receives loads over time: first loads, exact re-sends
and corrected re-loads with a later ``loaded_at``.  A Structured Streaming
query reads the loads and merges every micro-batch into a table keyed by
``(well_key, date)``.

The merge keeps, per key, the maximum of ``(loaded_at, gas, oil, water,
line_pressure, tubing_pressure, casing_pressure)``: the latest load wins,
ties go to the largest measures (nulls lowest).  That maximum is
associative, commutative and idempotent, so the table is the same whatever
the batch boundaries, the arrival order, or how often a batch is replayed
after a failure.

The table is stored by month, one row per key, see
:mod:`frostwell.streaming.versions`.  A batch rewrites only the months it has
loads for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.operators.joins import current_production
from frostwell.sources.schemas import PRODUCTION_MEASURES, TABLE_SCHEMAS
from frostwell.streaming import versions
from frostwell.streaming.source import start_merge, table_stream

OUTPUT = ["well_key", "date", *PRODUCTION_MEASURES, "loaded_at"]


def _stored(spark: SparkSession, table_path: str, months: list[str] | None = None) -> DataFrame:
    """Rows of the current version of each month, or of the given months."""
    current = versions.month_versions(spark, table_path, months)
    paths = [f"{table_path}/{found[-1]}/month={month}" for month, found in current.items()]
    return versions.read_months(spark, paths, TABLE_SCHEMAS["well_daily"]).select(*OUTPUT)


def merge_batch(table_path: str):
    """A ``foreachBatch`` function that merges one micro-batch into the table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.date_format("date", "yyyy-MM")
        months = [r.month for r in batch.select(month.alias("month")).distinct().collect()]
        if not months:
            return
        version = versions.new_version()
        merged = current_production(batch.select(*OUTPUT).union(_stored(spark, table_path, months)))
        merged.select(*OUTPUT, month.alias("month")).write.partitionBy("month").parquet(f"{table_path}/{version}")
        versions.commit(spark, table_path, version, dict.fromkeys(months, True))

    return merge


def start_upsert(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Starts the streaming merge of production loads under ``source`` into ``table_path``.

    ``checkpoint`` holds the stream's progress; restarting with the same
    checkpoint resumes after the last committed batch.
    """
    loads = table_stream(spark, source, TABLE_SCHEMAS["well_daily"], max_files_per_trigger)
    return start_merge(loads, merge_batch(table_path), checkpoint, available_now)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table: one row per ``(well_key, date)`` with the winning load."""
    return _stored(spark, table_path)
