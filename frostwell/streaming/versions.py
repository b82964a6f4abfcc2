"""Stored tables that a stream changes month by month.

A batch writes the months it touches as a new version beside the old ones and then
adds one row for each of them to the table's list of commits.  Readers follow that list, so
they never see half a batch, and a batch that was lost before its commit leaves nothing
behind.  Commits are numbered by the table, not by the stream: a stream that goes on with a
new checkpoint, or another stream after it, continues the numbers.  A table has one writer at
a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# ``complete`` says that the version holds all rows of the month; others add to the versions before.
COMMITS = "number long, month string, version string, complete boolean"


def _commits(spark: SparkSession, table: str) -> DataFrame:
    path = f"{table}/commits"
    spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(path)
    return spark.read.schema(COMMITS).parquet(path)


def _with_base(commits: DataFrame) -> DataFrame:
    """Adds ``base``, the number of the month's last complete version."""
    return commits.withColumn("base", F.max(F.when(F.col("complete"), F.col("number"))).over(Window.partitionBy("month")))


def month_versions(spark: SparkSession, table: str, months: Iterable[str] | None = None) -> dict[str, list[str]]:
    """For each stored month, or each of the given ones, the versions that make it up, oldest first."""
    commits = _commits(spark, table)
    if months is not None:
        commits = commits.where(F.col("month").isin(list(months)))
    current = _with_base(commits).where("base is null or number >= base").orderBy("number")
    found: dict[str, list[str]] = {}
    for row in current.collect():  # a few versions for each month
        found.setdefault(row.month, []).append(row.version)
    return found


def superseded_versions(spark: SparkSession, table: str) -> DataFrame:
    """``month`` and ``version`` of stored rows that no reader opened from now on will read; they may be removed."""
    return _with_base(_commits(spark, table)).where("number < base").select("month", "version")


def new_version() -> str:
    return f"version-{uuid.uuid4().hex}"


def commit(spark: SparkSession, table: str, version: str, months: dict[str, bool]) -> None:
    """Makes the version's months visible; the values say whether a month is complete in it."""
    last = _commits(spark, table).agg(F.max("number")).first()[0]
    number = 0 if last is None else last + 1
    rows = spark.createDataFrame([(number, month, version, complete) for month, complete in months.items()], COMMITS)
    rows.coalesce(1).write.mode("append").parquet(f"{table}/commits")


def read_months(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """The rows below the given month folders; none if there are no folders."""
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
