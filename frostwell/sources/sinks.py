"""Writers for the job outputs.

Writers never delete: a target folder must be new (Spark's default
``errorifexists``), except where appending is the feature.  Test reports are
an append-only log of generations, and a reset starts a new generation
instead of removing the old one.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostwell.sources.schemas import FEATURE_TABLE_SCHEMA, SITE_WEATHER_LINKED_SCHEMA


def write_daily_table(df: DataFrame, path: str) -> DataFrame:
    """Writes a typed table as Parquet and returns it as read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_feature_table(df: DataFrame, path: str) -> None:
    """The feature table as a headered CSV folder, without an index column; blanks around text stay."""
    (df.write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a feature-table folder back with its dates and types restored."""
    return spark.read.option("header", True).schema(FEATURE_TABLE_SCHEMA).csv(path)


def write_site_weather(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Site weather as Parquet partitioned by site (one folder per site)."""
    (df.write.option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("site").parquet(path))


def read_site_weather(spark: SparkSession, path: str) -> DataFrame:
    """Reads the partitioned site table back; ``site`` stays text."""
    df = spark.read.schema(SITE_WEATHER_LINKED_SCHEMA).parquet(path)
    return df.select(*SITE_WEATHER_LINKED_SCHEMA.fieldNames())


_GEN = re.compile(r"test_name=([^/]+)/generation=(\d+)/")


def report_generations(spark: SparkSession, root: str) -> dict[str, int]:
    """The latest generation of each test's report under ``root`` (empty if none)."""
    try:
        files = spark.read.text(root).inputFiles()
    except AnalysisException:
        return {}
    latest: dict[str, int] = {}
    for f in files:
        m = _GEN.search(f)
        if m:
            name, gen = m.group(1), int(m.group(2))
            latest[name] = max(latest.get(name, 0), gen)
    return latest


def write_test_reports(records: DataFrame, root: str, mode: str = "append") -> None:
    """Appends per-test text records to ``root/test_name=<name>/generation=<k>/``.

    ``append`` adds to each test's current generation; ``reset`` starts the
    next generation, which readers then treat as the whole report.
    """
    if mode not in ("append", "reset"):
        raise ValueError("mode must be 'append' or 'reset'")
    spark = records.sparkSession
    latest = report_generations(spark, root)
    names = [r[0] for r in records.select("test_name").distinct().collect()]
    gen = F.lit(None).cast("int")
    for name in names:
        if mode == "append":
            k = latest.get(name, 0)
        else:
            k = latest.get(name, -1) + 1
        gen = F.when(F.col("test_name") == name, F.lit(k)).otherwise(gen)
    # The text writer ends every record with a line feed of its own.
    record = F.regexp_replace("record", r"\n\z", "").alias("record")
    (records.select("test_name", gen.alias("generation"), record)
     .write.mode("append").partitionBy("test_name", "generation").text(root))


def read_test_reports(spark: SparkSession, root: str) -> DataFrame:
    """The current generation of every test's report, one row per written file."""
    df = spark.read.option("wholetext", True).text(root)
    latest = df.groupBy("test_name").agg(F.max("generation").alias("generation"))
    return df.join(latest, ["test_name", "generation"], "left_semi").select("test_name", "value")


def write_significant_wells(names: DataFrame, path: str) -> None:
    """Names of significant wells as text, one folder per test."""
    names.select("test_name", "well_name").write.partitionBy("test_name").text(path)
