"""Session construction and the shared work folder.

Jobs that write tables (sinks, lineage cuts) write below the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage, so it is only ever read from the session.  A local session
without one (tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "frostwell",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    A local session with neither gets a new temporary folder, registered as
    its checkpoint folder.  A cluster session with neither is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="frostwell-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the work folder, for one job's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """The rows written once to the work folder and read back.

    Later steps, and tasks repeated after the loss of an executor, then read
    the table instead of computing it again.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
