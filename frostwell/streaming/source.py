"""Start a stream over a stored table and merge its batches into another one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at ``path``, a file, a folder or a pattern, as a stream of its files.

    A stream takes a plain path for a folder; as a pattern it may be a single file, too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    return reader.parquet(path if "*" in path else f"{path[:-1]}[{path[-1]}]")


def start_merge(rows: DataFrame, merge: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True):
    """Runs ``merge`` on every batch: until all present files are read, or each minute from now on."""
    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
