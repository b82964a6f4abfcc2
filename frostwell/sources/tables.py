"""Read the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostwell.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str, *, as_text: bool = False) -> DataFrame:
    """``<folder>/<name>.parquet`` with its declared columns and types.

    The select fixes column order and types; Catalyst prunes it to the columns
    a job touches, so the Parquet scan reads only those.  ``as_text`` reads
    every column as text (for exports whose quality flags must survive).
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        wanted = T.StringType() if as_text else field.dataType
        col = F.col(field.name)
        if actual[field.name] != wanted:
            col = col.cast(wanted)
        cols.append(col.alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).well_daily``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def text(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, as_text=True)
