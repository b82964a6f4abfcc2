"""Join a large table to one row for each key, when some keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with at least one in this many rows is heavy, so there are never more heavy keys than this.
HEAVY_KEYS = 1000
SPREAD = 64


def join_heavy(rows: DataFrame, summary: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` to ``summary``, whose column ``count`` says how many of ``rows`` have the key.

    Rows of heavy keys, of which there are at most ``HEAVY_KEYS``, are dealt into ``SPREAD`` parts, each with a copy of
    the key's summary rows. Expects keys without nulls.
    """
    total = summary.agg(F.sum(count)).first()[0] or 0
    heavy = F.col(count) * HEAVY_KEYS >= max(total, HEAVY_KEYS * SPREAD)
    names = F.broadcast(summary.where(heavy).select(*keys, F.lit(True).alias("_heavy")).distinct())
    part = F.when(F.col("_heavy"), F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(0)
    parts = F.when(heavy, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    rows = rows.join(names, keys, "left").withColumn("_part", part.cast("int")).drop("_heavy")
    return rows.join(summary.withColumn("_part", F.explode(parts)), [*keys, "_part"]).drop("_part")
