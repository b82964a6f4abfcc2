"""Set operations over whole result sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_results(*frames: DataFrame) -> DataFrame:
    """Union by column name, duplicates kept; columns missing from a frame are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
