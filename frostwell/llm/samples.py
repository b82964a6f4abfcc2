"""Bounded samples of labelled documents for fitting the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for measuring, chosen by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``label``, ``weight`` and ``text`` of at most ``per_label`` documents of each label value.

    Rows come in the order of a hash of the id, so the sample is the same in every run.
    ``weight`` is how many labelled rows each sampled one stands for. Rows without a label and
    held-out documents are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", label)
    picked = None
    for row in known.groupBy(label).count().orderBy(label).collect():
        part = known.where(F.col(label) == row[label]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        part = part.withColumn("weight", F.lit(max(1.0, row["count"] / per_label)))
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        picked = known.withColumn("weight", F.lit(1.0))
    return docs.select("doc_id", "text").join(picked, "doc_id").select(label, "weight", "text")
