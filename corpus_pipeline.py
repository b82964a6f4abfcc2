"""Corpus pipeline: from raw documents to token shards.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read back as
the next stage's ``docs``. All but the last keep the columns of ``documents``; the last one returns the
index of the written token shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostwell.llm import decontamination, host_quality, mixture, near_duplicates, token_shards
from frostwell.llm.queries import tokenizer_file
from frostwell.session import written


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from hosts that mostly do."""
    return host_quality.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that cover no benchmark item."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents, some left out and some doubled, that bring the sources to their target weights."""
    return mixture.mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Index of the token shards written from the documents."""
    return token_shards.read_index(spark, token_shards.write_shards(docs, tokenizer_file()))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_removal),
    ("source mixture", source_mixing),
    ("token shards", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages on ``documents`` of ``folder``; each stage's rows are written to the shared work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
