"""The source audit against its reference SQL and a plain count, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import oracle
from frostwell.llm import queries, source_divergence
from frostwell.llm.corpus_sql import SOURCE_TERMS_SQL

SCHEMA = "lang string, source string, text string, docs long, term string"
SUMMED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("complete", pa.bool_()), ("n", pa.int64()), ("docs", pa.int64())])


def _rows(seed: int) -> list[tuple]:
    """Words of all lengths, repeated and rare, in languages of which one has nearly all rows."""
    rng = np.random.default_rng(seed)
    stems = ["a", "Über", "naïve", "longer" * 3, "longer" * 3 + "s", "x" * 400, "x" * 400 + "y", "日本", "it", "THE", "abcd", "abcde"]
    words = stems + [f"{'rare' * (i % 4)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)]
    rows = [(None, None, None), ("", "b", ""), ("de", None, "12 34 -- \n"), ("en", "ü", "The the THE"), ("fr", "only", "seul")]
    for i in range(300):
        text = rng.choice([" ", "1", "\n", "_-"]).join(rng.choice(words, 12, p=np.r_[np.full(12, 0.06), np.full(80, 0.28 / 80)]))
        rows.append((["en", "en", "en", "de", None][i % 5], ["a", "a", "b", None, "É"][i % 7 % 5], text))
    rows += rows[-3:]
    return [(*row, 0, "extra") for row in rows]


def _compare(spark, found, documents) -> list[str]:
    con = duckdb.connect()
    con.register("documents", documents)
    return oracle.compare(found, con, SOURCE_TERMS_SQL)


def test_made_up_documents_match_the_reference(spark):
    docs = spark.createDataFrame(_rows(3), SCHEMA)
    found = source_divergence.audit_sources(docs)
    assert _compare(spark, found, docs.toArrow()) == []
    terms = {r.item for r in found.where("part = 'term'").collect()}
    assert "x" * 400 in terms or "x" * 400 + "y" in terms


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_documents_match_the_reference(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    assert oracle.compare(queries.source_terms(spark, path), con, SOURCE_TERMS_SQL) == []


def test_terms_in_enough_documents_are_kept_whole(spark):
    rows = [("en", "s", f"common{'z' * 50} once{chr(97 + i)}", 0, "") for i in range(10)] + [("en", "t", "common common", 0, "")] * 9
    found = source_divergence.frequent_terms(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.lang, r.source, r.term, r.n) for r in found} == {("en", "s", "common" + "z" * 50, 10)}


@pytest.mark.parametrize("size", [1, 2000, 1 << 20])
def test_summed_counts_lose_nothing(size):
    rng = np.random.default_rng(4)
    names = ["lang", "source", "term", "complete", "n", "docs"]
    rows = [(None, [None, "a"][a], f"t{b}".encode(), bool(a), int(b) + 1, 1) for a, b in rng.integers(0, [2, 30], (500, 2))]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows[i : i + 50]], SUMMED) for i in range(0, 500, 50)]
    n, docs = Counter(), Counter()
    found = list(source_divergence.summed(iter(batches), size))
    for row in pa.Table.from_batches(found).to_pylist():
        key = tuple(row[name] for name in names[:4])
        n[key] += row["n"]
        docs[key] += row["docs"]
    assert docs == Counter(row[:4] for row in rows)
    assert all(n[key] == docs[key] * (int(key[2][1:]) + 1) for key in docs)
    assert size < 1 << 20 or sum(batch.num_rows for batch in found) == len(docs)
    assert list(source_divergence.summed(iter([]), size)) == []


def test_no_documents_give_no_rows(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
