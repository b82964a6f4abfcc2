"""Filtering and mixing stages keep whole rows, whatever their columns are called. All texts are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from frostwell.llm import decontamination, host_quality, mixture, near_duplicates, row_marks

#: Names that the stages use for their own columns.
NAMES = ["copies", "host", "host_kept", "host_rate", "kept", "n_words", "_row", "_host", "_text", "_key", "_id", "_own", "_copies", "_source",
         "_doc", "_of", "_kept", "usual", "size", "target", "share", "extra", "_hashes", "_lines", "_slot", "_bits", "_part", "root", "node", "col"]


def _docs(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 60 + i % 50)) for i in range(90)]
    rows = [(i, texts[i % 80], ["a", "b", None][i % 3], *[f"{name}{i}" for name in NAMES]) for i in range(90)]
    rows += [rows[-1], (None, None, "a", *NAMES), (None, "", None, *NAMES)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in NAMES))


def _items(spark):
    return spark.createDataFrame([(1, "no document has these words in it")], "item_id long, text string")


STAGES = {
    "quality": lambda docs, items: host_quality.keep_good(docs),
    "duplicates": lambda docs, items: near_duplicates.keep_one(docs),
    "benchmark": decontamination.clean_documents,
    "mixture": lambda docs, items: mixture.mix(docs),
}


@pytest.mark.parametrize("stage", STAGES)
@pytest.mark.parametrize("bits", [1 << 24, 64])
def test_rows_come_back_unchanged(spark, stage, bits, monkeypatch):
    """With a bitmap of 64 bits nearly every row counts as marked, which must not change the result."""
    monkeypatch.setattr(row_marks, "MARK_BITS", bits)
    docs = _docs(spark)
    found = STAGES[stage](docs, _items(spark))
    assert found.columns == docs.columns
    rows, before = Counter(found.collect()), Counter(docs.collect())
    assert rows and set(rows) <= set(before)
    if stage == "mixture":
        plan = {(r.source, r.doc_id): r.copies for r in mixture.plan_mixture(docs).collect()}
        assert rows == Counter({row: n * plan[row.source, row.doc_id] for row, n in before.items() if plan[row.source, row.doc_id]})
    if stage == "duplicates":
        texts = Counter(r.text for r in rows.elements() if r.text)
        assert len(texts) == 80 and max(texts.values()) == 1 and sum(rows.values()) == 82
    if stage == "quality":
        judged = host_quality.judge_documents(docs.select("doc_id", "source", "text", "host_kept"))
        assert {r.doc_id for r in judged.where("kept").collect()} == {r.doc_id for r in rows}
    assert STAGES[stage](docs.limit(0), _items(spark)).collect() == []
