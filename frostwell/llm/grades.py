"""Graded quality of documents by ordinal cumulative-link regression.

One set of weights over hashed pieces of text places a document on a line, and ordered
thresholds cut that line into grades. The model gives the expected grade and the
probability of reaching a grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostwell.llm import text_arrays as ta
from frostwell.llm.samples import held_out, labelled_sample

BUCKETS = 1 << 12
#: The model is fitted on at most this many graded documents of each grade.
SAMPLE_PER_GRADE = 1500


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray


def text_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text: square roots of the shares of its hashed byte triples and of words that repeat the word before."""
    rows = len(offsets) - 1
    line = np.zeros((rows, BUCKETS), np.float32)
    if not len(data):
        return line
    row = np.repeat(np.arange(rows), np.diff(offsets))
    codes = data.astype(np.uint32)
    triples = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
    inside = row[2:] == row[:-2]
    cells = row[2:][inside] * BUCKETS + (triples[inside] >> np.uint32(20))
    line += np.bincount(cells, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    line /= np.maximum(np.diff(offsets), 1)[:, None]
    hashes, firsts = ta.word_hashes(data, offsets)
    word_row = np.repeat(np.arange(rows), np.diff(firsts))
    again = (hashes[1:] == hashes[:-1]) & (word_row[1:] == word_row[:-1])
    line[:, 0] = np.bincount(word_row[1:][again], minlength=rows) / np.maximum(np.diff(firsts), 1)
    return np.sqrt(line)


def _below(model: GradeModel, place: np.ndarray) -> np.ndarray:
    """Probability of each grade or a lower one; one column for each grade but the last."""
    return 1 / (1 + np.exp(np.clip(place[:, None] - model.thresholds[None, :], -40, 40)))


def fit(vectors: np.ndarray, grades: np.ndarray, weight: np.ndarray, top: int, steps: int = 250, rate: float = 0.15, shrink: float = 3e-5) -> GradeModel:
    """Weights and ordered thresholds for the grades 0 to ``top`` by Adam on the cumulative-link likelihood."""
    gaps = np.zeros(top)
    gaps[0] = -1.0
    weights = np.zeros(vectors.shape[1], np.float32)
    if not len(grades):
        return GradeModel(weights, np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:])))))
    weight = weight / weight.sum()
    slow = [np.zeros(len(weights) + top), np.zeros(len(weights) + top)]
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:]))))
        below = _below(GradeModel(weights, thresholds), vectors @ weights)
        edges = np.hstack((np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))))
        upper, lower = edges[rows, grades + 1], edges[rows, grades]
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) * weight / chance, lower * (1 - lower) * weight / chance
        by_threshold = np.bincount(grades, -up, minlength=top + 1)[:top] + np.bincount(grades, low, minlength=top + 1)[1:]
        by_gap = np.cumsum(by_threshold[::-1])[::-1]
        by_gap[1:] *= np.exp(gaps[1:])
        change = np.concatenate((vectors.T @ (up - low).astype(np.float32) + shrink * weights, by_gap))
        slow[0] = 0.9 * slow[0] + 0.1 * change
        slow[1] = 0.99 * slow[1] + 0.01 * change**2
        move = rate * (slow[0] / (1 - 0.9**step)) / (np.sqrt(slow[1] / (1 - 0.99**step)) + 1e-8)
        weights = (weights - move[: len(weights)]).astype(np.float32)
        gaps = gaps - move[len(weights) :] / 3
    return GradeModel(weights, np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:])))))


def _vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in ta.blocks(batch.column(2)):
            vectors = [row.tobytes() for row in text_vectors(data, offsets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first), pa.array(vectors, pa.binary())],
                ["grade", "weight", "vector"],
            )


def train(docs: DataFrame, ratings: DataFrame, top: int, per_grade: int = SAMPLE_PER_GRADE) -> GradeModel:
    """A model from ``ratings`` (``doc_id``, ``grade`` from 0 to ``top``) of a bounded sample of documents.

    Executors make the sample's vectors; the driver fits them.
    """
    sample = labelled_sample(docs, ratings.select("doc_id", F.col("grade").cast("int")), "grade", per_grade)
    sample = sample.mapInArrow(_vector_batches, "grade int, weight double, vector binary").toArrow()
    vectors = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return fit(vectors, sample["grade"].to_numpy().astype(np.int64), sample["weight"].to_numpy(), top)


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int = 1, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row.

    The tail probability is that of grade ``wanted`` or better; a document is kept if it is at
    least ``least``. A null text is graded as an empty one. Repeated rows are graded alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ta.blocks(batch.column(1)):
                above = 1 - _below(shared.value, text_vectors(data, offsets) @ shared.value.weights)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(above.sum(1)), pa.array(above[:, wanted - 1])],
                    ["doc_id", "expected_grade", "tail_probability"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    graded = rows.mapInArrow(grade, "doc_id long, expected_grade double, tail_probability double")
    return graded.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "expected_grade", "tail_probability", (F.col("tail_probability") >= least).alias("kept")
    )
