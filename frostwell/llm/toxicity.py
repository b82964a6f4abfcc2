"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic if at least one of its sentences is: its probability is the noisy-or of
its sentences' probabilities. Training only sees document labels, and the noisy-or hands
the blame to the sentences that best explain them, so the model also says where to look.
A sentence's logit is a bias plus hashed weights of its words and of their beginnings,
which carry a stem over to inflected forms that were never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostwell.llm import text_arrays as ta
from frostwell.llm.samples import labelled_sample

BUCKETS = 1 << 18
STEMS = (4, 5, 6, 8)
#: The model is fitted on at most this many labelled documents of each label.
SAMPLE_PER_LABEL = 2000
THRESHOLD = 0.3

_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets (words by features, unused ones at the extra last bucket), the words' sentences, and where sentences start."""
    starts, ends, _ = ta.words(data, offsets, ta.SIGNS)
    sums = ta.prefix_sums(ta.LOWER[data])
    spans = [ta.span_hashes(sums, starts, ends) % np.uint64(BUCKETS)]
    for length in STEMS:
        stem = ta.span_hashes(sums, starts, np.minimum(starts + length, ends)) * np.uint64(2 * length + 1)
        spans.append(np.where(ends - starts >= length, ta.mix(stem) % np.uint64(BUCKETS), np.uint64(BUCKETS)))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = _ENDS[data]
    cut[offsets[:-1]] = True
    cuts = np.flatnonzero(cut)
    return np.stack(spans, 1).astype(np.int32), np.searchsorted(cuts, starts, "right") - 1, cuts


def _log_safe(logits: np.ndarray) -> np.ndarray:
    """Minus the log probability that a sentence is harmless."""
    return np.logaddexp(0.0, logits)


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, rounds: int = 60, rate: float = 2.0, start: float = 1e-3, penalty: float = 4e-4) -> SentenceModel:
    """Weights by AdaGrad on the noisy-or likelihood of the document labels.

    ``start`` damps buckets that few documents use, which would otherwise learn those documents
    by heart. Words can only speak for toxicity (weights stay at zero or above), and
    ``penalty`` keeps those at zero that explain too little.

    Without examples of both labels the model scores every document at the rate of the labels seen.
    """
    weights, bias = np.zeros(BUCKETS + 1), -6.0
    if not len(toxic) or toxic.min() == toxic.max():
        return SentenceModel(weights, 20.0 if len(toxic) and toxic.min() == 1 else -20.0)
    parts, sentences, rows, seen = [], [], [], 0
    for first, _, data, offsets in ta.blocks(texts):
        buckets, sentence, cuts = _features(data, offsets)
        used, sentence = np.unique(sentence, return_inverse=True)
        parts.append(buckets)
        sentences.append(sentence.astype(np.int32) + seen)
        rows.append(np.searchsorted(offsets, cuts[used], "right") - 1 + first)
        seen += len(used)
    buckets, sentence, row = np.concatenate(parts), np.concatenate(sentences), np.concatenate(rows)
    # Buckets of one word only cannot be told from noise.
    common = np.bincount(buckets.ravel(), minlength=BUCKETS + 1) > 2
    common[BUCKETS] = False
    at, column = np.nonzero(common[buckets])
    bucket, sentence = buckets[at, column], sentence[at]
    del buckets, at, column
    total, positive = weight.sum(), toxic == 1
    squares, bias_squares = np.full(BUCKETS + 1, start), start
    for _ in range(rounds):
        logits = bias + np.bincount(sentence, weights[bucket], minlength=seen)
        harmless = np.exp(-np.bincount(row, _log_safe(logits), minlength=len(toxic)))
        pull = np.where(positive, -harmless / np.maximum(1 - harmless, 1e-9), 1.0) * weight / total
        slope = pull[row] / (1 + np.exp(-np.clip(logits, -40, 40)))
        change = np.bincount(bucket, slope[sentence], minlength=BUCKETS + 1)
        squares += change**2
        weights = np.maximum(weights - rate * (change + penalty) / np.sqrt(squares), 0.0)
        bias_squares += slope.sum() ** 2
        bias -= rate * slope.sum() / np.sqrt(bias_squares)
    weights[BUCKETS] = 0.0
    return SentenceModel(weights, float(bias))


def score_texts(model: SentenceModel, column: pa.Array) -> tuple[np.ndarray, list[str | None]]:
    """Each text's toxicity, and its most toxic sentence where the text reaches the threshold."""
    scores, worst = [], []
    for _, _, data, offsets in ta.blocks(column):
        buckets, sentence, cuts = _features(data, offsets)
        logits = np.full(len(cuts), -np.inf)
        used = np.unique(sentence)
        logits[used] = model.bias + np.bincount(sentence, model.weights[buckets].sum(1), minlength=len(cuts))[used]
        row = np.searchsorted(offsets, cuts, "right") - 1
        inside = row < len(offsets) - 1
        score = 1 - np.exp(-np.bincount(row[inside], _log_safe(logits[inside]), minlength=len(offsets) - 1))
        scores.append(score)
        bounds = np.append(cuts, len(data))
        for at, value in enumerate(score):
            if value < THRESHOLD:
                worst.append(None)
                continue
            own = np.flatnonzero(row == at)
            best = own[np.argmax(logits[own])]
            worst.append(data[bounds[best] : bounds[best + 1]].tobytes().decode("utf-8", "replace").strip())
    return (np.concatenate(scores) if scores else np.zeros(0)), worst


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> SentenceModel:
    """A model from ``labels.toxic`` (0 or 1) of a bounded sample of documents, fitted on the driver."""
    sample = labelled_sample(docs, labels, "toxic", per_label).toArrow()
    toxic, weight = sample["toxic"].to_numpy().astype(np.int64), sample["weight"].to_numpy()
    return fit(sample["text"].combine_chunks(), toxic, weight)


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``sentence``, the one that most speaks for a toxic document, for every row.

    A text that is null or has no words scores 0. Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, worst = score_texts(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(worst, pa.string())], ["doc_id", "score", "sentence"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, score double, sentence string")
