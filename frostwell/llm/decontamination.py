"""Benchmark decontamination by greedy string tiling.

Runs of ``SEED_WORDS`` words are the seeds. The benchmark's seeds are a table, and those of the
documents that may be among them are joined to it; a document and an item that share enough seeds are
a pair to look at. In each pair the longest common run of unmarked words, found by running hashes, is
marked in both texts, then the next longest one, until only runs shorter than a seed are left.
The tiles may stand in any order, so a document whose passages were moved around covers an
item as well as a plain copy does. A document is contaminated by an item when its tiles
cover at least ``COVERAGE`` of the item's words. An item with fewer words than a seed, such as
"Yes", says nothing inside a longer text; it contaminates only a document that is that item as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostwell.llm import text_arrays as ta
from frostwell.llm.heavy_keys import join_heavy
from frostwell.llm.row_marks import hash_bitmap, may_be_marked, split_marked
from frostwell.session import written

SEED_WORDS = 5
COVERAGE = 0.8

Batches = Iterator[pa.RecordBatch]


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, letters in lower case and punctuation left out, and the first word of each row."""
    starts, ends, firsts = ta.words(data, offsets, ta.SIGNS)
    return ta.span_hashes(ta.prefix_sums(ta.LOWER[data]), starts, ends), firsts


def _runs(sums: np.ndarray, marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of ``length`` unmarked words; ``marked`` holds running counts."""
    starts = np.flatnonzero(marked[length:] == marked[:-length])
    return starts, ta.span_hashes(sums, starts, starts + length)


def tiled_words(item: np.ndarray, text: np.ndarray, shortest: int) -> int:
    """Words of ``item`` covered by non-overlapping tiles of at least ``shortest`` words that stand in ``text``, too.

    Lengths of tiles fall from round to round, so there are at most about as many rounds as the square root of
    twice the item's words, and a round looks at each word a few times.
    """
    codes = (ta.running_sums(item), ta.running_sums(text))
    marks = (np.zeros(len(item), bool), np.zeros(len(text), bool))
    longest = min(len(item), len(text))
    while longest >= shortest:
        counts = [np.concatenate(([0], np.cumsum(mark))) for mark in marks]

        def common(length: int) -> bool:
            own, other = (_runs(sums, count, length)[1] for sums, count in zip(codes, counts, strict=True))
            return bool(len(own) and len(other) and np.isin(own, other).any())

        low, high = shortest - 1, longest
        while low < high:  # a common run holds common runs of every smaller length
            middle = high if high == longest else (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        if low < shortest:
            break
        places, hashes = _runs(codes[0], counts[0], low)
        at, others = _runs(codes[1], counts[1], low)
        order = np.argsort(others, kind="stable")
        at, others = at[order], others[order]
        shared = np.isin(hashes, others)
        nexts: dict[int, int] = {}
        free = 0
        for place, code in zip(places[shared].tolist(), hashes[shared], strict=True):
            if place < free:
                continue
            k = nexts.get(code, int(np.searchsorted(others, code)))
            while k < len(at) and others[k] == code and (marks[1][at[k]] or marks[1][at[k] + low - 1]):
                k += 1
            if k < len(at) and others[k] == code:
                marks[0][place : place + low] = True
                marks[1][at[k] : at[k] + low] = True
                free, k = place + low, k + 1
            nexts[code] = k
        longest = low - 1
    return int(marks[0].sum())


def _item_seeds(batches: Batches) -> Batches:
    for batch in batches:
        for first, _, data, offsets in ta.blocks(batch.column(1)):
            codes, firsts = word_codes(data, offsets)
            seeds, heads = ta.shingle_hashes(codes, firsts, SEED_WORDS)
            row = np.repeat(np.arange(len(heads) - 1), np.diff(heads))
            columns = [batch.column(0).take(pa.array(row + first)), pa.array(seeds.view(np.int64)), pa.array(np.diff(firsts)[row])]
            yield pa.RecordBatch.from_arrays(columns, ["item", "seed", "size"])


def _shared_seeds(bitmap):
    """Each document's distinct seeds that may be in the benchmark."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for first, _, data, offsets in ta.blocks(batch.column(1)):
                seeds, heads = ta.shingle_hashes(*word_codes(data, offsets), SEED_WORDS)
                hits = np.flatnonzero(may_be_marked(bitmap.value, seeds))
                row = np.searchsorted(heads, hits, "right") - 1
                pairs = np.unique(np.stack((row.astype(np.uint64), seeds[hits]), axis=1), axis=0)
                columns = [batch.column(0).take(pa.array(pairs[:, 0].astype(np.int64) + first)), pa.array(pairs[:, 1].copy().view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "seed"])

    return run


def _tile_pairs(least: float):
    def run(batches: Batches) -> Batches:
        last, text = None, np.zeros(0, np.uint64)
        for batch in batches:
            covered = []
            for key, own, wanted in zip(*(batch.column(k) for k in (0, 2, 4)), strict=True):
                if last is None or key != last:
                    last, text = key, word_codes(*ta.text_rows(pa.array([own.as_py()])))[0]
                item = word_codes(*ta.text_rows(pa.array([wanted.as_py()])))[0]
                covered.append(tiled_words(item, text, min(SEED_WORDS, len(item))) / len(item))
            found = np.array(covered, float)
            rows = pa.array(np.flatnonzero(found >= least))
            columns = [*(batch.column(k).take(rows) for k in (0, 1, 3)), pa.array(found).take(rows)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "item_id", "coverage"])

    return run


def _covered_items(rows: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """``key``, ``doc_id``, ``item_id`` and ``coverage`` for every row (``key``, ``doc_id``, ``text``) and item it covers."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("wanted")).withColumn("item", F.xxhash64("item_id", "wanted")).dropDuplicates(["item"])
    seeds = items.select("item", "wanted").mapInArrow(_item_seeds, "item long, seed long, size long")
    seeds = written(seeds.groupBy("item", "seed", "size").agg(F.count("*").alias("places")), "benchmark-seeds")
    hits = rows.select("key", "text").mapInArrow(_shared_seeds(hash_bitmap(seeds, "seed")), "key long, seed long")
    hits = written(hits, "shared-seeds")
    # A seed that stands in very many documents is dealt into parts.
    wanted = seeds.join(hits.groupBy("seed").agg(F.count("*").alias("rows")), "seed")
    pairs = join_heavy(hits, wanted, ["seed"], "rows").groupBy("key", "item", "size").agg(F.sum("places").alias("places"))
    # Even apart from each other, fewer seeds could not cover enough words.
    pairs = written(pairs.where(F.col("places") * SEED_WORDS >= F.col("size") * least).select("key", "item"), "document-items")
    texts = split_marked(rows, "key", pairs, "key")[0].join(pairs, "key").join(items, "item")
    texts = texts.select("key", "doc_id", "text", "item_id", "wanted")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return texts.mapInArrow(_tile_pairs(least), f"key long, doc_id long, item_id {kind}, coverage double")


def contaminations(docs: DataFrame, benchmark: DataFrame, least: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage`` for every document and benchmark item it covers; clean documents have no row.

    Letters are compared in lower case and punctuation is ignored. Null or empty texts and
    items match nothing, and an item of fewer than ``SEED_WORDS`` words only a document of just
    these words. A repeated document gives its rows again; a repeated item counts once.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _covered_items(rows, benchmark, least).drop("key")


def clean_documents(docs: DataFrame, benchmark: DataFrame, least: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, unchanged, that cover no benchmark item."""
    key = F.xxhash64("doc_id", "text").alias("key")
    found = _covered_items(docs.select(key, F.col("doc_id").cast("long"), F.col("text").cast("string")), benchmark, least)
    found = written(found.select("key").distinct(), "contaminated-keys")
    changed, clean = split_marked(docs.select(key, F.struct(*docs.columns).alias("_row")), "key", found, "key")
    return clean.select("_row.*").union(changed.join(found, "key", "left_anti").select("_row.*"))
