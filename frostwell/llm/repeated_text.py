"""Repeated passages by longest previous factors.

The longest previous factor of a position is the longest string from there on that also starts
earlier in the corpus. In suffix order the earlier position that shares most with another one is the
nearest earlier one before or behind it, so two searches for the previous and next smaller
position give every factor. Where a factor reaches ``length`` bytes, these bytes are a later copy.
Factors are followed to ``length`` bytes and no further.

Suffixes only have to be in order among those that can share ``length`` bytes, so the corpus is cut up:

1. Of all strings of ``GRAM`` bytes inside a window of ``length`` bytes, the one with the least
   hash is the window's anchor. Equal windows have equal anchors. Neighbouring windows with one
   anchor form a stretch, and most stretches end here because nobody shares their anchor.
2. Stretches that are equal as a whole repeat in every window; only the first of them goes on.
3. Different stretches of one anchor meet with their bytes. Their suffixes are sorted and the factors
   found. An anchor with too many different stretches for one task has its windows counted
   by fingerprint instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostwell.llm import text_arrays as ta
from frostwell.llm.heavy_keys import join_heavy
from frostwell.llm.row_marks import split_marked
from frostwell.session import written

LENGTH = 400
GRAM = 300
#: Different stretches of one anchor whose suffixes a task sorts.
MOST_STRETCHES = 1000
#: Suffixes sorted at once; an anchor's are never parted.
SORTED_SUFFIXES = 1 << 15

PLACE = "struct(doc_id, key, begin)"


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Row, first window start in the row, number of windows, anchor hash and content hash of every stretch."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums, at = ta.prefix_sums(data), np.arange(len(data) - gram + 1)
    grams = ta.span_hashes(sums, at, at + gram)
    anchor = _least_in_windows(grams & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64), length - gram + 1)
    anchor = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[row + 1])
    anchor, row = anchor[starts], row[starts]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    counts = np.diff(first, append=len(starts))
    begin = starts[first]
    content = ta.span_hashes(sums, begin, begin + counts - 1 + length)
    return row[first], begin - offsets[row[first]], counts, grams[anchor[first]], content


def previous_factors(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, cut to the row's length: its longest previous factor, and whether a later suffix equals it.

    Rows of bytes stand in corpus order.
    """
    count, length = suffixes.shape
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{length}").ravel(), kind="stable")
    ranked = suffixes[order]
    differ = np.ones((count + 1, length + 1), bool)  # true behind the last byte, and everywhere at either end
    np.not_equal(ranked[1:], ranked[:-1], out=differ[1:-1, :length])
    shared = differ.argmax(axis=1)  # with the suffix before, for each suffix and the end
    factors = np.zeros(count, np.int64)
    for step, common in ((-1, shared[:-1].copy()), (1, shared[1:].copy())):
        near = np.arange(count) + step
        while True:
            # Positions between a suffix and its candidate are all later, so a later candidate hands on its own.
            later = np.flatnonzero((near >= 0) & (near < count))
            later = later[order[near[later]] > order[later]]
            if not len(later):
                break
            common[later] = np.minimum(common[later], common[near[later]])
            near[later] = near[near[later]]
        common[(near < 0) | (near >= count)] = 0
        factors[order] = np.maximum(factors[order], common)
    copied = np.zeros(count, bool)
    copied[order] = shared[1:] == length
    return factors, copied


def repeated_windows(contexts: pa.Array, windows: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """For every window start of every context, in order, whether an equal one of ``length`` bytes comes before it.

    Contexts stand in corpus order. Without ``keep_first`` one that only comes later counts too.
    """
    data, offsets = ta.text_rows(contexts)
    heads = np.concatenate(([0], np.cumsum(windows)))
    starts = np.arange(heads[-1]) - np.repeat(heads[:-1], windows) + np.repeat(offsets[:-1], windows)
    factors, copied = previous_factors(np.lib.stride_tricks.sliding_window_view(data, length)[starts])
    return factors >= length if keep_first else (factors >= length) | copied


def _find_stretches(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ta.blocks(batch.column(2)):
                row, begin, counts, anchor, content = stretches(data, offsets, length, gram)
                own = pa.array(row + first)
                columns = [batch.column(0).take(own), batch.column(1).take(own), pa.array(begin.astype(np.int32)), pa.array(counts.astype(np.int32))]
                columns += [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "begin", "windows", "anchor", "content"])

    return find


def _cut_contexts(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("anchor", "key", "doc_id", "begin", "windows", "context", "kinds")}
            for key, doc_id, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                raw = text.encode()
                for span in spans:
                    begin, windows = span["begin"], span["windows"]
                    row = (span["anchor"], key, doc_id, begin, windows, raw[begin : begin + windows - 1 + length], span["kinds"])
                    for name, value in zip(out, row, strict=True):
                        out[name].append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], list(out))

    return cut


def _match_contexts(length: int, keep_first: bool):
    def flush(table: pa.Table) -> pa.RecordBatch:
        windows = table["windows"].to_numpy().astype(np.int64)
        repeated = repeated_windows(table["context"].combine_chunks().cast(pa.large_binary()), windows, length, keep_first)
        owner = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        hit = np.flatnonzero(repeated)
        first = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(owner[hit], prepend=-1) != 0))
        counts, at = np.diff(first, append=len(hit)), hit[first]
        begin = table["begin"].to_numpy()[owner[at]] + place[at]
        keys = table["key"].to_numpy()[owner[at]]
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(begin.astype(np.int32)), pa.array(counts.astype(np.int32))], ["key", "begin", "windows"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in filter(len, batches):
            anchors, windows = batch.column(0).to_numpy(), batch.column(4).to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(anchors)) + 1).tolist(), len(anchors)]
            for start, stop in zip(bounds, bounds[1:], strict=False):
                if size >= SORTED_SUFFIXES and held[-1].column(0)[-1].as_py() != anchors[start]:
                    yield flush(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(batch.slice(start, stop - start))
                size += int(windows[start:stop].sum())
        if held:
            yield flush(pa.Table.from_batches(held))

    return match


def _window_prints(length: int):
    """One row for each window of the contexts, with a fingerprint of its bytes."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ta.blocks(batch.column(5).cast(pa.large_binary())):
                windows = batch.column(4).to_numpy()[first:last].astype(np.int64)
                owner = np.repeat(np.arange(last - first), windows)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
                starts = offsets[owner] + place
                found = ta.span_hashes(ta.prefix_sums(data), starts, starts + length).view(np.int64)
                own = pa.array(owner + first)
                begin = pa.array((batch.column(3).to_numpy()[owner + first] + place).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(found), batch.column(1).take(own), batch.column(2).take(own), begin], ["print", "key", "doc_id", "begin"])

    return prints


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs, sizes = [], [], [], []
            for text, spans in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                raw = (text or "").encode()
                parts, end, gone, count = [], 0, 0, 0
                for span in sorted((s["begin"], s["begin"] + s["windows"] - 1 + length) for s in spans or ()):
                    if span[0] > end or not count:
                        parts.append(raw[end : span[0]])
                        count += 1
                        gone += span[1] - span[0]
                        end = span[1]
                    elif span[1] > end:
                        gone += span[1] - end
                        end = span[1]
                parts.append(raw[end:])
                kept.append(b"".join(parts))
                removed.append(gone)
                runs.append(count)
                sizes.append(len(raw))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = True) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes (UTF-8) of every row of ``docs``.

    Every byte inside a string of ``length`` bytes that also starts earlier in the corpus (by
    doc_id and position) is removed; without ``keep_first``, one that starts anywhere else. Matches
    stay within a document, may overlap and are judged on the input. A null text is empty.
    With ``keep_first``, rows that repeat both id and text count once and give one row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("key", F.xxhash64("doc_id", "text"))
    if keep_first:
        docs = docs.dropDuplicates(["key"])
    found = docs.where(F.octet_length("text") >= length).select("key", "doc_id", "text")
    found = found.mapInArrow(_find_stretches(length, gram), "key long, doc_id long, begin int, windows int, anchor long, content long")
    anchors = written(found.groupBy("anchor").agg(F.count("*").alias("rows")).where("rows > 1"), "shared-anchors")
    # Found once more rather than shuffled: few stretches share their anchor.
    shared = written(split_marked(found, "anchor", anchors, "anchor")[0], "shared-stretches")
    place = F.expr(PLACE)
    contents = shared.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.min("windows").alias("windows"), F.count("*").alias("rows"))
    contents = written(contents, "stretch-contents")
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")

    # Stretches that stand elsewhere as a whole.
    again = join_heavy(shared, contents.where("rows > 1").drop("windows"), ["anchor", "content"], "rows")
    again = again.where(place > F.col("first")) if keep_first else again
    again = again.select("key", "begin", "windows")

    # The first of each content, where its anchor has others.
    meets = join_heavy(contents.select("anchor", "first.*", "windows"), kinds, ["anchor"], "kinds")
    spans = meets.groupBy("key").agg(F.collect_list(F.struct("anchor", "begin", "windows", "kinds")).alias("spans"))
    spans = written(spans, "compared-stretches")
    contexts = split_marked(docs, "key", spans, "key")[0].join(spans, "key").select("key", "doc_id", "text", "spans")
    contexts = contexts.mapInArrow(_cut_contexts(length), "anchor long, key long, doc_id long, begin int, windows int, context binary, kinds long")
    contexts = written(contexts, "stretch-contexts")
    sorted_here = contexts.where(F.col("kinds") <= MOST_STRETCHES).drop("kinds")
    sorted_here = sorted_here.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "key", "begin")
    parts = sorted_here.mapInArrow(_match_contexts(length, keep_first), "key long, begin int, windows int")

    many = contexts.where(F.col("kinds") > MOST_STRETCHES).drop("kinds")
    many = many.mapInArrow(_window_prints(length), "print long, key long, doc_id long, begin int")
    times = many.groupBy("print").agg(F.min(place).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    many = join_heavy(many, written(times, "repeated-windows"), ["print"], "rows")
    many = many.where(place > F.col("first")) if keep_first else many

    gone = again.union(parts).union(many.select("key", "begin", F.lit(1).alias("windows")))
    gone = written(gone.groupBy("key").agg(F.collect_set(F.struct("begin", "windows")).alias("gone")), "repeated-passages")
    changed, rest = split_marked(docs, "key", gone, "key")
    rows = changed.join(gone, "key", "left").select("doc_id", "text", "gone").union(rest.select("doc_id", "text", F.lit(None)))
    return rows.mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
