"""How far the sources of each language lie apart, and the terms that set one apart.

The terms worth comparing are those in enough documents. They are found without a count of
every distinct word, most of which are rare: the first pass counts the documents of each prefix of a
few bytes, and only terms whose prefix is in enough documents go on to the next pass, where prefixes are twice as long.
A term no longer than the prefix is complete and counted with its source. What goes on is
written, so each pass reads less than the one before, and passes end when no prefix is left.

Shares of terms are whole numbers of a billion, rounded down, so results are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostwell.llm import text_arrays as ta
from frostwell.session import written

LEAST_DOCS = 10
TOP_TERMS = 10
FIRST_PREFIX = 4
#: Size of the bitmap that says which prefixes go on: 2 MB whatever their number.
PREFIX_BITS = 1 << 24
BLOCK_BYTES = 2 << 20
#: Size of the counts that a task sums up before it hands them on.
HELD_BYTES = 16 << 20

#: Bytes between terms: ASCII other than letters.
GAPS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

Batches = Iterator[pa.RecordBatch]


def _terms(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The given spans of the text as an array of bytes; everything between them must be gaps."""
    offsets = np.concatenate(([0], np.cumsum(stops - starts)))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~GAPS[data]])])


def count_documents(terms: pa.Array, row: np.ndarray, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term, group of its row) with their occurrences and number of rows."""
    terms = terms.dictionary_encode()
    size = max(len(terms.dictionary), 1)
    own, times = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)
    key = group[own // size] * size + own % size
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    times = np.add.reduceat(times[order], first)
    return terms.dictionary.take(pa.array(key[order][first] % size)), key[order][first] // size, times, np.diff(first, append=len(key))


def _count_level(size: int) -> Callable[[Batches], Batches]:
    """Occurrences and documents of terms of up to ``size`` bytes by source, and of longer ones' prefixes by language."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            lang, source = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
            lang_of, source_of = lang.indices.to_numpy().astype(np.int64), source.indices.to_numpy().astype(np.int64)
            pair_of = lang_of * len(source.dictionary) + source_of
            for first, last, data, offsets in ta.blocks(batch.column(2), BLOCK_BYTES):
                data = ta.LOWER[data]
                starts, stops, firsts = ta.words(data, offsets, GAPS)
                row = np.repeat(np.arange(last - first), np.diff(firsts))
                terms, whole = _terms(data, starts, stops), stops - starts <= size
                for complete, group_of in ((True, pair_of), (False, lang_of)):
                    part = np.flatnonzero(whole == complete)
                    own = terms.take(pa.array(part))
                    own, group, times, docs = count_documents(own if complete else pc.binary_slice(own, 0, size), row[part], group_of[first:last])
                    if complete:
                        languages, sources = group // len(source.dictionary), source.dictionary.take(pa.array(group % len(source.dictionary)))
                    else:
                        languages, sources = group, pa.nulls(len(group), pa.string())
                    columns = [lang.dictionary.take(pa.array(languages)), sources, own.cast(pa.binary()), pa.array(np.full(len(group), complete))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(times), pa.array(docs)], ["lang", "source", "term", "complete", "n", "docs"])

    return lambda batches: summed(run(batches))


def summed(counts: Batches, size: int = HELD_BYTES) -> Batches:
    """The counts of a task's blocks with equal terms added up, so that few rows are shuffled.

    Most terms come back in every block. Sums that still take over half of ``size`` bytes go on, so
    a task holds little more than that.
    """
    keys = ["lang", "source", "term", "complete"]
    held: list[pa.RecordBatch] = []

    def total() -> pa.Table:
        table = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        return table.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"]).combine_chunks()

    taken = 0
    for batch in counts:
        held.append(batch)
        taken += batch.nbytes
        if taken > size:
            table = total()
            held, taken = table.to_batches(), table.nbytes
            if 2 * taken > size:
                yield from held
                held, taken = [], 0
    if held:
        yield from total().to_batches()


def _language_hashes(languages: pa.Array) -> np.ndarray:
    """A hash for each row's language."""
    codes = languages.dictionary_encode()
    data, offsets = ta.text_rows(codes.dictionary)
    return ta.span_hashes(ta.prefix_sums(data), offsets[:-1], offsets[1:])[codes.indices.to_numpy()]


def _prefix_bits(batches: Batches) -> Batches:
    """Bits of the bitmap for languages and prefixes."""
    for batch in batches:
        data, offsets = ta.text_rows(batch.column(1).cast(pa.large_binary()))
        places = ta.mix(ta.span_hashes(ta.prefix_sums(data), offsets[:-1], offsets[1:]) ^ _language_hashes(batch.column(0))) % np.uint64(PREFIX_BITS)
        slots, which = np.unique(places >> np.uint64(6), return_inverse=True)
        bits = np.zeros(len(slots), np.uint64)
        np.bitwise_or.at(bits, which, np.uint64(1) << (places & np.uint64(63)))
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(bits.view(np.int64))], ["slot", "bits"])


def _longer_terms(size: int, bitmap) -> Callable[[Batches], Batches]:
    """Rows with only their terms of over ``size`` bytes whose prefix goes on, a space between them; rows without any are left out."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            languages = _language_hashes(batch.column(0))
            for first, last, data, offsets in ta.blocks(batch.column(2), BLOCK_BYTES):
                data = ta.LOWER[data]
                starts, stops, firsts = ta.words(data, offsets, GAPS)
                row = np.repeat(np.arange(last - first), np.diff(firsts))
                part = np.flatnonzero(stops - starts > size)
                starts, stops, row = starts[part], stops[part], row[part]
                places = ta.mix(ta.span_hashes(ta.prefix_sums(data), starts, starts + size) ^ languages[first:last][row]) % np.uint64(PREFIX_BITS)
                part = np.flatnonzero(bitmap.value[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1))
                starts, stops, row = starts[part], stops[part], row[part]
                edge = np.zeros(len(data) + 1, np.int8)
                edge[starts] += 1
                edge[stops] -= 1
                kept = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
                after = stops[stops < offsets[row + 1]]  # the gap behind a term parts it from the next one
                data[after], kept[after] = 32, True
                places = np.concatenate(([0], np.cumsum(kept)))[offsets]
                texts = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(places), pa.py_buffer(data[kept]))
                rows = pa.array(np.flatnonzero(np.diff(places)))
                columns = [batch.column(k).slice(first, last - first).take(rows) for k in range(2)]
                yield pa.RecordBatch.from_arrays([*columns, texts.take(rows).cast(pa.string())], ["lang", "source", "text"])

    return run


def _bitmap(prefixes: DataFrame):
    """The prefixes' bitmap, sent to every task; at most ``PREFIX_BITS / 64`` rows reach the driver."""
    slots = prefixes.select("lang", "term").mapInArrow(_prefix_bits, "slot int, bits long").groupBy("slot").agg(F.bit_or("bits")).collect()
    bitmap = np.zeros(PREFIX_BITS // 64, np.int64)
    bitmap[[row[0] for row in slots]] = [row[1] for row in slots]
    return prefixes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCS) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n`` for every term in at least ``least`` rows of its language, and each source that has it.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls. Terms are runs of letters, all characters
    beyond ASCII counting as letters; only A to Z are lower-cased.
    """
    rest, size, found = docs.select("lang", "source", "text"), FIRST_PREFIX, None
    while True:
        counted = rest.mapInArrow(_count_level(size), "lang string, source string, term binary, complete boolean, n long, docs long")
        counted = written(counted.groupBy("lang", "source", "term", "complete").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "prefix-counts")
        # Prefixes have one row each; a complete term's documents are summed over its sources.
        complete = counted.where("complete")
        enough = complete.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term")
        kept = complete.join(enough, ["lang", "term"]).select("lang", "source", F.col("term").cast("string").alias("term"), "n")
        found = kept if found is None else found.union(kept)
        prefixes = counted.where(~F.col("complete") & (F.col("docs") >= least))
        if prefixes.isEmpty():
            return found
        rest = written(rest.mapInArrow(_longer_terms(size, _bitmap(prefixes)), "lang string, source string, text string"), "longer-terms")
        size *= 2


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, in billionths and at least 1; exact for any counts."""
    billionths = (count + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", billionths, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _apart(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit_sources(docs: DataFrame, least: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source of a language apart.

    Part ``pair`` has a row for each other source of the language, valued by how far the two sources' term shares lie
    apart over all frequent terms. Part ``term`` has the ``top`` terms that the source uses more than its
    language does. Null languages, sources and texts are empty ones. A repeated row counts as a further
    document. Equal values rank by item; without rows the result has none.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = written(frequent_terms(docs, least), "frequent-terms")
    by_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    by_lang = by_term.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(by_lang, "lang", "left").join(by_source, ["lang", "source"], "left").na.fill(0)
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = written(groups.withColumn("none", none), "source-groups")

    posts = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    posts = written(posts.select("lang", "source", "term", "p", "none", "lang_total", "terms"), "term-shares")
    return _ranked(_source_pairs(posts, groups), None).union(_ranked(_own_terms(posts, by_term), top))


def _own_terms(posts: DataFrame, by_term: DataFrame) -> DataFrame:
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    rows = posts.join(by_term, ["lang", "term"]).withColumn("q", q).where("p > q")
    return rows.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))


def _source_pairs(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every two sources of a language.

    Most terms are missing from most sources, so the sum over all terms is put together from
    the terms that both sources have, those of one side against the other's share of a missing term, and the rest.
    """
    a, b = (posts.select("lang", "term", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "p", "none"))) for side in "ab")
    ends = ["lang", "source_a", "source_b"]
    p, q, no_p, no_q = (F.col(c) for c in ("p_a", "p_b", "none_a", "none_b"))
    both = a.join(b, ["lang", "term"]).where("source_a < source_b")
    both = both.groupBy(*ends).agg(F.sum(_apart(p, q) - _apart(p, no_q) - _apart(no_p, q) + _apart(no_p, no_q)).alias("value"))

    others = groups.select("lang", *(F.col(c).alias(f"{c}_b") for c in ("source", "none", "own_terms")))
    levels = posts.groupBy("lang", F.col("source").alias("source_a"), F.col("p").alias("p_a")).agg(F.count("*").alias("times"))
    single = levels.join(others, "lang").where("source_a <> source_b")
    single = single.groupBy(*ends).agg(F.sum(F.col("times") * _apart(p, no_q)).alias("value"))
    rest = groups.select("lang", "terms", *(F.col(c).alias(f"{c}_a") for c in ("source", "none", "own_terms")))
    rest = rest.join(others, "lang").where("source_a <> source_b")
    missing = F.when(F.col("terms") > 0, (F.col("terms") - F.col("own_terms_a") - F.col("own_terms_b")) * _apart(no_p, no_q)).otherwise(0)

    def turned(rows: DataFrame) -> DataFrame:
        return rows.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value")

    parts = rest.select(*ends, missing.alias("value")).unionByName(both).unionByName(turned(both)).unionByName(single).unionByName(turned(single))
    total = parts.groupBy(*ends).agg(F.sum("value").alias("value"))
    return total.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), "value")


def _ranked(rows: DataFrame, top: int | None) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rows = rows.withColumn("rank", F.row_number().over(order))
    return rows if top is None else rows.where(F.col("rank") <= top)
