"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

1. Every document gets the set of its word shingles and a signature of ``COORDINATES``
   minima. Documents with the same set are one from here on.
2. Documents are posted under each (coordinate, value) pair of a signature prefix. Two sets
   that reach the wanted similarity agree in one of those but for a chance of 0.2 to the
   power of the prefix. Lists that are long because many documents share a passage are
   not merged whole: they are split by the values of the next coordinates.
3. Within a list the whole signatures are compared, counting agreeing coordinates, and
   documents above ``LEAST_MATCHES`` are chained. Chains join to clusters.
4. Inside each cluster links are decided on the full shingle sets.

Lists and clusters beyond a fixed number of rows are compared block against block in
separate tasks. Documents already connected are not compared again, so a group of copies
costs one comparison each and never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostwell.llm import text_arrays as ta
from frostwell.llm.components import connected_components
from frostwell.llm.row_marks import split_marked
from frostwell.session import written

COORDINATES = 64
#: Agreeing coordinates of a candidate; at a similarity of 0.8 the mean is 51 and fewer are a matter of one in a million.
LEAST_MATCHES = 34
PREFIX = 10
LEVELS = 3
LONG_LIST = 4000
CLUSTER_ROWS = 4000

_FACTORS = np.random.Generator(np.random.PCG64(64)).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, ascending, and where each row's set starts."""
    hashes, heads = ta.shingle_hashes(*ta.word_hashes(data, offsets), width)
    row = np.repeat(np.arange(len(heads) - 1), np.diff(heads))
    order = np.lexsort((hashes, row))
    hashes = hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[fresh], np.concatenate(([0], np.cumsum(np.bincount(row[fresh], minlength=len(heads) - 1))))


def _signatures(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ta.blocks(batch.column(1)):
                sets, heads = shingle_sets(data, offsets, width)
                sizes = np.diff(heads)
                full = np.flatnonzero(sizes)
                minima = np.zeros((last - first, COORDINATES), np.uint64)
                keys = np.zeros((last - first, 2), np.uint64)
                if len(full):
                    for k, factor in enumerate(_FACTORS):
                        minima[full, k] = np.minimum.reduceat(ta.mix_once(sets * factor), heads[:-1][full])
                    keys[full, 0] = np.add.reduceat(ta.mix(sets), heads[:-1][full])
                    keys[full, 1] = np.add.reduceat(ta.mix(sets ^ np.uint64(0x5BD1E995)), heads[:-1][full])
                posted = ta.mix(minima[:, : PREFIX * LEVELS] + np.arange(PREFIX * LEVELS, dtype=np.uint64))
                signature = (minima >> np.uint64(44)).astype("<u2")
                posts = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, posted.size + 1, PREFIX * LEVELS, dtype=np.int32)), pa.array(posted.view(np.int64).ravel())
                )
                columns = [batch.column(0).slice(first, last - first), pa.array(sizes.astype(np.int64))]
                columns += [pa.array(keys[:, k].copy().view(np.int64)) for k in (0, 1)]
                columns += [posts, pa.array([row.tobytes() for row in signature], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "posts", "signature"])

    return sign


def chain(count: int, matches: Callable[[int], np.ndarray]) -> np.ndarray:
    """A group number for each of ``count`` rows, equal for rows that links connect.

    ``matches(i)`` gives the rows linked to row i. Rows are asked one by one until all that
    were not asked are in one group; what is left to find would only link that group to itself.
    """
    group, asked = np.arange(count), np.zeros(count, bool)
    while True:
        open_rows = np.flatnonzero(~asked)
        if not len(open_rows):
            return group
        sizes = np.bincount(group, minlength=count)
        largest = np.argmax(sizes)
        others = open_rows[group[open_rows] != largest] if sizes[largest] > 1 else open_rows
        if not len(others):
            return group
        for row in others[: max(1, len(others) // 8)]:
            asked[row] = True
            joined = np.unique(group[matches(row)])
            if len(joined) > 1 or len(joined) and joined[0] != group[row]:
                joined = np.union1d(joined, group[row : row + 1])
                group[np.isin(group, joined)] = joined[0]


def _task_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each combination of the first ``keys`` columns, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        change = np.zeros(batch.num_rows - 1, bool)
        for column in columns:
            change |= column[1:] != column[:-1]
        bounds = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, stop in zip(bounds, bounds[1:], strict=False):
            key = tuple(column[start] for column in columns)
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _in_blocks(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``rows`` with ``part``: 0 in groups of up to ``size`` rows, else one row for each pair of blocks that its block is in.

    Expects the group's number of rows in ``rows_in_group``.
    """
    blocks = F.ceil(F.col("rows_in_group") / size).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    return rows.withColumn("part", F.explode(pairs)).drop("rows_in_group").repartition(key, "part").sortWithinPartitions(key, "part", "doc_id")


def _links(doc_ids: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """Each row of a group linked to the group's first row."""
    _, first, which = np.unique(group, return_index=True, return_inverse=True)
    root = doc_ids[first[which]]
    other = root != doc_ids
    return pa.RecordBatch.from_arrays([pa.array(doc_ids[other]), pa.array(root[other])], ["a", "b"])


def _chain_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _task_groups(batches, 2):
        if table.num_rows > 1:
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(-1, COORDINATES)
            group = chain(len(signatures), lambda i, s=signatures: np.flatnonzero((s == s[i]).sum(1) >= LEAST_MATCHES))
            yield _links(table["doc_id"].to_numpy(), group)


def _confirm_clusters(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _task_groups(batches, 2):
            sets, sizes = [], []
            for _, _, data, offsets in ta.blocks(table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0)):
                hashes, heads = shingle_sets(data, offsets, width)
                sets.append(hashes)
                sizes.append(np.diff(heads))
            hashes, sizes = np.concatenate(sets), np.concatenate(sizes)
            heads = np.concatenate(([0], np.cumsum(sizes)))
            # Shingles as small numbers, so that one document's set is a mask over them.
            _, codes = np.unique(hashes, return_inverse=True)
            mask = np.zeros(codes.max(initial=0) + 1, bool)

            def linked(row: int, codes=codes, heads=heads, sizes=sizes, mask=mask) -> np.ndarray:
                own = codes[heads[row] : heads[row + 1]]
                mask[own] = True
                shared = np.add.reduceat(np.append(mask[codes], False), heads[:-1], dtype=np.int64)
                mask[own] = False
                return np.flatnonzero((100 * shared >= percent * (sizes + sizes[row] - shared)) & (sizes > 0))

            yield _links(table["doc_id"].to_numpy(), chain(len(sizes), linked))

    return confirm


def _candidate_links(lists: DataFrame, signed: DataFrame) -> DataFrame:
    """Links between documents whose signatures agree enough, at least one chain for each group of them.

    ``lists`` has a row (``doc_id``, ``list``) for each posting of the prefix. Only postings
    that meet another one are joined to their signatures.
    """
    signed, found = signed.where("n_shingles > 0"), None
    signatures = signed.select("doc_id", "signature").dropDuplicates(["doc_id"])
    for level in range(1, LEVELS + 1):
        counts = lists.groupBy("list").agg(F.count("*").alias("rows_in_group")).where("rows_in_group > 1")
        lists = written(lists.join(counts, "list"), "posting-lists")
        is_long = F.col("rows_in_group") > (LONG_LIST if level < LEVELS else 1 << 62)
        short = _in_blocks(lists.where(~is_long).join(signatures, "doc_id").select("list", "doc_id", "signature", "rows_in_group"), "list", LONG_LIST)
        links = short.select("list", "part", "doc_id", "signature").mapInArrow(_chain_lists, "a long, b long")
        found = links if found is None else found.union(links)
        if level == LEVELS or lists.where(is_long).isEmpty():
            return found
        posts = signed.select("doc_id", F.slice("posts", PREFIX * level + 1, PREFIX).alias("posts")).dropDuplicates(["doc_id"])
        split = F.explode(F.transform("posts", lambda value: F.xxhash64("list", value)))
        lists = lists.where(is_long).join(posts, "doc_id").select("doc_id", split.alias("list"))


def group_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles (ASCII letters in lower
    case) share at least ``percent`` of their union; ``component_id`` is the smallest id
    that links lead to, and its own document is ``kept``. A text with fewer words is one shingle;
    one that is null or has no words links to nothing. Rows that share an id are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = texts.mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, set_a long, set_b long, posts array<bigint>, signature binary"
    )
    signed = written(signed, "signatures")
    same = ["set_a", "set_b"]
    sets = written(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "sets")
    posts = signed.where("n_shingles > 0").select("doc_id", *same, F.slice("posts", 1, PREFIX).alias("posts"))
    lists = posts.join(sets, same).where("doc_id = first_id").select("doc_id", F.explode("posts").alias("list"))
    clusters = written(connected_components(_candidate_links(lists, signed)), "clusters")
    sizes = clusters.groupBy("root").agg(F.count("*").alias("rows_in_group"))
    members = clusters.join(sizes, "root").join(split_marked(texts, "doc_id", clusters, "node")[0], F.col("node") == F.col("doc_id"))
    members = _in_blocks(members.select("root", "doc_id", "text", "rows_in_group"), "root", CLUSTER_ROWS)
    links = members.select("root", "part", "doc_id", "text").mapInArrow(_confirm_clusters(width, percent), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "first_id")
    named = sets.join(roots, "first_id", "left").select(*same, F.coalesce("root", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_a")).alias("set_a"), "set_b")
        .join(named, same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays.

    Different texts under one id or without an id are different documents; rows with the same id
    and text are one. A document's key is its id, or a hash of id and text where the id is null or
    repeated; it is never null. Only rows whose key goes or stands more than once are shuffled.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    repeated = docs.groupBy(doc_id.alias("_id")).agg(F.count("*").alias("_rows")).where("_id is not null and _rows > 1")
    repeated = written(repeated.select("_id", F.lit(True).alias("_repeated")), "repeated-ids")

    def keyed(column: Column) -> DataFrame:
        # Rows without an id are spread by their own hash, so that a join by shuffle does not gather them.
        # The constant keeps the hash of two nulls, the seed 42, away from an id.
        own = F.xxhash64(doc_id, text, F.lit("row"))
        rows = docs.select(F.coalesce(doc_id, own).alias("_id"), own.alias("_own"), doc_id.isNull().alias("_no_id"), column)
        key = F.when(F.col("_no_id") | F.col("_repeated").isNotNull(), F.col("_own")).otherwise(F.col("_id"))
        return rows.join(repeated, "_id", "left").withColumn("_key", key).drop("_id", "_own", "_no_id", "_repeated")

    groups = group_documents(keyed(text.alias("text")).withColumnRenamed("_key", "doc_id"), width, percent)
    verdicts = groups.groupBy(F.col("doc_id").alias("_of")).agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows"))
    verdicts = written(verdicts.where("not _kept or _rows > 1").select("_of", "_kept"), "changed-keys")
    changed, rest = split_marked(keyed(F.struct(*docs.columns).alias("_row")), "_key", verdicts, "_of")
    changed = changed.join(verdicts, F.col("_key") == F.col("_of"), "left").where("_kept is null or _kept").dropDuplicates(["_key"])
    return rest.select("_row.*").union(changed.select("_row.*"))
