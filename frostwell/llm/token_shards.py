"""Token ids of a corpus in grammar-compressed shards with random access.

Documents are encoded in ascending order of their ids and packed into shards. In each shard
frequent neighbouring ids are replaced by nonterminals until none are left (Re-Pair). A
pair never spans two documents, so a document is a slice of the shard's sequence; the rules'
expansion lengths tell where any token range of it starts without expanding the rest.

A shard is one row of a Parquet table:

- ``part``, ``shard``: its place; parts and shards in order hold the documents in order
- ``first_token``, ``tokens``: tokens in the part before the shard, and in the shard
- ``doc_ids`` and ``heads``: the documents and where their symbols start in ``symbols``, with the end of the last
- ``rules``: two symbols for each nonterminal, numbered from ``base``; ``lengths``: tokens each expands to
- ``symbols``: the compressed sequence

All binary columns hold little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frostwell.llm import text_arrays as ta
from frostwell.session import fresh_path

END_ID = 2
SHARD_TOKENS = 1 << 20
PAIRS_A_ROUND = 4096
LEAST_COUNT = 64

# What a byte is when pieces are cut: space or line feed, visible ASCII, ASCII letter or digit, sign that
# ends a word (no apostrophe, which may begin a contraction), first byte of a Latin letter.
_WHITE, _VISIBLE, _ALNUM, _SIGN, _LATIN = 1, 2, 4, 8, 16
_KINDS = np.array(
    [
        _WHITE * (b in b" \n") + _VISIBLE * (32 < b < 127) + _ALNUM * (b < 128 and chr(b).isalnum()) + _SIGN * (b in b".,;:!?%*$#&") + _LATIN * (b == 0xC3)
        for b in range(256)
    ],
    np.uint8,
)

SHARD_SCHEMA = (
    "part int, shard int, first_token long, tokens long, doc_ids array<bigint>, heads binary, base long,"
    " rules binary, lengths binary, symbols binary"
)

_CACHED_PIECES = 3_000_000


class PieceEncoder:
    """Encodes texts by pieces that the tokenizer treats apart, each distinct piece once.

    A byte-level BPE tokenizer splits words off at white space and punctuation before it
    merges, so encoding the pieces and joining the ids gives the ids of the whole text. The
    cache of pieces starts anew when it is full.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        for token in self.tokenizer.get_added_tokens_decoder().values():
            data = np.frombuffer(token.content.encode(), np.uint8)
            if len(piece_starts(data, np.array([0, len(data)]))) > 1:
                raise ValueError(f"pieces would split the added token {token.content!r}")
        self._reset()

    def _reset(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # hashes of the known pieces, ascending
        self.places = np.zeros(0, np.int32)  # which piece each is
        self.edges = np.zeros(1, np.int64)  # where each piece's ids start in the pool
        self.pool = np.zeros(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), self.pool.dtype, int(sizes.sum()))
        at = np.searchsorted(self.keys, hashes)
        self.places = np.insert(self.places, at, np.arange(len(self.keys), len(self.keys) + len(hashes)))
        self.keys = np.insert(self.keys, at, hashes)
        self.edges = np.concatenate((self.edges, self.edges[-1] + np.cumsum(sizes)))
        self.pool = np.concatenate((self.pool, ids))

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, hashes)
        return at, np.append(self.keys, np.uint64(0))[at] == hashes if len(self.keys) else np.zeros(len(hashes), bool)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each followed by ``end_id``, and where each row starts."""
        cuts = piece_starts(data, offsets)
        bounds = np.append(cuts, len(data))
        hashes = ta.span_hashes(ta.prefix_sums(data), cuts, bounds[1:])
        which, distinct = pd.factorize(hashes)
        if len(self.keys) > _CACHED_PIECES:
            self._reset()
        at, known = self._find(distinct)
        number = np.append(self.places, np.int32(0))[at]
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(distinct[new])]
            number[new] = len(self.keys) + np.arange(len(new))
            example = np.empty(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            raw, spot = data.tobytes(), example[new]
            pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[spot].tolist(), bounds[spot + 1].tolist(), strict=True)]
            self._learn(distinct[new], pieces)
        place = number[which]
        begin, size = self.edges[place], self.edges[place + 1] - self.edges[place]
        # Every row's pieces, then one more for its end.
        first_piece = np.searchsorted(cuts, offsets)
        row_sizes = np.diff(np.concatenate(([0], np.cumsum(size)))[first_piece]) + 1
        heads = np.concatenate(([0], np.cumsum(row_sizes)))
        out = np.full(heads[-1], end_id, np.uint32)
        inside = np.ones(heads[-1], bool)
        inside[heads[1:] - 1] = False
        source = np.repeat(begin - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
        out[inside] = self.pool[source]
        return out, heads


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the pieces: each row's text, single white space between visible characters and what
    follows a single line feed, and common punctuation after a letter or digit.

    Characters whose UTF-8 form could be a Unicode space or sign are not cut at.
    """
    padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)))
    kind, before, after = _KINDS[data], padded[2:-2], padded[4:]
    latin = (padded[1:-3] == 0xC3) & (before != 0x97) & (before != 0xB7)
    alone = (kind & _WHITE > 0) & (_KINDS[before] & _VISIBLE > 0) | (kind & _WHITE > 0) & latin
    alone &= _KINDS[after] & (_VISIBLE | _LATIN) > 0
    cut = alone | (kind & _SIGN > 0) & (latin | (_KINDS[before] & _ALNUM > 0))
    cut[1:] |= (alone & (data == 10))[:-1]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    # A task has one core; the tokenizer's own threads would only wait for each other.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def replace_pairs(
    ids: np.ndarray, heads: np.ndarray, base: int, width: int = PAIRS_A_ROUND, least: int = LEAST_COUNT
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, heads, rules, lengths) after rounds of pair replacement, until no pair is frequent.

    A round replaces the ``width`` most frequent pairs that stand at least ``least`` times;
    where such pairs overlap, every other one from the left is taken.
    """
    symbols, closes = ids.astype(np.uint64), np.zeros(len(ids), bool)
    closes[heads[1:] - 1] = True
    rules, lengths = np.zeros((0, 2), np.uint64), np.zeros(0, np.uint64)
    while True:
        keys = symbols[:-1] << np.uint64(32) | symbols[1:]
        bucket = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        bucket = bucket.astype(np.int64)
        counts = np.bincount(bucket, minlength=1 << 20)
        at = np.flatnonzero((counts[bucket] >= least) & ~closes[:-1])
        which, pairs = pd.factorize(keys[at])
        times = np.bincount(which, minlength=len(pairs))
        order = np.argsort(-times, kind="stable")[:width]
        order = order[times[order] >= least]
        if not len(order):
            break
        rule = np.full(len(pairs), -1)
        rule[order] = np.arange(len(order))
        rule = rule[which]
        at, rule = at[rule >= 0], rule[rule >= 0]
        begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        turn = np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))
        at, rule = at[turn % 2 == 0], rule[turn % 2 == 0]
        symbols[at] = rule.astype(np.uint64) + np.uint64(base + len(rules))
        closes[at] = closes[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, closes = symbols[stays], closes[stays]
        made = np.stack((pairs[order] >> np.uint64(32), pairs[order] & np.uint64(0xFFFFFFFF)), 1)
        lengths = np.concatenate((lengths, expansion_lengths(made, base, lengths).sum(1)))
        rules = np.concatenate((rules, made))
    heads = np.concatenate(([0], np.flatnonzero(closes) + 1))
    return symbols.astype(np.uint32), heads, rules.astype(np.uint32), lengths.astype(np.uint32)


def expansion_lengths(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    """How many tokens each symbol stands for."""
    out = np.ones(symbols.shape, np.uint64)
    inner = symbols >= base
    out[inner] = lengths[(symbols[inner] - base).astype(np.int64)]
    return out


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The token ids that the symbols stand for."""
    while True:
        inner = symbols >= base
        if not inner.any():
            return symbols
        place = np.cumsum(inner + 1) - 1
        out = np.repeat(symbols, inner + 1)
        pair = rules[symbols[inner] - np.uint32(base)]
        out[place[inner] - 1], out[place[inner]] = pair[:, 0], pair[:, 1]
        symbols = out


def expand_all(symbols: np.ndarray, base: int, rules: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of a whole sequence, looked up in a table of all expansions, and where each symbol's end."""
    ids = np.arange(base + len(rules), dtype=np.uint32)
    table = np.concatenate((ids[:base], expand(ids[base:], base, rules)))
    sizes = np.concatenate((np.ones(base, np.int64), lengths.astype(np.int64)))
    size = sizes[symbols]
    ends = np.cumsum(size)
    begins = (np.cumsum(sizes) - sizes)[symbols]
    return table[np.repeat(begins - ends + size, size) + np.arange(size.sum())], ends


def token_range(shard: dict, doc: int, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of the shard's document number ``doc``, expanding only the symbols that hold them."""
    heads, symbols, lengths = (np.frombuffer(shard[k], "<u4") for k in ("heads", "symbols", "lengths"))
    own = symbols[heads[doc] : heads[doc + 1]]
    ends = np.cumsum(expansion_lengths(own, shard["base"], lengths)).astype(np.int64)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[first - 1]) if first else 0
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    return expand(own[first:last], shard["base"], rules)[max(start, 0) - before : stop - before]


def write_shards(docs: DataFrame, tokenizer: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> str:
    """Encode ``docs`` (``doc_id``, ``text``) and write the shards to a new folder, whose path is returned.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library that every executor can
    read. A null text is empty and holds the end id alone; rows that repeat an id follow each
    other. A document longer than a shard has a shard of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        base = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        pending: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        state = {"shard": 0, "tokens": 0}

        def shard() -> pa.RecordBatch:
            ids = np.concatenate([x[1] for x in pending])
            sizes = np.concatenate([np.diff(x[2]) for x in pending])
            symbols, heads, rules, lengths = replace_pairs(ids, np.concatenate(([0], np.cumsum(sizes))), base)
            names = [n.split()[0] for n in SHARD_SCHEMA.split(", ")]
            doc_ids = [i for x in pending for i in x[0].to_pylist()]
            row = [part, state["shard"], state["tokens"], len(ids), doc_ids, heads.astype("<u4").tobytes(), base]
            row += [x.astype("<u4").tobytes() for x in (rules, lengths, symbols)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int64(), *[pa.binary()] * 3]
            state["shard"] += 1
            state["tokens"] += len(ids)
            pending.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for first, last, data, offsets in ta.blocks(batch.column(1)):
                pending.append((batch.column(0).slice(first, last - first), *encoder.encode(data, offsets, end_id)))
                if sum(len(x[1]) for x in pending) >= shard_tokens:
                    yield shard()
        if pending:
            yield shard()

    path = fresh_path(docs.sparkSession, "token-shards")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(pack, SHARD_SCHEMA).write.parquet(path)
    return path


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            heads, symbols, lengths, rules = (np.frombuffer(row[k], "<u4") for k in ("heads", "symbols", "lengths", "rules"))
            ids, ends = expand_all(symbols, row["base"], rules.reshape(-1, 2), lengths)
            ids, ends = memoryview(ids.astype("<u4").tobytes()), ends[heads[1:].astype(np.int64) - 1]
            sizes = np.diff(ends, prepend=0)
            sums = [zlib.crc32(ids[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
            columns = [np.full(len(sizes), row["part"], np.int32), row["doc_ids"], row["first_token"] + ends - sizes, sizes, sums]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "doc_id", "start", "n_tokens", "ids_crc32"]
            )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, decoded from the shards in ``path``.

    ``start`` is the number of tokens of all documents before it. The window that adds up
    the parts has one row for each task that wrote shards.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    rows = shards.mapInArrow(_read_documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(parts, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
