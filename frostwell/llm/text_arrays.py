"""Whole Arrow batches of text as NumPy arrays: words, hashes and bounded blocks of rows.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return. Every helper works on a block
of rows, so a task holds a few megabytes of temporary arrays however large its batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII bytes that are neither letters nor digits; words between them carry no punctuation.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def text_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets (one more than rows); a null text is empty."""
    if not pa.types.is_large_binary(column.type):
        column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of runs of rows of about ``size`` bytes; a longer text is a block of its own."""
    data, offsets = text_rows(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def mix_once(values: np.ndarray) -> np.ndarray:
    """A cheaper spread for values that are hashes already; the high bits are the good ones."""
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(size, BLOCK_BYTES * 2), base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit codes, from which ``span_hashes`` takes the hash of any span."""
    up, _ = _power_tables(len(codes) + 1)
    sums = np.empty(len(codes) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return sums


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of bytes."""
    return running_sums(_BYTE_CODES[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes wherever they stand."""
    _, down = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of the first word of each row (one more than rows); ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    touching = edges[(edges > 0) & (edges < len(data))]
    touching = touching[inside[touching] & inside[touching + 1]]  # words of two rows without a space between
    begins[touching] = True
    ends[touching] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    return starts, stops, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (ASCII letters in lower case if asked) and the first word of each row."""
    starts, stops, firsts = words(data, offsets)
    return span_hashes(prefix_sums(LOWER[data] if lower else data), starts, stops), firsts


def shingle_hashes(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and the first run of each row.

    A row with fewer words, but at least one, has its whole sequence as a single run.
    """
    counts = np.diff(firsts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    heads = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(heads[-1]) - np.repeat(heads[:-1], sizes) + np.repeat(firsts[:-1], sizes)
    left = np.repeat(np.minimum(counts, width), sizes)
    runs = left.astype(np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    for step in range(width):
        runs = mix(runs * np.uint64(_BASE) + np.where(step < left, padded[at + step], np.uint64(0)))
    return runs, heads
