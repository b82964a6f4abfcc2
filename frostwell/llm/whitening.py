"""Whitening of embedding vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix. A pass over them sums their Gram matrix in
the tasks; its Cholesky factor R turns the rows into nearly orthogonal ones, and the next
pass sums the Gram matrix of those, solved through the factors found so far. The first factor is
taken with a small shift, so that nearly dependent dimensions don't break it, and the passes after it
restore what the shift and rounding took away. The product of all factors has the singular values
and right vectors of the whole matrix, without its condition being squared.

Vectors are fixed-point: arrays of whole numbers. Their sums are exact in any order, and so is the
distance of a vector from the mean. Only matrices as wide as one vector leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 3
BLOCK_ROWS = 4096
#: Components whose variance is below this share of the total are rounding noise and left out.
LEAST_SHARE = 1e-13

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Whitening:
    """``components`` has one unit column for each of ``variances``, in falling order; ``identity_error`` is measured on the whitened vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` for every entry; null if the vector or an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * scale) + offset))


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices of a bounded number of rows."""
    for first in range(0, len(column), BLOCK_ROWS):
        part = column.slice(first, BLOCK_ROWS)
        yield part.flatten().to_numpy().reshape(len(part), -1)


def _centred(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (block * n - sums) / n


def _sum_entries(batches: Batches) -> Batches:
    total = None
    for batch in batches:
        for block in _blocks(batch.column(0)):
            own = block.sum(axis=0)
            total = own if total is None else total + own
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "total"])


def _sum_gram(n: int, sums: np.ndarray, solve: Callable[[np.ndarray], np.ndarray]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        gram = None
        for batch in batches:
            for block in _blocks(batch.column(0)):
                rows = solve(_centred(block, n, sums))
                gram = rows.T @ rows if gram is None else gram + rows.T @ rows
        if gram is not None:
            cells = gram[np.triu_indices(len(gram))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], ["place", "total"])

    return run


def _gram(vectors: DataFrame, width: int, n: int, sums: np.ndarray, solve: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of the solved rows; partial matrices are summed by cell on the executors."""
    cells = vectors.mapInArrow(_sum_gram(n, sums, solve), "place int, total double").groupBy("place").agg(F.sum("total")).collect()
    gram = np.zeros((width, width))
    upper = np.triu_indices(width)
    place = np.array([row[0] for row in cells])
    gram[upper[0][place], upper[1][place]] = [row[1] for row in cells]
    return np.triu(gram) + np.triu(gram, 1).T


def _cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper factor of the matrix, with a shift of the size of its rounding error if asked or needed."""
    width = len(gram)
    shift = 11 * width * (width + 1) * np.finfo(float).eps / 2 * max(np.linalg.norm(gram, 2), np.finfo(float).tiny)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # dependent dimensions, whose variance stays near zero
            pass
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def _through(factors: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """Solves rows through the factors, one triangular system after the other."""

    def solve(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    return solve


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and has the most common length (the longer one in a tie); empty vectors are not used."""
    sizes = rows.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size(column) == most.width) if most else rows.limit(0)


def fit_whitening(rows: DataFrame, column: str, components: int) -> Whitening | None:
    """Whitening of all vectors in ``column`` (array of long, as many entries in each row), with up to ``components`` components.

    Repeated rows count each time. Fewer components come back if the vectors vary in fewer
    directions, none if all are equal. No rows give None.
    """
    vectors = rows.select(column)
    n = vectors.count()
    if not n:
        return None
    totals = vectors.mapInArrow(_sum_entries, "place int, total long").groupBy("place").agg(F.sum("total")).orderBy("place").collect()
    sums = np.array([row[1] for row in totals], np.int64)
    width = len(sums)
    factors: list[np.ndarray] = []
    whole, trace = np.eye(width), 0.0
    for step in range(PASSES):
        gram = _gram(vectors, width, n, sums, _through(factors))
        if step == 0:
            trace = float(np.trace(gram)) / n
        if not trace:
            return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
        factors.append(_cholesky(gram, shifted=step == 0))
        whole = factors[-1] @ whole
    _, singular, right = np.linalg.svd(whole)
    variances = singular**2 / n
    kept = int((variances[:components] > LEAST_SHARE * trace).sum())
    axes, variances = right[:kept].T, variances[:kept]
    seen = _gram(vectors, kept, n, sums, lambda rows: rows @ (axes / np.sqrt(variances))) / n
    return Whitening(n, sums, axes, variances, trace, float(np.abs(seen - np.eye(kept)).max()))


def whiten(rows: DataFrame, key: str, column: str, model: Whitening) -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (one number for each component) of every row.

    ``deviation`` is the squared distance from the mean times n squared, exact; null where it
    exceeds a long.
    """
    axes = model.components / np.sqrt(model.variances)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for first, block in zip(range(0, batch.num_rows, BLOCK_ROWS), _blocks(batch.column(1)), strict=True):
                apart = block * model.n - model.sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
                white = (apart / model.n) @ axes
                places = pa.array(np.arange(len(block) + 1, dtype=np.int32) * white.shape[1])
                white = pa.ListArray.from_arrays(places, pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(block)), deviation, white], [key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, column).mapInArrow(run, f"{key} {kind}, deviation long, whitened array<double>")
