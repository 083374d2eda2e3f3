"""Whitening: vectors turned and scaled so that their components are uncorrelated with variance 1.

The tasks add up products of the centred vectors, exactly, as these are whole
numbers.  What is left is a square table as wide as a vector.  Its pivoted Cholesky
factor is rotated, two columns at a time, until all columns are at right angles:
their lengths then give the variances and their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L Lᵀ = `matrix` (symmetric, no negative eigenvalues); a column for each independent dimension.

    Its rows are in the order of the matrix: sorted by pivot they form a triangle.
    """
    rest = matrix.diagonal().copy()
    factor = np.zeros_like(matrix)
    noise = len(matrix) * np.finfo(float).eps * rest.max(initial=0.0)
    for k in range(len(matrix)):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= noise:
            return factor[:, :k]
        factor[:, k] = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        factor[rest == 0, k] = 0  # earlier pivots
        rest = np.maximum(rest - factor[:, k] ** 2, 0)
        rest[pivot] = 0
    return factor


def rotated_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that puts its columns at right angles (one-sided Jacobi).

    Each step rotates disjoint pairs of columns; the steps of a sweep meet all pairs.
    """
    width = factor.shape[1]
    columns = np.zeros((width + width % 2, len(factor)))
    columns[:width] = factor.T
    ring = np.arange(len(columns))
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(columns) - 1):
            p, q = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
            left, right = columns[p], columns[q]
            a, b, both = (np.einsum("ij,ij->i", x, y) for x, y in ((left, left), (right, right), (left, right)))
            size = np.sqrt(a * b)
            cosine = np.divide(np.abs(both), size, out=np.zeros_like(size), where=size > 0)
            largest = max(largest, cosine.max(initial=0.0))
            turn = np.divide(b - a, 2 * both, out=np.full_like(both, np.inf), where=cosine > 1e-16)
            tangent = np.where(turn < 0, -1.0, 1.0) / (np.abs(turn) + np.hypot(1, turn))
            cos = 1 / np.hypot(1, tangent)
            sin = cos * tangent
            columns[p] = cos[:, None] * left - sin[:, None] * right
            columns[q] = sin[:, None] * left + cos[:, None] * right
            ring[1:] = np.roll(ring[1:], 1)
        if largest < 1e-15:
            break
    return columns[:width].T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit components as columns; directions without variance are left out."""
    columns = rotated_columns(pivoted_cholesky(covariance))
    sizes = np.linalg.norm(columns, axis=0)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    return sizes[order] ** 2, columns[:, order] / sizes[order]


@dataclass(frozen=True)
class Whitening:
    """What vectors of one length need: whole numbers near their means, the rest of the sums, components."""

    n: int
    near: np.ndarray
    rest: np.ndarray
    components: np.ndarray  # scaled: a centred vector times them is white
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.near - self.rest / self.n) @ self.components

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sums of (n x - sum)² over the dimensions; none where one has over 63 bits."""
        away = vectors - self.near
        if (self.n * float(np.abs(away).max(initial=0)) + float(np.abs(self.rest).max(initial=0))) ** 2 * len(self.near) < 2**62:
            return ((self.n * away - self.rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * away.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return [d if d < 2**63 else None for d in exact]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that have it, and their vectors."""
    vectors = batch.column("vector")
    sizes = np.diff(vectors.offsets.to_numpy())
    flat, starts = vectors.flatten().to_numpy(), np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def _totals(table: DataFrame, kind: str, measure: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of a measure over all vectors, for each length; tasks send one sum each, not rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, vectors in _by_length(batch):
                size, own = vectors.shape[1], measure(vectors)
                sums[size] = sums[size] + own if size in sums else own
        for size, total in sums.items():
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(flat), size)), pa.array(np.arange(len(flat))), pa.array(flat)], names=["size", "cell", "value"]
            )

    cells = table.select("vector").mapInArrow(run, f"size long, cell long, value {kind}")
    out: dict[int, dict[int, float]] = {}
    for size, cell, value in cells.groupBy("size", "cell").agg(F.sum("value")).collect():
        out.setdefault(size, {})[cell] = value
    return {size: np.array([own[c] for c in range(len(own))]) for size, own in out.items()}


def fit_whitening(table: DataFrame, components: int) -> dict[int, Whitening]:
    """Means and components of the whole-number vectors in `vector`, for each length of vector."""

    def count_and_sum(vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(([len(vectors)], vectors.sum(axis=0)))

    sums = _totals(table, "long", count_and_sum)
    near = {size: np.array([round(s / int(t[0])) for s in map(int, t[1:])], np.int64) for size, t in sums.items()}

    def products(vectors: np.ndarray) -> np.ndarray:
        away = vectors - near[vectors.shape[1]]
        if float(np.abs(away).max()) ** 2 * len(away) < 2**53:  # exact as floating point, and faster
            return (away.T.astype(float) @ away.astype(float)).astype(np.int64)
        return away.T @ away

    scatters = _totals(table, "long", products)
    out = {}
    for size, total in sums.items():
        n = int(total[0])
        rest = total[1:] - n * near[size]
        exact = n * scatters[size].reshape(size, size).astype(object) - np.outer(rest.astype(object), rest.astype(object))
        covariance = (exact / (n * n)).astype(float)
        variances, directions = principal_components(covariance)
        variances, directions = variances[:components], directions[:, :components]
        out[size] = Whitening(n, near[size], rest, directions / np.sqrt(variances), variances / max(np.trace(covariance), 1e-300))
    return out


def whiten(table: DataFrame, id_column: str, vector_column: str, components: int = 32) -> DataFrame:
    """Whiten vectors of whole numbers (array<long>) over their first principal components.

    Returns a row for each vector: `id_column`; `n`, the number of vectors;
    `deviation`, the sum over the dimensions of (n x - sum of all x)², exact, null
    beyond 63 bits; `whitened`, up to `components` values by falling variance;
    `explained`, each component's share of the variance; and `identity_error`, the
    greatest absolute difference between the covariance of all whitened vectors and
    the identity matrix.

    Vectors of different lengths are whitened apart.  Directions without variance
    give no component, so equal vectors, or a single one, have empty arrays.  Vectors
    that are null, empty or hold a null take no part.  Rows that repeat an id each count.
    """
    table = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
    table = table.where((F.size("vector") > 0) & ~F.exists("vector", F.isnull))
    models = fit_whitening(table, components)

    def white_products(vectors: np.ndarray) -> np.ndarray:
        white = models[vectors.shape[1]].apply(vectors)
        return white.T @ white

    errors = {}
    for size, total in _totals(table, "double", white_products).items():
        width = models[size].components.shape[1]
        errors[size] = float(np.abs(total.reshape(width, width) / models[size].n - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _by_length(batch):
                model, size = models[vectors.shape[1]], vectors.shape[1]
                white = model.apply(vectors)
                at = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows)),
                        pa.array(np.full(len(rows), model.n)),
                        pa.array(model.deviations(vectors), pa.int64()),
                        pa.ListArray.from_arrays(at, pa.array(white.ravel())),
                        pa.ListArray.from_arrays(at, pa.array(np.tile(model.explained, len(rows)))),
                        pa.array(np.full(len(rows), errors.get(size, 0.0))),
                    ],
                    names=["id", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    kind = table.schema["id"].dataType.simpleString()
    return table.mapInArrow(
        run, f"id {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    ).withColumnRenamed("id", id_column)
