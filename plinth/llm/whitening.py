"""Whitening of embeddings with covariances recovered from variances alone.

Entries become whole numbers, ``scale`` times as large, so that all sums are exact. Tasks add up the squares
of every centred dimension and of every sum of two centred dimensions. By polarisation the covariance of two
dimensions is half of what the variance of their sum has over the sum of their variances. The covariance matrix,
assembled from these, is small, and its eigenvectors are the components.

A dimension is centred at the whole number nearest to its mean before anything is squared. The rest, under a
half, is taken off exactly at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm.whole_vectors import unpack, usual_length, whole_vectors
from plinth.session import checkpoint_base

#: Rows whose squares are added up as 64-bit integers; the sums of these have no limit.
_ROWS = 4096
#: Entries from here on are squared as Python's integers.
_LARGE = 2**24
#: Tasks that add up the sums of all others.
_ADDERS = 8
#: Components that hold a smaller share of the variation than this have none but rounding errors.
_LEAST_SHARE = 1e-13


@dataclass
class Whitening:
    """``n`` distinct vectors with the sums ``sums`` of their dimensions, and their components, one a column."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The whole numbers nearest to the means."""
        return np.array([round(Fraction(s, self.n)) for s in self.sums], np.int64)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Centred and whitened rows; a component without variation gives NaN."""
        rest = np.array([float(Fraction(s, self.n) - int(c)) for s, c in zip(self.sums, self.centre)])
        scale = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.nan)
        return ((x - self.centre) - rest) @ self.components / scale


def _rows(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The vectors of a column, a few thousand at a time."""
    for at in range(0, len(column), _ROWS):
        yield unpack(column.slice(at, _ROWS).to_pylist(), length)


def _total(fit: DataFrame, length: int, add: Callable[[np.ndarray], np.ndarray], number: type = int) -> list:
    """The sums over all vectors of what ``add`` gives for some of them; whole numbers aren't rounded.

    Each task gives one row, some tasks add these rows up, and only theirs reach the driver.
    """
    kind = pa.decimal128(38, 0) if number is int else pa.float64()

    def row(total: np.ndarray | int) -> Iterator[pa.RecordBatch]:
        if isinstance(total, np.ndarray):
            values = [Decimal(int(t)) if number is int else float(t) for t in total]
            yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(kind))], ["sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for x in _rows(batch.column("x"), length):
                total = total + add(x).astype(object)
        yield from row(total)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for sums in batch.column("sums").to_pylist():
                total = total + np.array([number(v) for v in sums], object)
        yield from row(total)

    schema = f"sums array<{'decimal(38,0)' if number is int else 'double'}>"
    rows = fit.select("x").mapInArrow(run, schema).repartition(_ADDERS).mapInArrow(join, schema).collect()
    return [sum(number(v) for v in column) for column in zip(*(r.sums for r in rows))]


def pair_squares(x: np.ndarray) -> np.ndarray:
    """Sums of the squares of all dimensions, and of those of the sums of dimensions i < j."""
    if len(x) and np.abs(x).max() >= _LARGE:
        x = x.astype(object)
    own = [(x**2).sum(axis=0)]
    return np.concatenate(own + [((x[:, i:i + 1] + x[:, i + 1:])**2).sum(axis=0) for i in range(x.shape[1] - 1)])


def deviations(y: np.ndarray, rest: list[int], n: int) -> np.ndarray:
    """The exact sum of ``(n * y - rest)**2`` over each row's dimensions."""
    if len(y) and np.abs(y).max() >= _LARGE:
        y = y.astype(object)
    squares, products = (y**2).sum(axis=1).astype(object), (y * np.array(rest, y.dtype)).sum(axis=1).astype(object)
    return n * n * squares - 2 * n * products + sum(r * r for r in rest)


def covariances(squares: list[int], sums: list[int], n: int) -> np.ndarray:
    """The covariance matrix from the ``pair_squares`` and sums of ``n`` vectors."""
    d = len(sums)
    first, second = np.triu_indices(d, 1)
    pairs = [sums[i] + sums[j] for i, j in zip(first.tolist(), second.tolist())]
    spread = [n * q - s * s for q, s in zip(squares, [*sums, *pairs])]
    found = np.zeros((d, d))
    found[np.arange(d), np.arange(d)] = [float(Fraction(v, n * n)) for v in spread[:d]]
    found[first, second] = [float(Fraction(v - spread[i] - spread[j], 2 * n * n))
                            for v, i, j in zip(spread[d:], first.tolist(), second.tolist())]
    return found + np.triu(found, 1).T


def fit_whitening(fit: DataFrame, length: int) -> Whitening | None:
    """Learn the whitening of the distinct vectors ``x`` of ``fit``; None if there are none.

    Only sums reach the driver: one for each dimension and each pair of them.
    """
    counted = _total(fit, length, lambda x: np.append((x.astype(object) if np.abs(x).max() > 2**50 else x).sum(axis=0), len(x)))
    if not counted:
        return None
    *sums, n = counted
    found = Whitening(n, sums, np.zeros((length, 0)), np.zeros(0), np.zeros(0))
    centre = found.centre
    squares = _total(fit, length, lambda x: pair_squares(x - centre))
    matrix = covariances(squares, [s - n * int(c) for s, c in zip(sums, centre)], n)
    values, vectors = np.linalg.eigh(matrix)
    values, vectors, trace = values[::-1], vectors[:, ::-1], np.trace(matrix)
    values = np.where(values > _LEAST_SHARE * trace, values, 0.0)
    return Whitening(n, sums, vectors, values, values / trace if trace > 0 else values)


def identity_error(fit: DataFrame, length: int, found: Whitening) -> float | None:
    """The largest entry by which the whitened vectors' covariance differs from the identity."""
    kept = int((found.variances > 0).sum())

    def products(x: np.ndarray) -> np.ndarray:
        white = found.project(x)[:, :kept]
        return (white.T @ white).ravel()

    if not kept:
        return None
    matrix = np.array(_total(fit, length, products, float)).reshape(kept, kept) / found.n
    return float(np.abs(matrix - np.eye(kept)).max())


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Each sound row's first ``components`` whitened components.

    Returns ``vec_id``, ``component`` from 1, ``n`` (distinct vectors that the whitening was learned from),
    ``deviation`` (the exact sum of ``(n * x - sum)**2`` over the dimensions), ``whitened``, ``explained`` (the
    component's share of the variation) and ``identity_error``, as measured on the whitened vectors. Vectors
    that are null, of another length than most, or with an entry that is null or not finite are left
    out; repeated rows all stay. A component without variation has ``whitened`` null and ``explained`` 0.
    """
    spark = vectors.sparkSession
    checkpoint_base(spark)
    length = usual_length(vectors)
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if length is None:
        return spark.createDataFrame([], schema)
    rows = whole_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), scale, length)
    fit = rows.select("x").distinct().checkpoint()
    found = fit_whitening(fit, length)
    if found is None:
        return spark.createDataFrame([], schema)
    kept = min(components, length)
    found.components, found.variances = found.components[:, :kept], found.variances[:kept]
    error = identity_error(fit, length, found)
    centre, n = found.centre, found.n
    rest = [s - n * int(c) for s, c in zip(found.sums, centre)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in _rows(batch.column("x"), length):
                deviation = np.repeat(deviations(x - centre, rest, n), kept)
                ids = batch.column("vec_id").slice(at, len(x)).to_numpy(zero_copy_only=False)
                at += len(x)
                white = found.project(x).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, kept), pa.int64(), from_pandas=True), pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                     pa.array(np.full(len(white), n)), pa.array([Decimal(int(v)) for v in deviation], pa.decimal128(38, 0)),
                     pa.array(white, from_pandas=True), pa.array(np.tile(found.explained[:kept], len(x))),
                     pa.array([error] * len(white), pa.float64())],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
