"""Whitening of vectors: uncorrelated coordinates of unit variance along the directions of most spread.

Vectors are put on a grid of 1/1024, so that all sums over them are integers and
exact, in any order and over any number of tasks. The spectrum of their scatter
matrix is exact too (see :mod:`.spectrum`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .spectrum import characteristic_polynomial, eigenvectors, largest_roots

GRID = 1024
LIMIT = 1 << 40
EXACT_FLOAT = 1 << 53
DIGITS = 10 ** 38


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with their ``sums`` by dimension, on the grid, and the components to project on.

    ``components`` has a row for each component, divided by its standard deviation.
    ``explained`` is each one's share of all variance. ``identity_error`` tells how far the covariance
    of the whitened vectors is from the identity, at its worst entry.
    """

    column: str
    count: int
    sums: np.ndarray
    components: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        means = np.array([s / self.count for s in self.sums])
        return (grid - means) @ self.components.T

    def deviations(self, grid: np.ndarray) -> list[int]:
        """The sum over all dimensions of (count * x - sum)**2, exactly."""
        squares, products = _exact(grid, grid), _exact(grid, self.sums)
        whole = sum(s * s for s in self.sums)
        return [self.count ** 2 * int(q) - 2 * self.count * int(r) + whole
                for q, r in zip(squares, products, strict=True)]


def _exact(grid: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The dot product of each row with ``other``, or with its own row of it, without overflow."""
    bound = max((abs(int(v.max(initial=0))) + abs(int(v.min(initial=0))) for v in (grid, other)), default=0)
    kind = np.int64 if bound ** 2 * max(grid.shape[1], 1) < 1 << 62 else object
    return (grid.astype(kind) * np.asarray(other).astype(kind)).sum(axis=1)


def _gram(grid: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of dimensions."""
    if int(np.abs(grid).max(initial=0)) ** 2 * len(grid) < EXACT_FLOAT:
        dense = grid.astype(float)
        return (dense.T @ dense).astype(np.int64).astype(object)
    wide = grid.astype(object)
    return wide.T.dot(wide)


def _grid(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as integers in rows; shorter ones end in zeros."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * GRID)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.clip(values, -LIMIT, LIMIT)
    return out


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.where(F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf")))


def _moments(column: str):
    """A task that sums its vectors: their number at (-1, -1), sums at (i, -1) and products at (i, j)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(0, object), np.zeros((0, 0), object)
        for batch in batches:
            grid = _grid(batch.column(column), len(sums))
            d = grid.shape[1]
            grown = np.zeros((d, d), object)
            grown[:len(sums), :len(sums)] = products
            products = grown + _gram(grid)
            sums = np.append(sums, np.zeros(d - len(sums), object)) + grid.sum(axis=0).astype(object)
            count += len(grid)
        i, j = np.triu_indices(len(sums))
        values = [count, *sums, *products[i, j]]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([[-1], np.arange(len(sums)), i]), pa.int32()),
            pa.array(np.concatenate([[-1], np.full(len(sums), -1), j]), pa.int32()),
            pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))], ["i", "j", "value"])

    return add


def _covariance_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    k = len(model.components)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 1, k))
        for batch in batches:
            w = model.whitened(_grid(batch.column(model.column), len(model.sums)))
            sums += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size), pa.int32()), pa.array(sums.ravel())],
                                         ["place", "value"])

    rows = (vectors.select(model.column).mapInArrow(add, "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    found = np.array([r.value for r in rows]).reshape(k + 1, k) / model.count
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """The directions in which the vectors in ``column`` spread most.

    Rows whose vector is null, or holds null, NaN or infinite entries, take no
    part. Shorter vectors count as ending in zeros; entries beyond 2**30 count as
    that bound. Repeated rows count each time. Directions without any spread are no components, so
    there may be fewer than asked for, and none for an empty table or equal vectors.
    Equal variances share their directions in an arbitrary but fixed way.
    """
    usable = _usable(vectors, column)
    parts = usable.select(column).mapInArrow(_moments(column), "i int, j int, value decimal(38,0)")
    found = {(r.i, r.j): int(r.value) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    count, d = found.get((-1, -1), 0), max((i for i, _ in found), default=-1) + 1
    sums = np.array([found[i, -1] for i in range(d)], object)
    scatter = np.array([[count * found[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(d)]
                        for i in range(d)], object).reshape(d, d)
    model = Whitening(column, count, sums, np.zeros((0, d)), [])
    if not scatter.any():
        return model
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    deviations = np.array([(z / (count ** 2 << s)) ** 0.5 for z, s in roots])
    trace = int(np.trace(scatter))
    model = replace(model, components=eigenvectors(scatter, roots) / deviations[:, None],
                    explained=[z / (trace << s) for z, s in roots])
    return replace(model, identity_error=_covariance_error(usable, model))


def whiten(vectors: DataFrame, model: Whitening, keep: list[str] | None = None) -> DataFrame:
    """One row for each usable vector and component.

    Adds ``component`` (from 1, by falling variance), ``n`` (vectors that the model
    was fitted on), ``deviation`` (the sum over dimensions of (n * x - sum)**2 on the
    grid, exact; null beyond 38 digits), ``whitened`` (the coordinate), ``explained`` (the component's share of all
    variance) and ``identity_error``. They replace columns of these names. ``keep``
    lists the columns of ``vectors`` to return; by default all.
    """
    added = T._parse_datatype_string("component int, n bigint, deviation decimal(38,0), whitened double, "
                                     "explained double, identity_error double").fields
    kept = [f for f in vectors.schema.fields
            if f.name not in {a.name for a in added} and (keep is None or f.name in keep)]
    names, k = [f.name for f in kept], len(model.components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _grid(batch.column(model.column), len(model.sums))[:, :len(model.sums)]
            rows = batch.select(names).take(pa.array(np.repeat(np.arange(len(grid)), k)))
            deviations = [Decimal(v) if v < DIGITS else None for v in model.deviations(grid) for _ in range(k)]
            n = len(deviations)
            yield pa.RecordBatch.from_arrays([
                *rows.columns, pa.array(np.tile(np.arange(1, k + 1), len(grid)), pa.int32()),
                pa.array(np.full(n, model.count)), pa.array(deviations, pa.decimal128(38, 0)),
                pa.array(model.whitened(grid).ravel()), pa.array(np.tile(model.explained, len(grid)), pa.float64()),
                pa.array(np.full(n, model.identity_error))], [*names, *(a.name for a in added)])

    read = list(dict.fromkeys([*names, model.column]))
    return _usable(vectors, model.column).select(*read).mapInArrow(run, T.StructType([*kept, *added]))
