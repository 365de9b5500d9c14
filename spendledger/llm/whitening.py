"""Whitening embeddings along their leading principal components.

The covariance matrix is summed up by Spark; only it, one number for each pair
of dimensions, comes to the driver.  There its largest eigenvalues are found by
spectrum slicing: the signs of the pivots of an LDLᵀ factorisation of the
matrix less a shift tell how many eigenvalues lie below that shift.  Halving
intervals isolates each eigenvalue, Rayleigh quotient iteration then converges
in a few steps, and the counts prove which eigenvalue was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.llm.tables import Steps, corpus_table

SCALE = 256
COMPONENTS = 4

_EPS = np.finfo(float).eps
_LARGEST = 1 << 53  # integers up to here are exact as doubles


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``.

    By Sylvester's law of inertia they are as many as the negative pivots of
    ``matrix - shift`` times the identity.  The largest entry left is the next
    pivot; if it is off the diagonal, two rows are eliminated together.
    """
    rest, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i = int(size.diagonal().argmax())
        p, q = np.unravel_index(size.argmax(), size.shape)
        if size[p, q] == 0:
            break
        if size[i, i] >= 0.64 * size[p, q]:
            pivots = [i]
            negative += int(rest[i, i] < 0)
        else:
            pivots = [p, q]
            negative += 1  # the determinant is negative: one eigenvalue on either side
        others = np.delete(np.arange(len(rest)), pivots)
        sides = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - sides @ np.linalg.solve(rest[np.ix_(pivots, pivots)], sides.T)
        rest = (rest + rest.T) / 2
    return negative


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Fewer come back if the rest are zero to double precision.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    values, vectors = [], np.zeros((size, 0))
    if bound == 0:
        return np.array(values), vectors
    above = lambda shift: size - eigenvalues_below(matrix, shift)
    start = np.random.default_rng(0).standard_normal(size)
    for number in range(1, min(k, size) + 1):
        low, high = 0.0, bound
        n_low, n_high = size, 0
        while True:
            isolated = n_low == number and n_high == number - 1
            narrow = high - low <= 4 * _EPS * bound
            if isolated or narrow:
                value, vector = _iterate(matrix, (low + high) / 2, start, vectors, bound)
                slack = 8 * _EPS * bound * size
                if narrow or low - slack <= value <= high + slack:
                    break
            middle = (low + high) / 2
            n = above(middle)
            low, high, n_low, n_high = (middle, high, n, n_high) if n >= number else (low, middle, n_low, n)
        if value <= size * _EPS * bound:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _iterate(matrix: np.ndarray, shift: float, start: np.ndarray, found: np.ndarray, bound: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to those found: inverse iteration, then Rayleigh quotient iteration."""
    vector, identity = start, np.eye(len(matrix))
    for turn in range(60):
        try:
            vector = np.linalg.solve(matrix - shift * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 4 * _EPS * bound) * identity, vector)
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4 * _EPS * bound:
            break
        if turn >= 3:
            shift = value
    return value, vector


class Model(NamedTuple):
    """What is learned from the distinct vectors of one length."""

    n: int
    sums: list[int]
    basis: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _quantised(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors: their rows and their entries as integers; incomplete vectors are left out."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        whole = np.isfinite(values).all(axis=1)
        scaled = np.floor(values[whole] * scale)
        if (np.abs(scaled) > _LARGEST).any():
            raise ValueError(f"entries beyond {_LARGEST // scale} can't be whitened at scale {scale}")
        yield rows[whole], scaled.astype("<i8")


def _fit_list(vectors: DataFrame, scale: int) -> DataFrame:
    """Each distinct vector of integers once: ``size`` and ``entries``."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values in _quantised(batch.column(0), scale):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), values.shape[1], np.int32)), pa.array([v.tobytes() for v in values], pa.binary())],
                    ["size", "entries"])

    return vectors.select("embedding").mapInArrow(quantise, "size int, entries binary").distinct()


def _grouped(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    sizes = batch.column(0).to_numpy()
    for size in np.unique(sizes):
        data = batch.column(1).filter(pa.array(sizes == size))
        yield int(size), np.frombuffer(b"".join(data.to_pylist()), "<i8").reshape(-1, size)


def _sums(fit: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """The number of vectors of each length and the exact sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, values in _grouped(batch):
                # High and low halves apart, so that no sum of a batch overflows.
                high, low = (values >> 32).sum(axis=0), (values & 0xFFFFFFFF).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, size, np.int32)), pa.array(np.arange(size, dtype=np.int32)),
                     pa.array(np.full(size, len(values))), pa.array(high), pa.array(low)], ["size", "i", "n", "high", "low"])

    exact = lambda c: F.sum(F.col(c).cast("decimal(20,0)"))
    rows = fit.mapInArrow(add, "size int, i int, n long, high long, low long").groupBy("size", "i").agg(
        F.sum("n").alias("n"), exact("high").alias("high"), exact("low").alias("low")).collect()
    sums: dict[int, tuple[int, list[int]]] = {}
    for row in sorted(rows):
        sums.setdefault(row["size"], (row["n"], []))[1].append((int(row["high"]) << 32) + int(row["low"]))
    return sums


def _covariances(fit: DataFrame, models: dict[int, Model]) -> dict[int, np.ndarray]:
    """For each length, the covariance of the vectors' coordinates along the model's basis."""
    means = {size: model.mean for size, model in models.items()}

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, values in _grouped(batch):
                coordinates = (values - means[size]) @ models[size].basis
                totals[size] = totals.get(size, 0) + coordinates.T @ coordinates
        for size, total in totals.items():
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                ["size", "i", "j", "total"])

    rows = fit.mapInArrow(multiply, "size int, i int, j int, total double").groupBy("size", "i", "j").agg(F.sum("total")).collect()
    found = {size: np.zeros((model.basis.shape[1],) * 2) for size, model in models.items()}
    for size, i, j, total in rows:
        found[size][i, j] = found[size][j, i] = total / models[size].n
    return found


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Coordinates of every vector along the leading principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns play no part.
    Entries are taken as ``floor(scale * entry)``.  The model is learned from
    each distinct vector once, so copies add no weight.  Returns, for each vector
    and component (from 1): ``n`` distinct vectors, ``deviation`` (n² times the
    squared distance to the mean, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of all whitened coordinates is from the identity).

    Vectors that are null, empty, or hold a null or non-finite entry are left
    out.  Repeated rows each get their result.  Vectors of different lengths have
    models of their own.  A component without variance gives no row, so a table
    whose vectors are all equal, or an empty one, gives none.
    """
    steps = Steps(spark, job="whitening")
    fit = steps.step(_fit_list(vectors, scale), "fit")
    raw = {size: Model(n, sums, np.eye(size), np.ones(size)) for size, (n, sums) in _sums(fit).items()}
    models = {}
    for size, covariance in _covariances(fit, raw).items():
        values, basis = leading_eigenpairs(covariance, components)
        models[size] = Model(raw[size].n, raw[size].sums, basis / np.sqrt(values), values / np.trace(covariance))
    errors = {size: float(np.abs(c - np.eye(len(c))).max(initial=0)) for size, c in _covariances(fit, models).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in _quantised(batch.column(1), scale):
                model = models.get(values.shape[1])
                if model is None or not len(rows):
                    continue
                k = model.basis.shape[1]
                whitened = (values - model.mean) @ model.basis
                every = lambda column: pa.array(np.repeat(column, k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(every(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(rows) * k, model.n)), _deviations(values, model).take(every(np.arange(len(rows)))),
                     pa.array(whitened.ravel()), pa.array(np.tile(model.explained, len(rows))),
                     pa.array(np.full(len(rows) * k, errors[values.shape[1]]))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _deviations(values: np.ndarray, model: Model) -> pa.Array:
    """For each row, the sum over dimensions of ``(n * x - S)²``; null where 64 bits don't hold it."""
    largest = int(np.abs(values).max()) * model.n + max(map(abs, model.sums))
    if largest * largest * values.shape[1] < 1 << 63:
        return pa.array(((values * model.n - np.array(model.sums)) ** 2).sum(axis=1))
    exact = ((values.astype(object) * model.n - np.array(model.sums, object)) ** 2).sum(axis=1)
    return pa.array([x if x < 1 << 63 else None for x in exact], pa.int64())


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four leading principal components, whitened."""
    return whiten(spark, corpus_table(spark, folder, "embeddings"))
