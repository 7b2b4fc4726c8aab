"""Whiten embeddings: centre them, turn them to the directions in which they
vary most, and scale each direction to variance one.

Spark sums the covariance over partitions, centred before multiplying. Its
leading eigenvectors come from the driver, which sees nothing but that one
matrix: Householder reflections make it tridiagonal, bisection on Sturm counts
finds the largest eigenvalues, and inverse iteration their vectors, made
orthogonal again within clusters of close eigenvalues. The few components are
then sent to all tasks, which project their own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

COMPONENTS = 4
SCALE = 256
CHUNK = 1 << 14
# Directions with less than this share of the whole variance are rounding noise.
NO_VARIANCE = 1e-12
# Eigenvalues this close, as a share of the largest, count as one cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflections that make a symmetric matrix tridiagonal.

    Row i of the third result is the unit vector of the i-th Householder
    reflection, or zero where none was needed."""
    a = np.array(matrix, np.float64)
    size = len(a)
    mirrors = np.zeros((max(size - 2, 0), size))
    for i in range(size - 2):
        below = a[i + 1 :, i].copy()
        length = np.linalg.norm(below)
        below[0] += np.copysign(length, below[0])
        norm = np.linalg.norm(below)
        if norm == 0:
            continue
        v = mirrors[i, i + 1 :] = below / norm
        part = a[i + 1 :, i:]
        part -= 2 * np.outer(v, v @ part)
        part = a[i:, i + 1 :]
        part -= 2 * np.outer(part @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def sturm_counts(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    pivot, count = np.ones_like(at), np.zeros(len(at), np.int64)
    for d, e in zip(diagonal, [0.0, *beside], strict=True):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = sturm_counts(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; ``least``
    stands for smaller pivots, so nearly singular systems have a solution."""
    size = len(diagonal)
    d, up, up2, x = diagonal.copy(), np.append(beside, 0.0), np.zeros(size), right.copy()
    for i in range(size - 1):
        below = beside[i]
        if abs(below) > abs(d[i]):
            d[i], up[i], up2[i], d[i + 1], up[i + 1], below = below, d[i + 1], up[i + 1], up[i], 0.0, d[i]
            x[i], x[i + 1] = x[i + 1], x[i]
        ratio = below / (d[i] if abs(d[i]) > least else least)
        d[i + 1] -= ratio * up[i]
        up[i + 1] -= ratio * up2[i]
        x[i + 1] -= ratio * x[i]
    for i in range(size - 1, -1, -1):
        if i + 1 < size:
            x[i] -= up[i] * x[i + 1]
        if i + 2 < size:
            x[i] -= up2[i] * x[i + 2]
        x[i] /= d[i] if abs(d[i]) > least else least
    return x


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one column per value (falling).

    Within a cluster of close values, each vector is kept orthogonal to those before it."""
    start = np.random.default_rng(7).standard_normal((len(diagonal), len(values)))
    out = np.zeros_like(start)
    least = np.finfo(np.float64).eps * np.abs(values).max(initial=0.0)
    step = 4 * least
    first, last = 0, np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * abs(values[0]):
            first = k
        last = min(value, last - step)  # equal values need different systems
        v = start[:, k]
        for _ in range(5):
            v = _solve(diagonal - last, beside, v / np.linalg.norm(v), least)
            for _ in range(2):
                v = v - out[:, first:k] @ (out[:, first:k].T @ v)
        out[:, k] = v / np.linalg.norm(v)
    return out


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Directions without variance are left out, so there may be fewer than ``count``."""
    diagonal, beside, mirrors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    values = values[values > NO_VARIANCE * max(np.trace(covariance), 0.0)]
    vectors = eigenvectors(diagonal, beside, values)
    for v in mirrors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of packed 64-bit integers as a matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.int64).reshape(len(rows), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows; each task sends one array on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                found = part(_matrix(batch.column(0).slice(at, CHUNK)))
                total = found if total is None else total + found
        if total is not None:
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["place", "total"])

    sums = vectors.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = sums.toArrow()  # as many rows as the array has entries
    out = np.zeros(found.num_rows)
    out[found["place"].to_numpy()] = found["total"].to_numpy()
    return out


@dataclass
class Whitening:
    """What turns a vector of integers into its whitened components."""

    rows: int  # distinct vectors fitted
    sums: list[int]  # their exact sum per dimension
    components: np.ndarray  # unit eigenvectors, one per column
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        centre = np.array([s / self.rows for s in self.sums])
        return (vectors - centre) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (rows * x - sum)^2, exact; null beyond 64 bits."""
        far = self.rows * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if far * far * max(len(self.sums), 1) < 1 << 63 else object
        moved = vectors.astype(kind) * self.rows - np.array(self.sums, kind)
        return [int(x) if x < 1 << 63 else None for x in (moved * moved).sum(axis=1)]


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Fit over the distinct rows of ``vectors``, one column of packed 64-bit
    integers. None if there are no rows or only vectors of no dimension."""
    first = vectors.first()
    if first is None or not first[0]:
        return None
    size = len(first[0]) // 8

    # Sums stay exact as doubles when each 64-bit integer is cut into three parts.
    def parts(x: np.ndarray) -> np.ndarray:
        cut = [x >> 44, (x >> 22) & 0x3FFFFF, x & 0x3FFFFF, np.ones_like(x)]
        return np.vstack([c.sum(axis=0) for c in cut]).astype(np.float64)

    high, middle, low, counts = (list(map(int, part)) for part in _summed(vectors, parts).reshape(4, size))
    rows, sums = counts[0], [(h << 44) + (m << 22) + x for h, m, x in zip(high, middle, low, strict=True)]
    centre = np.array([s / rows for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        return (x - centre).T @ (x - centre)

    covariance = _summed(vectors, products).reshape(size, size) / rows
    variances, components = leading_components((covariance + covariance.T) / 2, count)
    total = np.trace(covariance)
    fitted = Whitening(rows, sums, components, variances, variances / total if total else variances, 0.0)
    if len(variances):
        # Measured on the whitened rows themselves: their products and their sums.
        def whitened(x: np.ndarray) -> np.ndarray:
            y = fitted.project(x)
            return np.vstack([y.T @ y, y.sum(axis=0)])

        found = _summed(vectors, whitened).reshape(-1, len(variances)) / rows
        spread = found[:-1] - np.outer(found[-1], found[-1])
        fitted.identity_error = float(np.abs(spread - np.eye(len(variances))).max())
    return fitted


def _usable(vector: Column) -> Column:
    """Not null, not empty, and no component that is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def whiten(docs: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector: (id, component, n, deviation,
    whitened, explained, identity_error), one row per vector and component.

    Each component c of a vector counts as the integer floor(256 * c), and the
    covariance is that of the n distinct vectors, so copies weigh nothing. A
    component's ``explained`` is its share of the whole variance;
    ``identity_error`` is the largest entry by which the whitened covariance
    differs from the identity. ``deviation`` is n^2 times a vector's squared
    distance from the mean, exact, and null beyond 64 bits.

    Rows whose vector is null, empty or holds a null or non-finite component
    are left out, and so are components without variance: a table of equal
    vectors gives no rows. All vectors need the same number of components.
    Repeated ids and null ids keep all their rows; other columns are ignored.
    """
    spark = docs.sparkSession
    wide = docs.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(_usable(F.col("v")))
    numbers = F.transform("v", lambda c: F.floor(c * F.lit(float(SCALE))))
    kind = wide.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(x, np.int64).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["id", "x"])

    stored, _ = materialize(wide.select("id", numbers.alias("x")).mapInArrow(pack, f"id {kind}, x binary"), "vectors")
    distinct, _ = materialize(stored.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, count)
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    shared = spark.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        found = len(model.variances)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                vectors = _matrix(part.column(1))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(vectors)), found)))
                deviations = pa.array(model.deviations(vectors), pa.int64())
                columns = [
                    ids,
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(vectors))),
                    pa.array(np.full(len(ids), model.rows)),
                    deviations.take(pa.array(np.repeat(np.arange(len(vectors)), found))),
                    pa.array(model.project(vectors).ravel()),
                    pa.array(np.tile(model.explained, len(vectors))),
                    pa.array(np.full(len(ids), model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return stored.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whiten_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every row of ``embeddings``."""
    return whiten(load_table(spark, folder, "embeddings"))
