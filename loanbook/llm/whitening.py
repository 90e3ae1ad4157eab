"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums the covariance of all distinct vectors, centred first.  Its
eigenvectors come from single-precision arithmetic and are then corrected by
matrix products in extended precision (Ogita and Aishima's refinement), each
round doubling the number of right digits.  Eigenvalues too close to be told
apart at that stage are set apart by solving the small problem that they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.sources.storage import new_store

# Steps of the grid that entries are rounded down to, by unit.
GRID = 256

# Vectors multiplied at a time; their sums stay exact for entries up to 2**20 or so.
TOGETHER = 4096


def on_grid(vector: Column) -> Column:
    """A vector's entries as whole steps of the grid; null for a vector that is null or has entries which are null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _summed(vectors: DataFrame, made: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of what ``made`` returns for blocks of vectors: a matrix, added row by row in Spark."""
    schema = f"row int, sums array<{kind}>"

    def rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        sums = pa.array([x.tolist() for x in total.values()], pa.list_(pa.int64() if kind == "long" else pa.float64()))
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), sums], ["row", "sums"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, size)
            for low in range(0, len(x), TOGETHER):
                total = total + made(x[low : low + TOGETHER])
        if not np.isscalar(total):
            yield rows(dict(enumerate(total)))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[row] = total.get(row, 0) + sums.values.to_numpy()
        if total:
            yield rows(total)

    found = vectors.mapInArrow(partial, schema).repartition("row").mapInArrow(added, schema).orderBy("row").collect()
    return np.array([r.sums for r in found])


def _refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One correction of approximate eigenvectors; also eigenvalues, the gap below which two can't be told apart, and the change."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    # Exactly symmetric: a small gap would enlarge what rounding makes of either half.
    r, s = (r + r.T) / 2, (s + s.T) / 2
    values = s.diagonal() / (1 - r.diagonal())
    size = lambda m: float(np.sqrt((m * m).sum()))
    blur = 2 * (size(s - np.diag(values)) + size(a) * size(r))
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > blur
    change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
    return values, x + x @ change, blur, size(change)


def eigenvectors(a: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, right to double precision.

    The largest entry of each vector is positive.  Vectors of an eigenvalue
    that occurs several times are any that span its space.
    """
    scale = float(np.abs(a).max()) or 1.0
    a = a.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    groups, before = None, np.inf
    for _ in range(rounds):
        values, x, blur, change = _refined(a, x)
        order = np.argsort(values)
        values, x = values[order], x[:, order]
        ends = np.flatnonzero(np.append(np.diff(values) > blur, True)) + 1
        for low, high in zip(np.append(0, ends[:-1]), ends, strict=True):
            if high - low > 1:
                part = x[:, low:high]
                inner = part.T @ (a @ part - part * values[low:high].mean())
                inner /= np.abs(inner).max() or 1
                x[:, low:high] = part @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1]
        # Done once nothing more is told apart and corrections no longer shrink.
        if np.array_equal(ends, groups) and (change < 1e-17 or change > before / 2):
            break
        groups, before = ends, change
    x = x[:, ::-1] / np.sqrt((x[:, ::-1] ** 2).sum(axis=0))
    x *= np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])
    return (values[::-1] * scale).astype(np.float64), x.astype(np.float64)


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors: their sums, eigenvalues and unit components (a column each).

    ``trace`` is the variance of all dimensions together, ``identity_error``
    the largest departure of the whitened vectors' covariance from the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return ((x * float(self.n) - self.sums) / self.n) @ (self.components / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Squared distances from the mean, times n squared, as whole numbers; masked where they exceed 64 bits."""
        far = x.astype(np.int64) * self.n - self.sums
        large = ((x * float(self.n) - self.sums) ** 2).sum(axis=1) >= 2.0**63
        return np.ma.array((far * far).sum(axis=1), mask=large)


def learn_whitening(vectors: DataFrame, vector: str = "embedding", components: int | None = None) -> Whitening | None:
    """The ``components`` directions of most variance (default all) of the distinct vectors on the grid.

    Vectors that :func:`on_grid` rejects don't count, nor do those of another
    size than most distinct ones have.  Directions without variance are left
    out.  None without any vector.
    """
    spark = vectors.sparkSession
    folder = new_store(spark, "vectors")
    vectors.select(on_grid(F.col(f"`{vector}`")).alias("x")).filter("size(x) > 0").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    most = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if most is None:
        return None
    size, n = most.size, most["count"]
    distinct = distinct.filter(F.size("x") == size)
    sums = _summed(distinct, lambda x: x.sum(axis=0)[None, :], size, "long")[0]
    # Centred on the nearest grid point, so products are whole numbers; the rest of the mean is taken off afterwards.
    middle = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - middle).astype(np.float64)
        return y.T @ y

    rest = (sums - middle * n).astype(np.longdouble) / n
    covariance = _summed(distinct, products, size, "double").astype(np.longdouble) / n - np.outer(rest, rest)
    values, found = eigenvectors(covariance)
    trace = float(covariance.trace())
    keep = np.flatnonzero(values > 1e-14 * size * trace)[:components]
    model = Whitening(n, sums, values[keep], found[:, keep], trace)
    if len(keep):

        def whitened_products(x: np.ndarray) -> np.ndarray:
            w = model.apply(x)
            return w.T @ w

        model.identity_error = float(np.abs(_summed(distinct, whitened_products, size, "double") / n - np.eye(len(keep))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """Add ``into``: a struct of the vector's whitened ``values`` and its ``deviation``.

    It is null for vectors that can't be used (see :func:`learn_whitening`) or
    without a model; ``deviation`` (:meth:`Whitening.deviations`) alone is null
    where it exceeds a long.  One row for each input row; a column of that
    name is replaced.
    """
    kind = "struct<values: array<double>, deviation: long>"
    if model is None:
        return vectors.withColumn(into, F.lit(None).cast(kind))
    size = len(model.sums)

    @F.arrow_udf(kind)
    def applied(x: pa.Array) -> pa.Array:
        rows = np.flatnonzero(x.is_valid())
        x_rows = x.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
        values = model.apply(x_rows)
        far = model.deviations(x_rows)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
        found = pa.StructArray.from_arrays([lists, pa.array(far.data, mask=np.ma.getmaskarray(far))], ["values", "deviation"])
        place = np.full(len(x), -1)
        place[rows] = np.arange(len(rows))
        return found.take(pa.array(place, mask=place < 0))

    x = on_grid(F.col(f"`{vector}`"))
    return vectors.withColumn(into, applied(F.when(F.size(x) == size, x)))
