"""Whiten vectors: turn them so that their leading components are uncorrelated and have variance 1.

Vectors are first put on a grid of whole numbers, so that sums over them are exact whatever the order in
which Spark adds them.  Covariances come from variances alone, by polarisation: for two dimensions a and
b, var(a + b) - var(a) - var(b) is twice their covariance.  So one pass adds up squares of centred values,
for every dimension and for every sum of two dimensions, and nothing else.  Equal vectors are fitted once.
Only these sums, whose number depends on the dimensions and not on the rows, reach the driver, where the
covariance matrix is assembled for an eigendecomposition.

Defined results: rows whose vector is null, holds null or non-finite entries, or has another length than
most take no part; rows without id and repeated rows are kept; a component without variance (as when all
vectors are equal) gives null where it would divide by zero; an empty table gives no rows; other columns
are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.tables import stored

COMPONENTS = 4
STEPS = 256  # grid steps in a unit of length
FLAT = 1e-12  # a component with less than this share of the variance has none
SMALL = 1 << 20  # squares of smaller numbers can be added in 64 bits over a whole batch
LIMB = 1 << 64


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of longs as rows; Python's unbounded numbers stand in where 64 bits might not do."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)
    return rows if not rows.size or max(int(rows.max()), -int(rows.min())) < SMALL else rows.astype(object)


def total(grid: DataFrame, values) -> list[int]:
    """``values`` gives one row of whole numbers for a matrix of vectors; this adds them up exactly."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                split = [divmod(int(v), LIMB) for v in values(matrix(batch.column("x")))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(split)), pa.int32()), *(pa.array([Decimal(s[k]) for s in split], pa.decimal128(38, 0)) for k in (0, 1))],
                    names=["place", "high", "low"])

    summed = grid.mapInArrow(parts, "place int, high decimal(38, 0), low decimal(38, 0)").groupBy("place").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low"))
    return [int(r.high) * LIMB + int(r.low) for r in summed.orderBy("place").collect()]


@dataclass
class Whitening:
    """What is known of n vectors: the sums of their dimensions, the variances along the leading axes
    (columns of ``axes``), and the share of all variance that each has."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def of(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows; components without variance are not a number."""
        mean = np.array([s / self.n for s in self.sums])
        scale = np.where(self.explained > FLAT, np.sqrt(np.maximum(self.variances, 0)), np.nan)
        return (x.astype(float) - mean) @ self.axes / scale

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The squared distance of each row from the mean, times n squared, exact; null beyond a long."""
        size = self.n * (max(int(x.max()), -int(x.min())) + 1) * 2 if x.size else 0
        if len(self.sums) * size ** 2 >= 1 << 63:
            x = x.astype(object)
        off = self.n * x - np.array(self.sums, x.dtype)
        return [int(v) if v < 1 << 63 else None for v in (off * off).sum(1)]


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of different vectors ``x`` of equal length."""
    n = distinct.count()
    if not n:
        return None
    sums = total(distinct, lambda x: x.sum(0))
    size, middle = len(sums), [(2 * s + n) // (2 * n) for s in sums]

    def squares(x: np.ndarray) -> list[int]:
        """Sums of squares about the middle, of every dimension and then of every sum of two."""
        x = x - np.array(middle, x.dtype)
        return [*(x * x).sum(0), *(v for i in range(size) for v in ((x[:, i, None] + x[:, i + 1:]) ** 2).sum(0))]

    found = total(distinct, squares)
    # The middle is a whole number; what the mean is off from it corrects the squares, still exactly.
    rest = [s - n * m for s, m in zip(sums, middle, strict=True)]
    own = [n * q - r * r for q, r in zip(found, rest, strict=False)]
    covariance = np.diag([v / n ** 2 for v in own])
    pairs = ((i, j) for i in range(size) for j in range(i + 1, size))
    for (i, j), q in zip(pairs, found[size:], strict=True):
        both = n * q - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n ** 2)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])])
    return Whitening(n, sums, variances, axes, variances / (np.trace(covariance) or 1.0))


def identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = model.of(matrix(batch.column("x")))
            both = np.concatenate((white, (white[:, :, None] * white[:, None]).reshape(len(white), -1)), axis=1).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(both)), pa.int32()), pa.array(both)], names=["place", "sum"])

    found = distinct.mapInArrow(sums, "place int, sum double").groupBy("place").agg(F.sum("sum").alias("sum")).orderBy("place").collect()
    mean, k = np.array([r["sum"] for r in found]) / model.n, len(model.variances)
    off = np.abs(mean[k:].reshape(k, k) - np.outer(mean[:k], mean[:k]) - np.eye(k))
    return None if np.isnan(off).all() else float(np.nanmax(off))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding",
           steps: int = STEPS) -> DataFrame:
    """One row per vector and component: the id, ``component`` from 1 by falling variance, ``n`` (different
    vectors fitted), ``deviation``, ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (of the whole fit)."""
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).where(finite)
    width = rows.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    grid = stored(rows.where(F.size("v") == (width["n"] if width else 0)).select("id", F.transform("v", lambda c: F.floor(steps * c)).alias("x")), "grid")
    distinct = stored(grid.select("x").distinct(), "distinct")
    kind = vectors.schema[id_column].dataType.simpleString()
    shape = f"{id_column} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit_whitening(distinct, components) if width else None
    if model is None:
        return vectors.sparkSession.createDataFrame([], shape)
    error, k = identity_error(distinct, model), len(model.variances)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, each = matrix(batch.column("x")), np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(each), model.n)), pa.array(model.deviation(x), pa.int64()).take(pa.array(each)),
                 pa.array(model.of(x).ravel(), from_pandas=True), pa.array(np.tile(model.explained, len(batch))),
                 pa.array([error] * len(each), pa.float64())],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(turned, shape)
