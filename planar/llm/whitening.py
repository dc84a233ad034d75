"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that no machine could hold. The method
takes products with X and its transpose in turn: Xv gives the next left vector u, X'u
the next right vector v, and their lengths fill a small bidiagonal matrix whose singular
values and vectors are those of X. Every new vector is made orthogonal to all earlier
ones of its side.

A right vector has one entry per dimension and stays with the caller. A left vector has
one entry per row; it is never stored, since it is always X times a short vector w. One
pass over the rows therefore yields both products, and all that leaves it is a vector of
sums. The rows are stored once, centred and packed into blocks, for all passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm.storage import written

#: Values packed into one block of rows at most.
BLOCK_VALUES = 1 << 18
#: Components with less than this share of the largest deviation are rounding errors.
LEAST_SHARE = 1e-9


@dataclass
class Whitening:
    """Centre, unit components (one a row) with their standard deviations, and the variance over all dimensions.

    The centre is ``origin + offset``, where ``origin`` is one of the vectors: taking them
    away one after the other keeps small differences between large values exact.
    """

    n: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float
    #: Largest entry of the whitened vectors' covariance minus the identity.
    identity_error: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin - self.offset) @ (self.components / self.deviations[:, None]).T


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined entries; false for a null vector."""
    value = vector.cast("array<double>")
    return F.coalesce(F.forall(value, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), F.lit(False))) & (F.size(value) > 0), F.lit(False))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(blocks: DataFrame, dims: int, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``sums(rows)`` over all blocks; tasks add up their own blocks first."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("rows"):
                part = sums(np.frombuffer(block.as_buffer(), dtype=np.float64).reshape(-1, dims))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    parts = blocks.mapInArrow(partial, "place long, part double")
    totals = dict(parts.groupBy("place").agg(F.sum("part")).collect())
    return np.array([totals[i] for i in range(len(totals))])


def _against(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``basis``; taken twice, as the first time leaves rounding errors."""
    for _ in range(2 if basis else 0):
        all_of = np.array(basis)
        vector = vector - all_of.T @ (all_of @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], dims: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors (one a row) and the bidiagonal matrix after ``steps`` steps.

    ``product(q)`` gives the squared length of t = Xq and the vector X't. Where the
    vectors reached so far are closed under X, a new direction at random goes on.
    """
    random = np.random.default_rng(0)
    fresh = lambda basis: (lambda v: v / np.linalg.norm(v))(_against(random.standard_normal(dims), basis))
    right, short, pulled = [fresh([])], [], []
    matrix = np.zeros((steps, steps))
    scale = 0.0
    for j in range(steps):
        q = right[j] - (matrix[j - 1, j] * short[j - 1] if j else 0)
        squared, back = product(q)
        # Left vectors are X times those in ``short``, so their products with t need no further pass.
        along = np.array([w @ back for w in short])
        for a, w, p in zip(along, short, pulled):
            q, back = q - a * w, back - a * p
        alpha = np.sqrt(max(squared - along @ along, 0.0)) if short else np.sqrt(squared)
        scale = max(scale, alpha)
        if alpha <= LEAST_SHARE * scale or scale == 0:
            alpha, q, back = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            q, back = q / alpha, back / alpha
        matrix[j, j] = alpha
        short.append(q)
        pulled.append(back)
        if j + 1 < steps:
            ahead = _against(back - alpha * right[j], right)
            beta = np.linalg.norm(ahead)
            if beta <= 1e-13 * scale or scale == 0:
                right.append(fresh(right))
            else:
                matrix[j, j + 1] = beta
                right.append(ahead / beta)
    return np.array(right), matrix


def fit(spark: SparkSession, vectors: DataFrame, column: str = "embedding", count: int = 32, steps: int | None = None) -> Whitening | None:
    """The ``count`` components of largest deviation, fitted on every usable vector; repeated rows count each.

    Takes as many ``steps`` as there are dimensions unless told otherwise, which finds every
    component also where deviations are equal. Vectors that are null, hold null or
    non-finite entries, or differ in length from the commonest are left out. Directions
    in which the vectors do not vary give no component. None if no vector is left.
    """
    rows = vectors.where(usable(F.col(column))).select(F.col(column).cast("array<double>").alias("v"))
    commonest = rows.groupBy(F.size("v").alias("dims")).agg(F.count("*").alias("n"), F.first("v").alias("v")).orderBy(F.desc("n"), F.desc("dims")).first()
    if commonest is None:
        return None
    dims, n, origin = commonest["dims"], commonest["n"], np.array(commonest["v"])
    height = max(1, BLOCK_VALUES // dims)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = _matrix(batch.column("v"), dims) - origin
            yield pa.RecordBatch.from_arrays([pa.array([moved[i:i + height].tobytes() for i in range(0, len(moved), height)], pa.binary())], names=["rows"])

    blocks = written(spark, rows.where(F.size("v") == dims).mapInArrow(pack, "rows binary"))
    offset = _summed(blocks, dims, lambda x: x.sum(axis=0)) / n
    variance = _summed(blocks, dims, lambda x: np.array([np.square(x - offset).sum()]))[0] / n

    def product(q: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - offset
            t = centred @ q
            return np.append(t @ centred, t @ t)
        sums = _summed(blocks, dims, both)
        return sums[-1], sums[:-1]

    right, matrix = bidiagonalise(product, dims, min(steps or dims, dims))
    _, singular, turned = np.linalg.svd(matrix)
    keep = np.flatnonzero(singular[:count] > LEAST_SHARE * max(singular[0], np.finfo(float).tiny))
    components, deviations = turned[keep] @ right, singular[keep] / np.sqrt(n)
    model = Whitening(n, origin, offset, components, deviations, variance, 0.0)
    if len(keep):
        scaled = (components / deviations[:, None]).T
        spread = _summed(blocks, dims, lambda x: (lambda w: (w.T @ w).ravel())((x - offset) @ scaled)) / n
        model.identity_error = float(np.abs(spread.reshape(len(keep), -1) - np.eye(len(keep))).max())
    return model


def whiten(spark: SparkSession, vectors: DataFrame, model: Whitening, key: str, column: str = "embedding") -> DataFrame:
    """``key`` and ``whitened``, one value per component, for each vector that :func:`fit` would use."""
    dims = len(model.origin)
    rows = vectors.select(F.col(key), F.col(column).cast("array<double>").alias("v")).where(usable(F.col("v")) & (F.size("v") == dims))
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shared.value(_matrix(batch.column("v"), dims))
            offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], names=[key, "whitened"])

    return rows.mapInArrow(project, f"`{key}` {vectors.schema[key].dataType.simpleString()}, whitened array<double>")
