"""Whitening of vectors: principal components by Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

Each step multiplies the rows, spread over the cluster, by one vector and the result by the transposed rows, in a single
pass. Left vectors have an entry for each row, so they are never stored: as each is a combination of the columns, its few
coefficients are kept instead, and a pass that needs its entries computes them again. Both sides are orthogonalised in
full against all earlier vectors. What comes to the driver are sums of the size of a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.vector_search import scaled
from tidewater.session import run_folder

#: Standard deviations below this share of the first component's count as none.
LEAST_DEVIATION = 1e-9


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned: count and sums of the vectors, and unit components by falling deviation.

    ``components`` has a column for each component, ``explained`` its share of the whole variance, and ``error`` is the
    largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    sums: list
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array(self.sums) / max(self.count, 1)) @ self.components / self.deviations


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _summed(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum, over all batches of vectors, of the values that ``sums`` gives for each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                values = sums(_matrix(batch["vector"]))
                total = values if total is None else total + values
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = vectors.select("vector").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def _bidiagonal(vectors: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V and the upper bidiagonal matrix B with (rows - mean) V = U B, for as many steps as dimensions."""
    size = len(mean)
    random = np.random.default_rng(0)
    right, left, back = np.zeros((size, size)), np.zeros((size, size)), np.zeros((size, size))
    matrix = np.zeros((size, size))

    def orthogonal(vector: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            vector = vector - right[:, :k] @ (right[:, :k].T @ vector)
        return vector

    def product(c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, float]:
        """For w = rows c: transposed rows times w, earlier left vectors times w, and the square of its norm."""
        earlier = left[:, :k]

        def sums(rows: np.ndarray) -> np.ndarray:
            rows = rows - mean
            w = rows @ c
            through = rows.T @ w
            return np.concatenate([through, (rows @ earlier).T @ w, [w @ w]])

        total = _summed(vectors, sums)
        return total[:size], total[size:-1], total[-1]

    start = random.standard_normal(size)
    right[:, 0] = start / np.linalg.norm(start)
    largest = 0.0
    for k in range(size):
        c = right[:, k] - (matrix[k - 1, k] * left[:, k - 1] if k else 0)
        for _ in range(3):
            through, overlap, square = product(c, k)
            c = c - left[:, :k] @ overlap
            through = through - back[:, :k] @ overlap
            rest = square - overlap @ overlap
            if rest > square / 2:  # little was taken away, so what is left is orthogonal
                break
        alpha = np.sqrt(max(rest, 0))
        largest = max(largest, alpha)
        if alpha > largest * LEAST_DEVIATION / 10:
            matrix[k, k] = alpha
            left[:, k], back[:, k] = c / alpha, through / alpha
        if k + 1 < size:
            following = orthogonal(back[:, k] - matrix[k, k] * right[:, k], k + 1)
            beta = np.linalg.norm(following)
            if beta > largest * 1e-13:
                matrix[k, k + 1] = beta
            else:  # an invariant subspace: go on with any direction outside it
                following = orthogonal(random.standard_normal(size), k + 1)
                beta = np.linalg.norm(following)
            right[:, k + 1] = following / beta
    return right, matrix


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Learn a whitening to ``components`` dimensions from the column ``vector``, arrays of finite numbers.

    Vectors of another length than most (the longer on a tie) and null ones take no part. Repeated vectors count as often
    as they occur. Directions without variance give no component, so there can be fewer than asked for, and none without
    vectors. Takes one pass over the vectors for each of their dimensions.
    """
    lengths = vectors.where("vector is not null").groupBy(F.size("vector").alias("length")).count()
    length, count = (lengths.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0))
    if not length:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    folder = run_folder(vectors.sparkSession, "whitening")
    vectors.where(F.size("vector") == length).select("vector").write.parquet(folder)
    rows = vectors.sparkSession.read.parquet(folder)
    places = rows.select(F.posexplode("vector").alias("place", "value")).groupBy("place").agg(F.sum("value"))
    sums = [value for _, value in sorted(places.collect())]
    right, matrix = _bidiagonal(rows, np.array(sums) / count)
    _, values, turned = np.linalg.svd(matrix)
    use = np.flatnonzero(values > values[0] * LEAST_DEVIATION)[:components]
    found = Whitening(count, sums, right @ turned[use].T, values[use] / np.sqrt(count), values[use] ** 2 / max((values**2).sum(), 1e-300))

    def products(batch: np.ndarray) -> np.ndarray:
        white = found.apply(batch)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    if not len(use):
        return found
    total = _summed(rows, products) / count
    center, square = total[: len(use)], total[len(use) :].reshape(len(use), -1)
    error = np.abs(square - np.outer(center, center) - np.eye(len(use))).max()
    return Whitening(found.count, sums, found.components, found.deviations, found.explained, float(error))


def whitened(model: Whitening) -> Callable[[Column], Column]:
    """Function of a vector column that gives the values of the components, in order.

    It gives null for null vectors and for those of another length than the model's.
    """

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), len(model.sums)), False)
        values = model.apply(_matrix(vectors.filter(fits))) if pc.any(fits).as_py() else np.zeros((0, 0))
        found = iter(values.tolist())
        return pa.array([next(found) if fit else None for fit in fits.to_pylist()], pa.list_(pa.float64()))

    return whiten


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding in 1/64, and its exact distance from the mean."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vector = F.transform(scaled("embedding", 64), lambda x: x + 1_000_000)
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vector is not null")
    model = fit_whitening(rows, 32)
    n = F.lit(model.count).cast("long")
    # null where the sum does not fit a long
    apart = F.zip_with("vector", F.array(*(F.lit(s).cast("long") for s in model.sums)), lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    found = rows.where(F.size("vector") == len(model.sums)).select("vec_id", deviation.alias("deviation"), whitened(model)("vector").alias("values"))
    return found.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.error).alias("identity_error"),
    )
