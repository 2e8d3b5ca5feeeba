"""Whiten embeddings: decorrelated components of unit variance, strongest first.

The covariance is summed over the cluster from centred vectors, in two passes: means first, then products. Its size
depends on the vectors' width only, so its leading eigenvectors are found on the driver: Householder reflections make it
tridiagonal, Sturm counts locate the eigenvalues by bisection, and inverse iteration finds their vectors, kept orthogonal
among eigenvalues that lie close together. The projection is then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.session import read_table

COMPONENTS = 32
#: Embedding entries become integers in steps of 1 / SCALE above -OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Entries from here on would leave the exact range of the integers.
LARGEST = float(1 << 24)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def integer_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, x) with x = floor(64 * entry) + 1000000 for each entry, and the number of rows.

    Rows go whose vector is null or empty or holds null, non-finite or huge (2**24 and more) entries, and rows whose
    vector does not have the table's most frequent width (of equally frequent ones, the largest).
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)), F.lit(False)) & (F.size("embedding") > 0)
    rows = embeddings.where(usable).select("vec_id", F.transform(entries, lambda c: F.floor(c * SCALE) + OFFSET).alias("x"))
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    return (rows.where(F.size("x") == widths[0]["width"]), widths[0]["count"]) if widths else (rows, 0)


def sums_over(vectors: DataFrame, column: str, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of `products` of a matrix of vectors: added up within each task, then by position."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = products(to_matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = vectors.select(column).mapInArrow(add_up, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("place").collect()])


def covariance(vectors: DataFrame, column: str, count: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the entries of `column` and its covariance with divisor `count`; the vectors are centred before multiplying."""
    sums = sums_over(vectors, column, lambda m: m.sum(0), kind)

    def centred_products(matrix: np.ndarray) -> np.ndarray:
        centred = (count * matrix - sums) / count
        return centred.T @ centred

    return sums, sums_over(vectors, column, centred_products, "double").reshape(len(sums), -1) / count


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, Q) of T = Q' A Q for a symmetric A, by one Householder reflection for each column."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            a[k + 1 :] -= np.outer(2 / size * v, v @ a[k + 1 :])
            a[:, k + 1 :] -= np.outer(a[:, k + 1 :] @ v, 2 / size * v)
            q[:, k + 1 :] -= np.outer(q[:, k + 1 :] @ v, 2 / size * v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues of a symmetric tridiagonal matrix, falling, each bisected by Sturm counts."""
    around = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max() + around.max(), np.finfo(float).tiny)
    for _ in range(100):
        middle = (low + high) / 2
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, o in zip(diagonal, np.append(0, off)):
            pivot = d - middle - o * o / pivot
            pivot = np.where(np.abs(pivot) < tiny * 1e-3, -tiny * 1e-3, pivot)
            below += pivot < 0
        # the eigenvalue of rank i lies above the middle if more than i of them do
        above = len(diagonal) - below > np.arange(count)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """x of T x = right by elimination with row exchanges; a vanishing pivot counts as `tiny`."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # of each row: the diagonal and two places to its right
    rows[:, 0], rows[:-1, 1], x = diagonal, off, right.astype(float)
    for k in range(n - 1):
        below = np.array([off[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            x[k], x[k + 1] = x[k + 1], x[k]
        factor = below[0] / (rows[k, 0] or tiny)
        below -= factor * rows[k]
        rows[k + 1], x[k + 1] = [below[1], below[2], 0], x[k + 1] - factor * x[k]
    for k in reversed(range(n)):
        x[k] = (x[k] - rows[k, 1 : n - k] @ x[k + 1 : k + 3]) / (rows[k, 0] if abs(rows[k, 0]) > tiny else tiny)
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    norm = max(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0), np.finfo(float).tiny)
    draw, vectors = np.random.default_rng(0), np.empty((len(matrix), count))
    for i, value in enumerate(values):
        close = vectors[:, [j for j in range(i) if values[j] - value <= 1e-3 * norm]]
        v = draw.standard_normal(len(matrix))
        for _ in range(5):
            v = solve_tridiagonal(diagonal - value, off, v / np.linalg.norm(v), np.finfo(float).eps * norm)
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= close @ (close.T @ v)
        vectors[:, i] = v / np.linalg.norm(v)
    return values, q @ vectors


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) of every usable row of (vec_id, embedding).

    `whitened` holds the row's leading components: its centred integer vector along each unit eigenvector of the
    covariance, over the root of the eigenvalue. `explained` holds the components' shares of the variance. `n` counts the
    rows, `deviation` is the exact sum over dimensions of (n * x - sum)**2 (null beyond a long), and `identity_error` says
    how far the covariance of `whitened` is from the identity.

    See `integer_vectors` for rows that are left out. Directions without variance are no components, so a table of equal
    vectors, or of one, gives empty arrays, and an empty table no rows. Repeated rows count each; other columns are not read.
    """
    rows, count = integer_vectors(embeddings)
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, n long, deviation long, whitened array<double>"
    if not count:
        return rows.sparkSession.createDataFrame([], schema + ", explained array<double>, identity_error double")
    sums, matrix = covariance(rows, "x", count, "long")
    values, vectors = leading_components(matrix, min(components, len(sums)) if matrix.any() else 0)
    kept = values > values.max(initial=0) * len(sums) * np.finfo(float).eps
    values, projection = values[kept], vectors[:, kept] / np.sqrt(values[kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                deviations = count * to_matrix(batch["x"]) - sums
                centred = deviations / count
                fits = (deviations.astype(float) ** 2).sum(1) < 2.0**63 * 0.999
                squares = pa.array((deviations**2).sum(1), mask=~fits)
                ends = pa.array(np.arange(len(batch) + 1) * len(values), pa.int32())
                whitened = pa.ListArray.from_arrays(ends, (centred @ projection).ravel())
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(np.full(len(batch), count)), squares, whitened], names=["vec_id", "n", "deviation", "whitened"])

    whitened = rows.mapInArrow(project, schema)
    error = np.abs(covariance(whitened, "whitened", count, "double")[1] - np.eye(len(values))).max() if len(values) else None
    shares = F.array(*map(F.lit, (values / np.trace(matrix)).tolist())).cast("array<double>")
    return whitened.select("*", shares.alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row for each."""
    rows = whiten(read_table(spark, folder, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return rows.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
