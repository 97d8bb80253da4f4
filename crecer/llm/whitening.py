"""Whitened embeddings: principal components scaled to unit variance.

Spark sums up the covariance of all vectors; its leading eigenvectors are then
found by contour integration (FEAST):

- Inertia counts say how many eigenvalues lie above a number: as many as a
  symmetric elimination of the shifted matrix has positive pivots.  Bisection by
  them finds intervals that hold the wanted eigenvalues.
- For each interval, solving the covariance with complex shifts on a circle around
  it, and adding up the solutions by quadrature, filters random vectors
  down to the eigenvectors of the interval.
- Rayleigh-Ritz on the filtered vectors gives eigenvalues and eigenvectors.  The
  filter is repeated until they are exact and as many as the inertia counts
  demand, so none is missed.

Components become whole numbers, floor(1024 c) + 100000, so sums of usual vectors
are exact, whatever the order in which tasks finish.  Only matrices of the size of one
vector squared reach the driver, never vectors.

Vectors that are null or empty, or hold a null, NaN or infinity, are left out.  Vectors of
different lengths are whitened apart, each length by its own covariance.  Rows that repeat an
id, or have none, count and come back as often as they occur.  Components without any
variance have a null ``whitened``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crecer.session import ship_package

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
NODES = 8  # shifts on the upper half of a circle
WIDEST = 4.0  # ratio of an interval's ends
ROUNDS = 40
ROWS = 4096  # vectors that a task converts at once
LARGEST = 2.0**62  # scaled components beyond it are cut to it, so they fit a bigint

OUTPUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def count_above(matrix: np.ndarray, shift: float) -> int:
    """The number of eigenvalues of a symmetric matrix above ``shift``.

    Elimination keeps the signs of eigenvalues.  Pivots are the largest entries left,
    single ones or, off the diagonal, pairs, which have one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        largest = np.unravel_index(np.abs(a).argmax(), a.shape)
        if not a[largest]:
            break
        single = diagonal.max() >= 0.64 * abs(a[largest])
        pivot = [int(diagonal.argmax())] if single else sorted(map(int, largest))
        above += int(a[pivot[0], pivot[0]] > 0) if single else 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return above


def _filtered(matrix: np.ndarray, low: float, high: float, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` projected onto the eigenvectors of an interval, by quadrature on a circle."""
    middle, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(NODES) + 0.5) / NODES
    total = np.zeros_like(vectors)
    for turn in np.exp(1j * angles):  # the lower half of the circle gives the conjugates
        shifted = (middle + radius * turn) * np.eye(len(matrix)) - matrix
        total += (radius * turn * np.linalg.solve(shifted, vectors.astype(complex))).real / NODES
    return total


def _interval(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues within an interval and their vectors, as columns."""
    size = len(matrix)
    width = min(size, 2 * count + 4)
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((size, width))
    exact = 1e-13 * max(np.abs(matrix).sum(axis=1).max(), 1e-300)
    for step in range(ROUNDS):
        basis = np.linalg.qr(_filtered(matrix, low, high, vectors))[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turn
        inside = (values > low) & (values <= high)
        error = np.abs(matrix @ vectors - vectors * values).max(axis=0)
        if inside.sum() == count and error[inside].max(initial=0) <= exact:
            return values[inside], vectors[:, inside]
        if step % 8 == 7 and width < size:  # eigenvalues crowd around the interval
            more = draw.standard_normal((size, min(width, size - width)))
            vectors, width = np.hstack([vectors, more]), width + more.shape[1]
    raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Fewer than ``wanted`` come back if the others are zero to double precision.
    """
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    floor = top * len(matrix) * 1e-15
    wanted = min(wanted, count_above(matrix, floor)) if top else 0
    if not wanted:
        return np.empty(0), np.empty((len(matrix), 0))
    low, high = floor, top  # more than enough eigenvalues above low, too few above high
    for _ in range(60):
        middle = np.sqrt(low * high)
        if count_above(matrix, middle) >= wanted:
            low = middle
        else:
            high = middle
        if count_above(matrix, low) == wanted and high < low * 1.05:
            break
    edges = [low]
    while edges[-1] < top:
        edges.append(min(edges[-1] * WIDEST, top))
    counts = [count_above(matrix, edge) for edge in edges]
    found = [_interval(matrix, a, b, m - n) for a, b, m, n in zip(edges, edges[1:], counts, counts[1:]) if m > n]
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([v for _, v in found])
    order = np.argsort(-values)[:wanted]
    return values[order], vectors[:, order]


def _whole(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Vectors of one length as whole numbers, a row each."""
    made = np.floor(SCALE * np.asarray(vectors.flatten().cast(pa.float64())).reshape(-1, size)) + OFFSET
    return np.clip(made, -LARGEST, LARGEST).astype(np.int64)


def _add_up(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``part``, which turns rows of vectors into an array of numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                total = total + part(_whole(batch.column(0).slice(i, ROWS), size))
        flat = np.ravel(total) if np.ndim(total) else []
        values = pa.array([str(x) for x in flat]) if kind != "double" else pa.array(flat, pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), values], ["place", "value"])

    sums = vectors.select("embedding").mapInArrow(run, f"place bigint, value {'double' if kind == 'double' else 'string'}")
    rows = sums.groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value")).orderBy("place").collect()
    return np.array([int(r["value"]) if kind != "double" else r["value"] for r in rows], object if kind != "double" else float)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first principal components of every usable vector of ``vectors`` (``vec_id``, ``embedding``).

    Returns a row for each vector and component: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``.  ``n`` is the number of vectors, ``deviation`` the squared
    distance of ``n`` times the vector from the sum of all (at most the largest bigint),
    ``explained`` the component's share of all variance, and ``identity_error``
    how far the covariance of the whitened components is from the identity at most.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where((F.size("embedding") > 0) & usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    made = spark.createDataFrame([], OUTPUT)
    for size, n in good.groupBy(F.size("embedding")).count().collect():
        made = made.unionAll(_whiten_same(good.where(F.size("embedding") == size), size, n, components))
    return made


def _whiten_same(vectors: DataFrame, size: int, n: int, components: int) -> DataFrame:
    sums = _add_up(vectors, size, lambda x: x.astype(object).sum(axis=0) if np.abs(x).max() > 2**40 else x.sum(axis=0), "decimal(38,0)")
    near = np.array([int(s) // n for s in sums], np.int64)  # centred on whole numbers, products stay exact
    rest = np.array([int(s) % n / n for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(float)
        return centred.T @ centred

    covariance = _add_up(vectors, size, products, "double").reshape(size, size) / n - np.outer(rest, rest)
    values, directions = leading_eigenvectors(covariance, components)
    scaled = directions / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - near).astype(float) - rest) @ scaled

    error = 0.0
    if len(values):
        found = _add_up(vectors, size, lambda x: project(x).T @ project(x), "double").reshape(len(values), -1) / n
        error = float(np.abs(found - np.eye(len(values))).max())
    shown = min(components, size)
    explained = np.zeros(shown)
    explained[: len(values)] = values / max(np.trace(covariance), 1e-300)

    def deviation(x: np.ndarray) -> np.ndarray:
        apart = (x - near).astype(float) - rest
        if n * np.abs(apart).max() * np.sqrt(size) < 2.0**31:
            left = np.array([int(s) % n for s in sums], np.int64)
            return (((x - near) * n - left) ** 2).sum(axis=1)
        exact = ((x.astype(object) * n - sums) ** 2).sum(axis=1)
        return np.array([min(d, 2**63 - 1) for d in exact], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                ids, x = batch.column(0).slice(i, ROWS), _whole(batch.column(1).slice(i, ROWS), size)
                white = np.full((len(x), shown), np.nan)
                white[:, : len(values)] = project(x)
                rows = len(x) * shown
                columns = [
                    ids.take(pa.array(np.repeat(np.arange(len(x)), shown))),
                    pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(rows, n)),
                    pa.array(np.repeat(deviation(x), shown)),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(rows, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, OUTPUT)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 8 principal components of every vector, scaled to unit variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
