"""Embedding whitening: leading principal components scaled to unit variance.

The covariance comes from sums that Spark adds up exactly, over vectors centred before
they are multiplied. Its leading eigenvalues are found on the driver, where it is only as
large as the square of the dimensions: Householder reflections make it tridiagonal, Sturm
counts bisect the eigenvalues, and inverse iteration gives their vectors. The components
are then broadcast and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.frames import saved

COMPONENTS, SCALE, SHIFT = 16, 64, 1_000_000
#: Components of vectors times the scale stay below it, so that they are exact as integers.
REACH = 1 << 40
#: Eigenvalues closer than this share of the greatest form a cluster, whose vectors are kept at right angles.
CLOSE = 1e-3


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) of a symmetric matrix: q.T @ a @ q is tridiagonal."""
    a, n = a.astype(np.float64).copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        x = a[k + 1 :, k].copy()
        length = np.linalg.norm(x)
        if length == 0:
            continue
        x[0] += length if x[0] >= 0 else -length
        x /= np.linalg.norm(x)
        # The reflection 1 - 2 x x' from both sides, and gathered in q.
        a[k + 1 :, :] -= 2 * np.outer(x, x @ a[k + 1 :, :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ x, x)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value, by signs of the Sturm sequence."""
    least = np.finfo(np.float64).tiny ** 0.5
    d = diagonal[0] - at
    below = (d < 0).astype(np.int64)
    for i in range(1, len(diagonal)):
        d = diagonal[i] - at - off[i - 1] ** 2 / np.where(np.abs(d) < least, -least, d)
        below += d < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues of a tridiagonal matrix, falling, by bisection down to neighbouring doubles."""
    n = len(diagonal)
    radius = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    rank = n - 1 - np.arange(min(count, n))
    low = np.full(len(rank), (diagonal - radius).min())
    high = np.full(len(rank), np.nextafter((diagonal + radius).max(), np.inf))
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def components_of(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, vectors in columns) of the leading components with a variance above rounding errors."""
    n = len(covariance)
    if not n or not np.trace(covariance) > 0:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, count)
    values = values[values > 8 * n * np.finfo(np.float64).eps * values[0]]
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    found = np.zeros((n, len(values)))
    start = np.random.default_rng(12).normal(size=(n, len(values)))
    for i, value in enumerate(values):
        near = found[:, [j for j in range(i) if values[j] - value <= CLOSE * values[0]]]
        # Slightly beside the eigenvalue, where the system still has a solution.
        shifted = t - (value + (1 + i) * np.finfo(np.float64).eps * values[0]) * np.eye(n)
        y = start[:, i]
        for _ in range(5):
            y = np.linalg.solve(shifted, y / np.linalg.norm(y))
            for _ in range(2):
                y = y / np.linalg.norm(y)
                y = y - near @ (near.T @ y)
        found[:, i] = y / np.linalg.norm(y)
    return values, q @ found


@dataclass
class Whitening:
    """What was learned from n distinct vectors of one length: their sums and leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact: n times the way from the mean."""
        if self.n * int(np.abs(x).max(initial=0)) < 1 << 62:
            return x * self.n - self.sums.astype(np.int64)
        return x.astype(object) * self.n - self.sums

    def project(self, offsets: np.ndarray) -> np.ndarray:
        """Coordinates on the components, each with a variance of one over the vectors learned from."""
        return (offsets / self.n).astype(np.float64) @ self.vectors / np.sqrt(self.values)


def whole_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """(vec_id, x): vectors without null, NaN, infinite or too large components, as floor(scale * component) + shift."""
    fits = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < REACH))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))
    return vectors.where(fits).select("vec_id", x.alias("x"))


def _stacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each length of the vectors x in a batch."""
    column = batch.column("x")
    lengths = column.value_lengths().to_numpy()
    for width in np.unique(lengths):
        at = np.flatnonzero(lengths == width)
        yield at, column.take(pa.array(at)).flatten().to_numpy().reshape(len(at), width)


def _products(y: np.ndarray) -> np.ndarray:
    """y.T @ y of integers, exact, as Python integers."""
    most = int(np.abs(y).max(initial=0)) ** 2
    if most > 1 << 52:
        return y.astype(object).T @ y.astype(object)
    # Doubles hold every sum of so many rows exactly.
    step, out = max(1, (1 << 53) // max(most, 1)), 0
    for i in range(0, len(y), step):
        part = y[i : i + step].astype(np.float64)
        out = (part.T @ part).astype(np.int64).astype(object) + out
    return out


def _added(fit: DataFrame, of: dict[int, np.ndarray] | None) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """By length of vector: number, sums, and sums of products of the vectors, less ``of`` where given."""
    shared = fit.sparkSession.sparkContext.broadcast(of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list] = {}
        for batch in batches:
            for at, x in _stacked(batch):
                own = total.setdefault(x.shape[1], [0, 0, 0])
                own[0] += len(x)
                if shared.value is None:
                    own[1] = x.astype(object).sum(0) + own[1]
                else:
                    y = x - shared.value[x.shape[1]]
                    own[1], own[2] = y.astype(object).sum(0) + own[1], _products(y) + own[2]
        for width, (n, sums, products) in total.items():
            flat = [n, *sums, *(np.asarray(products)[np.triu_indices(width)] if shared.value is not None else [])]
            yield pa.record_batch([pa.array([width] * len(flat), pa.int32()), pa.array(range(len(flat)), pa.int32()), pa.array([str(v) for v in flat])], ["width", "place", "value"])

    cells = fit.select("x").mapInArrow(run, "width int, place int, value string")
    rows = cells.groupBy("width", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    out = {}
    for width in {r["width"] for r in rows}:
        flat = [v for _, v in sorted((r["place"], int(r["value"])) for r in rows if r["width"] == width)]
        products = np.zeros((width, width), object)
        if len(flat) > width + 1:
            products[np.triu_indices(width)] = flat[width + 1 :]
            products = products + np.triu(products, 1).T
        out[width] = flat[0], np.array(flat[1 : width + 1], object), products
    return out


def learn_whitening(fit: DataFrame, count: int = COMPONENTS) -> dict[int, Whitening]:
    """Whitening for each length of the vectors (x), every row counting once.

    The first pass finds the mean; the second adds up products of what is left after
    taking off the mean as a whole number. Both are exact whatever their order.
    """
    means = {w: np.array([int(s) // n for s in sums], np.int64) for w, (n, sums, _) in _added(fit, None).items()}
    out = {}
    for width, (n, rest, products) in (_added(fit, means) if means else {}).items():
        covariance = (products * n - np.outer(rest, rest)).astype(np.float64) / n / n
        values, vectors = components_of(covariance, count)
        out[width] = Whitening(n, means[width].astype(object) * n + rest, values, vectors, float(np.trace(covariance)) if width else 0.0)
    return out


def identity_error(fit: DataFrame, learned: dict[int, Whitening]) -> float:
    """Greatest entry by which the covariance of the whitened vectors (x) differs from the identity."""
    shared = fit.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _stacked(batch):
                model = shared.value[x.shape[1]]
                white = model.project(model.offsets(x))
                total[x.shape[1]] = white.T @ white + total.get(x.shape[1], 0)
        for width, products in total.items():
            flat = products.ravel() / shared.value[width].n
            yield pa.record_batch([pa.array([width] * len(flat), pa.int32()), pa.array(range(len(flat)), pa.int32()), pa.array(flat)], ["width", "place", "value"])

    cells = fit.select("x").mapInArrow(run, "width int, place int, value double").groupBy("width", "place").agg(F.sum("value").alias("value"))
    return max((abs(r["value"] - (r["place"] % (len(learned[r["width"]].values) + 1) == 0)) for r in cells.collect()), default=0.0)


def whiten_vectors(vectors: DataFrame, *, count: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """Whitened coordinates of the vectors (vec_id, embedding), which become integers first.

    Components are learned from each distinct integer vector once. Returns a row for each
    vector and component (from 1, by falling variance): vec_id, component, n (distinct
    vectors), deviation (squared distance of n * x from the sums over all; null beyond 64
    bits), whitened, explained (share of the variance) and identity_error.

    Left out are vectors that are null or hold null, NaN, infinite or so large components
    that they are not exact. Repeated rows each get their coordinates. Vectors of another
    length are whitened among themselves. Components without variance are not returned, so
    that one vector alone, or a table of equal ones, gives no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, shift)
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    learned = learn_whitening(fit, count)
    error = identity_error(fit, learned) if learned else 0.0
    shared = spark.sparkContext.broadcast(learned)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 4096):
                batch = whole.slice(start, 4096)
                for at, x in _stacked(batch):
                    model = shared.value[x.shape[1]]
                    k = len(model.values)
                    if not k:
                        continue
                    offsets = model.offsets(x)
                    if offsets.dtype == object or int(np.abs(offsets).max()) ** 2 * x.shape[1] >= 1 << 63:
                        offsets = offsets.astype(object)
                    squares = (offsets**2).sum(1)
                    deviation = pa.array([int(v) if v < 1 << 63 else None for v in squares], pa.int64())
                    again = pa.array(np.repeat(np.arange(len(at)), k))
                    yield pa.record_batch(
                        [
                            batch.column("vec_id").take(pa.array(np.repeat(at, k))),
                            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                            pa.array(np.full(len(again), model.n)),
                            deviation.take(again),
                            pa.array(model.project(offsets).ravel()),
                            pa.array(np.tile(model.values / model.trace, len(at))),
                            pa.array(np.full(len(again), error)),
                        ],
                        names,
                    )

    return rows.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
