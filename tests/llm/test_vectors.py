"""Centroid clusters and whitened embeddings against plain recomputations."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest

from sitewatch.llm.clusters import cluster_vectors
from sitewatch.llm.whitening import components_of, whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def made_up(n: int, width: int, seed: int = 1) -> list[tuple]:
    """Vectors around a few centres, made up for the test, with odd ones among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.3, width)).tolist(), 0) for i in range(n)]
    bad = [None, [], [0.5] * (width - 1), [None] + [0.5] * (width - 1), [math.nan] * width, [math.inf] * width]
    rows += [(n + i, v, None) for i, v in enumerate(bad)]
    return rows + [rows[3], (n + 20, rows[4][1], 1), (None, rows[5][1], 1), (n + 21, [0.0] * width, 0)]


def plain_lloyd(rows: list[tuple], width: int, clusters: int, rounds: int) -> dict:
    """Clusters by the textbook, one vector at a time."""
    kept = [(i, [math.floor(1024 * c) for c in v]) for i, v, _ in rows if v is not None and len(v) == width and all(c is not None and math.isfinite(c) for c in v)]
    order = sorted((i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest(), x) for i, x in kept)
    centroids = [x for _, _, x in order[:clusters]]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    assign = lambda: [min((far(x, c), k) for k, c in enumerate(centroids)) for _, x in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [x for (_, x), (_, at) in zip(kept, found) if at == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for d, at in found if at == k) for k in range(len(centroids))]
    return sorted((repr(i), k, d, inertia[k], sum(inertia), digest[k]) for (i, _), (d, k) in zip(kept, found))


@pytest.mark.parametrize("width,clusters,rounds", [(20, 8, 10), (64, 3, 2)])
def test_clusters_equal_plain_lloyd(spark, width, clusters, rounds):
    rows = made_up(150, width)
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=width, clusters=clusters, rounds=rounds).collect()
    assert sorted((repr(r[0]), *r[1:]) for r in found) == plain_lloyd(rows, width, clusters, rounds)


def test_few_vectors_each_start_a_cluster(spark):
    rows = [(1, [0.0, 1.0], 0), (2, [1.0, 0.0], 0)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2).collect()
    assert {r["distance"] for r in found} == {0} and len({r["cluster"] for r in found}) == 2
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_close_eigenvalues():
    """Equal and nearly equal eigenvalues still give vectors at right angles."""
    rng = np.random.default_rng(3)
    q, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    values = np.array([9, 9, 9 - 1e-9, 9 - 1e-4, 4, 4, 1, 1e-3, 1e-5, 0, 0, 0.0])
    found, vectors = components_of((q * values) @ q.T, 12)
    assert np.allclose(found, values[: len(found)], rtol=0, atol=1e-13) and len(found) == 9
    assert np.abs(vectors.T @ vectors - np.eye(9)).max() < 1e-12
    assert np.abs((q * values) @ q.T @ vectors - vectors * found).max() < 1e-12
    diagonal, vectors = components_of(np.diag([3.0, 1.0, 2.0]), 2)
    assert diagonal.tolist() == pytest.approx([3, 2]) and np.abs(vectors).round(12).tolist() == [[1, 0], [0, 0], [0, 1]]


def test_whitening_equals_a_plain_recomputation(spark):
    rows = [r for r in made_up(300, 20, seed=2) if r[1] is None or len(r[1]) == 20]
    out = whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = [(i, tuple(math.floor(64 * c) + 1_000_000 for c in v)) for i, v, _ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({x for _, x in kept})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(x, sums)] for x in fit])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(out) == 16 * len(kept)
    want = {(repr(i), x): (sum((n * a - s) ** 2 for a, s in zip(x, sums)), np.array([(n * a - s) / n for a, s in zip(x, sums)]) @ vectors) for i, x in kept}
    by_id = {i: v for (i, _), v in want.items()}
    sign = {}
    for r in out:
        k = r["component"] - 1
        deviation, projected = by_id[repr(r["vec_id"])]
        white = projected[k] / math.sqrt(values[k])
        sign.setdefault(k, math.copysign(1, white * r["whitened"]))
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert r["whitened"] == pytest.approx(sign[k] * white, abs=1e-8)
        assert r["explained"] == pytest.approx(values[k] / covariance.trace(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    same = [(i, [0.5, 0.25], 0) for i in range(4)] + [(9, [], 0), (10, [1e300, 0.0], 0)]
    assert whiten_vectors(spark.createDataFrame(same, SCHEMA)).collect() == []
    # Lengths are whitened apart; the first has one direction with variance.
    mixed = [(1, [0.0, 0.0], 0), (2, [1.0, 1.0], 0), (3, [0.0], 0), (4, [2.0], 0), (5, [3.0], 0)]
    found = whiten_vectors(spark.createDataFrame(mixed, SCHEMA)).collect()
    assert sorted((r["vec_id"], r["component"], r["n"]) for r in found) == [(1, 1, 2), (2, 1, 2), (3, 1, 3), (4, 1, 3), (5, 1, 3)]
