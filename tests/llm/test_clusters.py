"""Clustering around centroids against plain rounds over all vectors."""

import hashlib
import math

import numpy as np
import pytest

from stellate.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, point string"


def plain_clusters(rows, clusters=8, rounds=10):
    """(vec_id, cluster, distance, digest) of each vector by comparing it with every centroid, in Python integers."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'null' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in start[:clusters]]

    def assign():
        out = []
        for i, v in kept:
            gaps = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers]
            out.append((i, gaps.index(min(gaps)), min(gaps)))
        return out

    for _ in range(rounds):
        found = [c for _, c, _ in assign()]
        for c in range(len(centers)):
            own = [v for (_, v), f in zip(kept, found) if f == c]
            if own:
                centers[c] = [sum(x) // len(own) for x in zip(*own)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return [(i, c, d, digests[c]) for i, c, d in assign()]


def vectors():
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(5, 64))
    rows = [(i, (centers[i % 5] + rng.normal(scale=0.3, size=64)).astype(np.float32).tolist()) for i in range(230)]
    same = rows[7][1]
    rows += [(300 + i, same) for i in range(40)] + [(7, same), (7, same), (None, same)]
    return rows + [(400, None), (401, []), (402, [0.0] * 63), (403, [None] + [0.0] * 63), (404, [math.nan] + [0.0] * 63),
                   (405, [math.inf] + [0.0] * 63), (406, [0.0] * 64)]


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 16)
    rows = vectors()
    got = centroids.cluster_vectors(spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], SCHEMA).repartition(5)).collect()
    want = plain_clusters(rows)
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.centroid_sha256) for r in got) == sorted((str(i), c, d, h) for i, c, d, h in want)
    assert {r.inertia for r in got} == {sum(d for _, _, d, _ in want)}
    assert all(r.cluster_inertia == sum(d for _, c, d, _ in want if c == r.cluster) for r in got)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5] * 64)], [(1, [1e30] * 64), (2, [0.25] * 64), (3, [0.25] * 64)]])
def test_few_or_no_vectors(spark, rows):
    got = centroids.cluster_vectors(spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], SCHEMA)).collect()
    assert all(r.distance == 0 == r.inertia and r.cluster == 0 for r in got)
    assert sorted(r.vec_id for r in got) == sorted(i for i, v in rows if v and v[0] < 1e6)


def test_curve_visits_neighbours_in_turn():
    grid = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    keys = [bytes(k) for k in centroids.hilbert_keys(grid, 2)]
    path = grid[sorted(range(64), key=keys.__getitem__)]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_box_keeps_every_nearest_centroid():
    rng = np.random.default_rng(1)
    points, centers = rng.integers(-50, 50, (400, 8)), rng.integers(-90, 90, (12, 8))
    best, _ = centroids.nearest(points, np.arange(12), centers)
    for part in range(0, 400, 20):
        rows = slice(part, part + 20)
        assert set(best[rows]) <= set(centroids.candidates(points[rows].min(0), points[rows].max(0), centers))
