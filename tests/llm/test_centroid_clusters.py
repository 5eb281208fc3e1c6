"""Clusters around centroids, compared with a search over all centroids."""

import hashlib
import math
import tempfile

import numpy as np
import pytest

from changeloom.llm.centroid_clusters import LARGEST, cluster_vectors, embedding_clusters, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


@pytest.mark.parametrize("count, width, spread", [(1, 3, 50), (2, 1, 3), (16, 64, 40), (300, 2, 30), (40, 5, 2), (7, 4, LARGEST)])
def test_nearest_centroid_is_exact_with_ties(count, width, spread):
    r = np.random.default_rng(count)
    centroids, vectors = r.integers(-spread, spread + 1, (count, width)), r.integers(-spread, spread + 1, (500, width))
    vectors[: min(count, 500)] = centroids[:500]
    exact = np.square(vectors[:, None] - centroids[None]).sum(2)
    number, distance = nearest_centroids(vectors, centroids)
    assert (number == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def clusters_by_definition(rows):
    usable = [(i, v) for i, v, *_ in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    parts = np.array([[max(-LARGEST, min(LARGEST, math.floor(64 * float(np.float32(x))))) for x in v] for _, v in usable], np.int64)
    drawn = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for (i, _), p in zip(usable, parts.tolist()) if i is not None)[:16]
    centroids = np.array([p for _, p in drawn])
    for _ in range(3):
        nearest = np.square(parts[:, None] - centroids[None]).sum(2).argmin(1)
        for k in set(nearest.tolist()):
            members = parts[nearest == k]
            centroids[k] = [int(s) // len(members) for s in members.sum(0)]
    distances = np.square(parts[:, None] - centroids[None]).sum(2)
    return sorted(((i, int(k), int(d)) for (i, _), k, d in zip(usable, distances.argmin(1), distances.min(1))), key=repr)


def odd_vectors():
    r = np.random.default_rng(3)
    rows = [(i, r.normal(i % 5, 1, 64).tolist(), "x") for i in range(200)]
    rows += [(1000 + i, rows[3][1], None) for i in range(100)] + rows[:5]
    bad = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [math.inf] + [0.5] * 63]
    return rows + [(2000 + i, v, "x") for i, v in enumerate(bad)] + [(None, [0.25] * 64, "x"), (3000, [1e30] + [0.0] * 63, "x")]


def test_clusters_equal_brute_force(spark):
    rows = odd_vectors()
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 64)
    assert sorted(map(tuple, found.collect()), key=repr) == clusters_by_definition(rows)
    assert centroids.shape == (16, 64)


def test_report_sums_inertia(spark):
    folder = tempfile.mkdtemp(prefix="vectors-")
    rows = [r for r in odd_vectors() if r[0] != 3000]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    report = embedding_clusters(spark, folder).collect()
    assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in report), key=repr) == clusters_by_definition(rows)
    assert {r["inertia"] for r in report} == {sum(r["distance"] for r in report)}
    for r in report:
        assert r["cluster_inertia"] == sum(x["distance"] for x in report if x["cluster"] == r["cluster"])


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [0.5] * 64, "x"), (2, [-0.5] * 64, "x")]])
def test_few_vectors(spark, rows):
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 64)
    usable = sum(r[1] is not None for r in rows)
    assert found.count() == len(centroids) == usable
    assert all(r["distance"] == 0 for r in found.collect())
