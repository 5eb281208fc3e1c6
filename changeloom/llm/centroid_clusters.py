"""Cluster vectors around centroids, finding each vector's nearest one by a threshold search.

The centroids are kept as one sorted list per dimension. For a vector, every
list is walked outward from the vector's own value; centroids that turn up are
compared exactly. A centroid that no list has reached yet is at least as far
in each dimension as that list's frontier, so the walk stops once the sum of
the frontiers' squares exceeds the best distance found. All arithmetic is in
integers, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.tables import stage

# Components beyond this magnitude count as it, so that squared distances fit in a long.
LARGEST = 1 << 27


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller one of a tie) and the squared distance to it."""
    count, width = centroids.shape
    numbers, distances = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    order = np.argsort(centroids, axis=0, kind="stable")
    ends = np.full((1, width), 8 * LARGEST)
    lists = np.concatenate([-ends, np.take_along_axis(centroids, order, 0), ends])
    names = np.pad(order, ((1, 1), (0, 0)))
    dims = np.arange(width)
    rows_at_once = max(1, (1 << 20) // max(count, width))
    for at in range(0, len(vectors), rows_at_once):
        block = vectors[at : at + rows_at_once]
        found = np.full((len(block), count), np.iinfo(np.int64).max)
        seen = np.zeros(found.shape, bool)
        above = np.stack([np.searchsorted(lists[:, d], block[:, d]) for d in dims], 1)
        below = above - 1
        walking = np.arange(len(block))
        for step in range(count):
            x = block[walking]
            down = x - lists[below[walking], dims] <= lists[above[walking], dims] - x
            reached = np.zeros((len(walking), count), bool)
            reached[np.arange(len(walking))[:, None], names[np.where(down, below[walking], above[walking]), dims]] = True
            below[walking] -= down
            above[walking] += ~down
            who, which = np.nonzero(reached & ~seen[walking])
            seen[walking] |= reached
            for part in range(0, len(who), rows_at_once):
                i, k = walking[who[part : part + rows_at_once]], which[part : part + rows_at_once]
                found[i, k] = np.square(block[i] - centroids[k]).sum(1)
            if step + 1 == count:
                break
            frontier = np.minimum(x - lists[below[walking], dims], lists[above[walking], dims] - x)
            walking = walking[np.square(frontier).sum(1) <= found[walking].min(1)]
            if not len(walking):
                break
        numbers[at : at + len(block)] = found.argmin(1)
        distances[at : at + len(block)] = found.min(1)
    return numbers, distances


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("parts").flatten().to_numpy().reshape(-1, width).astype(np.int64)


def usable_vectors(vectors: DataFrame, row_id: str, vector: str, width: int, scale: int) -> DataFrame:
    """Vectors of `width` finite components as (id, parts), each component x as the integer floor(scale * x)."""
    x = F.col(vector)
    whole = (F.size(x) == width) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clipped = F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.where(F.coalesce(whole, F.lit(False))).select(F.col(row_id).alias("id"), clipped.alias("parts"))


def first_centroids(kept: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest seeded hashes, in that order; rows without an id are not chosen."""
    drawn = kept.where("id IS NOT NULL").select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("draw"), "parts")
    return np.array([r["parts"] for r in drawn.orderBy("draw", "parts").limit(clusters).collect()], np.int64)


def moved_centroids(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floored mean of the vectors nearest to it; one without vectors stays."""
    count, width = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            parts = _matrix(batch, width)
            nearest = nearest_centroids(parts, centroids)[0]
            np.add.at(sums, nearest, parts)
            held += np.bincount(nearest, minlength=count)
        cluster, dim = np.nonzero(np.repeat(held[:, None] > 0, width, 1))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, dim, sums[cluster, dim], held[cluster])], ["cluster", "dim", "total", "held"])

    # At most one row per centroid and dimension reaches the driver.
    totals = kept.select("parts").mapInArrow(total, "cluster long, dim long, total long, held long").groupBy("cluster", "dim").agg(F.sum("total").alias("total"), F.sum("held").alias("held"))
    moved = centroids.copy()
    for r in totals.collect():
        moved[r["cluster"], r["dim"]] = r["total"] // r["held"]
    return moved


def assign(kept: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of every vector."""
    width = centroids.shape[1]
    schema = kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_matrix(batch, width), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return kept.mapInArrow(nearest, schema)


def cluster_vectors(vectors: DataFrame, row_id: str, vector: str, width: int, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors of `width` components; returns (`row_id`, cluster, distance) and the final centroids.

    Vectors that are null, of another length, or hold a null, infinite or NaN
    component have no row. Components become integers, floor(scale * x).
    Repeated rows each have their own row. With fewer vectors than `clusters`,
    each starts a centroid; without any, both results are empty.
    """
    kept = stage(usable_vectors(vectors, row_id, vector, width, scale), "vectors")
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        return kept.select(F.col("id").alias(row_id), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids.reshape(0, width)
    for _ in range(rounds):
        centroids = moved_centroids(kept, centroids)
    return assign(kept, centroids).withColumnRenamed("id", row_id), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the inertia of its cluster and of all, and its centroid's SHA-256.

    An inertia too large for a long is null.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    assigned, centroids = cluster_vectors(vectors, "vec_id", "embedding", width=64)
    assigned = stage(assigned, "clusters")
    hashes = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).join(named, "cluster")
    whole = assigned.agg(F.try_sum("distance").alias("inertia"))
    # One row per centroid, and one in all.
    return assigned.join(F.broadcast(inertia), "cluster").join(F.broadcast(whole)).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
