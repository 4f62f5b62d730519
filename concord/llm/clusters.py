"""Clusters of embedding vectors around centroids, with exact integer arithmetic.

Components are scaled to whole numbers, so every task finds the same distances
and sums in any order. Most distances are never computed: each vector keeps its
distances to a few fixed pivots, and Ptolemy's inequality bounds its distance
to a centroid from below. For a vector x, a centroid c and pivots p and q,

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

A centroid whose bound, rounded down, lies above the best distance so far can't
be the nearest. The others are checked exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.components import stored

SIZE = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
#: Pivots come in pairs; a vector keeps two distances for each pair.
PIVOT_PAIRS = 4
#: Scaled components stay below this, so that squared distances fit 64-bit integers.
LIMIT = 2**27
#: Relative error allowed for in bounds, far above that of the few double operations behind them.
SLACK = 1e-12


def whole_vectors(vectors: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """The usable vectors as whole numbers: vec_id, v = floor(scale * component).

    Left out are null vectors, those of another length, and those with a
    component that is null, not finite, or LIMIT or more after scaling.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    small = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(LIMIT / scale), F.lit(False)) & ~F.isnan(x))
    return vectors.where((F.size("embedding") == size) & small).select("vec_id", whole.alias("v"))


def first_centroids(points: DataFrame, count: int, seed: str) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id, in that order; equal hashes by components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = points.select(order.alias("h"), "v").orderBy("h", "v").limit(count).collect()
    return np.array([r.v for r in rows], np.int64)


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole vectors to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def pivot_pairs(candidates: np.ndarray, pairs: int) -> np.ndarray:
    """Up to `pairs` pairs of different vectors, shape (pairs, 2, size): each takes the two most distant ones left."""
    left, found = np.unique(candidates, axis=0), []
    while len(left) > 1 and len(found) < pairs:
        apart = np.array([squared(left, p) for p in left])
        i, j = np.unravel_index(apart.argmax(), apart.shape)
        found.append((left[i], left[j]))
        left = np.delete(left, [i, j], axis=0)
    return np.array(found, np.int64).reshape(len(found), 2, candidates.shape[-1])


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to the pivots, shape (vectors, pairs * 2)."""
    flat = pivots.reshape(-1, vectors.shape[1])
    return np.sqrt(np.array([squared(vectors, p) for p in flat], np.float64).reshape(len(flat), len(vectors)).T)


def lower_bounds(near: np.ndarray, centroid: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Bounds below the distances to a centroid, from distances to pivots (`apart`: between the pivots of each pair)."""
    one = near[:, 0::2] * centroid[1::2]
    other = near[:, 1::2] * centroid[0::2]
    bounds = (np.abs(one - other) - SLACK * (one + other)) / apart
    return bounds.max(axis=1, initial=0.0) * (1 - SLACK)


def nearest(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (equal distances: the smaller number) and the squared distance to it."""
    apart = np.sqrt(np.array([squared(q[None], p)[0] for p, q in pivots], np.float64))
    of_centroids = pivot_distances(centroids, pivots)
    bounds = np.array([lower_bounds(near, c, apart) for c in of_centroids]).T
    cluster = bounds.argmin(axis=1)
    distance = np.empty(len(vectors), np.int64)
    for k in range(len(centroids)):  # the most promising centroid first
        mine = np.flatnonzero(cluster == k)
        distance[mine] = squared(vectors[mine], centroids[k])
    for k in range(len(centroids)):
        open_ = np.flatnonzero(bounds[:, k] <= np.sqrt(distance.astype(np.float64)) * (1 + SLACK))
        found = squared(vectors[open_], centroids[k])
        closer = (found < distance[open_]) | ((found == distance[open_]) & (k < cluster[open_]))
        cluster[open_[closer]], distance[open_[closer]] = k, found[closer]
    return cluster, distance


def _matrix(column: pa.Array, size: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), size)


def centroid_clusters(
    vectors: DataFrame, size: int = SIZE, scale: int = SCALE, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "1"
) -> DataFrame:
    """The cluster of every usable vector after `rounds` moves of the centroids.

    Per vector of `whole_vectors`: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over all),
    centroid_sha256 (of the final centroid's components, joined by commas).
    Centroids start at the vectors with the smallest hashes. A centroid without
    vectors stays where it is. Repeated vectors and ids each count and stay. With
    fewer vectors than clusters each is a centroid; without any, the result is empty.

    Vectors and their pivot distances are written once and read in each round.
    Only sums for each cluster leave the tasks: a few thousand numbers, whatever the input.
    """
    points = whole_vectors(vectors, size, scale)
    centroids = first_centroids(points, clusters, seed)
    pivots = pivot_pairs(centroids, PIVOT_PAIRS) if len(centroids) else np.zeros((0, 2, size), np.int64)
    width = 2 * len(pivots)

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pivot_distances(_matrix(batch["v"], size, np.int64), pivots).ravel()
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * width, near)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"].cast(pa.list_(pa.int32())), lists], ["vec_id", "v", "near"])

    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    points = stored(points.mapInArrow(with_pivots, f"vec_id {vec_id}, v array<int>, near array<double>"), "vectors")

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _matrix(batch["v"], size, np.int64)
        return whole, *nearest(whole, _matrix(batch["near"], width, np.float64), centres, pivots)

    def sums(centres: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
            for batch in batches:
                whole, cluster, _ = assigned(batch, centres)
                np.add.at(total, cluster, whole)
                count += np.bincount(cluster, minlength=len(centres))
            k, place = np.indices((len(centres), size + 1)).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(place), pa.array(np.column_stack([total, count]).ravel())], ["cluster", "place", "total"])

        return run

    for _ in range(rounds if len(centroids) else 0):
        parts = points.mapInArrow(sums(centroids), "cluster long, place long, total long")
        table = np.zeros((len(centroids), size + 1), np.int64)
        for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            table[row.cluster, row.place] = row.total
        filled = table[:, size] > 0
        centroids = centroids.copy()
        centroids[filled] = table[filled, :size] // table[filled, size:]

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(points.mapInArrow(final, f"vec_id {vec_id}, cluster int, distance long"), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for k, c in enumerate(centroids)]
    kind = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    # One row for each cluster: safe to broadcast.
    return found.join(F.broadcast(vectors.sparkSession.createDataFrame(about, kind)), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
