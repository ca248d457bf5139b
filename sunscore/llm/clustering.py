"""Clusters of vectors around centroids, with zone maps.

Vectors are sorted along a Hilbert curve and packed into blocks that know the
least and greatest value of each component. For each block, the distances from
this box to the centroids rule out those that cannot be nearest to any of its
vectors. The others are compared with every vector of the block, exactly, in
whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunscore.llm.whole_vectors import floor_means, whole_vectors
from sunscore.plans.storage import materialize

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
BLOCK_VECTORS = 256
#: The curve runs through the components that spread most, at so many bits each.
CURVE_COMPONENTS, CURVE_BITS = 9, 7
#: Below this size, sums of products are exact in double precision.
_EXACT_DOUBLE = 1 << 22


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on the Hilbert curve through the grid of
    ``2 ** bits`` cells a side; coordinates times bits are at most 63."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            turned = x[i] >> level & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    odd = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        odd ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    place = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x ^ odd:
            place = place << 1 | (row >> level & 1)
    return place


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole vectors to whole centroids."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= _EXACT_DOUBLE:
        return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)
    v, c = vectors.astype(np.float64), centroids.astype(np.float64)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector in the box."""
    nearest = np.maximum(0, np.maximum(low - centroids, centroids - high))
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest**2).sum(1) <= (farthest**2).sum(1).min())


def _spread(rows: DataFrame, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The components that spread most, and the range of each."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, components))
        low, high = np.full(components, np.inf), np.full(components, -np.inf)
        for batch in batches:
            values = whole_vectors(batch.column(1), SCALE, components)[1].astype(np.float64)
            total += np.stack([np.full(components, len(values)), values.sum(0), (values**2).sum(0)])
            low, high = np.minimum(low, values.min(0, initial=np.inf)), np.maximum(high, values.max(0, initial=-np.inf))
        columns = [np.arange(components), *total, low, high]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["component", "n", "total", "squares", "low", "high"])

    found = rows.mapInArrow(moments, "component long, n double, total double, squares double, low double, high double")
    found = found.groupBy("component").agg(
        F.sum("squares") - F.pow(F.sum("total"), 2) / F.greatest(F.sum("n"), F.lit(1)), F.min("low"), F.max("high")
    )
    table = np.array(sorted(map(tuple, found.collect()))).reshape(-1, 4)
    widest = np.argsort(-table[:, 1], kind="stable")[:CURVE_COMPONENTS]
    return widest, table[widest, 2], table[widest, 3]


def _blocks(rows: DataFrame, components: int) -> DataFrame:
    """Blocks of neighbouring vectors: their ids, and their components as
    little-endian 64-bit numbers."""
    widest, low, high = _spread(rows, components)
    cells = (1 << CURVE_BITS) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = whole_vectors(batch.column(1), SCALE, components)
            grid = (whole[:, widest] - low) / np.maximum(high - low, 1) * cells
            packed = pa.array([v.tobytes() for v in whole], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)), pa.array(hilbert_places(grid, CURVE_BITS)), packed], names=["id", "place", "vector"]
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([b"".join(part.column(2).to_pylist())])],
                    names=["ids", "vectors"],
                )

    placed = rows.mapInArrow(place, "id long, place long, vector binary")
    # The id splits the many copies that one place may hold.
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return materialize(ordered.mapInArrow(pack, "ids array<long>, vectors binary"))


def _assigned(blocks: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids and squared distances of each block."""
    for batch in blocks:
        for ids, packed in zip(batch.column(0), batch.column(1)):
            vectors = np.frombuffer(packed.as_py(), np.int64).reshape(-1, centroids.shape[1])
            near = candidates(vectors.min(0), vectors.max(0), centroids)
            distances = squared_distances(vectors, centroids[near])
            best = distances.argmin(1)  # of equal ones the first, which has the smallest number
            yield ids.values, vectors, near[best], distances[np.arange(len(best)), best]


def _totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, sum of distances and sum of vectors per centroid."""
    k, components = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, 2 + components), np.int64)
        for _, vectors, cluster, distance in _assigned(batches, centroids):
            np.add.at(total, cluster, np.column_stack([np.ones_like(distance), distance, vectors]))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["cluster", "total"])

    parts = blocks.mapInArrow(add, "cluster long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.array(*[F.sum(F.col("total")[i]) for i in range(2 + components)]))
    table = np.zeros((k, 2 + components), np.int64)
    for cluster, total in sums.collect():
        table[cluster] = total
    return table[:, 0], table[:, 1], table[:, 2:]


def _first_centroids(rows: DataFrame, clusters: int, components: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest salted hashes."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = whole_vectors(batch.column(1), SCALE, components)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), pa.array(whole.tolist(), pa.list_(pa.int64()))], names=["id", "vector"])

    found = rows.where("id IS NOT NULL").mapInArrow(usable, "id long, vector array<long>")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = found.orderBy(order, "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in first], np.int64).reshape(-1, components)


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
    components: int = COMPONENTS, seed: int = 2, on_round: Callable[[np.ndarray], None] | None = None,
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared, to its centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256`` per vector.

    Components are ``floor(256 * x)``. Vectors that are null, of another length
    than ``components`` or hold null or non-finite components are left out. The
    centroids start as the vectors whose ids have the smallest hashes, fewer
    than ``clusters`` if there are fewer vectors, and become the rounded-down
    means of their vectors in every round; equally near ones are taken by
    number. Vectors without an id take part but start no cluster. Rows that
    repeat an id count each. ``on_round`` is told the number of vectors per
    centroid after each round.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    centroids = _first_centroids(rows, clusters, components, seed)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = _blocks(rows, components)
    for _ in range(rounds):
        counts, _, sums = _totals(blocks, centroids)
        centroids = floor_means(sums, counts, centroids)
        if on_round:
            on_round(counts)
    inertia = _totals(blocks, centroids)[1]
    total = sum(inertia.tolist())
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            columns = [ids, cluster.astype(np.int32), distance, inertia[cluster], np.full(len(cluster), total), digests[cluster]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])

    return blocks.mapInArrow(describe, schema)
