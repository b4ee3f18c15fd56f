"""Exact k-means over integer vectors with heap-ordered bounds.

Lloyd's rounds assign every vector to its nearest centroid and move every
centroid to the mean of its vectors.  Most vectors keep their centroid, and that
can be known without comparing: if a vector is nearer to its own centroid than
to any other by some gap, it stays until the centroids have drifted by as much.

Each cluster therefore keeps a heap of its vectors, ordered by the drift at which
their gap is used up.  A round adds to every cluster's drift and pops the vectors
whose gap has expired.  Only those are compared with all centroids again, and
only those that changed cluster alter the sums from which centroids are moved.

Vectors lie in blocks that are dealt over the cluster once and stay there; what
moves between rounds is a heap entry for each vector and one sum for each block.
Sums are integers, so the result does not depend on the order of anything.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.session import stored

#: Components must be smaller than this for squared distances to fit into a long.
LIMIT = 1 << 27
BLOCK_VECTORS = 8192
HEAPS = "block string, due array<double>, vectors array<int>, sizes array<int>, sums array<bigint>"


def blocks(points: DataFrame, size: int, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``points`` (vec_id, point) packed into rows of many vectors."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, block_vectors):
                part = batch.slice(i, block_vectors)
                flat = part.column("point").flatten().to_numpy(zero_copy_only=False).astype("<i4")
                yield pa.RecordBatch.from_pydict({
                    "block": [uuid.uuid4().hex], "ids": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    "points": pa.array([flat.tobytes()], pa.binary())})

    # Blocks are named at random, so they are kept before anything refers to them.
    return stored(points.select("vec_id", "point").mapInArrow(packed, "block string, ids array<bigint>, points binary"),
                  "cluster-blocks")


def distances(points: np.ndarray, centroids: np.ndarray, step: int = 1024) -> np.ndarray:
    """Squared distance of every point to every centroid, exactly."""
    parts = [np.square(points[i:i + step, None] - centroids).sum(axis=2) for i in range(0, len(points), step)]
    return np.concatenate(parts) if parts else np.empty((0, len(centroids)), np.int64)


def scanned(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid (ties: the smaller number) of each point, and the
    gap to the next: how far centroids may drift before it can change."""
    squares = distances(points, centroids)
    own = squares.argmin(axis=1)
    lower = np.sqrt(squares[np.arange(len(own)), own])
    squares[np.arange(len(own)), own] = np.iinfo(np.int64).max
    upper = np.sqrt(squares.min(axis=1)) if centroids.shape[0] > 1 else np.full(len(own), np.inf)
    # A little less than computed, so that rounding never keeps a vector too long.
    return own, upper - lower - 1e-9 * (lower + 1) - np.where(np.isinf(upper), 0, 1e-9 * upper)


class Heaps:
    """One block's heaps: for each cluster, (due, vector) pairs with the vector
    first that is due first.  A heap stays an array until it is touched."""

    def __init__(self, due: np.ndarray, vectors: np.ndarray, sizes: np.ndarray):
        cuts = np.cumsum(sizes)[:-1]
        self.heaps = list(zip(np.split(due, cuts), np.split(vectors, cuts)))

    @classmethod
    def of(cls, cluster: np.ndarray, due: np.ndarray, k: int) -> Heaps:
        order = np.lexsort((due, cluster))  # a sorted list is a heap
        return cls(due[order], order, np.bincount(cluster, minlength=k))

    def opened(self, c: int) -> list:
        if isinstance(self.heaps[c], tuple):
            due, vectors = self.heaps[c]
            self.heaps[c] = list(zip(due.tolist(), vectors.tolist()))
        return self.heaps[c]

    def pop(self, c: int, drift: float) -> list[int]:
        """Takes out the vectors that the cluster's drift has made due."""
        if isinstance(self.heaps[c], tuple) and not (self.heaps[c][0][:1] <= drift).any():
            return []
        heap, expired = self.opened(c), []
        while heap and heap[0][0] <= drift:
            expired.append(heapq.heappop(heap)[1])
        return expired

    def push(self, c: int, due: float, vector: int) -> None:
        heapq.heappush(self.opened(c), (due, vector))

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Due drifts and vectors, heap after heap, and the heaps' sizes."""
        parts = [h if isinstance(h, tuple) else tuple(np.array(h, float).reshape(-1, 2).T) for h in self.heaps]
        return (np.concatenate([due for due, _ in parts]), np.concatenate([v for _, v in parts]).astype(np.int32),
                np.array([len(due) for due, _ in parts], np.int32))


def sums_by_cluster(points: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """The number and the sum of each cluster's points, a row each."""
    found = np.zeros((k, points.shape[1] + 1), np.int64)
    np.add.at(found, cluster, np.column_stack([np.ones(len(points), np.int64), points]))
    return found


def unpacked(block: dict, size: int) -> np.ndarray:
    return np.frombuffer(block["points"], "<i4").reshape(-1, size).astype(np.int64)


def first_heaps(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector compared with every centroid."""
    k, size = centroids.shape

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                points = unpacked(block, size)
                own, gap = scanned(points, centroids)
                yield told(block["block"], Heaps.of(own, gap, k), sums_by_cluster(points, own, k))

    return packed.select("block", "points").mapInArrow(scan, HEAPS)


def told(block: str, heaps: Heaps, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), *[pa.array([a]) for a in heaps.arrays()], pa.array([sums.ravel()])],
        ["block", "due", "vectors", "sizes", "sums"])


def kept(heaps: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The heaps of one block, as they were told."""
    return tuple(heaps.column(c).combine_chunks().flatten().to_numpy() for c in ("due", "vectors", "sizes"))


def clusters_of(vectors: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The cluster of each vector of a block."""
    cluster = np.empty(len(vectors), np.int64)
    cluster[vectors] = np.repeat(np.arange(len(sizes)), sizes)
    return cluster


def next_heaps(packed: DataFrame, heaps: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Heaps after the centroids have moved; sums are those of the changes."""
    k, size = centroids.shape

    def rescan(left: pa.Table, right: pa.Table) -> pa.Table:
        block, heaps = left.to_pylist()[0], Heaps(*kept(right))
        expired = [heaps.pop(c, reached) for c, reached in enumerate(drift)]
        before = np.repeat(np.arange(k), [len(e) for e in expired])
        again = np.array([v for e in expired for v in e], np.int64)
        points = np.frombuffer(block["points"], "<i4").reshape(-1, size)[again].astype(np.int64)
        own, gap = scanned(points, centroids)
        for c, due, vector in zip(own.tolist(), (gap + drift[own]).tolist(), again.tolist()):
            heaps.push(c, due, vector)
        change = sums_by_cluster(points, own, k) - sums_by_cluster(points, before, k)
        return pa.Table.from_batches([told(block["block"], heaps, change)])

    return (packed.select("block", "points").groupBy("block")
            .cogroup(heaps.drop("sums").groupBy("block")).applyInArrow(rescan, HEAPS))


def added(heaps: DataFrame, k: int, size: int) -> np.ndarray:
    """The sums of all blocks, added up by Spark: a number for each component
    of each centroid."""
    found = np.zeros(k * (size + 1), np.int64)
    for row in heaps.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect():
        found[row["pos"]] = row["total"]
    return found.reshape(k, size + 1)


def moved(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without
    vectors stays."""
    counts = sums[:, :1]
    return np.where(counts > 0, sums[:, 1:] // np.maximum(counts, 1), centroids)


def drifted(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a cluster's vectors
    than their own: its own way and the longest way of another."""
    ways = np.sqrt(np.square(after - before).sum(axis=1)) * (1 + 1e-12)
    return np.array([way + max(np.delete(ways, c), default=0.0) for c, way in enumerate(ways)])


def clustered(points: DataFrame, centroids: np.ndarray, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for all ``points`` (vec_id, point), and the
    final centroids.

    Each round assigns the points and moves the centroids; then they are
    assigned once more.  Distances are squared.  Components are integers under
    ``LIMIT`` in size.  No points give no rows and leave the centroids."""
    spark = points.sparkSession
    centroids = np.asarray(centroids, np.int64)
    k, size = centroids.shape
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept as dealt: no round moves a vector again.
    packed = blocks(points, size).repartition(parts, "block").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        heaps = stored(first_heaps(packed, centroids), "cluster-heaps")
        sums, drift = added(heaps, k, size), np.zeros(k)
        for _ in range(rounds):
            before, centroids = centroids, moved(centroids, sums)
            if (before == centroids).all():
                break  # all further rounds would be like this one
            drift = drift + drifted(before, centroids)
            heaps = stored(next_heaps(packed, heaps, centroids, drift), "cluster-heaps")
            sums += added(heaps, k, size)

        def measured(left: pa.Table, right: pa.Table) -> pa.Table:
            block, (_, vectors, sizes) = left.to_pylist()[0], kept(right)
            cluster = clusters_of(vectors, sizes)
            way = np.square(unpacked(block, size) - centroids[cluster]).sum(axis=1)
            return pa.table({"vec_id": pa.array(block["ids"], pa.int64()), "cluster": pa.array(cluster.astype(np.int32)),
                             "distance": pa.array(way, pa.int64())})

        found = stored(packed.groupBy("block").cogroup(heaps.drop("sums").groupBy("block"))
                       .applyInArrow(measured, "vec_id bigint, cluster int, distance bigint"), "clustered")
    finally:
        packed.unpersist()
    return found, centroids


def integer_points(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, point): embeddings of exactly ``size`` finite components, each
    as floor(scale * x).  Others are left out, as are those whose components
    reach ``LIMIT``."""
    sound = (F.size("embedding") == size) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                                                     & (F.abs(v.cast("double") * scale) < LIMIT - 1))
    return vectors.where(F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` of the points, by the SHA-256 of the seed and their ids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.orderBy(order.asc_nulls_last(), "point").limit(k).collect()
    return np.array([r["point"] for r in chosen], np.int64)


def vector_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Clusters of all ``vectors`` (vec_id, embedding) with their inertia.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances added up over the cluster and over all) and the final centroid."""
    points = integer_points(vectors, size, scale)
    centroids = first_centroids(points, k, seed)
    if not len(centroids):
        return points.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"),
            ("centroid", "array<bigint>"))])
    found, centroids = clustered(points, centroids, rounds)
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    told_of = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(told_of), "cluster").select(  # one row a cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
