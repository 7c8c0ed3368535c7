"""Group vectors around centroids, comparing each block only with centroids that can be near.

Vectors are laid out along a Hilbert curve and cut into blocks, each with the
smallest and largest value of every component.  A centroid that is farther from
the whole box of a block than another one is from its farthest corner can win no
vector of the block, so it is left out; the others are compared exactly.

Components are whole numbers and sums are exact, so the result does not depend on
how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.llm.columns import settle

#: Vectors of one block, and of one task when they are put in order.
BLOCK_ROWS = 256
TASK_ROWS = 50_000
#: Bits of each component that the curve follows.
CURVE_BITS = 4

_PACKED = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary())])
_SUMS = [("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]


def hilbert_places(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """The place on the Hilbert curve of each row of ``cells``, whose values have ``bits`` bits; places sort as bytes."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level) & 1 == 1
            differ = (x[0] ^ axis) & low
            axis ^= np.where(upper, 0, differ)
            x[0] ^= np.where(upper, low, differ)
    for before, axis in zip(x[:-1], x[1:], strict=True):
        axis ^= before
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).astype(np.uint8), axis=0).T]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _placed(width: int, least: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), width)
            cells = ((vectors - least) << CURVE_BITS) // (most - least + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_places(cells), pa.binary())], ["vec_id", "vector", "place"])

    return run


def _blocks(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_pylist(), _matrix(batch.column(1), width)
            cuts = range(0, len(ids), BLOCK_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array([ids[a:a + BLOCK_ROWS] for a in cuts], _PACKED.field(0).type),
                                              pa.array([vectors[a:a + BLOCK_ROWS].tobytes() for a in cuts], pa.binary())], schema=_PACKED)

    return run


def candidates(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to one of ``vectors``, by the box around them."""
    low, high = vectors.min(0), vectors.max(0)
    nearest = (np.maximum(0, np.maximum(low - centroids, centroids - high)) ** 2).sum(1)
    farthest = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each vector; ties go to the smaller number."""
    some = candidates(vectors, centroids)
    near = centroids[some]
    largest = max(np.abs(vectors).max(), np.abs(near).max())
    if 4 * vectors.shape[1] * int(largest) ** 2 < 2 ** 53:  # floating-point products and sums are exact
        exact = vectors.astype(np.float64)
        apart = (exact ** 2).sum(1)[:, None] - 2 * exact @ near.T.astype(np.float64) + (near.astype(np.float64) ** 2).sum(1)
    else:
        apart = np.stack([((vectors - c) ** 2).sum(1) for c in near], 1)
    best = apart.argmin(1)
    return some[best], apart[np.arange(len(best)), best].astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for n, packed in enumerate(batch.column(1).to_pylist()):
            vectors = np.frombuffer(packed, np.int64).reshape(-1, centroids.shape[1])
            yield batch.column(0)[n].values, vectors, *nearest(vectors, centroids)


def _sums(centroids: np.ndarray):
    """Count and sum of the vectors of each centroid, one row for each centroid and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            n += np.bincount(cluster, minlength=len(n))
            np.add.at(total, cluster, vectors)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(n[used]), pa.array(total[used].tolist(), _SUMS[2][1])], schema=pa.schema(_SUMS))

    return run


def _members(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: str = "2") -> DataFrame:
    """The cluster of each vector of ``vectors`` (vec_id, embedding).

    Components are multiplied by ``scale`` and rounded down.  The vectors whose SHA-256
    of ``<seed>:<vec_id>`` is smallest are the first centroids; each of ``rounds`` rounds
    moves every centroid to the mean of its vectors, rounded down.  A centroid without
    vectors stays.  Ties go to the smaller cluster.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid_sha256 (of its components, joined
    by commas).  Vectors that are null, of another width, or hold a null or non-finite
    component are left out.  Repeated rows count each; a null vec_id reads as empty text
    in the hash.  Fewer vectors than ``clusters`` give fewer clusters, none an empty result.
    Other columns are ignored.  Scaled components must stay below 2**28 in size.
    """
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", numbers.alias("vector"))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.orderBy(name, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)

    n, least, most = kept.agg(F.count("*"), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    placed = kept.mapInArrow(_placed(width, least or 0, most or 0), "vec_id long, vector array<long>, place binary")
    # Equal vectors share a place; the hash of the id lets them part.
    ordered = placed.repartitionByRange(1 + n // TASK_ROWS, "place", F.xxhash64("vec_id")).sortWithinPartitions("place")
    blocks = settle(ordered.select("vec_id", "vector").mapInArrow(_blocks(width), "ids array<long>, vectors binary"))
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
        totals = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
        for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), totals.alias("total")).collect():
            centroids[row.cluster] = np.array(row.total) // row.n
    members = settle(blocks.mapInArrow(_members(centroids), "vec_id long, cluster int, distance long"))
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))  # with a single row
    digests = [(number, sha256(",".join(map(str, c)).encode()).hexdigest()) for number, c in enumerate(centroids.tolist())]
    digests = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    return members.join(F.broadcast(inertia.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
