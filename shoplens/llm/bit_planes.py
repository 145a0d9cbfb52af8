"""k-means over integer vectors that are stored as bit planes.

A vector has 64 whole components.  Bit i of all of them makes one 64-bit number,
the vector's plane i.  The product of two vectors is then the number of common
bits of each pair of their planes, weighted by the planes' values, so distances
are exact and take no arithmetic on single components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

COMPONENTS = 64
SCALE = 1024

# Squared distances over wider ranges would not fit in 63 bits.
_WIDEST = 1 << 28

_OUTPUT = (
    "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
)


def to_planes(values: np.ndarray, n_planes: int) -> np.ndarray:
    """Planes of vectors (one a row) of components from 0 to 2**n_planes - 1."""
    bits = (values[:, None, :] >> np.arange(n_planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The components of each vector."""
    return (_bits(planes).astype(np.int64) << np.arange(planes.shape[1])[None, :, None]).sum(1)


def _bits(planes: np.ndarray) -> np.ndarray:
    """Single bits, by vector, plane and component."""
    octets = np.ascontiguousarray(planes, dtype="<u8").view(np.uint8).reshape(*planes.shape, 8)
    return np.unpackbits(octets, axis=2, bitorder="little")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of each vector of ``a`` with each of ``b``."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        for j in range(b.shape[1]):
            total += np.bitwise_count(a[:, None, i] & b[None, :, j]).astype(np.int64) << (i + j)
    return total


@dataclass
class Centroids:
    """Centroids as planes; ``low`` is what was taken off every component to make it positive."""

    planes: np.ndarray
    low: int

    def nearest(self, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
        own = (from_planes(planes) ** 2).sum(1)
        centres = (from_planes(self.planes) ** 2).sum(1)
        distances = own[:, None] - 2 * products(planes, self.planes) + centres[None, :]
        cluster = distances.argmin(1)
        return cluster, distances[np.arange(len(planes)), cluster]

    def values(self) -> np.ndarray:
        return from_planes(self.planes) + self.low


def _planes_of(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("planes").flatten().to_numpy().view(np.uint64)
    return flat.reshape(batch.num_rows, -1)


def _pack(batches: Iterator[pa.RecordBatch], low: int, n_planes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("components").flatten().to_numpy().reshape(-1, COMPONENTS) - low
        planes = to_planes(values, n_planes).view(np.int64)
        offsets = np.arange(0, planes.size + 1, n_planes, dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(planes.ravel()))
        yield pa.record_batch([batch.column("vec_id"), lists], names=["vec_id", "planes"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[pa.RecordBatch]:
    """One row for each centroid: how many vectors are nearest to it, and their components' sums."""
    k, n_planes = centroids.planes.shape
    counts, sums = np.zeros(k, np.int64), np.zeros((k, COMPONENTS), np.int64)
    for batch in batches:
        planes = _planes_of(batch)
        cluster, _ = centroids.nearest(planes)
        counts += np.bincount(cluster, minlength=k)
        for c in np.unique(cluster):
            set_bits = _bits(planes[cluster == c]).sum(0, dtype=np.int64)
            sums[c] += (set_bits << np.arange(n_planes)[:, None]).sum(0)
    yield pa.record_batch([pa.array(np.arange(k)), pa.array(counts), pa.array(list(sums))], names=["cluster", "n", "sums"])


def _assign(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster, distance = centroids.nearest(_planes_of(batch))
        columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)]
        yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])


def _moved(packed: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    parts = packed.mapInArrow(partial(_sums, centroids=centroids), "cluster bigint, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), *(F.sum(F.col("sums")[c]).alias(f"sum_{c}") for c in range(COMPONENTS))
    )
    # One row for each centroid.
    values = from_planes(centroids.planes)
    for cluster, n, *sums in totals.where("n > 0").collect():
        values[cluster] = [total // n for total in sums]
    return Centroids(to_planes(values, centroids.planes.shape[1]), centroids.low)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = SCALE) -> DataFrame:
    """Assign each vector to one of ``k`` clusters; all arithmetic is exact.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are left out.
    Vectors without exactly 64 components, or with a null or non-finite one, are
    left out too.  A component x becomes the whole part of ``scale`` * x.  The
    first centroids are the vectors whose ids hash least with ``seed``; vectors
    that share an id are taken in the order of their components, and those
    without an id last.  Fewer than ``k`` vectors make as many clusters.

    Returns one row per vector: ``cluster``, ``distance`` (squared), its sums over
    the cluster (``cluster_inertia``) and over all vectors (``inertia``), and the
    cluster's ``centroid``.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == COMPONENTS) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = vectors.where(usable).select(
        F.col("vec_id").cast("bigint"), F.transform(values, lambda x: F.floor(x * scale)).alias("components")
    )
    low, high = whole.agg(F.min(F.array_min("components")), F.max(F.array_max("components"))).first()
    if low is None:
        return spark.createDataFrame([], _OUTPUT)
    if high - low >= _WIDEST:
        raise ValueError(f"components from {low} to {high} are too far apart for exact distances")
    pack = partial(_pack, low=low, n_planes=max(1, (high - low).bit_length()))
    packed = stored(whole.mapInArrow(pack, "vec_id bigint, planes array<bigint>"), "bit_planes")

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(drawn.asc_nulls_last(), "planes").limit(k).collect()
    centroids = Centroids(np.array([r["planes"] for r in first], np.int64).view(np.uint64), low)
    for _ in range(rounds):
        centroids = _moved(packed, centroids)

    assigned = stored(
        packed.mapInArrow(partial(_assign, centroids=centroids), "vec_id bigint, cluster int, distance bigint"), "clusters"
    )
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (c, inertia[c], sum(inertia.values()), centroid)
        for c, centroid in enumerate(centroids.values().tolist())
        if c in inertia
    ]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
