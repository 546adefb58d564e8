"""Centroid clustering of integer vectors, with centroids filtered by n-simplex projection.

The distances from a vector to a set of pivots fix the apex of a simplex whose
base the pivots form. Two apexes bound the distance of their vectors from both
sides: their own distance is never longer, and with one of them mirrored at the
base it is never shorter. Apexes are stored once and serve every round. Centroids
whose lower bound lies above the smallest upper bound can't be the nearest; only
the others are compared, in exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.session import workspace

#: Larger components could take a squared distance beyond 64 bits.
LARGEST = 2 ** 27
CLUSTERS = "vec_id long, cluster int, distance long"
SUMS = "cluster int, place int, total long, n long"


class Simplex:
    """A base of pivots, and the apex over it for any vector.

    Pivots that (nearly) lie in the span of the ones before them are left out, as
    they would add nothing but rounding errors.
    """

    def __init__(self, pivots: np.ndarray):
        self.origin = pivots[0].astype(float)
        chosen, base = [], []
        rest = pivots[1:] - self.origin
        scale = (rest ** 2).sum(axis=1).max(initial=0.0)
        for pivot in rest:
            own = pivot.copy()
            for axis in base:
                own -= (own @ axis) * axis
            if own @ own > 1e-4 * scale:
                chosen.append(pivot)
                base.append(own / np.sqrt(own @ own))
        chosen, base = (np.array(m).reshape(-1, len(self.origin)) for m in (chosen, base))
        self.pivots = self.origin + chosen
        #: The pivots' own corners: a triangular matrix in the base's axes.
        self.corners = chosen @ base.T
        self.lengths = (self.corners ** 2).sum(axis=1)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates over the base, then the height, from distances to the pivots alone."""
        first = ((vectors - self.origin) ** 2).sum(axis=1)
        if not len(self.pivots):
            return np.sqrt(first)[:, None]
        others = np.stack([((vectors - pivot) ** 2).sum(axis=1) for pivot in self.pivots], axis=1)
        flat = np.linalg.solve(self.corners, (first[:, None] - others + self.lengths).T / 2).T
        height = np.sqrt(np.maximum(first - (flat ** 2).sum(axis=1), 0))
        return np.column_stack([flat, height])


def nearest_centroids(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
                      corners: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(cluster, squared distance) of each vector, and how many distances were worked out.

    ``corners`` are the centroids' apexes. Bounds are widened by far more than
    their rounding errors, so the result is that of a full comparison.
    """
    flat = ((apexes[:, None, :-1] - corners[None, :, :-1]) ** 2).sum(axis=2)
    own, other = apexes[:, None, -1], corners[None, :, -1]
    low, high = flat + (own - other) ** 2, flat + (own + other) ** 2
    slack = 1e-6 * (1 + high.max(axis=1))
    row, column = np.nonzero(low <= (high.min(axis=1) + slack)[:, None])
    exact = ((vectors[row] - centroids[column]) ** 2).sum(axis=1)
    # Candidates stand row by row with ascending numbers: the first of the smallest wins.
    starts = np.searchsorted(row, np.arange(len(vectors)))
    best = np.minimum.reduceat(exact, starts) if len(row) else exact
    hits = np.flatnonzero(exact == best[row])
    first = hits[np.searchsorted(row[hits], np.arange(len(vectors)))]
    return column[first], exact[first], len(row)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten(), kind).reshape(len(column), -1)


def _assigned(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray,
              emit: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
              schema: str, rows: int = 4096) -> DataFrame:
    """``emit`` applied to blocks of vectors with their nearest centroids."""
    corners = simplex.apexes(centroids.astype(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                block = _matrix(batch.column(1), np.int64)
                cluster, distance, _ = nearest_centroids(
                    block, _matrix(batch.column(2), float), centroids, corners)
                yield emit(batch.column(0), block, cluster, distance)

    return vectors.select("vec_id", "v", "apex").mapInArrow(run, schema)


def _sums(ids: pa.Array, block: np.ndarray, cluster: np.ndarray,
          distance: np.ndarray) -> pa.RecordBatch:
    """Component sums and sizes of the clusters in a block."""
    found, sizes = np.unique(cluster, return_counts=True)
    order = np.argsort(cluster, kind="stable")
    totals = np.add.reduceat(block[order], np.cumsum(sizes) - sizes, axis=0)
    width = block.shape[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(found, width), pa.int32()),
         pa.array(np.tile(np.arange(width), len(found)), pa.int32()),
         pa.array(totals.ravel(), pa.int64()), pa.array(np.repeat(sizes, width), pa.int64())],
        names=["cluster", "place", "total", "n"])


def _places(ids: pa.Array, block: np.ndarray, cluster: np.ndarray,
            distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
        names=["vec_id", "cluster", "distance"])


def cluster_vectors(table: DataFrame, k: int = 16, rounds: int = 3, size: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign each (vec_id, embedding) row to one of ``k`` centroids.

    Vectors with ``size`` components become integers, ``floor(scale * x)``. The
    ``k`` ones whose ``seed:vec_id`` has the smallest SHA-256 are the first
    centroids. A round assigns every vector to the nearest centroid by squared
    Euclidean distance, ties going to the smaller number, and then moves each
    centroid to the floor of its vectors' mean; a centroid without vectors stays.
    After all rounds, vectors are assigned once more. Every sum is exact.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid):
    inertia is the summed distance of the cluster and of all vectors, null beyond
    64 bits. Vectors that are null, have another size, hold a null or non-finite
    component, or an integer beyond ``LARGEST`` take no part. Rows without a
    ``vec_id`` are assigned like others but come last in the choice of first
    centroids. Repeated rows count each. Fewer than ``k`` vectors give as many
    centroids as there are; an empty table gives no rows.
    """
    spark = table.sparkSession
    folder = workspace(spark, "clusters")
    sound = table.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("embedding").cast("array<double>").alias("x")).where(
        f"size(x) = {size} and forall(x, c -> c is not null and not isnan(c)"
        f" and abs({scale} * c) < {LARGEST})")
    vectors = sound.select("vec_id", F.transform(
        "x", lambda c: F.floor(c * scale).cast("int")).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "v").limit(k).collect()
    if not first:
        return spark.createDataFrame(
            [], f"{CLUSTERS}, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r["v"] for r in first], np.int64)
    simplex = Simplex(centroids)

    def with_apexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column(1), float))
            offsets = pa.array(np.arange(len(apexes) + 1) * apexes.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.ListArray.from_arrays(offsets, pa.array(apexes.ravel()))],
                names=["vec_id", "v", "apex"])

    vectors.mapInArrow(with_apexes, "vec_id long, v array<int>, apex array<double>").write.parquet(
        f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    for _ in range(rounds):
        sums = _assigned(vectors, simplex, centroids, _sums, SUMS).groupBy("cluster", "place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for r in sums.collect():      # k * size rows at most
            centroids[r["cluster"], r["place"]] = r["total"] // r["n"]
    _assigned(vectors, simplex, centroids, _places, CLUSTERS).write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38)")).alias("inertia")).collect()}

    def in_range(total: int) -> int | None:
        return total if total < 2 ** 63 else None

    facts = spark.createDataFrame(
        [(c, in_range(own), in_range(sum(inertia.values())), centroids[c].tolist())
         for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
