"""Cluster vectors around centroids in exact integer arithmetic.

Each vector finds its nearest centroid by equal-average equal-variance
search: the centroids are sorted by the mean of their components, and a
vector looks at them outward from its own mean.  With ``n`` components, means
``m`` and standard deviations ``v``, a squared distance is at least
``n * ((m - m')**2 + (v - v')**2)``.  So the first centroid whose mean alone is
too far ends the search, and one whose mean and deviation together are too far
is passed over; only the others are measured, in integers.

The work is one pass over the vectors a round.  Every task adds up its own
vectors by cluster, so that only sums travel, however large a cluster is;
the driver holds no more than the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors compared at a time; bounds a task's memory.
SLICE = 8192
_FOUND = pa.struct([("cluster", pa.int32()), ("distance", pa.int64())])


def integer_vector(vector: str, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of every component of ``vector``.

    Null unless it has exactly ``size`` components, all present and finite,
    that stay within ``2**30 / size``; larger ones have no exact distances in
    64 bits.
    """
    scaled = F.transform(vector, lambda value: F.floor(value.cast("double") * scale))
    within = F.forall(vector, lambda value: F.abs(value.cast("double") * scale) < 2**30 // size)
    return F.when((F.size(vector) == size) & within, scaled)


@dataclass
class Centroids:
    """Centroids by number (rows of ``points``), with what the search needs in the order of their sums."""

    points: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.points.sum(1), kind="stable")
        self.sorted = self.points[self.order]
        self.sums, self.spreads = _profile(self.sorted)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each row; of equally near ones the smallest number."""
        parts = [self._nearest(vectors[at : at + SLICE]) for at in range(0, len(vectors), SLICE)]
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts])

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, count = vectors.shape[1], len(self.order)
        sums, spreads = _profile(vectors)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        cluster = np.full(len(vectors), count)
        distance = np.full(len(vectors), 2**62 // size)
        rows = np.arange(len(vectors))
        while True:
            rows = rows[(below[rows] >= 0) | (above[rows] < count)]
            # The next centroid by mean lies on one side; a side without any left is beyond reach.
            down = np.where(below[rows] >= 0, sums[rows] - self.sums[below[rows]], 2**62)
            up = np.where(above[rows] < count, self.sums[np.minimum(above[rows], count - 1)] - sums[rows], 2**62)
            gap = np.minimum(down, up)
            near = gap**2 <= size * distance[rows]
            rows, gap, downward = rows[near], gap[near], (down <= up)[near]
            if not len(rows):
                return cluster, distance
            at = np.where(downward, below[rows], above[rows])
            below[rows] -= downward
            above[rows] += ~downward
            # Deviations are rounded, so the bound gives way by more than their error; the measuring is exact.
            bound = gap.astype(float) ** 2 + (spreads[rows] - self.spreads[at]) ** 2
            measured = bound <= size * distance[rows] * (1 + 1e-9) + 1
            seen, at = rows[measured], at[measured]
            found, number = ((vectors[seen] - self.sorted[at]) ** 2).sum(1), self.order[at]
            better = (found < distance[seen]) | ((found == distance[seen]) & (number < cluster[seen]))
            distance[seen[better]], cluster[seen[better]] = found[better], number[better]

    def digests(self) -> list[str]:
        """SHA-256 of each centroid's components, written as decimal integers joined by commas."""
        return [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in self.points.tolist()]


def _profile(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and scaled standard deviation of each row: ``n * mean`` and ``n * deviation``."""
    sums = vectors.sum(1)
    return sums, np.sqrt((vectors.shape[1] * (vectors**2).sum(1) - sums**2).astype(float))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def first_centroids(vectors: DataFrame, vec_id: str, vector: str, count: int, seed: int) -> Centroids:
    """The ``count`` vectors whose ``seed:id`` has the smallest SHA-256, in that order (fewer if there are fewer)."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(vec_id).cast("string"), F.lit(""))), 256)
    chosen = vectors.select(draw.alias("draw"), F.col(vector).alias("vector")).orderBy("draw", "vector").limit(count)
    points = [row.vector for row in chosen.collect()]
    return Centroids(np.array(points, np.int64).reshape(len(points), -1 if points else 1))


def tallies(vectors: DataFrame, vector: str, centroids: Centroids) -> list[tuple[int, int, list[int]]]:
    """Per cluster that has vectors: its number, the sum of its distances, and count and sums of its components.

    The last list holds the count first.  Tasks send one row a cluster.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, size = sent.value.points.shape
        totals = np.zeros((count, size + 2), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            cluster, distance = sent.value.nearest(rows)
            np.add.at(totals, cluster, np.column_stack([distance, np.ones_like(distance), rows]))
        for number in np.flatnonzero(totals[:, 1]):
            columns = {"cluster": [number], "totals": [totals[number]]}
            yield pa.RecordBatch.from_pydict(columns, pa.schema([("cluster", pa.int32()), ("totals", pa.list_(pa.int64()))]))

    parts = vectors.select(vector).mapInArrow(add, "cluster int, totals array<bigint>")
    sums = parts.select("cluster", F.posexplode("totals")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    rows = sums.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("totals"))
    found = ((row.cluster, [total for _, total in row.totals]) for row in rows.collect())
    return [(cluster, totals[0], totals[1:]) for cluster, totals in found]


def fit_centroids(vectors: DataFrame, vec_id: str, vector: str, count: int, rounds: int, seed: int) -> Centroids:
    """Start from :func:`first_centroids`; each round moves every centroid to the floor of its vectors' mean.

    A centroid without vectors stays where it is.
    """
    centroids = first_centroids(vectors, vec_id, vector, count, seed)
    for _ in range(rounds if len(centroids.points) else 0):
        points = centroids.points.copy()
        for cluster, _, (members, *sums) in tallies(vectors, vector, centroids):
            points[cluster] = [total // members for total in sums]
        centroids = Centroids(points)
    return centroids


def clustered(
    rows: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    size: int = 64,
    scale: int = 64,
    count: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Each id with its ``cluster``, squared ``distance`` and what is known of the cluster.

    Components count as ``floor(scale * x)``.  Vectors that
    :func:`integer_vector` refuses (null, of another size, with gaps) are left
    out; repeated rows count each.  ``cluster_inertia`` and ``inertia`` sum the
    distances of the cluster and of all vectors, ``centroid_sha256`` tells
    centroids apart.  An empty table gives an empty result.
    """
    whole = rows.select(F.col(vec_id).alias("id"), integer_vector(vector, size, scale).alias("vector")).dropna(subset="vector")
    centroids = fit_centroids(whole, "id", "vector", count, rounds, seed)
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    inertia = {cluster: total for cluster, total, _ in tallies(whole, "vector", centroids)} if len(centroids.points) else {}
    digests, everything = centroids.digests(), sum(inertia.values())
    known = [(cluster, total, everything, digests[cluster]) for cluster, total in inertia.items()]
    sent = rows.sparkSession.sparkContext.broadcast(centroids)

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            cluster, distance = sent.value.nearest(_matrix(batch, size))
            yield pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], fields=list(_FOUND))

    # arrow_udf tells its kinds apart by real types, which postponed annotations hide.
    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = whole.select("id", F.arrow_udf(find, "cluster int, distance bigint")("vector").alias("found"))
    # One row a centroid, so the broadcast is as small as the model.
    about = F.broadcast(rows.sparkSession.createDataFrame(known, schema))
    return found.select(F.col("id").alias(vec_id), "found.*").join(about, "cluster").select(
        vec_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
