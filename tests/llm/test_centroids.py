"""Clusters of integer vectors, against a version that measures every distance."""

import hashlib
import math
import random

import numpy as np
import pytest
from eventlake.llm.centroids import Centroids, clustered

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int, id int"


def plain_clusters(vectors: dict[int, list[int]], count: int, rounds: int) -> tuple[dict, list]:
    first = sorted(vectors, key=lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest())[:count]
    centroids = [vectors[key] for key in first]

    def assign() -> dict[int, tuple[int, int]]:
        return {
            key: min((sum((a - b) ** 2 for a, b in zip(vector, centroid, strict=True)), number) for number, centroid in enumerate(centroids))
            for key, vector in vectors.items()
        }

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            members = [vectors[key] for key, (_, cluster) in found.items() if cluster == number]
            if members:
                centroids[number] = [sum(part) // len(members) for part in zip(*members, strict=True)]
    return assign(), centroids


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_clusters(spark, spread):
    draw = random.Random(3)
    rows = [(at, [draw.gauss(at % 5 * spread, 0.2) for _ in range(8)]) for at in range(400)]
    rows += [(400 + at, rows[7][1]) for at in range(90)]
    odd = [None, [], [0.1] * 7, [0.1] * 9, [None] + [0.1] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7, [1e30] * 8]
    table = [(*row, "other", 1, 2) for row in rows + [(1000 + at, vector) for at, vector in enumerate(odd)]]
    found = clustered(spark.createDataFrame(table, SCHEMA).repartition(5), size=8, count=6).collect()
    vectors = {key: [math.floor(64 * float(np.float32(value))) for value in vector] for key, vector in rows}
    expected, centroids = plain_clusters(vectors, 6, 3)
    assert {row.vec_id: (row.distance, row.cluster) for row in found} == expected and len(found) == len(expected)
    for row in found:
        members = [distance for distance, cluster in expected.values() if cluster == row.cluster]
        assert (row.cluster_inertia, row.inertia) == (sum(members), sum(distance for distance, _ in expected.values()))
        digest = hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
        assert row.centroid_sha256 == digest


def test_search_finds_the_smallest_number_among_ties():
    points = np.array([[3, 0], [0, 3], [0, 3], [-3, 0], [9, 9]])
    cluster, distance = Centroids(points).nearest(np.array([[0, 0], [0, 2], [8, 9]]))
    assert cluster.tolist() == [0, 1, 4] and distance.tolist() == [9, 1, 1]


def test_fewer_vectors_than_centroids(spark):
    rows = spark.createDataFrame([(1, [0.5] * 4), (2, [0.1] * 4)], "vec_id long, embedding array<double>")
    assert sorted(row.distance for row in clustered(rows, size=4).collect()) == [0, 0]
    assert clustered(rows.limit(0), size=4).collect() == []
