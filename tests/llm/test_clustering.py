import random
from hashlib import sha256
from math import floor

import numpy as np
from corpus import with_odd_columns

from wicketlake.llm import clustering
from wicketlake.llm.clustering import candidates, cluster_vectors, hilbert_places


def brute_force(rows, clusters, rounds, scale=256, seed="2"):
    """Every vector against every centroid with Python's own integers."""
    rows = [(i, [floor(x * scale) for x in v]) for i, v in rows]
    first = sorted(rows, key=lambda r: (sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in first[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        where = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(rows, where) if at == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    where = assign()
    sums = [sum(d for d, at in where if at == k) for k in range(len(centroids))]
    return sorted((i, k, d, sums[k], sum(sums), sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                  for (i, _), (d, k) in zip(rows, where))


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 16)
    monkeypatch.setattr(clustering, "TASK_ROWS", 100)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 7, 0.3) for _ in range(6)]) for i in range(400)]
    rows += [(i, [0.5] * 6) for i in range(400, 600)]  # a third of all vectors are equal
    rows += [(5, rows[5][1]), (6, [-0.25] * 6)]  # a repeated row, a repeated id
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 7), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
           (904, [float("nan")] * 6), (905, [float("inf")] * 6), (906, [])]
    df = with_odd_columns(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).repartition(5)
    exact = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    got = sorted(tuple(r) for r in cluster_vectors(df, clusters=9, rounds=4, width=6).collect())
    assert got == brute_force(exact, 9, 4)


def test_few_large_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(1, [3e5, -3e5]), (2, [3e5, 3e5]), (None, [0.0, 0.0])], schema)
    assert {(r.distance, r.inertia) for r in cluster_vectors(few, width=2).collect()} == {(0, 0)}
    assert cluster_vectors(few.limit(0), width=2).count() == 0


def test_curve_visits_every_cell_by_single_steps():
    for axes, bits in ((2, 3), (3, 2)):
        cells = np.indices([1 << bits] * axes).reshape(axes, -1).T
        order = cells[np.argsort(np.array([int.from_bytes(p) for p in hilbert_places(cells, bits)]))]
        assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_far_centroids():
    vectors = np.array([[0, 0], [2, 2]])
    assert candidates(vectors, np.array([[1, 1], [50, 50], [3, 3]])).tolist() == [0, 2]
