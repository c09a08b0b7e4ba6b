import hashlib

import numpy as np

from shoplens.llm import centroids
from shoplens.llm.centroids import cluster_vectors


def by_hand(rows, k, rounds, scale, seed):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = [[int(np.floor(float(x) * scale)) for x in v] for _, v in rows]
    centres = [list(v) for v in vectors[:k]]

    def assigned():
        out = []
        for v in vectors:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres]
            out.append((distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        chosen = assigned()
        for c in range(len(centres)):
            mine = [v for v, (own, _) in zip(vectors, chosen, strict=True) if own == c]
            if mine:
                centres[c] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    return sorted((r[0], *a) for r, a in zip(rows, assigned(), strict=True)), centres


def test_clusters_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 37)
    random = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(300, 5)))]
    rows += [(400 + i, rows[7][1]) for i in range(60)] + [rows[3], rows[3]] + [(-5, [0.0, -0.0, 1e-9, -1e-9, 1000.5])]
    # made-up rows that take no part
    odd = [(900, None), (901, []), (902, [float("inf")] * 5), (903, [None] * 5), (904, [0.5] * 4), (905, [float("nan")] * 5), (906, [1e30] * 5)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumnRenamed("vec_id", "cluster_of")
    for rounds in (0, 1, 10):
        found, clusters = cluster_vectors(df, "cluster_of", "embedding", k=6, rounds=rounds, dims=5, scale=16, seed=3)
        wanted, centres = by_hand(rows, 6, rounds, 16, 3)
        assert sorted(map(tuple, found.collect())) == wanted
        assert clusters.centroids.tolist() == centres
        assert clusters.inertia.tolist() == [sum(d for _, c, d in wanted if c == i) for i in range(6)]


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "id long, vector array<float>")
    found, clusters = cluster_vectors(df, "id", "vector", dims=2, scale=1)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 0, 0), (None, 0, 0)]
    assert len(clusters.digests()) == 2
    found, clusters = cluster_vectors(df.limit(0), "id", "vector", dims=2)
    assert found.count() == 0 and not clusters.digests()
