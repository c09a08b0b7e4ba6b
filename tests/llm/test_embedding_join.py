import numpy as np
import pytest

from shoplens.llm import embedding_join
from shoplens.llm.embedding_join import link_embeddings


def brute_force(rows, least=0.9):
    good = {}
    for i, (_, v) in enumerate(rows):
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good[i] = np.array(v) / np.linalg.norm(v)
    links = {i: [j for j in good if j != i and i in good and len(good[i]) == len(good[j]) and good[i] @ good[j] >= least] for i in range(len(rows))}
    root = {i: rows[i][0] for i in range(len(rows))}
    for _ in rows:
        for i, near in links.items():
            root[i] = min([root[i], *(root[j] for j in near)])
    return sorted((rows[i][0], len(links[i]), root[i], rows[i][0] == root[i]) for i in links)


@pytest.mark.parametrize("block", [1024, 16])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", block)
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 8))
    vectors = [centres[i % 12] + random.normal(size=8) * (0.1 + 0.02 * (i % 12)) for i in range(150)] + list(random.normal(size=(60, 8)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300 + i, rows[5][1]) for i in range(9)] + [(400, [2 * x for x in rows[5][1]])]
    rows += [(500, None), (501, []), (502, [0.0] * 8), (503, [float("nan")] * 8), (504, [None, *rows[5][1][1:]]), (505, rows[5][1][:4])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, n_links int")
    assert sorted(tuple(r) for r in link_embeddings(df).collect()) == brute_force(rows)


def test_no_rows_and_rows_without_id(spark):
    schema = "vec_id long, embedding array<float>"
    assert link_embeddings(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [1.0, 0.0]), (3, [1.0, 0.0]), (None, [0.0, 1.0]), (4, [0.0, 0.0])]
    out = link_embeddings(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(str, out)) == sorted(map(str, link_embeddings(spark.createDataFrame(rows, schema)).collect()))
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in out} == {(None, 1, 3, False), (3, 1, 3, True), (None, 0, None, False), (4, 0, 4, True)}


def test_a_large_group_of_scaled_copies(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", 16)
    random = np.random.default_rng(5)
    vector = random.normal(size=8)
    rows = [(i, (vector * (i + 1)).tolist()) for i in range(200)] + [(200 + i, v.tolist()) for i, v in enumerate(random.normal(size=(60, 8)))]
    out = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(tuple(r) for r in out.collect()) == brute_force(rows)
