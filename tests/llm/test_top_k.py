import numpy as np
import pytest

from shoplens.llm import top_k
from shoplens.llm.top_k import search_top_k, whole_numbers


@pytest.mark.parametrize("part", [1024, 5])
def test_results_equal_a_full_ranking(spark, monkeypatch, part):
    monkeypatch.setattr(top_k, "PART_ROWS", part)
    monkeypatch.setattr(top_k, "QUERY_ROWS", part)
    random = np.random.default_rng(1)
    rows = [(i, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(random.normal(size=(400, 6)))]
    rows += [(500 + i, rows[7][1]) for i in range(40)]
    odd = [(900, None), (901, []), (902, [float("inf")] * 6), (903, [None] * 6), (None, rows[0][1]), (40, rows[40][1]), (904, [0.5])]
    df = spark.createDataFrame([(*r, True) for r in rows + odd], "vec_id long, embedding array<double>, id boolean")
    vectors = whole_numbers(df, "vec_id", "embedding", 64)
    found = search_top_k(vectors.selectExpr("*", "id % 20 = 0 as asked"), "asked", 20).collect()
    ints = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    wanted = []
    for q in (i for i in ints if i % 20 == 0):
        ranked = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:20]
        wanted += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_few_rows_large_numbers_and_no_rows(spark):
    big = 1 << 30
    df = spark.createDataFrame([(0, [big, 1]), (1, [big, 2]), (2, [-big, 5])], "id long, vector array<long>")
    found = search_top_k(df.selectExpr("*", "id = 0 as q"), "q", 20).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r.rank)] == [(0, 1, 1, big * big + 2), (0, 2, 2, 5 - big * big)]
    assert search_top_k(df.limit(0).selectExpr("*", "id = 0 as q"), "q", 20).count() == 0
