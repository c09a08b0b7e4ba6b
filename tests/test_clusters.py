"""Clustered recommendation operators against a brute-force per-target computation."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from shoplens.operators import clusters as cl
from shoplens.operators.ratings import rating_cells

SCHEMA = "order_purchase_timestamp timestamp, customer_unique_id string, product_id string, price double, review_score int, count long"


def filtered_rows(seed=3, users=9, items=7, n=40):
    rnd = random.Random(seed)
    base = dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(n):
        u, i = f"u{rnd.randrange(users)}", f"p{rnd.randrange(items)}"
        score = None if rnd.random() < 0.1 else rnd.randint(1, 5)
        rows.append((base + dt.timedelta(days=rnd.randrange(30)), u, i, float(rnd.randint(5, 50)), score, 1))
    rows += rows[:5]  # exact repeated rows
    rows.append((base, "u0", "p1", 10.0, None, 1))  # a row without score
    return rows


def brute_force(rows):
    df = pd.DataFrame(rows, columns=["ts", "user", "item", "price", "score", "count"])
    glob = df.dropna(subset=["score"]).groupby(["user", "item"]).score.mean()
    targets = sorted({u for u, _ in glob.index})
    distinct = df.drop_duplicates()
    out_scores, out_sims = {}, {}
    for t in targets:
        basket = set(df[df.user == t].item)
        members = set(df[df.item.isin(basket)].user)
        rows_m = distinct[distinct.user.isin(members)].dropna(subset=["score"])
        cells = rows_m.groupby(["user", "item"]).score.mean().unstack()
        means = cells.mean(axis=0)
        filled = cells.fillna(means)
        vt = filled.loc[t].to_numpy()
        for v in filled.index:
            vv = filled.loc[v].to_numpy()
            out_sims[(t, v)] = float(vt @ vv / (np.linalg.norm(vt) * np.linalg.norm(vv)))
        for i in cells.columns:
            if not np.isnan(cells.loc[t, i]):
                continue
            raters = cells[i].dropna()
            out_scores[(t, i)] = float(sum(out_sims[(t, v)] * r for v, r in raters.items()) / len(raters))
    return out_sims, out_scores


def test_clustered_cosine_matches_brute_force(spark):
    rows = filtered_rows()
    filtered = spark.createDataFrame(rows, SCHEMA)
    targets = rating_cells(filtered).select("user").distinct()
    clusters = cl.co_purchase_clusters(filtered, targets)
    cc = cl.clustered_cells(clusters, cl.distinct_row_cells(filtered))
    sims = cl.cluster_cosine(cc)
    scores = cl.clustered_cosine_scores(cc, sims)
    want_sims, want_scores = brute_force(rows)
    got_sims = {(r["target"], r["member"]): r["similarity"] for r in sims.collect()}
    got_scores = {(r["user"], r["item"]): r["score"] for r in scores.collect()}
    assert got_sims == pytest.approx(want_sims, abs=1e-9)
    assert got_scores == pytest.approx(want_scores, abs=1e-9)


def test_cluster_relation_is_symmetric_and_reflexive(spark):
    filtered = spark.createDataFrame(filtered_rows(seed=5), SCHEMA)
    targets = rating_cells(filtered).select("user").distinct()
    rel = {(r["target"], r["member"]): r["shared_items"] for r in cl.co_purchase_clusters(filtered, targets).collect()}
    ts = {t for t, _ in rel}
    for t in ts:
        assert (t, t) in rel
    for (t, m), n in rel.items():
        if m in ts:
            assert rel[(m, t)] == n


def test_later_scores_inside_cluster(spark):
    rows = filtered_rows(seed=11)
    filtered = spark.createDataFrame(rows, SCHEMA)
    targets = rating_cells(filtered).select("user").distinct()
    cc = cl.clustered_cells(cl.co_purchase_clusters(filtered, targets), cl.distinct_row_cells(filtered))
    got = {(r["user"], r["item"]): r["score"] for r in cl.clustered_later_scores(cc).collect()}
    ccp = cc.toPandas()
    for (t, i), s in got.items():
        c = ccp[(ccp.target == t) & (ccp.item == i)]
        assert s == pytest.approx(c[c.member > t].rating.sum() / len(c), abs=1e-12)


def test_a_target_without_cells_of_its_own(spark):
    cc = spark.createDataFrame(
        [("a", "a", "x", 4.0), ("a", "b", "x", 2.0), ("a", "b", "y", 5.0), ("c", "b", "x", 2.0), ("c", "d", "x", 3.0)],
        "target string, member string, item string, rating double",
    )
    sims = cl.cluster_cosine(cc)
    assert {(r.target, r.member) for r in sims.collect()} == {("a", "a"), ("a", "b")}
    assert {(r.user, r.item) for r in cl.clustered_cosine_scores(cc, sims).collect()} == {("a", "y")}
    later = {(r.user, r.item): r.score for r in cl.clustered_later_scores(cc).collect()}
    assert later == {("a", "y"): 5.0, ("c", "x"): 1.5}


def test_similarities_may_come_with_the_cells(spark):
    filtered = spark.createDataFrame(filtered_rows(seed=8), SCHEMA)
    cells = cl.distinct_row_cells(filtered)
    cc = cl.clustered_cells(cl.co_purchase_clusters(filtered, rating_cells(filtered).select("user").distinct()), cells)
    sims = cl.cluster_cosine(cc)
    want = {(r.user, r.item): r.score for r in cl.clustered_cosine_scores(cc, sims).collect()}
    got = {(r.user, r.item): r.score for r in cl.clustered_cosine_scores(cl.clustered_cells(sims, cells)).collect()}
    assert want and got == pytest.approx(want, abs=1e-12)
