"""Small hand-checked rating matrices: similarities and scores against known values."""

import math

import pytest

from shoplens.operators import recommend as rc
from shoplens.operators import similarity as sim
from shoplens.operators.ratings import build_model


def cells_df(spark, rows):
    return spark.createDataFrame(rows, "user string, item string, rating double")


def as_map(df, *key_cols, value):
    return {tuple(r[k] for k in key_cols): r[value] for r in df.collect()}


# Three viewers rating four films, one gap (Julie has not rated Rings).
MOVIES = [
    ("Julie", "2001", 4.0), ("Julie", "Fargo", 5.0), ("Julie", "Sense", 2.0),
    ("Sal", "2001", 1.0), ("Sal", "Fargo", 2.0), ("Sal", "Sense", 5.0), ("Sal", "Rings", 3.0),
    ("Matthew", "2001", 4.0), ("Matthew", "Fargo", 4.0), ("Matthew", "Sense", 2.0), ("Matthew", "Rings", 5.0),
]


def test_cosine_and_score_with_one_gap(spark):
    model = build_model(cells_df(spark, MOVIES))
    cos = as_map(sim.user_cosine(model), "user_a", "user_b", value="similarity")
    assert cos[("Julie", "Sal")] == pytest.approx(0.738083, abs=1e-6)
    assert cos[("Julie", "Matthew")] == pytest.approx(0.983607, abs=1e-6)
    assert cos[("Matthew", "Sal")] == pytest.approx(0.758585, abs=1e-6)
    scores = as_map(rc.cosine_scores(model), "user", "item", value="score")
    assert scores == pytest.approx({("Julie", "Rings"): 3.566141}, abs=1e-6)


# Complete 3 x 3 matrix.
COMPLETE = [
    ("Julie", "a", 4.0), ("Julie", "b", 5.0), ("Julie", "c", 2.0),
    ("Sal", "a", 1.0), ("Sal", "b", 2.0), ("Sal", "c", 5.0),
    ("Matthew", "a", 4.0), ("Matthew", "b", 4.0), ("Matthew", "c", 2.0),
]


def test_cosine_variants_on_complete_matrix(spark):
    model = build_model(cells_df(spark, COMPLETE))
    s = {(r["user_a"], r["user_b"]): r for r in sim.user_similarities(model).collect()}
    js, jm, ms = s[("Julie", "Sal")], s[("Julie", "Matthew")], s[("Matthew", "Sal")]
    assert (js["cosine"], jm["cosine"], ms["cosine"]) == pytest.approx((0.653197, 0.993808, 0.669439), abs=1e-6)
    assert (js["adjusted"], jm["adjusted"], ms["adjusted"]) == pytest.approx((-0.838628, 0.944911, -0.970725), abs=1e-6)
    assert (js["item_centred"], jm["item_centred"], ms["item_centred"]) == pytest.approx(
        (-0.975130, 0.865578, -0.955039), abs=1e-6
    )


# Five viewers, four films, long form.
FIVE = [
    ("David", "Ace", 4.0), ("David", "Rings", 3.0), ("David", "Fault", 4.0),
    ("Josh", "Ace", 5.0), ("Josh", "Rings", 4.0), ("Josh", "Planet", 5.0), ("Josh", "Fault", 2.0),
    ("Jude", "Planet", 1.0), ("Jude", "Fault", 4.0),
    ("Kate", "Rings", 5.0), ("Kate", "Planet", 4.0), ("Kate", "Fault", 2.0),
    ("Peter", "Ace", 5.0), ("Peter", "Rings", 1.0), ("Peter", "Planet", 5.0),
]


def test_plain_and_upper_triangle_scores(spark):
    model = build_model(cells_df(spark, FIVE))
    cos = as_map(sim.user_cosine(model), "user_a", "user_b", value="similarity")
    assert cos[("David", "Josh")] == pytest.approx(0.946304, abs=1e-6)
    assert cos[("Josh", "Kate")] == pytest.approx(0.984839, abs=1e-6)
    assert cos[("Jude", "Peter")] == pytest.approx(0.801021, abs=1e-6)
    plain = as_map(rc.cosine_scores(model), "user", "item", value="score")
    assert plain == pytest.approx(
        {
            ("David", "Planet"): 3.517335,
            ("Jude", "Ace"): 3.966235,
            ("Jude", "Rings"): 2.822213,
            ("Kate", "Ace"): 4.318028,
            ("Peter", "Fault"): 2.628253,
        },
        abs=1e-6,
    )
    later = as_map(rc.later_user_scores(model), "user", "item", value="score")
    assert later == pytest.approx(
        {
            ("David", "Planet"): 3.75,
            ("Jude", "Ace"): 5 / 3,
            ("Jude", "Rings"): 1.5,
            ("Kate", "Ace"): 5 / 3,
            ("Peter", "Fault"): 0.0,
        },
        abs=1e-6,
    )


# Published 5 x 5 example; zeros are unrated cells.
PAPER = [(4, 3, 5, 4, 2), (5, 1, 0, 0, 4), (4, 2, 1, 2, 1), (2, 1, 0, 1, 2), (4, 2, 2, 0, 2)]
PAPER_ITEMS = {  # (item a, item b): (URP, Triangle-prime, ITR)
    (1, 2): (0.386291, 0.611765, 0.236320),
    (1, 3): (0.306643, 0.539900, 0.165556),
    (1, 4): (0.403183, 0.492247, 0.198466),
    (1, 5): (0.5, 0.700381, 0.350191),
    (2, 3): (0.304810, 0.731017, 0.222821),
    (2, 4): (0.433871, 0.726053, 0.315014),
    (2, 5): (0.476870, 0.644491, 0.307339),
    (3, 4): (0.462367, 0.736998, 0.340763),
    (3, 5): (0.416795, 0.504238, 0.210164),
    (4, 5): (0.491087, 0.488448, 0.239870),
}


def test_item_itr_on_published_matrix(spark):
    rows = [
        (f"u{u}", f"i{i + 1}", float(v)) for u, row in enumerate(PAPER) for i, v in enumerate(row) if v != 0
    ]
    out = sim.zero_filled_item_itr(cells_df(spark, rows))
    got = {(int(r["item_a"][1:]), int(r["item_b"][1:])): (r["urp"], r["triangle"], r["itr"]) for r in out.collect()}
    assert set(got) == set(PAPER_ITEMS)
    for pair, want in PAPER_ITEMS.items():
        assert got[pair] == pytest.approx(want, abs=1e-6)
        assert math.floor(got[pair][0] * 1000) / 1000 == math.floor(want[0] * 1000) / 1000


def test_zero_length_vectors_give_null_not_error(spark):
    rows = [("a", "x", 0.0), ("b", "x", 0.0)]
    out = sim.zero_filled_item_itr(cells_df(spark, rows + [("a", "y", 0.0)]))
    assert all(r["triangle"] is None for r in out.collect())
