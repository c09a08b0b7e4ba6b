import random

import numpy as np

from shoplens.llm.quality import STATISTICS, fit_trees, score_quality, statistics, train_quality_model

WORDS = "river stone bread window green early story music letter garden".split()


def made_up_rows(n: int, seed: int) -> list[tuple]:
    """Sentences against shouted repetitions, made up for the test."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        good = i % 3 > 0
        text = " ".join(pick.choices(WORDS, k=30)) + "." if good else (pick.choice(WORDS).upper() + "!! ") * 30
        rows.append((i, text, int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = spark.createDataFrame(made_up_rows(300, 1), "doc_id long, text string, quality int")
    trees = train_quality_model(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    fresh = score_quality(spark.createDataFrame(made_up_rows(60, 2), "doc_id long, text string, score int"), trees)
    assert all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in fresh.collect())


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, 1), (2, "", None), (2, "", 0), (None, "x", 1), (3, "word " * 100_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    trees = train_quality_model(df.select("doc_id", "text"), df.select("doc_id", "quality"))
    assert all(0 <= r.score <= 1 for r in score_quality(df, trees).collect())
    none = train_quality_model(df.select("doc_id", "text"), df.select("doc_id", "quality").limit(0))
    assert {r.score for r in score_quality(df, none).collect()} == {0.5}
    assert score_quality(df.limit(0), none).count() == 0


def test_trees_fit_a_rule_of_two_columns():
    rows = np.random.default_rng(0).random((2000, len(STATISTICS)))
    y = ((rows[:, 2] > 0.5) ^ (rows[:, 5] > 0.5)).astype(float)
    assert ((fit_trees(rows, y).scores(rows) > 0.5) == (y > 0.5)).mean() > 0.97
    assert len(statistics("")) == len(STATISTICS)
