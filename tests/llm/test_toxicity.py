import random
import tracemalloc

import numpy as np

from shoplens.llm.toxicity import DECAY, SPAN, _norms, fit_words, from_words, score_toxicity, split_words, train_toxicity_model

# Insults and sentences are made up for the test.
WORDS = "river stone bread window green early story music letter garden market winter paper silver bridge".split()
INSULTS = ["blorkhead", "grumpsnout", "wurzelfink"]


def made_up_rows(n: int, seed: int) -> list[tuple]:
    pick, rows = random.Random(seed), []
    for i in range(n):
        words = pick.choices(WORDS, k=30)
        if i % 4 == 0:
            words[3:3] = [pick.choice(INSULTS), "you", pick.choice(INSULTS)]
        rows.append((i, " ".join(words) + ".", int(i % 4 == 0)))
    return rows


def test_insults_are_found_also_with_gaps_and_inserted_characters(spark):
    rows = spark.createDataFrame(made_up_rows(400, 1), "doc_id long, text string, toxic int")
    model = train_toxicity_model(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    fresh = score_toxicity(spark.createDataFrame(made_up_rows(80, 2), "doc_id long, text string, toxicity int"), model)
    assert all((r.toxicity >= 0.7) == (r.doc_id % 4 == 0) for r in fresh.collect())
    clean = "the river and the stone near the old garden bridge"
    changed = ["b.l.o.r.k.h.e.a.d", "b l o r k h e a d", "grumpxsnout", "GRUMP-SNOUT", "wurze1fink"]
    scores = model.scores([clean] + [f"{clean} {w} {clean} {w}" for w in changed])
    assert all(scores[1:] > 0.5) and scores[0] < 0.2


def test_odd_rows_and_missing_labels(spark):
    df = spark.createDataFrame(
        [(1, None, 1), (2, "", 0), (2, "", None), (None, "a 🙂 漢字", 0), (3, "word " * 100_000, 0)],
        "doc_id long, text string, toxic int",
    )
    model = train_toxicity_model(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    assert model is None and {r.toxicity for r in score_toxicity(df, model).collect()} == {0.0}
    rows = spark.createDataFrame(made_up_rows(80, 3), "doc_id long, text string, toxic int")
    model = train_toxicity_model(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(df, model).collect())
    assert score_toxicity(df.limit(0), model).count() == 0
    assert len(split_words(["", ""]).starts) == 0


def kernel(a: bytes, b: bytes) -> float:
    """Common subsequences of two words, found one by one."""

    def weights(word: bytes) -> dict:
        out: dict = {}

        def extend(at: int, letters: bytes, first: int) -> None:
            if len(letters) in SPAN and at - first < SPAN[len(letters)]:
                out[letters] = out.get(letters, 0) + DECAY ** (at - first + 1)
            for i in range(at + 1, min(len(word), first + max(SPAN.values()))) if len(letters) < max(SPAN) else ():
                extend(i, letters + word[i : i + 1], first)

        for i in range(len(word)):
            extend(i, word[i : i + 1], i)
        return out

    x, y = weights(a), weights(b)
    return sum(w * y.get(s, 0) for s, w in x.items()) / np.prod(_norms(np.array([len(a), len(b)])))


def test_decisions_are_sums_of_kernels(spark):
    words = split_words(["blorkhead wurzelfink grumpsnout blorking river stone bread window greenhouse storyteller"])
    every = [words.of(i) for i in range(len(words.starts))]
    scorer = fit_words(every[:4], every[4:])
    decided = scorer(from_words(every)) - scorer.bias
    gram = np.array([[kernel(a, b) for b in every] for a in every])
    weights = np.linalg.lstsq(gram, decided, rcond=None)[0]
    fresh = [b"".join(w) for w in zip(every, every[1:])]
    wanted = [sum(w * kernel(f, e) for w, e in zip(weights, every, strict=True)) for f in fresh]
    assert np.allclose(scorer(from_words(fresh)) - scorer.bias, wanted, atol=1e-3)
    assert all(scorer(from_words(every))[:4] > 0) and all(scorer(from_words(every))[4:] < 0)


def test_memory_of_a_full_fit_is_bounded():
    pick = random.Random(5)
    words = sorted({bytes([27, *pick.choices(range(1, 27), k=pick.randrange(3, 12))]) for _ in range(40_000)})
    tracemalloc.start()
    fit_words(words[::2], words[1::2])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6
