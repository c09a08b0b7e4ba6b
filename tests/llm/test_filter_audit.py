import random
import re
from itertools import permutations

from shoplens.llm import filter_audit
from shoplens.llm.filter_audit import audit_filters, document_filters, word_counts


def failures(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = [i for i, t, _ in rows if i is not None and doc_id is not None and i < doc_id and (t or "") == text]
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": bool(smaller),
    }


def by_hand(rows, good, toxic):
    judged = [(lang or "", i, failures(t or "", i, rows)) for i, t, lang in rows]
    out = {}
    for part in {p for p, _, _ in judged}:
        mine = [(i, {f for f in fails if fails[f]}) for p, i, fails in judged if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(removed)
                out[part, "".join(order), step] = [
                    len(left),
                    len(removed),
                    sum(f in r[1] for r in mine) - len(removed),
                    sum(r[1] == {f} for r in mine),
                    sum(r[0] in good for r in removed),
                    sum(r[0] in toxic for r in removed),
                    f,
                ]
        for key, value in out.items():
            if key[0] == part:
                value[-1] = shapley[value[-1]]
    return out


def test_counts_equal_every_order_applied_by_hand(spark):
    rnd = random.Random(2)
    texts = ["", None, "A B C", "    x ", "ÄÖ é " * 120]
    for _ in range(60):
        words = [f"w{rnd.randrange(rnd.choice((60, 400)))}" for _ in range(rnd.choice((199, 200, 230)))]
        words += rnd.choice(([], ["#"], ["CAPITALS"] * 9, ["50%", "SHOUT" * 8]))
        texts.append(rnd.choice((" ", "\n", "\x0b")).join(words))
    rows = [(i, t, rnd.choice(("en", "de", None, ""))) for i, t in enumerate(texts)]
    rows += [(100 + i, rnd.choice(texts[5:12]), "en") for i in range(30)] + [rows[6], (None, texts[7], "fr")]
    labels = [(i, rnd.choice((0, 1, None)), rnd.choice((0, 1, None))) for i in range(0, 120, 2)] + [(6, 1, 1), (6, 0, 0), (None, 1, 1)]
    good, toxic = ({r[0] for r in labels if r[c] == 1} - {None} for c in (1, 2))
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, row string")
    audited, failing = document_filters(df, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), "lang")
    found = audit_filters(audited, failing, ["good_lost", "toxic_lost"])
    assert found.columns[:3] == ["part", "filter_order", "step"]
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == by_hand(rows, good, toxic)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    rows, failing = document_filters(df, spark.createDataFrame([], "doc_id long, quality int, toxic int"), "lang")
    assert audit_filters(rows, failing, ["good_lost"]).count() == 0


def test_words_of_long_texts_are_counted_in_steps(monkeypatch):
    rnd = random.Random(1)
    for step in (1, 2, 3, 7):
        monkeypatch.setattr(filter_audit, "STEP_BYTES", step)
        for _ in range(300):
            text = bytes(rnd.choice(b"ab \n") for _ in range(rnd.randrange(30)))
            assert word_counts(text) == (len(text.split()), len(set(text.split())))
