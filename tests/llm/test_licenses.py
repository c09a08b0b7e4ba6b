import random
import re

from shoplens.llm.licenses import NOTICES, PHRASES, find_licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def labels(row):
    return {p.label for p in row.places if p.found}


def test_phrases_equal_a_search_word_by_word(spark):
    rnd = random.Random(3)
    pool = ["under", "the", "MIT", "license", "Apache", "License,", "version", "2", "2.0", "cc-by-nc", "CC", "by", "nc", "ÀB", "x", "Knc", "mit\n"]
    texts = [" ".join(rnd.choices(pool, k=rnd.randrange(60))) for _ in range(150)]
    texts += ["Under THE mit-license " * 400, "cc by nc", "cc by", "", None, "under the Mit license", "under the Kit license"]
    texts += [" ".join(t for _, t in rnd.choices(PHRASES, k=5)) for _ in range(20)] + [texts[3]]
    rows = [(i % 170, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "n_words long, body string, places string").withColumnRenamed("n_words", "hash")
    found = find_licenses(df, "hash", "body").collect()
    wanted = []
    for i, text, _ in rows:
        words = words_of(text)
        wanted.append((i, len(words), sorted(
            (n, at) for n, (_, phrase) in enumerate(PHRASES) for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
        )))
    got = [(r.hash, r.n_words, sorted((p.template, p.start) for p in r.places if p.found and p.template < len(PHRASES))) for r in found]
    assert sorted(got) == sorted(wanted)


def test_notices_with_changed_words_are_found(spark):
    edited = MIT.replace("free of charge", "free of any charge").replace("modify, ", "")
    texts = {
        1: f"intro {MIT} outro",
        2: f"intro words {edited}",
        3: " ".join(MIT.split()[:20]) + " and nothing else of it",
        4: "it is GNU General Public License, version 3.",
        5: "GNU General Public License, version 4",
        6: " ".join(reversed(MIT.split())),
        7: "word " * 300_000 + MIT,
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in find_licenses(df, "doc_id", "text").collect()}
    assert {i: labels(r) for i, r in found.items()} == {1: {"mit"}, 2: {"mit"}, 3: set(), 4: {"gpl-3"}, 5: set(), 6: set(), 7: {"mit"}}
    assert min(p.start for p in found[7].places if p.found) == 300_000
    assert 0 < max(p.share for p in found[3].places) < 0.8


def test_equal_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "cc by nc")] * 3 + [(1, "cc by"), (None, "cc by nc"), (1, "")], "doc_id long, text string")
    found = find_licenses(df, "doc_id", "text")
    assert sorted((str(r.doc_id), r.n_words, len(labels(r))) for r in found.collect()) == [("1", 0, 0), ("1", 2, 0), *[("1", 3, 1)] * 3, ("None", 3, 1)]
    assert find_licenses(df.limit(0), "doc_id", "text").count() == 0


def test_templates_have_enough_words():
    assert all(len(words_of(t)) >= 3 and " ".join(words_of(t)) == t for _, t in PHRASES + NOTICES)
