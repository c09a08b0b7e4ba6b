import numpy as np

from shoplens.llm.language_id import build_model, identify_languages, train_language_model

# Made-up sentences in four languages.
LEARN = [
    ("en", "the house of the people was open and there they were singing with the others"),
    ("de", "das Haus der Leute war offen und dort sangen sie mit den anderen zusammen"),
    ("fr", "la maison des gens était ouverte et là ils chantaient avec les autres"),
    ("ru", "дом людей был открыт и там они пели вместе с другими"),
    (None, "no language is known for this row"),
    ("en", None),
]


def test_held_out_sentences_get_their_language_and_odd_rows_are_defined(spark):
    model = train_language_model(spark.createDataFrame(LEARN, "lang string, text string"))
    rows = [
        (1, "they were with the people", 9), (1, "they were with the people", 9), (2, "sie sangen zusammen", 9),
        (3, "ils étaient avec les gens", 9), (4, "они были вместе", 9), (5, None, None), (6, "", 1), (7, "12 !! 3", 1),
        (None, "and the others " * 20_000, 1), (8, "漢字漢字漢字漢字漢字漢字漢字漢字漢字", 1),
    ]
    out = identify_languages(spark.createDataFrame(rows, "id int, text string, score int"), model).collect()
    assert [r.lang_pred for r in out[:9]] == ["en", "en", "de", "fr", "ru", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in out) and [r.score for r in out[5:8]] == [0, 0, 0]
    assert not any(r.accepted for r in out[5:8]) and not out[9].accepted


def test_no_learning_rows_and_no_rows(spark):
    nothing = spark.createDataFrame([], "lang string, text string")
    model = train_language_model(nothing)
    assert model is None and identify_languages(nothing, model).count() == 0
    assert identify_languages(spark.createDataFrame([("a b",)], "text string"), model).first().lang_pred == "und"


def test_probabilities_after_each_context_sum_to_one(spark):
    grams = np.array([[97, 98, 97, s] for s in (97, 98, 99)] + [[98, 97, 98, 97]], dtype=np.uint64)
    packed = grams @ np.array([1 << 48, 1 << 32, 1 << 16, 1], dtype=np.uint64)
    rows = [("x", int(gram), n) for gram, n in zip(packed, [5, 2, 1, 3], strict=True)]
    model = build_model(spark.createDataFrame(rows, "language string, gram long, n long"))
    for context in (packed[0] >> np.uint64(16), np.uint64(0)):
        following = (context << np.uint64(16)) + np.array([97, 98, 99, 100], dtype=np.uint64)
        assert abs(np.exp(model.log_probabilities(following).astype(float)).sum() - 1) < 1e-5


def test_a_language_with_very_many_rare_grams_is_learned_whole(spark):
    """Random characters, made up for the test: nearly all of their 600,000 4-grams occur once."""
    codes = np.random.default_rng(3).integers(0x4E00, 0x5600, size=(100, 6000))
    texts = ["".join(map(chr, row)) for row in codes.tolist()]
    docs = spark.createDataFrame([("zh", t) for t in texts] + LEARN, "lang string, text string")
    out = identify_languages(docs.filter("lang = 'zh'"), train_language_model(docs)).collect()
    assert len(out) == 100 and all(r.lang_pred == "zh" and r.accepted for r in out)
