import random

import corpus_pipeline

WORDS = "river stone bread window green early story music letter garden market winter paper silver bridge".split()


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    """Insults, copies and odd rows are made up for the test."""
    pick, rows, labels = random.Random(1), [], []
    for i in range(200):
        words = pick.choices(WORDS, k=60)
        if i % 5 == 0:
            words[5:5] = ["blorkhead", "you", "grumpsnout"]
        rows.append((i, " ".join(words), "en", 1, "x"))
        labels.append((i, 1, int(i % 5 == 0)))
    rows += [(300, rows[1][1], "en", 1, "x"), (301, None, "en", 0, None), (302, "12 34", None, 0, ""), (None, "stone letter garden", "en", 0, None)]
    schema = "doc_id long, text string, lang string, n_chars long, toxicity string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {i for i in range(200) if i % 5}
    assert ids[0] == clean | {300, 301, 302, None} and ids[1] == clean | {300, None}
    assert ids[2] == clean | {None} and ids[3] == ids[2]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == ids[3]


def test_no_rows_and_a_very_long_text(spark, tmp_path):
    """The long text is made up for the test; its second half repeats a passage and holds a replacement character."""
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pick = random.Random(2)
    passage = "\ufffd" + " ".join(pick.choices(WORDS, k=40)) + "é"
    long = " ".join(pick.choices(WORDS, k=200_000))
    rows = [(1, f"{long} {passage}", "en"), (2, f"{passage} \ufffd and {' '.join(pick.choices(WORDS, k=90))}", "en")]
    for name, docs in (("none", []), ("long", rows)):
        spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/long").collect()} == {1, 2}
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, schema), "")
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1] == rows[0][1] and texts[2].startswith(" \ufffd and ") and "é" not in texts[2]
