"""Training corpus from raw documents: from toxic, foreign and repeated texts to packed token sequences.

Each stage takes the documents that its predecessor kept. All but the last return documents with
their own columns; the last returns the pieces of the training sequences.

Defined results: null and empty texts pass the first stage and go in the second, having no letter. An
empty table gives an empty result. Rows of one id count as one document. Texts may have any length; each is
handled by one task.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shoplens.llm import language_id, packing, passages, simhash, toxicity
from shoplens.llm.texts import read_table, stored, with_text_columns

#: A document from this toxicity on is rejected.
TOXIC = 0.7


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with numbered columns, which clash with none that an operator adds; the text's column."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), f"c{docs.columns.index('text')}"


def _restored(numbered: DataFrame, docs: DataFrame) -> DataFrame:
    return numbered.select(*[f"c{i}" for i in range(len(docs.columns))]).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not hold for toxic; all, if there are no labels."""
    model = toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    numbered, text = _numbered(docs)
    return _restored(toxicity.score_toxicity(numbered, model, text).filter(F.col("toxicity") < TOXIC), docs)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the languages that the documents name; those without a letter go."""
    model = language_id.train_language_model(docs)
    numbered, text = _numbered(docs)
    return _restored(language_id.identify_languages(numbered, model, text).filter("accepted"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by smallest id; a row without id is known by its text."""
    numbered, text = _numbered(docs)
    doc_id = F.col(f"c{docs.columns.index('doc_id')}").cast("long")
    keyed = numbered.withColumn("key", F.coalesce(doc_id, -F.shiftrightunsigned(F.xxhash64(text), 1) - 1))
    groups = simhash.group_near_duplicates(keyed, "key", text)
    first = groups.filter("key = component_id").select("key").distinct()
    return _restored(keyed.join(first, "key", "left_semi").dropDuplicates(["key"]), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that an earlier one has; n_chars follows."""
    numbered, text = _numbered(docs)
    key = f"c{docs.columns.index('doc_id')}"
    found = passages.remove_repeats(numbered, key, text)

    def make():  # of a character that a cut has split, the rest is dropped
        return lambda left: {"left": pa.array([data.decode("utf-8", "ignore") for data in left], pa.string())}

    found = with_text_columns(found, "kept", make, [StructField("left", StringType())])
    out = _restored(found.withColumn(text, F.when(F.col("n_spans") > 0, F.col("left")).otherwise(F.col(text))), docs)
    if "n_chars" not in docs.columns:
        return out
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens with their places in training sequences."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
