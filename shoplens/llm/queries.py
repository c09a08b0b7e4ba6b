"""Queries that apply the operators to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, centroids, embedding_join, filter_audit, language_id, licenses, packing, page_text, passages
from shoplens.llm import quality, simhash, top_k, toxicity
from shoplens.llm.texts import id_remainder, read_table


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; the models learn from the three quarters that are not held out."""
    documents = read_table(spark, root, "documents").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    model = language_id.train_language_model(documents.filter(~F.col("held_out")))
    scored = language_id.identify_languages(documents.select("doc_id", "held_out", "text"), model)
    return scored.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled rows of the three quarters that are not held out."""
    documents = read_table(spark, root, "documents").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    trees = quality.train_quality_model(documents.filter(~F.col("held_out")), read_table(spark, root, "labels"))
    scored = quality.score_quality(documents.select("doc_id", "held_out", "text"), trees)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as token ids and back: how many ids, and digests of the ids and of the decoded text.

    ``tokenizers`` is the folder with the vocabulary files, by default the one TOKENIZER_DIR names.
    """
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    encoded = bpe.encode_and_decode(read_table(spark, root, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows of the two thirds that are not held out."""
    documents = read_table(spark, root, "documents").withColumn("held_out", id_remainder("doc_id", 3) == 1)
    model = toxicity.train_toxicity_model(documents.filter(~F.col("held_out")), read_table(spark, root, "labels"))
    scored = toxicity.score_toxicity(documents.select("doc_id", "held_out", "text"), model)
    likely = (F.col("toxicity") >= 0.7).cast("int")
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), likely.alias("predicted"))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document by the SimHash of its three-word shingles, at most three bits apart."""
    found = simhash.group_near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def link_similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and survivor of every embedding, linking all pairs with a cosine of 0.9 or more."""
    return embedding_join.link_embeddings(read_table(spark, root, "embeddings"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one, by inner product in steps of 1/64."""
    vectors = top_k.whole_numbers(read_table(spark, root, "embeddings"), "vec_id", "embedding", 64)
    return top_k.search_top_k(vectors.withColumn("asked", F.col("id") % 20 == 0), "asked", 20)


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = page_text.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def pack_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens in training sequences of at most 1024: one row per piece."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack_documents(read_table(spark, root, "documents"), path)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that also start earlier in the corpus."""
    found = passages.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding after ten rounds over eight centroids, with its squared distance and the clusters' figures."""
    found, clusters = centroids.cluster_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    place = F.col("cluster").cast("int") + 1
    return found.select(
        "vec_id",
        F.col("cluster").cast("int").alias("cluster"),
        "distance",
        F.element_at(F.lit(clusters.inertia.tolist() or [0]).cast("array<bigint>"), place).alias("cluster_inertia"),
        F.lit(int(clusters.inertia.sum())).cast("long").alias("inertia"),
        F.element_at(F.lit(clusters.digests() or [""]), place).alias("centroid_sha256"),
    )


def audit_document_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in all 120 orders."""
    rows, failing = filter_audit.document_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"), "lang")
    return filter_audit.audit_filters(rows, failing, ["good_lost", "toxic_lost"])


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names: the places of the fixed phrases, and labels with those of all notices."""
    found = licenses.find_licenses(read_table(spark, root, "documents"), "doc_id", "text")
    named = F.filter("places", lambda p: p["found"])
    phrases = F.filter("places", lambda p: p["found"] & (p["template"] < len(licenses.PHRASES)))

    def labels(places: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(phrases, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(named).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
