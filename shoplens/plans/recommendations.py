"""Similarity and recommendation jobs for all customers at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import round_half_even
from shoplens.operators import recommend as rc
from shoplens.operators import similarity as sim
from shoplens.operators.envelope import best_unrated
from shoplens.operators.indexing import join_small
from shoplens.operators.neighbours import nearest_users
from shoplens.plans.context import OrderData, as_customer_item, order_data
from shoplens.session import checkpoint_root


def _pairs(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("user_a", "user_b", *cols)


def user_cosine_similarity(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Cosine similarity of every two customers' mean-filled rating vectors."""
    return sim.user_cosine(order_data(spark, root, **limits).model)


def user_adjusted_cosine(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Cosine after subtracting each customer's own mean entry."""
    s = sim.user_similarities(order_data(spark, root, **limits).model)
    return s.select("user_a", "user_b", F.col("adjusted").alias("similarity"))


def item_centred_cosine(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Cosine after subtracting each product's mean (unrated entries become zero)."""
    s = sim.user_similarities(order_data(spark, root, **limits).model)
    return s.select("user_a", "user_b", F.col("item_centred").alias("similarity"))


def user_triangle_similarity(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Triangle-prime similarity: 1 - distance / summed lengths of the filled vectors."""
    return _pairs(sim.user_similarities(order_data(spark, root, **limits).model), "triangle")


def user_urp_similarity(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """User rating preference similarity from mean and spread of the filled vectors."""
    return _pairs(sim.user_similarities(order_data(spark, root, **limits).model), "urp")


def user_itr_similarity(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """ITR = Triangle-prime * URP for every two customers."""
    return _pairs(sim.user_similarities(order_data(spark, root, **limits).model), "triangle", "urp", "itr")


def urp_additive_similarity(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Additive rating preference similarity (sum of mean and spread gaps)."""
    return _pairs(sim.user_similarities(order_data(spark, root, **limits).model), "urp_add")


def item_itr_similarity(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """ITR between every two products over their mean-filled columns."""
    return sim.item_itr(order_data(spark, root, **limits).model)


def similar_user_pairs_above_threshold(spark: SparkSession, root: str, min_similarity: float = 0.8, **limits: int | None) -> DataFrame:
    """Customer pairs whose cosine similarity exceeds ``min_similarity``."""
    s = sim.user_cosine(order_data(spark, root, **limits).model)
    return s.where(F.col("similarity") > F.lit(min_similarity))


def unrated_item_scores_cosine(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Predicted score of every unrated product per customer (cosine-weighted)."""
    return as_customer_item(rc.cosine_scores(order_data(spark, root, **limits).model))


def unrated_item_scores_itr(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Predicted score with rounded-up upper-triangular ITR weights (later customers weigh 1)."""
    return as_customer_item(rc.later_user_scores(order_data(spark, root, **limits).model))


def rounded_inferred_ratings(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Cosine scores with a whole-star inferred rating (halves to even)."""
    s = rc.cosine_scores(order_data(spark, root, **limits).model)
    whole = round_half_even(round_half_even("score", 9)).cast("int")
    return as_customer_item(s.withColumn("inferred_rating", whole))


def recommend_from_scores(data: OrderData, scores: DataFrame, k: int = 2) -> DataFrame:
    """Top-k scored products per customer, then English category and mean price."""
    return as_shown(rc.decorate(rc.top_k(scores, k), data.products_en, data.item_prices))


def as_shown(decorated: DataFrame) -> DataFrame:
    return decorated.select(
        F.col("user").alias("customer_unique_id"),
        F.col("item").alias("product_id"),
        F.col("category_english").alias("product_category_name"),
        "score",
        "price",
    )


def recommend_top_k_cosine(spark: SparkSession, root: str, k: int = 2, **limits: int | None) -> DataFrame:
    """Top-k unrated products per customer by cosine-weighted score, with category and price."""
    data = order_data(spark, root, **limits)
    return recommend_from_scores(data, rc.cosine_scores(data.model), k)


def best_for_all(data: OrderData, k: int) -> DataFrame:
    """Top-k unrated products of every customer with ``rank``, category and price."""
    top = best_unrated(data.model, k)
    # many customers get the same few products, so these are described before the join
    items = rc.decorate(data.model.items.select("item"), data.products_en, data.prices).checkpoint()
    shown = join_small(top, items, "item", data.model.n_items)
    return as_customer_item(shown).withColumnRenamed("category_english", "product_category_name")


def recommend_all_customers(
    spark: SparkSession, root: str, k: int = 2, item_number: int | None = None, user_number: int | None = None
) -> DataFrame:
    """Top-k unrated products for every customer of the shop, with category and price.

    With limits, the same as ``recommend_top_k_cosine``; without, no table of all customers and products is made.
    """
    best = best_for_all(order_data(spark, root, item_number=item_number, user_number=user_number), k)
    return best.select("customer_unique_id", "product_id", "product_category_name", "score", "price")


def recommend_top_k_itr(spark: SparkSession, root: str, k: int = 2, **limits: int | None) -> DataFrame:
    """Top-k unrated products per customer by upper-triangular ITR-weighted score."""
    data = order_data(spark, root, **limits)
    return recommend_from_scores(data, rc.later_user_scores(data.model), k)


def recommend_top_k_itr_symmetric(spark: SparkSession, root: str, k: int = 2, **limits: int | None) -> DataFrame:
    """Top-k unrated products per customer weighted by the full symmetric ITR matrix."""
    data = order_data(spark, root, **limits)
    w = sim.user_similarities(data.model).select("user_a", "user_b", F.col("itr").alias("w"))
    return recommend_from_scores(data, rc.weighted_scores(data.model, w), k)


def bought_items(data: OrderData, k: int | None = 2) -> DataFrame:
    """Each customer's rated cells (best first) with English category and first known price."""
    cells = data.model.cells
    meta = data.products_en.select(F.col("product_id").alias("item"), "category_english")
    rows = cells.join(meta, "item")
    rows = rows.join(data.item_first_prices.select(F.col("product_id").alias("item"), "price"), "item", "left")
    ranked = rc.top_k(rows, k if k is not None else 1 << 30, value="rating")
    return ranked.select(
        F.col("user").alias("customer_unique_id"),
        F.col("item").alias("product_id"),
        F.col("rank").cast("int").alias("position"),
        "rating",
        F.col("category_english").alias("product_category_name"),
        "price",
    )


def bought_items_top_k(spark: SparkSession, root: str, k: int = 2, **limits: int | None) -> DataFrame:
    """The k best-rated products each customer bought, category kept even when missing."""
    b = bought_items(order_data(spark, root, **limits), k)
    return b.select("customer_unique_id", "product_id", "rating", "product_category_name", "price")


def bought_items_all(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Full rated purchase history per customer, ordered by rating."""
    return bought_items(order_data(spark, root, **limits), None)


def knn_recommendations(spark: SparkSession, root: str, neighbours: int = 100, top_n: int = 10, **limits: int | None) -> DataFrame:
    """Top-n unrated products per customer scored from the most similar customers."""
    data = order_data(spark, root, **limits)
    checkpoint_root(spark)
    scores = rc.knn_scores(data.model, nearest_users(data.model, neighbours).checkpoint())
    top = rc.top_k(scores, top_n)
    return top.select(
        F.col("user").alias("customer_unique_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("item").alias("product_id"),
        "score",
    )


def recommend_for_customer(
    spark: SparkSession, root: str, customer_idx: int = 0, nr_of_items: int = 2, cluster: bool = False, **limits: int | None
) -> DataFrame:
    """Recommendations for the customer at position ``customer_idx`` (plain or clustered).

    Runs the all-customer job and filters it to one customer; an unknown position
    raises ``IndexError``.
    """
    data = order_data(spark, root, **limits)
    model = data.model
    found = model.users.where(F.col("user_idx") == F.lit(customer_idx)).select("user").limit(1).collect()
    if not found:
        raise IndexError(f"no customer at position {customer_idx}")
    who = found[0]["user"]
    if cluster:
        from shoplens.plans.clusters import clustered_recommendations

        allrec = clustered_recommendations(data, "cosine", nr_of_items)
    else:
        allrec = recommend_from_scores(data, rc.cosine_scores(model), nr_of_items)
    return allrec.where(F.col("customer_unique_id") == F.lit(who))
