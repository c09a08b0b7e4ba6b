"""Recommendations tested against time: what was recommended from past purchases, and what was bought later."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.recommend import cosine_scores
from shoplens.plans.clusters import clustered_recommendations
from shoplens.plans.context import order_data
from shoplens.plans.recommendations import recommend_from_scores

CUTOFF = datetime(2018, 6, 1, tzinfo=timezone.utc)


def hit_counts(recommended: DataFrame, bought: DataFrame, products_en: DataFrame) -> DataFrame:
    """Per ``method``: customers judged, their recommendations, products bought later and categories bought later.

    ``recommended`` has the method, customer, product and English category; only customers in ``bought`` are judged.
    """
    user, item, category = "customer_unique_id", "product_id", "product_category_name"
    bought = bought.select(user, item).distinct()
    kinds = bought.join(products_en.select(item, F.col("category_english").alias(category)), item).select(user, category).dropna().distinct()
    judged = recommended.join(bought.select(user).distinct(), user, "left_semi")
    judged = judged.join(bought.withColumn("same", F.lit(1)), [user, item], "left").join(kinds.withColumn("alike", F.lit(1)), [user, category], "left")
    return judged.groupBy("method").agg(
        F.count_distinct(user).alias("customers"),
        F.count("*").alias("recommendations"),
        F.count("same").alias("product_hits"),
        F.count("alike").alias("category_hits"),
    )


def recommendation_backtest(spark: SparkSession, root: str, cutoff: datetime = CUTOFF, **limits: int | None) -> DataFrame:
    """How many of the products recommended from purchases before ``cutoff`` their customers bought afterwards.

    The models are built from the past months' partitions alone, so later rows cannot change what is recommended.
    """
    past = order_data(spark, root, before=cutoff, **limits)
    plain = recommend_from_scores(past, cosine_scores(past.model), 2).withColumn("method", F.lit("plain"))
    both = plain.unionByName(clustered_recommendations(past, "cosine", 2).withColumn("method", F.lit("clustered")))
    later = order_data(spark, root).interactions.where(F.col("order_purchase_timestamp") >= F.lit(cutoff))
    counts = hit_counts(both, later, past.products_en)
    methods = spark.range(1).select(F.explode(F.array(F.lit("plain"), F.lit("clustered"))).alias("method"))
    return methods.join(counts, "method", "left").fillna(0)
