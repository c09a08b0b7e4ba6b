"""Jobs inside each customer's co-purchase cluster, and the evaluation built on them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import clusters as cl
from shoplens.operators import recommend as rc
from shoplens.operators.indexing import small_enough
from shoplens.operators.joins import split_join
from shoplens.operators.ratings import rating_cells
from shoplens.plans.context import OrderData, order_data
from shoplens.plans.recommendations import bought_items, recommend_from_scores
from shoplens.session import checkpoint_root

#: Cluster cells that one task works on, about.
PART_CELLS = 500_000


class ClusterData:
    """Cluster relation and clustered cells of one ``OrderData``, made once.

    The expansion (target, member, item, rating) is the heaviest intermediate of the
    library. Every member with a cluster cell is a user of the rating model and every
    cluster item is one of its items, so the expansion runs on their integer positions
    (ids order like their positions) and ids are joined back only on outputs. The
    relation, the members' cells and the cluster similarities are written to the shared
    checkpoint folder. Where the members' cells are few enough to broadcast, they are
    expanded where a target's cluster lies, and the expansion is neither shuffled nor stored.
    """

    def __init__(self, data: OrderData):
        self.data = data

    @cached_property
    def clusters(self) -> DataFrame:
        targets = self.data.model.users.select("user")
        return cl.co_purchase_clusters(self.data.filtered, targets)

    def _users(self, name: str, idx: str) -> DataFrame:
        return self.data.model.users.select(F.col("user").alias(name), F.col("user_idx").alias(idx))

    @cached_property
    def relation(self) -> DataFrame:
        """(target, member) on integer positions."""
        checkpoint_root(self.data.spark)
        rel = self.clusters.join(self._users("target", "t"), "target").join(self._users("member", "m"), "member")
        return rel.select(F.col("t").alias("target"), F.col("m").alias("member")).checkpoint()

    @cached_property
    def member_cells(self) -> DataFrame:
        """(user, item, rating) on integer positions."""
        checkpoint_root(self.data.spark)
        items = self.data.model.items.select("item", "item_idx")
        cells = cl.distinct_row_cells(self.data.filtered).join(self._users("user", "uid"), "user").join(items, "item")
        return cells.select(F.col("uid").alias("user"), F.col("item_idx").alias("item"), "rating").checkpoint()

    def _expanded(self, relation: DataFrame) -> DataFrame:
        """The members' cells for each row of ``relation``, whose other columns stay."""
        n = self.member_cells.count()
        if not small_enough(self.member_cells, n):
            return cl.clustered_cells(relation, self.member_cells).checkpoint()
        # the relation is small, but not what it expands to, which decides on the number of parts
        rows = self.relation.count() * n // max(1, self.data.model.n_users)
        return cl.clustered_cells(relation.repartition(1 + rows // PART_CELLS, "target"), F.broadcast(self.member_cells))

    @cached_property
    def cells(self) -> DataFrame:
        """(target, member, item, rating) on integer positions."""
        return self._expanded(self.relation)

    @cached_property
    def cosine(self) -> DataFrame:
        """(target, member, similarity) on integer positions."""
        return cl.cluster_cosine(self.cells).checkpoint(eager=True)

    @cached_property
    def weighted_cells(self) -> DataFrame:
        """The cells with the target's ``similarity`` to the member."""
        return self._expanded(self.cosine)

    def named_scores(self, scores: DataFrame) -> DataFrame:
        """Map (user position, item position, score) back to ids."""
        items = self.data.model.items.select(F.col("item_idx").alias("item"), F.col("item").alias("item_id"))
        return (
            scores.join(self._users("user_id", "user"), "user")
            .join(items, "item")
            .select(F.col("user_id").alias("user"), F.col("item_id").alias("item"), "score")
        )


def cluster_data(data: OrderData) -> ClusterData:
    """The ``ClusterData`` of ``data``, made once so its materialised tables are shared."""
    if getattr(data, "_clusters", None) is None:
        data._clusters = ClusterData(data)
    return data._clusters


def clustered_recommendations(data: OrderData, method: str = "cosine", k: int = 2) -> DataFrame:
    c = cluster_data(data)
    if method == "cosine":
        scores = cl.clustered_cosine_scores(c.weighted_cells)
    else:
        scores = cl.clustered_later_scores(c.cells)
    return recommend_from_scores(data, c.named_scores(scores), k)


def co_purchase_clusters(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Each customer's co-purchase neighbourhood with the number of shared products."""
    return cluster_data(order_data(spark, root, **limits)).clusters


def clustered_rating_cells(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Rating cells inside each customer's cluster (exact repeated rows counted once)."""
    c = cluster_data(order_data(spark, root, **limits))
    items = c.data.model.items.select(F.col("item_idx").alias("item"), F.col("item").alias("product_id"))
    named = c.cells.join(c._users("target_id", "target"), "target").join(c._users("member_id", "member"), "member")
    return named.join(items, "item").select(
        F.col("target_id").alias("target"), F.col("member_id").alias("member"), "product_id", "rating"
    )


def shared_product_ratings(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """For each customer of the rating matrix, how everyone rated the products that the customer bought.

    Members' other products are left out. Both sides come from all interactions, whatever the limits.
    """
    data = order_data(spark, root, **limits)
    rows = data.interactions.select(F.col("customer_unique_id").alias("target"), "product_id")
    bought = rows.join(data.cells.select(F.col("user").alias("target")).distinct(), "target", "left_semi").distinct()
    rated = rating_cells(data.interactions).select(F.col("user").alias("member"), F.col("item").alias("product_id"), "rating")
    # members are on the left: far more of them than targets, and each is stored as one run
    return split_join(rated, bought, "product_id").select("target", "member", "product_id", "rating")


def cluster_cosine_similarity(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Cosine of each customer with every member of its cluster, from the cluster's own cells."""
    c = cluster_data(order_data(spark, root, **limits))
    named = c.cosine.join(c._users("target_id", "target"), "target").join(c._users("member_id", "member"), "member")
    return named.select(F.col("target_id").alias("target"), F.col("member_id").alias("member"), "similarity")


def recommend_clustered_cosine(spark: SparkSession, root: str, k: int = 2, **limits: int | None) -> DataFrame:
    """Top-k unrated products per customer scored inside its co-purchase cluster."""
    return clustered_recommendations(order_data(spark, root, **limits), "cosine", k)


def recommend_clustered_itr(spark: SparkSession, root: str, k: int = 2, **limits: int | None) -> DataFrame:
    """Top-k unrated cluster products per customer weighted by rounded-up upper-triangular ITR."""
    return clustered_recommendations(order_data(spark, root, **limits), "itr", k)


def with_fallback(clustered: DataFrame, plain: DataFrame) -> DataFrame:
    """Clustered rows for customers that have any; plain rows for the others."""
    c = clustered.withColumn("mode", F.lit("cluster"))
    has = clustered.select("customer_unique_id").distinct()
    p = plain.join(has, "customer_unique_id", "left_anti").withColumn("mode", F.lit("plain"))
    return c.unionByName(p)


def _fallback(data: OrderData) -> DataFrame:
    plain = recommend_from_scores(data, rc.cosine_scores(data.model), 2)
    return with_fallback(clustered_recommendations(data, "cosine", 2), plain)


def recommend_with_fallback(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Clustered recommendations, falling back to plain ones where the cluster gives none."""
    return _fallback(order_data(spark, root, **limits))


def top_recommended_price(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Per customer, product and price of the best recommendation (cluster first, plain fallback)."""
    return best_offer(_fallback(order_data(spark, root, **limits)))


def best_offer(fallback: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_unique_id").orderBy(
        F.desc(F.bround("score", rc.RANK_DIGITS)), F.asc("product_id")
    )
    top = fallback.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    return top.select("customer_unique_id", "product_id", "price", "mode")


def category_hits(data: OrderData) -> DataFrame:
    """Per customer: plain and clustered recommendations, and those in a bought category."""
    bought = bought_items(data, 2).where(F.col("product_category_name").isNotNull())
    cats = bought.select("customer_unique_id", F.col("product_category_name").alias("cat")).distinct()
    users = data.model.users.select(F.col("user").alias("customer_unique_id"))

    def counted(recs: DataFrame, prefix: str) -> DataFrame:
        r = recs.select("customer_unique_id", F.col("product_category_name").alias("cat"))
        hit = r.join(cats.withColumn("_hit", F.lit(1)), ["customer_unique_id", "cat"], "left")
        return hit.groupBy("customer_unique_id").agg(
            F.count(F.lit(1)).cast("int").alias(f"{prefix}_recs"),
            F.count("_hit").cast("int").alias(f"{prefix}_hits"),
        )

    plain = counted(recommend_from_scores(data, rc.cosine_scores(data.model), 2), "plain")
    clus = counted(clustered_recommendations(data, "cosine", 2), "cluster")
    out = users.join(plain, "customer_unique_id", "left").join(clus, "customer_unique_id", "left")
    return out.select(
        "customer_unique_id",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ["plain_recs", "plain_hits", "cluster_recs", "cluster_hits"]],
    )


def category_hits_per_user(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """How many plain and clustered recommendations fall in a category the customer bought."""
    return category_hits(order_data(spark, root, **limits))


def category_hit_totals(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Totals of category hits over all customers, plain against clustered."""
    h = category_hits(order_data(spark, root, **limits))
    return h.agg(
        F.count(F.lit(1)).alias("users"),
        *[F.sum(c).cast("long").alias(c) for c in ["plain_recs", "plain_hits", "cluster_recs", "cluster_hits"]],
    )


def recommendation_display(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Bought items, plain and clustered recommendations in one display table with
    whole-number value and price (truncated for bought and plain, rounded half-even for cluster)."""
    data = order_data(spark, root, **limits)
    b = bought_items(data, 2).select(
        "customer_unique_id", F.lit("bought").alias("section"), "product_id",
        F.col("product_category_name").alias("category"), F.col("rating").alias("v"), "price",
    )
    p = recommend_from_scores(data, rc.cosine_scores(data.model), 2).select(
        "customer_unique_id", F.lit("plain").alias("section"), "product_id",
        F.col("product_category_name").alias("category"), F.col("score").alias("v"), "price",
    )
    c = clustered_recommendations(data, "cosine", 2).select(
        "customer_unique_id", F.lit("cluster").alias("section"), "product_id",
        F.col("product_category_name").alias("category"), F.col("score").alias("v"), "price",
    )
    # Whole numbers are taken from values first rounded to 9 decimals: a score that is 5
    # up to floating-point noise shows as 5 whichever way the noise went.
    trunc = b.unionByName(p).select(
        "customer_unique_id", "section", "product_id", "category",
        F.bround("v", 9).cast("int").alias("shown_value"), F.bround("price", 9).cast("int").alias("shown_price"),
    )
    rounded = c.select(
        "customer_unique_id", "section", "product_id", "category",
        F.bround(F.bround("v", 9)).cast("int").alias("shown_value"),
        F.bround(F.bround("price", 9)).cast("int").alias("shown_price"),
    )
    return trunc.unionByName(rounded)
