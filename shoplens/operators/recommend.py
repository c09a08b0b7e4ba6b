"""Scores of unrated items and top-k recommendations for every user in one job.

Cosine scores use the closed form: with n_u = |x_u|, P_i = sum over raters v of
r_vi / n_v, Q_i = sum a_v r_vi / n_v and T_ui = sum c_uv r_vi / n_v (only users v who
share an item with u),

    score(u, i) = ((M + a_u) P_i + Q_i + T_ui) / (n_u * raters_i),

which equals (1 / raters_i) * sum over raters v of cos(u, v) * r_vi without building
the user-by-user matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.indexing import grid, join_small
from shoplens.operators.ratings import RatingModel
from shoplens.operators.similarity import salted_self_join

# Scores are ranked after rounding to this many digits so that values equal up to
# floating-point noise tie, and ties then break by item id.
RANK_DIGITS = 9


def _both_directions(pairs: DataFrame, a: str, b: str, cols: list[str]) -> DataFrame:
    fwd = pairs.select(F.col(a).alias("u"), F.col(b).alias("v"), *cols)
    back = pairs.select(F.col(b).alias("u"), F.col(a).alias("v"), *cols)
    return fwd.unionByName(back)


def unrated_grid(model: RatingModel, user_cols: list[str], item_extra: DataFrame | None = None) -> DataFrame:
    """(user, item) pairs the user has not rated, with chosen user and item columns."""
    items = model.items.select("item_idx", "item", "item_mean", "raters")
    if item_extra is not None:
        items = items.join(item_extra, "item", "left")
    g = grid(model.users.select("user", *user_cols), items, "item_idx", model.n_items)
    return g.join(model.cells.select("user", "item"), ["user", "item"], "left_anti")


def weighted_cells(model: RatingModel) -> DataFrame:
    """The cells with their deviation ``d`` and the rater's sums ``a`` and ``e`` and length ``n``."""
    users = model.users.select("user", "a", "e", F.sqrt("norm2").alias("n"))
    return join_small(model.dev.select("user", "item", "rating", "d"), users, "user", model.n_users)


def item_sums(rated: DataFrame) -> DataFrame:
    """Per item its sums P and Q over raters, and E, which bounds its pair terms."""
    return rated.groupBy("item").agg(
        F.sum(F.col("rating") / F.col("n")).alias("P"),
        F.sum(F.col("a") * F.col("rating") / F.col("n")).alias("Q"),
        F.sum(F.sqrt("e") * F.abs("rating") / F.col("n")).alias("E"),
    )


def item_terms(model: RatingModel) -> tuple[DataFrame, DataFrame]:
    """Per item its sums P and Q over raters, and per pair of items with a common rater W (``j``, ``i``, ``w``)."""
    rated = weighted_cells(model)
    sizes = model.users.select("user", F.col("n_rated").alias("size"))
    both = salted_self_join(rated, "user", ["item:j", "d:dj"], ["item:i", "rating:ri", "n:nv"], sizes)
    w = both.where(F.col("j") != F.col("i")).groupBy("j", "i").agg(
        F.sum(F.col("dj") * F.col("ri") / F.col("nv")).alias("w")
    )
    return item_sums(rated).drop("E"), w


def cosine_scores(model: RatingModel) -> DataFrame:
    """score(u, i) for every unrated (u, i): cosine-weighted ratings of i's raters over raters_i.

    The pair term T_ui = sum over raters v of i of c_uv r_vi / n_v is computed through
    items instead of user pairs: T_ui = sum over j rated by u of d_uj W_ji with
    W_ji = sum over users v who rated both j and i of d_vj r_vi / n_v. W costs the
    square of each customer's item count, not the square of a popular product's buyer
    count, so a product bought by a third of all customers adds no quadratic term.
    """
    per_item, w = item_terms(model)
    t = (
        model.dev.select("user", F.col("item").alias("j"), "d")
        .join(w, "j")
        .groupBy("user", F.col("i").alias("item"))
        .agg(F.sum(F.col("d") * F.col("w")).alias("T"))
    )
    g = unrated_grid(model, ["a", "norm2"], per_item)
    g = g.join(t, ["user", "item"], "left")
    num = (F.lit(model.M) + F.col("a")) * F.col("P") + F.col("Q") + F.coalesce("T", F.lit(0.0))
    score = num / (F.sqrt("norm2") * F.col("raters"))
    return g.select("user", "item", score.alias("score"))


SUFFIX_BLOCK = 4096


def later_user_scores(model: RatingModel) -> DataFrame:
    """score(u, i) = (sum of r_vi over raters v that sort after u) / raters_i, for unrated (u, i).

    This is the ITR-weighted score when weights are the rounded-up upper triangle of
    the ITR matrix: every later user weighs 1, every earlier user 0. Suffix sums run
    in two levels so that no window holds more than ``SUFFIX_BLOCK`` users or one row
    per block: inside each block of consecutive user positions, and over the per-block
    totals of each item.
    """
    items = model.items.select("item_idx", "item", "raters")
    g = grid(model.users.select("user", "user_idx"), items, "item_idx", model.n_items)
    g = g.join(model.cells.select("user", "item", "rating"), ["user", "item"], "left")
    g = g.withColumn("block", (F.col("user_idx") / F.lit(SUFFIX_BLOCK)).cast("long")).withColumn(
        "r0", F.coalesce("rating", F.lit(0.0))
    )
    inside = Window.partitionBy("item", "block").orderBy(F.desc("user_idx")).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("in_block", F.coalesce(F.sum("r0").over(inside), F.lit(0.0)))
    totals = g.groupBy("item", "block").agg(F.sum("r0").alias("block_sum"))
    later = Window.partitionBy("item").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("after_block", F.coalesce(F.sum("block_sum").over(later), F.lit(0.0)))
    g = g.join(totals.select("item", "block", "after_block"), ["item", "block"])
    score = (F.col("in_block") + F.col("after_block")) / F.col("raters")
    return g.where(F.col("rating").isNull()).select("user", "item", score.alias("score"))


def weighted_scores(model: RatingModel, weights: DataFrame) -> DataFrame:
    """score(u, i) = (1 / raters_i) * sum over raters v of w(u, v) * r_vi, for unrated (u, i).

    ``weights``: user_a, user_b, w for unordered pairs (a < b); used in both directions.
    The work is one join of the weights with the raters' cells and one aggregate.
    """
    w = _both_directions(weights, "user_a", "user_b", ["w"])
    cells = model.cells.select(F.col("user").alias("v"), "item", "rating")
    s = w.join(cells, "v").groupBy(F.col("u").alias("user"), "item").agg(F.sum(F.col("w") * F.col("rating")).alias("num"))
    s = s.join(model.cells.select("user", "item"), ["user", "item"], "left_anti")
    s = join_small(s, model.items.select("item", "raters"), "item", model.n_items)
    return s.select("user", "item", (F.col("num") / F.col("raters")).alias("score"))


def top_k(scores: DataFrame, k: int, key: str = "user", item: str = "item", value: str = "score") -> DataFrame:
    """The ``k`` best rows per ``key`` by ``value`` (rounded for ranking), ties by ``item``; adds ``rank``.

    ``row_number() <= k`` is planned as a window group limit, which keeps only the top
    rows per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.desc(F.bround(value, RANK_DIGITS)), F.asc(item))
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def decorate(top: DataFrame, products_en: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach the English category and price to top-k rows; rows without a products row
    or without an English category are dropped (after the top-k, so users may get fewer)."""
    meta = products_en.select(F.col("product_id").alias("item"), "category_english").where(
        F.col("category_english").isNotNull()
    )
    p = prices.select(F.col("product_id").alias("item"), "price")
    return top.join(meta, "item").join(p, "item", "left")


def knn_scores(model: RatingModel, nearest: DataFrame) -> DataFrame:
    """Scores from each user's most similar other users (``user``, ``neighbour``, ``similarity``).

    score(u, i) = mean over neighbours v of s(u, v) * x(v, i) with x the filled matrix;
    since x(v, i) = m_i + d_vi this is (m_i * S_u + sum over neighbours who rated i of
    s(u, v) d_vi) / |N(u)|, with S_u the sum of the neighbours' similarities.
    """
    near = nearest.select(F.col("user").alias("u"), F.col("neighbour").alias("v"), F.col("similarity").alias("s"))
    near = near.where(F.col("s").isNotNull())
    per_user = near.groupBy(F.col("u").alias("user")).agg(F.sum("s").alias("S"), F.count(F.lit(1)).alias("k"))
    dev = model.dev.select(F.col("user").alias("v"), "item", "d")
    g_part = near.join(dev, "v").groupBy(F.col("u").alias("user"), "item").agg(F.sum(F.col("s") * F.col("d")).alias("G"))
    g = unrated_grid(model, []).join(per_user, "user").join(g_part, ["user", "item"], "left")
    score = (F.col("item_mean") * F.col("S") + F.coalesce("G", F.lit(0.0))) / F.col("k")
    return g.select("user", "item", score.alias("score"))
