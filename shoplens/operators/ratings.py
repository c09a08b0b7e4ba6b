"""Sparse rating cells and the statistics of the mean-filled rating matrix.

The user-by-item matrix is never materialised for the math. A user's filled vector
is x_u = m + d_u, where m holds every item's mean rating and d_u is non-zero only on
the user's own cells (d_ui = r_ui - m_i). Every dot product, length, mean and spread
of filled vectors then follows from a few sums over the sparse cells (see
``RatingModel``), and pair terms only arise for users who rated a common item.

Internally the operators use the neutral column names ``user``, ``item`` and
``rating`` so that the same code serves customers and products as well as viewers
and titles; callers rename at the edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.indexing import dense_index, grid, join_small
from shoplens.session import checkpoint_root


def rating_cells(filtered: DataFrame, user: str = "customer_unique_id", item: str = "product_id") -> DataFrame:
    """Mean non-null review score per (user, item); pairs with only null scores are absent."""
    return (
        filtered.where(F.col("review_score").isNotNull())
        .groupBy(F.col(user).alias("user"), F.col(item).alias("item"))
        .agg(F.avg("review_score").alias("rating"))
    )


def rating_cell_sums(filtered: DataFrame) -> DataFrame:
    """Sum and number of non-null review scores per (customer, product)."""
    return (
        filtered.where(F.col("review_score").isNotNull())
        .groupBy("customer_unique_id", "product_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("rows"))
    )


@dataclass
class RatingModel:
    """Cells plus everything the similarity and score jobs derive from them.

    Scalars (collected as single numbers, never data): ``n_users``, ``n_items``,
    ``M`` = sum of squared item means, ``Sm`` = sum of item means, ``Sc`` = sum of
    squared deviations of item means from their average ``mbar``.

    ``items``: item, item_idx, raters, item_mean.
    ``dev``: user, item, rating, item_mean, d (one row per cell).
    ``users``: user, user_idx and per-user sums
      a = sum m_i d_ui, e = sum d_ui^2, D = sum d_ui, B = sum (m_i - mbar) d_ui, with
      norm2 = M + 2a + e (squared length of the filled vector),
      mu = mbar + D / n_items (mean entry) and
      sigma = population spread of the entries, sqrt((Sc + 2B + e - D^2 / n_items) / n_items).
    """

    cells: DataFrame
    items: DataFrame
    dev: DataFrame
    users: DataFrame
    n_users: int
    n_items: int
    M: float
    Sm: float
    Sc: float

    @property
    def mbar(self) -> float:
        return self.Sm / self.n_items if self.n_items else 0.0


def _materialise(df: DataFrame, on: bool) -> DataFrame:
    return df.checkpoint(eager=True) if on else df


def build_model(cells: DataFrame, materialise: bool = True) -> RatingModel:
    """Statistics of the mean-filled matrix over ``cells`` (user, item, rating).

    With ``materialise`` the cells, the item table and the user table are written to
    the shared checkpoint folder as they are made: the long lineage that produced the
    cells (joins, top filter) is cut, every later branch reads the same stored rows,
    and a lost executor recomputes from there instead of from the raw tables.
    """
    spark = cells.sparkSession
    if materialise:
        checkpoint_root(spark)
    cells = _materialise(cells.select("user", "item", "rating"), materialise)
    item_stats = cells.groupBy("item").agg(
        F.count(F.lit(1)).alias("raters"), F.avg("rating").alias("item_mean")
    )
    scal = item_stats.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("item_mean") * F.col("item_mean")).alias("M"),
        F.sum("item_mean").alias("Sm"),
        F.var_pop("item_mean").alias("vm"),
    ).first()
    n_items = int(scal["n"])
    M = float(scal["M"] or 0.0)
    Sm = float(scal["Sm"] or 0.0)
    Sc = float(scal["vm"] or 0.0) * n_items
    mbar = Sm / n_items if n_items else 0.0
    items = _materialise(dense_index(item_stats, "item", "item_idx").join(item_stats, "item"), materialise)
    dev = join_small(cells, items.select("item", "item_mean"), "item", n_items).withColumn(
        "d", F.col("rating") - F.col("item_mean")
    )
    I = float(n_items) if n_items else 1.0
    sums = dev.groupBy("user").agg(
        F.sum(F.col("item_mean") * F.col("d")).alias("a"),
        F.sum(F.col("d") * F.col("d")).alias("e"),
        F.sum("d").alias("D"),
        F.sum((F.col("item_mean") - F.lit(mbar)) * F.col("d")).alias("B"),
        F.count(F.lit(1)).alias("n_rated"),
    )
    sums = _materialise(sums, materialise)
    n_users = sums.count()
    users = (
        dense_index(sums, "user", "user_idx")
        .join(sums, "user")
        .withColumn("norm2", F.lit(M) + 2 * F.col("a") + F.col("e"))
        .withColumn("mu", F.lit(mbar) + F.col("D") / F.lit(I))
        .withColumn(
            "sigma",
            F.sqrt(
                F.greatest(
                    F.lit(0.0),
                    (F.lit(Sc) + 2 * F.col("B") + F.col("e") - F.col("D") * F.col("D") / F.lit(I)) / F.lit(I),
                )
            ),
        )
    )
    users = _materialise(users, materialise)
    return RatingModel(cells, items, dev, users, n_users, n_items, M, Sm, Sc)


def user_item_grid(model: RatingModel, user_cols: tuple[str, ...] = ("user",)) -> DataFrame:
    """Every (user, item) of the matrix with ``rating`` (null when unrated) and ``item_mean``.

    Rows = users x items. Each item has exactly one row per user and each user one
    row per item, so neither key is hot in later windows or aggregates.
    """
    base = model.users.select(*user_cols)
    g = grid(base, model.items.select("item_idx", "item", "item_mean", "raters"), "item_idx", model.n_items)
    return g.join(model.cells, ["user", "item"], "left")


def imputed_matrix(model: RatingModel) -> DataFrame:
    """Dense filled matrix: value = rating where rated else the item mean; ``rated`` flag."""
    g = user_item_grid(model)
    return g.select(
        "user",
        "item",
        F.coalesce("rating", "item_mean").alias("value"),
        F.col("rating").isNotNull().alias("rated"),
    )


def zero_filled_matrix(model: RatingModel) -> DataFrame:
    g = user_item_grid(model)
    return g.select("user", "item", F.coalesce("rating", F.lit(0.0)).alias("value"))


def user_mean_filled_matrix(model: RatingModel) -> DataFrame:
    """Dense matrix where unrated cells take the user's own mean cell rating."""
    means = model.cells.groupBy("user").agg(F.avg("rating").alias("user_mean"))
    g = user_item_grid(model).join(means, "user")
    return g.select("user", "item", F.coalesce("rating", "user_mean").alias("value"))


def user_centred_matrix(model: RatingModel) -> DataFrame:
    """Filled matrix minus each user's mean entry (over all items)."""
    g = user_item_grid(model, ("user", "mu"))
    return g.select("user", "item", (F.coalesce("rating", "item_mean") - F.col("mu")).alias("centred"))


def min_max_normalised(model: RatingModel) -> DataFrame:
    """Filled matrix rescaled to [0, 1] by its global min and max, with the inverse map.

    Every filled value is a cell rating or an item mean, and an item mean lies between
    its own cells, so the matrix min and max are those of the cells: two numbers from
    one aggregate over the sparse cells, applied as literals.
    """
    b = model.cells.agg(F.min("rating").alias("lo"), F.max("rating").alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    m = imputed_matrix(model)
    if lo is None or hi == lo:
        norm = F.lit(None).cast("double")
    else:
        norm = (F.col("value") - F.lit(lo)) / F.lit(hi - lo)
    span = 0.0 if lo is None else hi - lo
    return m.select(
        "user",
        "item",
        norm.alias("normalised"),
        (norm * F.lit(span) + F.lit(lo if lo is not None else 0.0)).alias("restored"),
    )
