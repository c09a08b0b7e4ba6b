"""Pair similarities between users (or items) of the mean-filled rating matrix.

All measures follow from the per-user sums of ``RatingModel`` plus one sparse pair
term c_uv = sum over co-rated items of d_ui * d_vi:

* dot(x_u, x_v)       = M + a_u + a_v + c_uv
* |x_u - x_v|^2       = e_u + e_v - 2 c_uv           (item means cancel)
* centred dot (user)  = Sc + B_u + B_v + c_uv - D_u D_v / I
* item-centred dot    = c_uv

so the all-pairs output costs one pass over the pairs, and only pairs with a common
item ever meet in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.indexing import upper_pairs
from shoplens.operators.ratings import RatingModel

# A join key with more members than this is split over several tasks (salted).
HOT_KEY_MEMBERS = 2_000
MAX_SALT = 64


def co_sums(
    entries: DataFrame,
    key: str,
    member: str,
    value: str,
    key_sizes: DataFrame,
    hot: int = HOT_KEY_MEMBERS,
    max_salt: int = MAX_SALT,
) -> DataFrame:
    """Sum of value_a * value_b over the keys shared by every two members a < b.

    ``entries`` holds (key, member, value); ``key_sizes`` holds (key, size) with the
    number of members per key. The self-join on ``key`` is salted where a key is hot:
    the left row takes one of ``buckets`` salts by a hash of its member, the right row
    is copied to all of them, so a key with a third of all members is split over up to
    ``max_salt`` tasks, while ordinary keys keep one bucket and are not copied.
    Output: member_a, member_b, c.
    """
    buckets = F.least(F.lit(max_salt), F.greatest(F.lit(1), F.ceil(F.col("size") / F.lit(hot)))).cast("int")
    sized = entries.select(key, member, value).join(key_sizes.select(key, buckets.alias("_b")), key)
    left = sized.select(
        F.col(key),
        F.pmod(F.xxhash64(member), F.col("_b")).cast("int").alias("_salt"),
        F.col(member).alias("member_a"),
        F.col(value).alias("va"),
    )
    right = sized.select(
        F.col(key),
        F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_salt"),
        F.col(member).alias("member_b"),
        F.col(value).alias("vb"),
    )
    pairs = left.join(right, [key, "_salt"]).where(F.col("member_a") < F.col("member_b"))
    return pairs.groupBy("member_a", "member_b").agg(F.sum(F.col("va") * F.col("vb")).alias("c"))


def salted_self_join(
    entries: DataFrame,
    key: str,
    left: list[str],
    right: list[str],
    key_sizes: DataFrame,
    hot: int = HOT_KEY_MEMBERS,
    max_salt: int = MAX_SALT,
) -> DataFrame:
    """Every ordered pair of rows of ``entries`` sharing ``key``, as (key, *left, *right).

    ``left`` and ``right`` are (source column, output name) pairs written "src:out".
    Salting as in ``co_sums``: a hot key's left rows spread over several buckets and
    its right rows are copied to each, so no task holds all pairs of one hot key.
    """
    buckets = F.least(F.lit(max_salt), F.greatest(F.lit(1), F.ceil(F.col("size") / F.lit(hot)))).cast("int")
    sized = entries.join(key_sizes.select(key, buckets.alias("_b")), key)

    def cols(spec):
        return [F.col(c.split(":")[0]).alias(c.split(":")[1]) for c in spec]

    lhs = sized.select(F.col(key), F.pmod(F.xxhash64(*[F.col(c.split(":")[0]) for c in left]), F.col("_b")).cast("int").alias("_salt"), *cols(left))
    rhs = sized.select(F.col(key), F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_salt"), *cols(right))
    return lhs.join(rhs, [key, "_salt"]).drop("_salt")


def user_co_sums(model: RatingModel) -> DataFrame:
    """c(user_a, user_b) over co-rated items, a < b; pairs without a common item are absent."""
    sizes = model.items.select("item", F.col("raters").alias("size"))
    return co_sums(model.dev, "item", "user", "d", sizes).withColumnRenamed("member_a", "user_a").withColumnRenamed(
        "member_b", "user_b"
    )


def user_pairs(model: RatingModel) -> DataFrame:
    """Every unordered pair user_a < user_b with both users' sums and the pair term c."""
    stats = model.users.select("user", "user_idx", "a", "e", "D", "B", "norm2", "mu", "sigma")
    pairs = upper_pairs(stats, "user_idx", model.n_users)
    c = user_co_sums(model)
    pairs = pairs.withColumnRenamed("a_user", "user_a").withColumnRenamed("b_user", "user_b")
    return pairs.join(c, ["user_a", "user_b"], "left").withColumn("c", F.coalesce("c", F.lit(0.0)))


def unit_interval(x: Column) -> Column:
    """Clamp a cosine to [-1, 1] (floating-point noise can step just outside); null stays null."""
    return F.when(x > F.lit(1.0), F.lit(1.0)).when(x < F.lit(-1.0), F.lit(-1.0)).otherwise(x)


def _cosine(model: RatingModel) -> Column:
    dot = F.lit(model.M) + F.col("a_a") + F.col("b_a") + F.col("c")
    return unit_interval(F.try_divide(dot, F.sqrt(F.col("a_norm2") * F.col("b_norm2"))))


def _nonzero_ratio(num: Column, den: Column) -> Column:
    return F.when(den > F.lit(0.0), num / den)


def _adjusted(model: RatingModel) -> Column:
    I = float(model.n_items or 1)
    num = F.lit(model.Sc) + F.col("a_B") + F.col("b_B") + F.col("c") - F.col("a_D") * F.col("b_D") / F.lit(I)
    den = F.lit(I) * F.col("a_sigma") * F.col("b_sigma")
    return unit_interval(_nonzero_ratio(num, den))


def _item_centred() -> Column:
    return unit_interval(_nonzero_ratio(F.col("c"), F.sqrt(F.col("a_e") * F.col("b_e"))))


def _triangle() -> Column:
    dist = F.sqrt(F.greatest(F.lit(0.0), F.col("a_e") + F.col("b_e") - 2 * F.col("c")))
    lens = F.sqrt("a_norm2") + F.sqrt("b_norm2")
    return F.when(lens > 0, F.lit(1.0) - dist / lens)


def urp_expr(mu_a: Column, mu_b: Column, sd_a: Column, sd_b: Column) -> Column:
    """User rating preference: 1 - 1 / (1 + exp(-|mu_a - mu_b| * |sd_a - sd_b|)), in (0, 0.5]."""
    return F.lit(1.0) - F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(mu_a - mu_b) * F.abs(sd_a - sd_b)))


def urp_additive_expr(mu_a: Column, mu_b: Column, sd_a: Column, sd_b: Column) -> Column:
    """Additive variant: 1 - 1 / (1 + exp(|mu_a - mu_b| + |sd_a - sd_b|)), in [0.5, 1)."""
    return F.lit(1.0) - F.lit(1.0) / (F.lit(1.0) + F.exp(F.abs(mu_a - mu_b) + F.abs(sd_a - sd_b)))


def user_similarities(model: RatingModel) -> DataFrame:
    """All measures for every pair user_a < user_b in one pass over the pairs.

    Columns: user_a, user_b, cosine, adjusted, item_centred, triangle, urp, itr, urp_add.
    """
    urp = urp_expr(F.col("a_mu"), F.col("b_mu"), F.col("a_sigma"), F.col("b_sigma"))
    tri = _triangle()
    return user_pairs(model).select(
        "user_a",
        "user_b",
        _cosine(model).alias("cosine"),
        _adjusted(model).alias("adjusted"),
        _item_centred().alias("item_centred"),
        tri.alias("triangle"),
        urp.alias("urp"),
        (tri * urp).alias("itr"),
        urp_additive_expr(F.col("a_mu"), F.col("b_mu"), F.col("a_sigma"), F.col("b_sigma")).alias("urp_add"),
    )


def user_cosine(model: RatingModel) -> DataFrame:
    return user_pairs(model).select("user_a", "user_b", _cosine(model).alias("similarity"))


def item_itr(model: RatingModel) -> DataFrame:
    """Triangle-prime, URP and ITR between every two items over their filled columns.

    The column of item i is m_i on every user plus d_ui on its raters, so with U users,
    D_i = sum of its deviations and e_i = sum of their squares:
    |x_i|^2 = U m_i^2 + 2 m_i D_i + e_i, mean = m_i + D_i / U,
    spread^2 = (e_i - D_i^2 / U) / U and
    |x_i - x_j|^2 = U (m_i - m_j)^2 + 2 (m_i - m_j)(D_i - D_j) + e_i + e_j - 2 c_ij,
    with c_ij summed over users who rated both (a self-join on user, salted for
    customers with very many items).
    """
    U = float(model.n_users or 1)
    per_item = model.dev.groupBy("item").agg(F.sum("d").alias("D"), F.sum(F.col("d") * F.col("d")).alias("e"))
    stats = (
        model.items.select("item", "item_idx", "item_mean")
        .join(per_item, "item")
        .withColumn("norm2", F.lit(U) * F.col("item_mean") ** 2 + 2 * F.col("item_mean") * F.col("D") + F.col("e"))
        .withColumn("mu", F.col("item_mean") + F.col("D") / F.lit(U))
        .withColumn(
            "sigma",
            F.sqrt(F.greatest(F.lit(0.0), (F.col("e") - F.col("D") * F.col("D") / F.lit(U)) / F.lit(U))),
        )
    )
    user_sizes = model.users.select("user", F.col("n_rated").alias("size"))
    c = co_sums(model.dev, "user", "item", "d", user_sizes).withColumnRenamed("member_a", "item_a").withColumnRenamed(
        "member_b", "item_b"
    )
    pairs = upper_pairs(stats, "item_idx", model.n_items)
    pairs = pairs.withColumnRenamed("a_item", "item_a").withColumnRenamed("b_item", "item_b")
    pairs = pairs.join(c, ["item_a", "item_b"], "left").withColumn("c", F.coalesce("c", F.lit(0.0)))
    dm = F.col("a_item_mean") - F.col("b_item_mean")
    dist2 = (
        F.lit(U) * dm * dm
        + 2 * dm * (F.col("a_D") - F.col("b_D"))
        + F.col("a_e")
        + F.col("b_e")
        - 2 * F.col("c")
    )
    lens = F.sqrt("a_norm2") + F.sqrt("b_norm2")
    tri = F.when(lens > 0, F.lit(1.0) - F.sqrt(F.greatest(F.lit(0.0), dist2)) / lens)
    urp = urp_expr(F.col("a_mu"), F.col("b_mu"), F.col("a_sigma"), F.col("b_sigma"))
    return pairs.select("item_a", "item_b", tri.alias("triangle"), urp.alias("urp"), (tri * urp).alias("itr"))


def zero_filled_item_itr(cells: DataFrame) -> DataFrame:
    """ITR between every two items whose vectors hold the rating, else 0.

    Lengths and the dot product come from the cells alone (zeros add nothing); mean and
    spread are over the non-zero entries, i.e. over the item's ratings.
    ``cells``: user, item, rating. Output: item_a, item_b, triangle, urp, itr.
    """
    from shoplens.operators.indexing import dense_index

    stats0 = cells.groupBy("item").agg(
        F.sum(F.col("rating") * F.col("rating")).alias("norm2"),
        F.avg("rating").alias("mu"),
        F.stddev_pop("rating").alias("sigma"),
    )
    idx = dense_index(stats0, "item", "item_idx")
    stats = idx.join(stats0, "item")
    n_items = stats0.count()
    user_sizes = cells.groupBy("user").agg(F.count(F.lit(1)).alias("size"))
    dot = co_sums(cells, "user", "item", "rating", user_sizes).withColumnRenamed("member_a", "item_a").withColumnRenamed(
        "member_b", "item_b"
    )
    pairs = upper_pairs(stats, "item_idx", n_items)
    pairs = pairs.withColumnRenamed("a_item", "item_a").withColumnRenamed("b_item", "item_b")
    pairs = pairs.join(dot, ["item_a", "item_b"], "left").withColumn("c", F.coalesce("c", F.lit(0.0)))
    dist = F.sqrt(F.greatest(F.lit(0.0), F.col("a_norm2") + F.col("b_norm2") - 2 * F.col("c")))
    lens = F.sqrt("a_norm2") + F.sqrt("b_norm2")
    tri = F.when(lens > 0, F.lit(1.0) - dist / lens)
    urp = urp_expr(F.col("a_mu"), F.col("b_mu"), F.col("a_sigma"), F.col("b_sigma"))
    return pairs.select("item_a", "item_b", tri.alias("triangle"), urp.alias("urp"), (tri * urp).alias("itr"))
