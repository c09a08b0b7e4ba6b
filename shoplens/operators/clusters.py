"""Co-purchase clusters: recommendations computed inside each customer's neighbourhood.

The cluster of a target customer t is every customer who bought at least one product
t bought (t included). Inside it, rating cells are rebuilt from the members' rows with
exact repeats counted once, item means and filled vectors are recomputed from the
cluster's cells alone, and t is scored against its members.

A member's cluster cell does not depend on the target: it is the mean score over the
member's distinct filtered rows. So the job computes those cells once and expands them
by the (target, member) relation, and every per-cluster quantity is an aggregate keyed
by ``target``; no per-target loop or matrix exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.similarity import co_sums, unit_interval


def bought_pairs(filtered: DataFrame) -> DataFrame:
    """Distinct (user, item) of the filtered rows, null scores included."""
    return filtered.select(F.col("customer_unique_id").alias("user"), F.col("product_id").alias("item")).distinct()


def co_purchase_clusters(filtered: DataFrame, targets: DataFrame) -> DataFrame:
    """(target, member, shared_items) for every target in ``targets`` (column ``user``).

    Members share at least one bought product with the target; the target is its own
    member. Pairs come from a self-join of bought pairs on the product, salted on hot
    products so that a product bought by a third of all customers is split over many
    tasks.
    """
    bought = bought_pairs(filtered).withColumn("one", F.lit(1.0))
    sizes = bought.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    shared = co_sums(bought, "item", "user", "one", sizes)
    fwd = shared.select(F.col("member_a").alias("target"), F.col("member_b").alias("member"), "c")
    back = shared.select(F.col("member_b").alias("target"), F.col("member_a").alias("member"), "c")
    own = bought.groupBy("user").agg(F.count(F.lit(1)).cast("double").alias("c")).select(
        F.col("user").alias("target"), F.col("user").alias("member"), "c"
    )
    rel = fwd.unionByName(back).unionByName(own)
    rel = rel.join(targets.select(F.col("user").alias("target")).distinct(), "target", "left_semi")
    return rel.select("target", "member", F.col("c").cast("long").alias("shared_items"))


def distinct_row_cells(filtered: DataFrame) -> DataFrame:
    """Cells over distinct filtered rows: mean non-null score per (user, item), rows equal in
    every column counted once."""
    return (
        filtered.distinct()
        .where(F.col("review_score").isNotNull())
        .groupBy(F.col("customer_unique_id").alias("user"), F.col("product_id").alias("item"))
        .agg(F.avg("review_score").alias("rating"))
    )


def clustered_cells(clusters: DataFrame, member_cells: DataFrame) -> DataFrame:
    """(target, member, item, rating): each member's cells, once per cluster it belongs to.

    A ``similarity`` of target and member in ``clusters`` stays.
    """
    cells = member_cells.select(F.col("user").alias("member"), "item", "rating")
    kept = [c for c in clusters.columns if c in ("target", "member", "similarity")]
    return clusters.select(*kept).join(cells, "member")


def cluster_cosine(cc: DataFrame) -> DataFrame:
    """Cosine of the target with every member over the cluster's filled vectors.

    Per (target, item): m = mean cluster rating and the target's own rating, both as
    windows, so cells that lie together by target stay where they are. Per
    (target, member), with d = r - m and d_t = the target's deviation:
    a = sum m d, e = sum d^2, c = sum d d_t (items both rated), and |x|^2 = M_t + 2a + e
    where M_t = sum over the cluster's items of m^2; dot(t, v) = M_t + a_t + a_v + c.
    Output: target, member, similarity.
    """
    mt = cc.groupBy("target", "item").agg(F.avg("rating").alias("m")).groupBy("target").agg(F.sum(F.col("m") * F.col("m")).alias("Mt"))
    raters, own = Window.partitionBy("target", "item"), F.col("member") == F.col("target")
    means = cc.select(
        "target", "member", "rating", F.avg("rating").over(raters).alias("m"), F.max(F.when(own, F.col("rating"))).over(raters).alias("rt")
    )
    dev = means.select("target", "member", "m", (F.col("rating") - F.col("m")).alias("d"), (F.col("rt") - F.col("m")).alias("dt"))
    per = dev.groupBy("target", "member").agg(
        F.sum(F.col("m") * F.col("d")).alias("a"),
        F.sum(F.col("d") * F.col("d")).alias("e"),
        F.coalesce(F.sum(F.col("d") * F.col("dt")), F.lit(0.0)).alias("c"),
    )
    per = per.join(mt, "target").withColumn("n", F.sqrt(F.col("Mt") + 2 * F.col("a") + F.col("e")))
    cluster = Window.partitionBy("target")
    out = per.withColumn("at", F.max(F.when(own, F.col("a"))).over(cluster)).withColumn("nt", F.max(F.when(own, F.col("n"))).over(cluster))
    dot = F.col("Mt") + F.col("at") + F.col("a") + F.col("c")
    sim = unit_interval(F.try_divide(dot, F.col("nt") * F.col("n")))
    # a target without cells of its own has no similarities
    return out.where(F.col("at").isNotNull()).select("target", "member", sim.alias("similarity"))


def _cluster_items(cc: DataFrame, *sums: Column) -> DataFrame:
    """Cluster items the target has not rated, with their number of cluster raters and further ``sums``."""
    own = F.count_if(F.col("member") == F.col("target")).alias("own")
    return cc.groupBy("target", "item").agg(F.count(F.lit(1)).alias("raters"), own, *sums).where(F.col("own") == 0).drop("own")


def clustered_cosine_scores(cc: DataFrame, sims: DataFrame | None = None) -> DataFrame:
    """score(t, i) = mean over cluster raters v of i of s(t, v) * r(v, i), for items t did not rate.

    The similarities s are a column of ``cc``, or else come from ``sims``.
    """
    w = cc if sims is None else cc.join(sims, ["target", "member"])
    items = _cluster_items(w, F.sum(F.col("similarity") * F.col("rating")).alias("num"))
    return items.select(F.col("target").alias("user"), "item", (F.col("num") / F.col("raters")).alias("score"))


def clustered_later_scores(cc: DataFrame) -> DataFrame:
    """score(t, i) = (sum of r(v, i) over cluster raters v sorting after t) / cluster raters of i."""
    items = _cluster_items(cc, F.sum(F.when(F.col("member") > F.col("target"), F.col("rating"))).alias("num"))
    return items.select(
        F.col("target").alias("user"), "item", (F.coalesce("num", F.lit(0.0)) / F.col("raters")).alias("score")
    )
