"""The interaction table and its top filter.

An interaction is one combination of a purchase line, its purchase, the purchase's
buyer and a review of the order: who bought which product when, at what price, and
how they scored the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources import Tables

INTERACTION_COLUMNS = [
    "order_purchase_timestamp",
    "customer_unique_id",
    "product_id",
    "price",
    "review_score",
]


def build_interactions(purchases: DataFrame, buyers: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join the four order tables into interactions.

    Inputs must already count exact repeats once. Join order keeps every shuffle on
    a key without hot values: purchases meet buyers on ``customer_id`` (one account
    per order), and that result meets lines and reviews on ``order_id``, where the
    three sides share one hash partitioning. An order with n lines and m reviews gives
    n*m rows; lines, purchases or buyers without partner give none.
    """
    p = purchases.select("order_id", "customer_id", "order_purchase_timestamp")
    b = buyers.select("customer_id", "customer_unique_id")
    orders = p.join(b, "customer_id").drop("customer_id")
    li = lines.select("order_id", "product_id", "price")
    rv = reviews.select("order_id", "review_score")
    return orders.join(li, "order_id").join(rv, "order_id").select(*INTERACTION_COLUMNS)


def interactions_from_tables(tables: Tables) -> DataFrame:
    """Interactions straight from stored tables, exact repeated rows counted once."""
    return build_interactions(
        tables["purchases"],
        tables["buyers"],
        tables.distinct("purchase_lines", "order_id", "order_item_id", "product_id", "price"),
        tables.distinct("reviews", "order_id", "review_id", "review_score"),
    )


def top_ids(df: DataFrame, key: str, n: int | None) -> DataFrame:
    """The ``n`` keys with most rows, ties by key ascending; all keys when ``n`` is None.

    Counting is a partial (map-side) aggregate, so a key holding a third of all rows
    costs one counter per task. The result is bounded by ``n`` rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    if n is None:
        return counts
    return counts.orderBy(F.desc("count"), F.asc(key)).limit(n)


def _keep(df: DataFrame, keys: DataFrame, key: str, bounded: bool) -> DataFrame:
    k = F.broadcast(keys) if bounded else keys
    return df.join(k, key, "left_semi")


def top_filter(interactions: DataFrame, item_number: int | None = 500, user_number: int | None = 1000) -> DataFrame:
    """Keep interactions of the most bought products and, among them, the most active customers.

    Products rank by row count (ties by id), then customers rank by their row count
    on the kept products. Output adds ``count`` = the customer's rows among kept-product
    rows. The kept id lists are at most ``item_number`` / ``user_number`` rows, which
    is the proven size bound that makes their broadcast safe; with a limit of None the
    filter keeps everything and uses shuffle joins.
    """
    items = top_ids(interactions, "product_id", item_number).select("product_id")
    kept = _keep(interactions, items, "product_id", item_number is not None)
    users = top_ids(kept, "customer_unique_id", user_number)
    u = F.broadcast(users) if user_number is not None else users
    return kept.join(u, "customer_unique_id").select(*INTERACTION_COLUMNS, "count")


def sales_rows(filtered: DataFrame) -> DataFrame:
    """One sale per (customer, product): the earliest purchase, ties by lowest price.

    The pick is ``min`` over a (time, price) struct: one partial aggregate, no sort.
    """
    first = F.min(F.struct("order_purchase_timestamp", "price"))
    return (
        filtered.groupBy("customer_unique_id", "product_id")
        .agg(first.alias("s"))
        .select("customer_unique_id", "product_id", "s.order_purchase_timestamp", "s.price")
    )


def first_rows_customer_sample(interactions: DataFrame, n_rows: int = 2000) -> DataFrame:
    """Customers of the first ``n_rows`` interaction rows, with all of their rows.

    "First" follows a stable order (purchase time, then customer, product, price,
    score), since stored row order is not defined on a cluster. The limit is the
    feature here: it picks the sample, bounded by ``n_rows`` rows.
    """
    order = [F.asc_nulls_last(c) for c in INTERACTION_COLUMNS]
    head = interactions.orderBy(*order).limit(n_rows).select("customer_unique_id").distinct()
    return interactions.join(F.broadcast(head), "customer_unique_id", "left_semi").select(*INTERACTION_COLUMNS)


def last_occurrence_codes(interactions: DataFrame) -> DataFrame:
    """Integer codes for customer and product ids: the last row position where each id occurs.

    Row positions come from a stable total order of the interaction rows; positions
    are assigned distributedly (range partitioning, per-partition offsets). Output:
    ``kind`` ('customer' or 'product'), ``id``, ``code``.
    """
    from shoplens.operators.indexing import with_row_position

    order = INTERACTION_COLUMNS
    positioned = with_row_position(interactions.select(*order), order, "pos")
    users = positioned.groupBy(F.col("customer_unique_id").alias("id")).agg(F.max("pos").alias("code"))
    items = positioned.groupBy(F.col("product_id").alias("id")).agg(F.max("pos").alias("code"))
    return users.select(F.lit("customer").alias("kind"), "id", "code").unionByName(
        items.select(F.lit("product").alias("kind"), "id", "code")
    )
