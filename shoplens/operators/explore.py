"""Exploratory aggregates over the raw order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import fold_text, utc_date


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, nulls) for every column, from one aggregate over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("nulls").cast("long")
    )


def lines_per_order(lines: DataFrame) -> DataFrame:
    """Histogram of lines per order: orders with that many lines and their line count."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("lines"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders")).select(
        "lines", "orders", (F.col("lines") * F.col("orders")).cast("long").alias("line_rows")
    )


def top_share(hist: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` order sizes with most lines and their share of those lines in percent."""
    top = hist.orderBy(F.desc("line_rows"), F.asc("lines")).limit(n)
    total = Window.partitionBy(F.lit(0))
    return top.select("lines", "line_rows", (F.lit(100.0) * F.col("line_rows") / F.sum("line_rows").over(total)).alias("share_pct"))


def top_accounts(buyers: DataFrame, n: int = 30) -> DataFrame:
    counts = buyers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("accounts"))
    top = counts.orderBy(F.desc("accounts"), F.asc("customer_unique_id")).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("accounts"), F.asc("customer_unique_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_unique_id", "accounts")


def score_histogram(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("review_score").isNotNull()).groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))


def sales_totals(lines: DataFrame, interactions: DataFrame) -> DataFrame:
    sold = interactions.select("product_id").distinct()
    kept = lines.join(sold, "product_id", "left_semi")
    return kept.agg(
        F.sum(F.col("price") - F.col("freight_value")).alias("earnings"),
        F.sum("freight_value").alias("freight"),
        F.sum("price").alias("total_price"),
    )


def revenue_by_year_month(purchases: DataFrame, buyers: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue and freight per calendar month after 2016, year and month as text."""
    orders = purchases.select("order_id", "customer_id", "order_purchase_timestamp").join(
        buyers.select("customer_id"), "customer_id", "left_semi"
    )
    joined = lines.select("order_id", "price", "freight_value").join(orders, "order_id")
    d = utc_date("order_purchase_timestamp")
    dated = joined.select(
        F.date_format(d, "yyyy").alias("year"), F.date_format(d, "MM").alias("month"), "price", "freight_value"
    )
    return (
        dated.where(F.col("year") > F.lit("2016"))
        .groupBy("year", "month")
        .agg(F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    )


def city_category_sales(purchases: DataFrame, buyers: DataFrame, lines: DataFrame, products_en: DataFrame) -> DataFrame:
    orders = purchases.select("order_id", "customer_id").join(buyers.select("customer_id", "customer_city"), "customer_id")
    rows = lines.select("order_id", "product_id").join(orders, "order_id").join(
        products_en.select("product_id", F.col("category_english").alias("category")), "product_id"
    )
    rows = rows.where(F.col("customer_city").isNotNull() & F.col("category").isNotNull())
    return rows.groupBy("customer_city", "category").agg(F.count(F.lit(1)).alias("sales"))


def top_category_per_city(city_sales: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_city").orderBy(F.desc("sales"), F.asc("category"))
    top = city_sales.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    return top.select("customer_city", "category", "sales")


def order_drilldown(order_id: str, lines: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Lines of one order with product category and price, plus the order's sorted review scores."""
    one = lines.where(F.col("order_id") == F.lit(order_id)).select("order_id", "order_item_id", "product_id", "price")
    meta = products.select("product_id", "product_category_name")
    scores = (
        reviews.where(F.col("order_id") == F.lit(order_id))
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("review_score")).alias("review_scores"))
    )
    out = one.join(meta, "product_id", "left").join(scores, "order_id", "left")
    return out.select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "product_category_name",
        F.coalesce("review_scores", F.array().cast("array<int>")).alias("review_scores"),
    )


def product_value(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_id", "order_item_id", "product_id", "price", "freight_value",
        (F.col("price") - F.col("freight_value")).alias("product_value"),
    )


def city_sales_normalised(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders and persons per folded city name and state. Each spelling is folded once, not once for every order."""
    rows = purchases.select("order_id", "customer_id").join(
        buyers.select("customer_id", "customer_unique_id", "customer_city", "customer_state"), "customer_id"
    )
    names = buyers.select("customer_city").dropna().distinct().withColumn("city_key", fold_text("customer_city"))
    rows = rows.join(names, "customer_city")
    return rows.groupBy("city_key", "customer_state").agg(
        F.countDistinct("order_id").alias("orders"), F.countDistinct("customer_unique_id").alias("persons")
    )


def approx_distinct_counts(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimates of distinct customers and products, per purchase
    month and overall (year = month = 0). Estimates are capped by the exact row count."""
    from shoplens.functions import utc_month, utc_year

    dated = interactions.withColumn("year", utc_year("order_purchase_timestamp")).withColumn(
        "month", utc_month("order_purchase_timestamp")
    )
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("users"),
        F.approx_count_distinct("product_id", rsd).alias("items"),
    ]
    per_month = dated.groupBy("year", "month").agg(*aggs)
    total = dated.agg(*aggs).select(F.lit(0).alias("year"), F.lit(0).alias("month"), "rows", "users", "items")
    out = per_month.unionByName(total)
    return out.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "rows",
        F.least("users", "rows").alias("users"), F.least("items", "rows").alias("items"),
    )
