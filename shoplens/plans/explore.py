"""Exploratory jobs over the raw order tables and the interaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import explore as ex
from shoplens.plans.context import OrderData, order_data
from shoplens.session import checkpoint_root

RAW_TABLES = ("purchases", "buyers", "purchase_lines", "products", "reviews")


def null_counts_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the five raw order tables (every stored row counts)."""
    data = order_data(spark, root)
    out = None
    for name in RAW_TABLES:
        part = ex.null_counts(data.tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def lines_per_order_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many orders have each number of lines, and how many lines those orders hold."""
    return ex.lines_per_order(order_data(spark, root).lines)


def top_line_count_share(spark: SparkSession, root: str) -> DataFrame:
    """Share in lines of each of the seven order sizes holding most lines."""
    return ex.top_share(ex.lines_per_order(order_data(spark, root).lines), 7)


def top_customers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    """The thirty persons with most customer accounts (one account per order)."""
    data = order_data(spark, root)
    return ex.top_accounts(data.tables["buyers"], 30)


def review_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of reviews per score (exact repeats once, null scores not counted)."""
    data = order_data(spark, root)
    return ex.score_histogram(data.tables.distinct("reviews", "order_id", "review_id", "review_score"))


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Earnings, freight and price totals over lines of products present in the interactions."""
    data = order_data(spark, root)
    return ex.sales_totals(data.lines, data.interactions)


def revenue_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and freight per year and month after 2016 (text year and two-digit month)."""
    data = order_data(spark, root)
    return ex.revenue_by_year_month(data.tables["purchases"], data.tables["buyers"], data.lines)


def city_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sold lines per customer city and English product category."""
    data = order_data(spark, root)
    return ex.city_category_sales(data.tables["purchases"], data.tables["buyers"], data.lines, data.products_en)


def top_category_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The best-selling English category of each customer city."""
    data = order_data(spark, root)
    return ex.top_category_per_city(
        ex.city_category_sales(data.tables["purchases"], data.tables["buyers"], data.lines, data.products_en)
    )


def first_order_id(data: OrderData) -> str | None:
    """The smallest order id that has purchase lines: the default order to drill into."""
    row = data.tables["purchase_lines"].agg(F.min("order_id").alias("o")).first()
    return row["o"] if row else None


def order_drilldown(spark: SparkSession, root: str, order_id: str | None = None) -> DataFrame:
    """Every line of one order with product category and price, and the order's review scores."""
    data = order_data(spark, root)
    oid = order_id if order_id is not None else first_order_id(data)
    reviews = data.tables.distinct("reviews", "order_id", "review_id", "review_score")
    return ex.order_drilldown(oid or "", data.lines, data.tables["products"], reviews)


def product_value_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Value of each sold line net of freight."""
    return ex.product_value(order_data(spark, root).lines)


def city_sales_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Orders and persons per city after folding accents, case and spacing of city names."""
    data = order_data(spark, root)
    return ex.city_sales_normalised(data.tables["purchases"], data.tables["buyers"])


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cheap monitoring counts: rows and estimated distinct customers and products per month."""
    return ex.approx_distinct_counts(order_data(spark, root).interactions)


def revenue_month_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month after 2016 as a report: one row per month ('MM'), one
    revenue column per year ('YYYY'). The year list (a handful of values) is read from the
    long table to name the pivot columns."""
    data = order_data(spark, root)
    long = ex.revenue_by_year_month(data.tables["purchases"], data.tables["buyers"], data.lines)
    checkpoint_root(spark)
    long = long.checkpoint()
    years = [r["year"] for r in long.select("year").distinct().orderBy("year").collect()]
    return long.groupBy("month").pivot("year", years).agg(F.sum("revenue")).orderBy("month")


def seller_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, freight and number of sold lines per seller, with the seller's share of all
    revenue in percent (purchase lines, exact repeats once). The total is one scalar from a
    partial aggregate; a seller holding a large share of all lines costs one counter per task."""
    data = order_data(spark, root)
    lines = data.tables.distinct("purchase_lines", "order_id", "order_item_id", "seller_id", "price", "freight_value")
    per = lines.groupBy("seller_id").agg(
        F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"), F.count(F.lit(1)).alias("lines")
    )
    checkpoint_root(spark)
    per = per.checkpoint()
    total = per.agg(F.sum("revenue")).first()[0] or 0.0
    share = F.col("revenue") * F.lit(100.0) / F.lit(total) if total else F.lit(None).cast("double")
    return per.select("seller_id", "revenue", "freight", "lines", share.alias("revenue_share_pct"))


def delivery_delay_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state and purchase month (UTC): delivered orders, mean days from purchase
    to delivery, mean days of delivery after the estimate (negative when early) and the
    number delivered after the estimate. Purchases without a delivery time are left out."""
    from shoplens.functions import utc_month, utc_year

    data = order_data(spark, root)
    p = data.tables["purchases"].where(F.col("order_delivered_customer_date").isNotNull())
    rows = p.join(data.tables["buyers"].select("customer_id", "customer_state"), "customer_id")
    day = F.lit(86_400_000_000.0)
    took = (F.unix_micros("order_delivered_customer_date") - F.unix_micros("order_purchase_timestamp")) / day
    late = (F.unix_micros("order_delivered_customer_date") - F.unix_micros("order_estimated_delivery_date")) / day
    return (
        rows.withColumn("year", utc_year("order_purchase_timestamp"))
        .withColumn("month", utc_month("order_purchase_timestamp"))
        .groupBy("customer_state", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg(took).alias("mean_delivery_days"),
            F.avg(late).alias("mean_delay_days"),
            F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late_orders"),
        )
    )


def review_text_length_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Per review score: reviews, how many carry a title and a message, and the mean
    message length in characters over reviews with a message (exact repeats once, null
    scores left out). Texts are measured whole, never cut."""
    data = order_data(spark, root)
    rv = data.tables.distinct(
        "reviews", "order_id", "review_id", "review_score", "review_comment_title", "review_comment_message"
    ).where(F.col("review_score").isNotNull())
    return rv.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_comment_title").alias("with_title"),
        F.count("review_comment_message").alias("with_message"),
        F.avg(F.length("review_comment_message")).alias("mean_message_chars"),
    )
