"""Figures on whole orders: returning customers, late sellers, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import utc_date, utc_month, utc_year
from shoplens.operators.indexing import with_row_position
from shoplens.operators.similarity import co_sums

#: Months of one bit set.
MONTHS = 64


def purchase_cohorts(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Customers by month of first purchase and number of months later, with their share of the cohort.

    A customer's months are bits of a long (one for each ``MONTHS`` months), which partial aggregates
    merge before the shuffle. So a customer with very many purchases is a few rows, and no distinct count is needed.
    """
    orders = purchases.select("customer_id", "order_purchase_timestamp").where(F.col("order_purchase_timestamp").isNotNull())
    orders = orders.join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
    month = utc_year("order_purchase_timestamp") * 12 + utc_month("order_purchase_timestamp") - 1
    bits = orders.select("customer_unique_id", month.alias("m")).groupBy("customer_unique_id", F.floor(F.col("m") / MONTHS).alias("span"))
    bits = bits.agg(F.bit_or(F.expr(f"shiftleft(1L, m % {MONTHS})")).alias("bits"))
    places = F.filter(F.sequence(F.lit(0), F.lit(MONTHS - 1)), lambda i: F.getbit("bits", i) == 1)
    months = F.transform(places, lambda i: F.col("span") * MONTHS + i)
    active = bits.groupBy("customer_unique_id").agg(F.flatten(F.collect_list(months)).alias("months"))
    first = F.array_min("months").alias("first")
    later = active.select(first, F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("customers"))
    size = F.max("customers").over(Window.partitionBy("first"))  # in its first month the whole cohort buys
    text = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return later.select(
        text.alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"),
        "customers",
        (F.col("customers") / size).alias("share"),
    )


def seller_delays(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per seller its delivered orders, the late ones, the mean of days past the estimate, and the rank by it."""
    delivered = purchases.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    delivered = delivered.where(F.col("order_delivered_customer_date").isNotNull()).distinct()
    orders = lines.select("order_id", "seller_id").distinct().join(delivered, "order_id")
    past = F.datediff(utc_date("order_delivered_customer_date"), utc_date("order_estimated_delivery_date"))
    sellers = orders.select("seller_id", past.alias("past")).groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.count_if(F.col("past") > 0).alias("late_orders"), F.avg("past").alias("mean_days_past")
    )
    ranked = with_row_position(sellers.withColumn("early", -F.col("mean_days_past")), ["early", "seller_id"], "place")
    return ranked.select("seller_id", "orders", "late_orders", "mean_days_past", (F.col("place") + 1).cast("int").alias("rank"))


def bought_together(lines: DataFrame) -> DataFrame:
    """For every two products of one order: common orders, confidence and lift, in both directions.

    The pairs of an order with very many products are spread over several tasks.
    """
    baskets = lines.select("order_id", "product_id").dropna().distinct().withColumn("one", F.lit(1.0))
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size"))
    total = sizes.count()
    pairs = co_sums(baskets, "order_id", "product_id", "one", sizes).withColumn("c", F.col("c").cast("long"))
    both = pairs.select(F.explode(F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id"), "c")
                                            for a, b in (("member_a", "member_b"), ("member_b", "member_a"))])).alias("pair"))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    found = both.select("pair.*").join(sold, "product_id").join(sold.select(F.col("product_id").alias("companion_id"), F.col("n").alias("m")), "companion_id")
    return found.select(
        "product_id",
        "companion_id",
        F.col("c").alias("orders_together"),
        (F.col("c") / F.col("n")).alias("confidence"),
        (F.col("c") * F.lit(float(total)) / (F.col("n") * F.col("m"))).alias("lift"),
    )
