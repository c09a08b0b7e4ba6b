"""Figures on the customers of the shop: how much they are worth, and what they buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import exact_sum, utc_date
from shoplens.functions.columns import MICROS_PER_DAY
from shoplens.operators.indexing import medians, values_at, with_row_position

#: Scores run from 1 to this number.
SCORES = 5


def value_scores(purchases: DataFrame, buyers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers scored from 1 to 5 by their last purchase, their number of purchases and the money they spent.

    A score tells how many fifths of all customers do worse. It rises at four values of each measure, so these twelve
    values are looked up, and no customer is compared with another. ``purchases`` and ``lines`` hold no row twice.
    """
    spent = lines.groupBy("order_id").agg(exact_sum("price").alias("paid"))
    orders = purchases.select("order_id", "customer_id", "order_purchase_timestamp").join(spent, "order_id", "left")
    orders = orders.join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
    customers = orders.groupBy("customer_unique_id").agg(
        F.max(utc_date("order_purchase_timestamp")).alias("last"),
        F.count("*").alias("orders"),
        F.coalesce(F.round(exact_sum("paid"), 2), F.lit(0.0)).alias("spent"),
    ).checkpoint()
    newest = customers.agg(F.max("last")).first()[0]
    customers = customers.withColumn("days_since", F.datediff(F.lit(newest).cast("date"), "last"))
    measures = {"recency_score": -F.col("days_since"), "frequency_score": F.col("orders"), "amount_score": F.col("spent")}
    stacked = customers.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in measures.items()])))
    steps = values_at(stacked, ["measure"], "value", lambda n: F.array(*[F.ceil(n * i / SCORES) for i in range(1, SCORES)])).collect()

    def score(measure: str):
        passed = [(measures[measure] > F.lit(row.value)).cast("int") for row in steps if row.measure == measure]
        return sum(passed, F.lit(1)).cast("int").alias(measure)

    return customers.select("customer_unique_id", "days_since", "orders", "spent", *[score(m) for m in measures])


def next_categories(purchases: DataFrame, buyers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Which category customers buy from next after a purchase, how much more than by chance, and after how many days.

    Purchases are numbered by customer and time, and each one meets the purchase with the next number. So a customer
    with very many purchases is spread over many tasks.
    """
    kinds = lines.select("order_id", "product_id").join(products.select("product_id", "product_category_name").dropna(), "product_id")
    kinds = kinds.groupBy("order_id").agg(F.collect_set("product_category_name").alias("kinds"))
    orders = purchases.select("order_id", "customer_id", "order_purchase_timestamp").join(kinds, "order_id")
    orders = orders.join(buyers.select("customer_id", "customer_unique_id"), "customer_id").drop("customer_id")
    placed = with_row_position(orders, ["customer_unique_id", "order_purchase_timestamp", "order_id"], "place")
    micros = F.unix_micros("order_purchase_timestamp")
    first = placed.select("customer_unique_id", (F.col("place") + 1).alias("place"), F.col("kinds").alias("before"), micros.alias("start"))
    steps = first.join(placed.select("customer_unique_id", "place", "kinds", micros.alias("end")), ["customer_unique_id", "place"])
    steps = steps.select("before", "kinds", (F.col("end") - F.col("start")).alias("time")).checkpoint()
    total = steps.count()
    pairs = steps.select(F.explode("before").alias("category"), "kinds", "time")
    pairs = pairs.select("category", F.explode("kinds").alias("next_category"), "time")
    both = ["category", "next_category"]
    found = pairs.groupBy(*both).agg(F.count("*").alias("steps")).join(medians(pairs, both, "time", "median"), both)
    left = steps.select(F.explode("before").alias("category")).groupBy("category").agg(F.count("*").alias("left"))
    came = steps.select(F.explode("kinds").alias("next_category")).groupBy("next_category").agg(F.count("*").alias("came"))
    share = F.col("steps") / F.col("left")
    return found.join(left, "category").join(came, "next_category").select(
        *both,
        "steps",
        share.alias("share"),
        (share / (F.col("came") / F.lit(float(total or 1)))).alias("lift"),
        (F.col("median") / MICROS_PER_DAY).alias("median_days"),
    )
