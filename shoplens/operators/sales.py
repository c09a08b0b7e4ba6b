"""Monthly revenue and the revenue uplift that accepted recommendation offers would add."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import percent_text, utc_month, utc_year
from shoplens.operators.indexing import values_at

REPORT_YEARS = (2017, 2018)


def dated_sales(sales: DataFrame, years: tuple[int, ...] = REPORT_YEARS) -> DataFrame:
    """Sales rows with UTC ``year`` and ``month``, restricted to ``years``."""
    out = sales.withColumn("year", utc_year("order_purchase_timestamp")).withColumn(
        "month", utc_month("order_purchase_timestamp")
    )
    return out.where(F.col("year").isin(*years))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("year", "month").agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("sales"))


def monthly_purchasers(sales: DataFrame) -> DataFrame:
    return sales.groupBy("year", "month", "customer_unique_id").agg(F.count(F.lit(1)).alias("purchases"))


def offers(sales: DataFrame, best: DataFrame) -> DataFrame:
    """A month's sales rows whose customer has a best recommendation, priced at it."""
    price = best.select("customer_unique_id", F.col("price").alias("offer_price"))
    return sales.join(price, "customer_unique_id").select("year", "month", "customer_unique_id", "product_id", "offer_price")


def quota(n: Column, pct: Column) -> Column:
    """Offers accepted out of n at pct percent: n * pct / 100 rounded half to even (in
    decimal arithmetic, so halves are exact), except exactly one when 0 < n < 5 and pct <= 10."""
    exact = (n * pct).cast("decimal(30,0)") / F.lit(100).cast("decimal(30,0)")
    regular = F.bround(exact, 0).cast("long")
    return F.when((n > 0) & (n < 5) & (pct <= 10), F.lit(1).cast("long")).otherwise(regular)


def accepted_offers(offer_rows: DataFrame, pct: int = 10, seed: int = 7) -> DataFrame:
    """Per month, exactly quota(n, pct) distinct offers drawn uniformly without replacement.

    The draw orders a month's offers by a seeded hash of (customer, product) and keeps
    the first quota ones, so the same seed and input give the same choice, on any
    cluster layout and after task retries. Only the hash of each month's last accepted offer is
    looked up, by many tasks; no task orders a whole month.
    """
    draw = F.struct(F.xxhash64(F.lit(seed), "customer_unique_id", "product_id"), "customer_unique_id", "product_id")
    drawn = offer_rows.withColumn("_draw", draw)
    last = values_at(drawn, ["year", "month"], "_draw", lambda n: F.array(quota(n, F.lit(pct))))
    accepted = drawn.join(F.broadcast(last.withColumnRenamed("_draw", "_last")), ["year", "month"])  # a row a month
    return accepted.where(F.col("_draw") <= F.col("_last")).select(
        "year", "month", "customer_unique_id", "product_id", "offer_price"
    )


def monthly_uplift(revenue: DataFrame, offer_rows: DataFrame, accepted: DataFrame, pct: int = 10) -> DataFrame:
    n = offer_rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("offers"))
    amt = accepted.groupBy("year", "month").agg(F.sum("offer_price").alias("accepted_amount"))
    out = revenue.join(n, ["year", "month"], "left").join(amt, ["year", "month"], "left")
    offers_n = F.coalesce("offers", F.lit(0)).cast("long")
    amount = F.coalesce("accepted_amount", F.lit(0.0))
    return out.select(
        "year",
        "month",
        "revenue",
        offers_n.alias("offers"),
        quota(offers_n, F.lit(pct)).alias("accepted"),
        amount.alias("accepted_amount"),
        F.try_divide(amount * 100, F.col("revenue")).alias("uplift_pct"),
        (F.col("revenue") + amount).alias("new_revenue"),
    )


def uplift_report(uplift: DataFrame) -> DataFrame:
    """Two rows per month: 'revenue' (before) and 'profit' (after), with the rounded percentage text."""
    text = percent_text("uplift_pct")
    before = uplift.select("year", "month", F.lit("revenue").alias("type"), F.col("revenue").alias("amount"), text.alias("percent_text"))
    after = uplift.select("year", "month", F.lit("profit").alias("type"), F.col("new_revenue").alias("amount"), text.alias("percent_text"))
    return before.unionByName(after)


def expected_uplift(revenue: DataFrame, offer_rows: DataFrame, percentages: tuple[int, ...] = tuple(range(0, 101, 10))) -> DataFrame:
    """Expected monthly uplift for each acceptance percentage: quota / n of the month's offer value."""
    tot = offer_rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("offers"), F.sum("offer_price").alias("value")
    )
    out = revenue.join(tot, ["year", "month"], "left").withColumn(
        "pct", F.explode(F.array(*[F.lit(p) for p in percentages]))
    )
    n = F.coalesce("offers", F.lit(0)).cast("long")
    q = quota(n, F.col("pct"))
    amount = F.when(n > 0, q / n * F.col("value")).otherwise(F.lit(0.0))
    return out.select(
        F.col("pct").cast("int").alias("pct"),
        "year",
        "month",
        n.alias("offers"),
        q.alias("accepted"),
        amount.alias("expected_amount"),
        F.try_divide(amount * 100, F.col("revenue")).alias("expected_uplift_pct"),
    )
