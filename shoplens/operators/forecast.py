"""Revenue forecasts per category from a table of categories and months, which stays small however much is sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import exact_sum, utc_month, utc_year

#: Months forecast, months that the shop's trend is taken from, and months that each category's share is taken from.
AHEAD, TREND_MONTHS, SHARE_MONTHS = 3, 12, 24


def monthly_category_revenue(lines: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``product_category_name``, ``month`` (12 * year + month - 1) and ``revenue`` of the months with a sale."""
    month = utc_year("order_purchase_timestamp") * 12 + utc_month("order_purchase_timestamp") - 1
    sold = lines.select("order_id", "product_id", "price").join(purchases.select("order_id", month.alias("month")), "order_id")
    sold = sold.join(products.select("product_id", "product_category_name").dropna(), "product_id")
    return sold.groupBy("product_category_name", "month").agg(F.coalesce(exact_sum("price"), F.lit(0.0)).alias("revenue"))


def forecast(monthly: DataFrame, last: int) -> DataFrame:
    """Revenue of every category in each of the months after ``last``, learned from the months up to it.

    The shop's revenue follows a straight line through its latest months. Each category gets its share of it. A
    single category sells too unevenly for a trend of its own.
    """
    known = monthly.where(F.col("month") <= last)
    begin = known.agg(F.min("month")).first()[0]
    n = min(TREND_MONTHS, last - begin + 1) if begin is not None else 1
    place, middle = F.col("month") - (last - n + 1), (n - 1) / 2  # months without sales count as zero
    recent = known.where(F.col("month") > last - n)
    level, lean = recent.agg(F.sum("revenue") / n, F.sum((place - middle) * F.col("revenue"))).first()
    slope = (lean or 0.0) / (n * (n * n - 1) / 12) if n > 1 else 0.0
    line = F.greatest(F.lit(0.0), F.lit(level or 0.0) + slope * (n - 1 + F.col("ahead") - middle))
    shares = known.where(F.col("month") > last - SHARE_MONTHS)
    whole = shares.agg(F.sum("revenue")).first()[0] or 1.0
    shares = shares.groupBy("product_category_name").agg((F.sum("revenue") / whole).alias("share"))
    months = monthly.select("product_category_name").distinct().withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(AHEAD))))
    revenue = F.coalesce("share", F.lit(0.0)) * line
    return months.join(shares, "product_category_name", "left").select("product_category_name", (last + F.col("ahead")).alias("month"), revenue.alias("revenue"))


def forecast_errors(monthly: DataFrame, last: int) -> DataFrame:
    """``model_error`` and ``repeat_error``: root mean squared errors over the months up to ``last`` that a forecast
    without them makes, and that repeating each category's revenue of the month before them makes."""
    held = last - AHEAD
    sold = monthly.withColumnRenamed("revenue", "sold")
    before = monthly.where(F.col("month") == held).select("product_category_name", F.col("revenue").alias("repeated"))
    rows = forecast(monthly, held).join(sold, ["product_category_name", "month"], "left").join(before, "product_category_name", "left")
    rows = rows.fillna(0.0, ["sold", "repeated"])
    return rows.agg(*[F.sqrt(F.avg((F.col(c) - F.col("sold")) ** 2)).alias(name) for c, name in (("revenue", "model_error"), ("repeated", "repeat_error"))])
