"""Jobs on whole orders: customers who return, sellers who are late, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import orders
from shoplens.plans.context import order_data


def repeat_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """By month of first purchase, how many customers buy again in each later month."""
    tables = order_data(spark, root).tables
    return orders.purchase_cohorts(tables["purchases"], tables["buyers"])


def seller_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Sellers ranked by how many days past the estimated date their orders arrive."""
    tables = order_data(spark, root).tables
    return orders.seller_delays(tables["purchase_lines"], tables["purchases"])


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For product pages: the products found in the same orders, and how much more often than by chance."""
    return orders.bought_together(order_data(spark, root).tables["purchase_lines"])
