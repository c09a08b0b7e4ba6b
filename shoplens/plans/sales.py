"""Sales jobs: monthly revenue, purchasers, recommendation offers and revenue uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import sales as sl
from shoplens.operators.interactions import sales_rows
from shoplens.plans.clusters import _fallback, best_offer
from shoplens.plans.context import OrderData, order_data
from shoplens.session import checkpoint_root

ACCEPT_PCT = 10
SEED = 7


def _sales(data: OrderData) -> DataFrame:
    return sl.dated_sales(sales_rows(data.filtered))


def _offers(data: OrderData) -> DataFrame:
    return sl.offers(_sales(data), best_offer(_fallback(data)))


def _stored_offers(data: OrderData) -> DataFrame:
    """The offers (at most one row per sale), written once to the shared checkpoint folder: the draw
    reads them more than once, and the recommender behind them should run once."""
    checkpoint_root(data.spark)
    return _offers(data).checkpoint(eager=True)


def monthly_revenue(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Revenue and number of sales per month of 2017 and 2018 (one sale per customer and product)."""
    return sl.monthly_revenue(_sales(order_data(spark, root, **limits)))


def monthly_purchasers(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Customers buying in each month of 2017 and 2018, with their number of sales there."""
    return sl.monthly_purchasers(_sales(order_data(spark, root, **limits)))


def accepted_offers_sample(spark: SparkSession, root: str, pct: int = ACCEPT_PCT, seed: int = SEED, **limits: int | None) -> DataFrame:
    """A reproducible random pct share of each month's recommendation offers."""
    return sl.accepted_offers(_stored_offers(order_data(spark, root, **limits)), pct, seed)


def _uplift(data: OrderData, pct: int, seed: int) -> DataFrame:
    o = _stored_offers(data)
    return sl.monthly_uplift(sl.monthly_revenue(_sales(data)), o, sl.accepted_offers(o, pct, seed), pct)


def monthly_uplift(spark: SparkSession, root: str, pct: int = ACCEPT_PCT, seed: int = SEED, **limits: int | None) -> DataFrame:
    """Monthly revenue with the amount the accepted offers add, as a percentage and a new total."""
    return _uplift(order_data(spark, root, **limits), pct, seed)


def uplift_report(spark: SparkSession, root: str, pct: int = ACCEPT_PCT, seed: int = SEED, **limits: int | None) -> DataFrame:
    """Revenue before ('revenue') and after ('profit') recommendations per month, with percent text."""
    return sl.uplift_report(_uplift(order_data(spark, root, **limits), pct, seed))


def expected_uplift_by_percentage(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Expected monthly uplift for acceptance percentages 0, 10, ..., 100."""
    data = order_data(spark, root, **limits)
    return sl.expected_uplift(sl.monthly_revenue(_sales(data)), _offers(data))
