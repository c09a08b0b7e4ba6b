"""The revenue forecast of every product category."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.forecast import forecast, forecast_errors, monthly_category_revenue
from shoplens.plans.context import order_data
from shoplens.session import checkpoint_root

log = logging.getLogger(__name__)


def _monthly(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    data = order_data(spark, root)
    checkpoint_root(spark)
    monthly = monthly_category_revenue(data.lines, data.tables["purchases"], data.tables["products"]).checkpoint()
    return monthly, monthly.agg(F.max("month")).first()[0] or 0


def sales_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """How far the forecast of the last three months is off if it is made without them, beside repeating the month before."""
    return forecast_errors(*_monthly(spark, root))


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of every category in the next three months. The error on the last three months, withheld for the test, is logged."""
    monthly, last = _monthly(spark, root)
    errors = forecast_errors(monthly, last).first()
    log.info("error on withheld months: %s, of repeating the month before: %s", errors.model_error, errors.repeat_error)
    return forecast(monthly, last).select(
        "product_category_name",
        F.floor(F.col("month") / 12).cast("int").alias("year"),
        (F.col("month") % 12 + 1).cast("int").alias("month"),
        "revenue",
    )
