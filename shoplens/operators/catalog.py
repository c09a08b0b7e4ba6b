"""Product metadata used to decorate recommendations: categories and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.indexing import small_enough


def category_translation(category_names: DataFrame) -> DataFrame:
    """One English name per Portuguese category name (the smallest if a name repeats)."""
    return category_names.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english")
    )


def translated_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every product with its category and English name (null when missing or untranslated).

    The translation table is a fixed list of category names that does not grow with
    the data; Catalyst broadcasts it by its measured file size.
    """
    return products.select("product_id", "product_category_name").join(
        translation, "product_category_name", "left"
    ).select("product_id", "product_category_name", F.col("product_category_name_english").alias("category_english"))


def _restrict(lines: DataFrame, items: DataFrame | None, n_items: int | None) -> DataFrame:
    if items is None:
        return lines
    keys = items.select(F.col("item").alias("product_id")).distinct()
    if n_items is not None and small_enough(keys, n_items):
        keys = F.broadcast(keys)
    return lines.join(keys, "product_id", "left_semi")


def mean_prices(lines: DataFrame, items: DataFrame | None = None, n_items: int | None = None) -> DataFrame:
    """Mean price per product over purchase lines (exact repeats already removed).

    When ``items`` (column ``item``) is given, lines are first reduced to those products
    by a semi-join, so the aggregate only reads the lines it needs.
    """
    return _restrict(lines, items, n_items).groupBy("product_id").agg(F.avg("price").alias("price"))


def first_prices(lines: DataFrame, items: DataFrame | None = None, n_items: int | None = None) -> DataFrame:
    """Price of each product's first purchase line: smallest (order_id, order_item_id)."""
    return (
        _restrict(lines, items, n_items)
        .groupBy("product_id")
        .agg(F.min_by("price", F.struct("order_id", "order_item_id")).alias("price"))
    )
