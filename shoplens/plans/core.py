"""Jobs over the interaction table and the rating model: tables, cells, matrices.

Every job takes (spark, root) where ``root`` is the folder holding the tables, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import interactions as ops
from shoplens.operators import ratings as rt
from shoplens.plans.context import as_customer_item, order_data
from shoplens.plans.storage import read_back, run_folder, write_table


def build_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interaction table (who bought which product when, at what price, with what score),
    written partitioned by purchase year and month and read back from there."""
    return order_data(spark, root).interactions


def top_filter_interactions(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Interactions of the 500 most bought products and, among them, the 1000 most active customers."""
    return order_data(spark, root, **limits).filtered


def build_rating_cells(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Sparse customer-by-product cells: mean review score per pair, stored as a long table."""
    data = order_data(spark, root, **limits)
    path = run_folder(spark, "rating-cells")
    write_table(as_customer_item(data.cells), path)
    return read_back(spark, path, ["customer_unique_id", "product_id", "rating"])


def item_rating_means(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Per product: number of raters and mean of their cell ratings (the fill value)."""
    m = order_data(spark, root, **limits).model
    return as_customer_item(m.items.select("item", "raters", "item_mean"))


def user_index(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """0-based position of every rating customer in byte order of the id."""
    m = order_data(spark, root, **limits).model
    return m.users.select(F.col("user").alias("customer_unique_id"), F.col("user_idx").cast("int").alias("customer_idx"))


def category_translation(spark: SparkSession, root: str) -> DataFrame:
    """Portuguese category name to English name."""
    return order_data(spark, root).translation


def translated_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every product with Portuguese and English category (nulls kept)."""
    return order_data(spark, root).products_en


def imputed_rating_matrix(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Dense customer-by-product matrix, unrated cells filled with the product's mean rating."""
    return as_customer_item(rt.imputed_matrix(order_data(spark, root, **limits).model))


def zero_filled_rating_matrix(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Dense customer-by-product matrix with zeros in unrated cells."""
    return as_customer_item(rt.zero_filled_matrix(order_data(spark, root, **limits).model))


def user_mean_imputed_matrix(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Dense matrix whose unrated cells take the customer's own mean rating."""
    return as_customer_item(rt.user_mean_filled_matrix(order_data(spark, root, **limits).model))


def user_mean_centred_ratings(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Mean-filled matrix minus each customer's mean entry."""
    return as_customer_item(rt.user_centred_matrix(order_data(spark, root, **limits).model))


def item_mean_centred_ratings(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Deviation of every cell from its product's mean rating."""
    m = order_data(spark, root, **limits).model
    return as_customer_item(m.dev.select("user", "item", F.col("d").alias("deviation")))


def missing_raters_per_item(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Per product: raters and customers of the matrix who did not rate it."""
    m = order_data(spark, root, **limits).model
    return as_customer_item(
        m.items.select("item", "raters", (F.lit(m.n_users) - F.col("raters")).cast("long").alias("missing"))
    )


def min_max_normalised_ratings(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Mean-filled matrix scaled to [0, 1] by its min and max, with the inverse mapping."""
    return as_customer_item(rt.min_max_normalised(order_data(spark, root, **limits).model))


def rating_cell_sums(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Cells holding the sum and count of review scores instead of their mean."""
    return rt.rating_cell_sums(order_data(spark, root, **limits).filtered)


def interactions_for_year(spark: SparkSession, root: str, year: int = 2017) -> DataFrame:
    """Interaction rows purchased in one calendar year (UTC), read from that year's partitions."""
    return order_data(spark, root).interactions_of_year(year)


def first_rows_customer_sample(spark: SparkSession, root: str, n_rows: int = 2000) -> DataFrame:
    """All interaction rows of the customers found in the first ``n_rows`` rows."""
    return ops.first_rows_customer_sample(order_data(spark, root).interactions, n_rows)


def last_occurrence_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes for customer and product ids: last row position of each id."""
    return ops.last_occurrence_codes(order_data(spark, root).interactions)


def distinct_counts(spark: SparkSession, root: str, **limits: int | None) -> DataFrame:
    """Rows, distinct customers and distinct products before and after the top filter."""
    data = order_data(spark, root, **limits)

    def summary(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(
            F.lit(stage).alias("stage"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("customer_unique_id").alias("users"),
            F.countDistinct("product_id").alias("items"),
        )

    return summary(data.interactions, "interactions").unionByName(summary(data.filtered, "filtered"))
