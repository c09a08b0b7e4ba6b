"""Shared inputs of the marketplace jobs, built lazily once per job.

``OrderData`` reads the tables under one folder and derives, on first use, the
interaction table, its top filter, the rating model and the product metadata. Each
query function makes one ``OrderData`` and takes only what it needs, so Catalyst
sees one plan per output and prunes everything else.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.catalog import category_translation, first_prices, mean_prices, translated_products
from shoplens.operators.interactions import INTERACTION_COLUMNS, interactions_from_tables, top_filter
from shoplens.operators.ratings import RatingModel, build_model, rating_cells
from shoplens.session import checkpoint_root
from shoplens.sources import Tables

ITEM_NUMBER = 500
USER_NUMBER = 1000


class OrderData:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        item_number: int | None = ITEM_NUMBER,
        user_number: int | None = USER_NUMBER,
        before: datetime | None = None,
    ):
        self.before = before
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self.item_number = item_number
        self.user_number = user_number

    @cached_property
    def interactions(self) -> DataFrame:
        """The interaction table, written once partitioned by purchase year and month and read
        back: every later job scans the narrow stored table (columns pruned, filters pushed
        to row groups) instead of repeating the three shuffle joins, and the top filter's
        two passes over it read files, not a recomputed join."""
        from shoplens.plans.storage import read_back, run_folder, write_by_month

        if self.before is not None:
            return order_data(self.spark, self.root).interactions_before(self.before)
        path = run_folder(self.spark, "interactions")
        write_by_month(interactions_from_tables(self.tables), path)
        self.interactions_path = path
        return read_back(self.spark, path, INTERACTION_COLUMNS)

    def interactions_of_year(self, year: int) -> DataFrame:
        """Interaction rows purchased in ``year`` (UTC): the year's partition folders only,
        with the exact half-open time range applied on top."""
        self.interactions
        lo = datetime(year, 1, 1, tzinfo=timezone.utc)
        hi = datetime(year + 1, 1, 1, tzinfo=timezone.utc)
        ts = F.col("order_purchase_timestamp")
        rows = self.spark.read.parquet(self.interactions_path).where(F.col("purchase_year") == F.lit(year))
        return rows.where((ts >= F.lit(lo)) & (ts < F.lit(hi))).select(*INTERACTION_COLUMNS)

    def interactions_before(self, end: datetime) -> DataFrame:
        """Interaction rows purchased before ``end``; folders of later months are not read."""
        self.interactions
        end = end.astimezone(timezone.utc)
        month = F.col("purchase_year") * 12 + F.col("purchase_month")
        rows = self.spark.read.parquet(self.interactions_path).where(month <= end.year * 12 + end.month)
        return rows.where(F.col("order_purchase_timestamp") < F.lit(end)).select(*INTERACTION_COLUMNS)

    @cached_property
    def filtered(self) -> DataFrame:
        """Top-filtered interactions, written once to the shared checkpoint folder: every
        job reads them several times (cells, clusters, sales rows), and they are bounded
        by the two limits."""
        checkpoint_root(self.spark)
        return top_filter(self.interactions, self.item_number, self.user_number).checkpoint(eager=True)

    @cached_property
    def cells(self) -> DataFrame:
        if self.item_number is None and self.user_number is None:
            # a filter without limits keeps every row that has both ids
            return rating_cells(self.interactions.dropna(subset=["customer_unique_id", "product_id"]))
        return rating_cells(self.filtered)

    @cached_property
    def model(self) -> RatingModel:
        return build_model(self.cells)

    @cached_property
    def lines(self) -> DataFrame:
        """Purchase lines, exact repeats once (columns a job may need)."""
        return self.tables.distinct(
            "purchase_lines", "order_id", "order_item_id", "product_id", "price", "freight_value"
        )

    @cached_property
    def translation(self) -> DataFrame:
        return category_translation(self.tables["category_names"])

    @cached_property
    def products_en(self) -> DataFrame:
        return translated_products(self.tables["products"], self.translation)

    @cached_property
    def prices(self) -> DataFrame:
        """Mean price of every product over the whole purchase_lines table, stored once."""
        checkpoint_root(self.spark)
        return mean_prices(self.lines).checkpoint()

    @cached_property
    def item_prices(self) -> DataFrame:
        """Mean price of the rating model's items over the whole purchase_lines table."""
        return mean_prices(self.lines, self.model.items, self.model.n_items)

    @cached_property
    def item_first_prices(self) -> DataFrame:
        return first_prices(self.lines, self.model.items, self.model.n_items)


_SHARED: dict[tuple, OrderData] = {}


def table_fingerprint(spark: SparkSession, root: str) -> tuple:
    """Name, modification time, bytes and number of files of each stored table, on any storage Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    storage = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    out = []
    for table in storage.listStatus(folder):
        size = storage.getContentSummary(table.getPath())
        out.append((table.getPath().getName(), table.getModificationTime(), size.getLength(), size.getFileCount()))
    return tuple(sorted(out))


def order_data(
    spark: SparkSession,
    root: str,
    item_number: int | None = ITEM_NUMBER,
    user_number: int | None = USER_NUMBER,
    before: datetime | None = None,
) -> OrderData:
    """The ``OrderData`` of (session, folder, limits), made once and shared by every job of
    the session, so the filtered interactions and the rating model are materialised once
    per run. A change of any stored table (see ``table_fingerprint``) makes a new one.

    Jobs on filtered data pass on ``item_number`` and ``user_number``: how many products and
    customers the filter keeps, None for all. With ``before``, only purchases before that time count."""
    fp = table_fingerprint(spark, root)
    key = (id(spark.sparkContext), spark.sparkContext.applicationId, root, item_number, user_number, before, fp)
    if key not in _SHARED:
        _SHARED[key] = OrderData(spark, root, item_number, user_number, before)
    return _SHARED[key]


def as_customer_item(df: DataFrame) -> DataFrame:
    """Rename the neutral ``user`` / ``item`` columns to customer and product ids."""
    out = df
    if "user" in df.columns:
        out = out.withColumnRenamed("user", "customer_unique_id")
    if "item" in df.columns:
        out = out.withColumnRenamed("item", "product_id")
    return out
