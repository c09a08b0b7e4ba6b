"""Writing job outputs as tables in the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import utc_month, utc_year
from shoplens.session import checkpoint_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def write_by_month(df: DataFrame, path: str, ts: str = "order_purchase_timestamp") -> None:
    """Write rows partitioned by UTC purchase year and month, so that month and year
    filters prune whole folders when the table is read back. Rows are first gathered by
    month, in parts of even size, so that a month has few files."""
    (
        df.withColumn("purchase_year", utc_year(ts))
        .withColumn("purchase_month", utc_month(ts))
        .hint("rebalance", F.col("purchase_year"), F.col("purchase_month"))
        .write.mode("overwrite")
        .partitionBy("purchase_year", "purchase_month")
        .parquet(path)
    )


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
