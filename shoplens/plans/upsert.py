"""Incremental maintenance of stored rating cells: merge a new period into the cell table.

The stored table keeps, per (customer, product), the sum and number of non-null review
scores. A merge adds a period's sums to it: known pairs are updated, new pairs are
inserted. Each merge writes a new version of the table and appends the period to a
ledger in the same folder; merging a period that the ledger already lists is a no-op,
so a rerun never counts a period twice. Readers take the newest version.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shoplens.plans.context import order_data
from shoplens.plans.storage import run_folder

CELL_KEY = ["customer_unique_id", "product_id"]


def period_sums(interactions: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """Score sums and counts per (customer, product) of rows purchased in [start, end)."""
    ts = F.col("order_purchase_timestamp")
    rows = interactions
    if start is not None:
        rows = rows.where(ts >= F.lit(start))
    if end is not None:
        rows = rows.where(ts < F.lit(end))
    return (
        rows.where(F.col("review_score").isNotNull())
        .groupBy(*CELL_KEY)
        .agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("rated_rows"))
    )


class CellStore:
    """Versioned cell table with a ledger of merged periods, in one folder.

    The ledger is a small table written by Spark next to the versions (one committed
    file per merge), so it lives on the same shared storage as the data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.ledger_path = os.path.join(folder, "ledger")

    def _ledger(self) -> list[dict]:
        try:
            rows = self.spark.read.schema("seq long, period string, version string").json(self.ledger_path).collect()
        except AnalysisException:
            return []
        return [r.asDict() for r in sorted(rows, key=lambda r: r["seq"])]

    def _record(self, seq: int, period: str, version: str) -> None:
        entry = self.spark.createDataFrame([(seq, period, version)], "seq long, period string, version string")
        entry.coalesce(1).write.mode("append").json(self.ledger_path)

    def current(self) -> DataFrame:
        entries = self._ledger()
        if not entries:
            raise FileNotFoundError(f"no cell table in {self.folder}")
        return self.spark.read.parquet(entries[-1]["version"])

    def create(self, sums: DataFrame, period: str) -> None:
        """Store the first cells; an error if the folder has a cell table already."""
        if self._ledger():
            raise FileExistsError(f"{self.folder} has a cell table; merge into it")
        version = os.path.join(self.folder, "v0")
        sums.write.mode("overwrite").parquet(version)
        self._record(0, period, version)

    def merge(self, sums: DataFrame, period: str) -> bool:
        """Add ``sums`` for ``period``; returns False (and changes nothing) if already merged."""
        entries = self._ledger()
        if any(e["period"] == period for e in entries):
            return False
        base = self.current()
        merged = (
            base.join(sums.withColumnRenamed("score_sum", "add_sum").withColumnRenamed("rated_rows", "add_rows"), CELL_KEY, "full")
            .select(
                *CELL_KEY,
                (F.coalesce("score_sum", F.lit(0)) + F.coalesce("add_sum", F.lit(0))).cast("long").alias("score_sum"),
                (F.coalesce("rated_rows", F.lit(0)) + F.coalesce("add_rows", F.lit(0))).cast("long").alias("rated_rows"),
            )
        )
        seq = len(entries)
        version = os.path.join(self.folder, f"v{seq}")
        merged.write.mode("overwrite").parquet(version)
        self._record(seq, period, version)
        return True


def rating_cells_upsert(spark: SparkSession, root: str, cutoff: datetime | None = None) -> DataFrame:
    """Cells stored for rows before ``cutoff``, then the later period merged in (twice, the
    second merge being a no-op); returns the merged cells with their mean rating."""
    cut = cutoff or datetime(2018, 6, 1, tzinfo=timezone.utc)
    interactions = order_data(spark, root).interactions
    store = CellStore(spark, run_folder(spark, "cell-store"))
    store.create(period_sums(interactions, None, cut), f"before {cut.isoformat()}")
    later = period_sums(interactions, cut, None)
    store.merge(later, f"from {cut.isoformat()}")
    store.merge(later, f"from {cut.isoformat()}")
    cells = store.current()
    return cells.select(
        *CELL_KEY,
        F.col("score_sum").cast("long").alias("score_sum"),
        F.col("rated_rows").cast("long").alias("rated_rows"),
        (F.col("score_sum") / F.col("rated_rows")).alias("rating"),
    )
