"""Loading the raw order tables into clean typed tables, with orphan rows quarantined."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.storage import run_folder
from shoplens.sources import ORDER_TABLES, Tables, column_report, read_csv_table

# child table -> (parent table, key): a child row whose key has no parent row is an orphan.
PARENTS = {
    "purchases": ("buyers", "customer_id"),
    "purchase_lines": ("purchases", "order_id"),
    "reviews": ("purchases", "order_id"),
}


def clean_table(tables: Tables, name: str) -> tuple[DataFrame, DataFrame | None]:
    """(kept rows, orphan rows) of table ``name``; exact repeated rows counted once.

    Rows are hash-partitioned on the parent key before the full-row distinct, so the
    distinct and the parent semi/anti joins share one shuffle of the table.
    """
    df = tables[name]
    if name not in PARENTS:
        return df.distinct(), None
    parent, key = PARENTS[name]
    rows = df.repartition(key).distinct()
    keys = tables[parent].select(key).where(F.col(key).isNotNull()).distinct()
    return rows.join(keys, key, "left_semi"), rows.join(keys, key, "left_anti")


def load_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Read the six tables with declared schemas (a mismatch fails), write kept rows to
    ``out/<table>`` and orphans to ``out/quarantine/<table>``, and report the counts."""
    tables = Tables(spark, root, check=True)
    report = []
    for name in ORDER_TABLES:
        rows_read = tables[name].count()
        kept, orphans = clean_table(tables, name)
        kept_path = os.path.join(out, name)
        kept.write.mode("overwrite").parquet(kept_path)
        n_kept = spark.read.parquet(kept_path).count()
        n_orphans = 0
        if orphans is not None:
            q_path = os.path.join(out, "quarantine", name)
            orphans.withColumn("table_name", F.lit(name)).write.mode("overwrite").parquet(q_path)
            n_orphans = spark.read.parquet(q_path).count()
        report.append((name, rows_read, n_kept + n_orphans, n_orphans, n_kept))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_distinct bigint, orphans bigint, rows_kept bigint"
    )


def load_marketplace_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean typed copies of the six order tables in a fresh folder, with a per-table report."""
    return load_tables(spark, root, run_folder(spark, "clean-tables"))


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six order tables from CSV exports with an index column (``folder/<table>``), store them as typed
    tables, and report per column what arrived."""
    out, report = run_folder(spark, "loaded-exports"), None
    for name in ORDER_TABLES:
        read_csv_table(spark, os.path.join(folder, name), name, index_column=True).write.parquet(os.path.join(out, name))
        part = column_report(spark.read.parquet(os.path.join(out, name)), name)
        report = part if report is None else report.unionByName(part)
    return report
