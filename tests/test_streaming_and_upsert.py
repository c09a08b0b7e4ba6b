"""Streaming jobs resume without loss or repeats; cell merges are idempotent; loading checks schemas."""

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import canon
from shoplens.operators.interactions import interactions_from_tables
from shoplens.plans import loading, upsert
from shoplens.sources import SCHEMAS, SchemaMismatch, Tables
from shoplens.streaming import jobs

TABLES = ["purchases", "buyers", "purchase_lines", "reviews"]


def split_copy(src: str, dst_root: str, parts: int) -> list[str]:
    """Copy each table into a folder of ``parts`` files; returns the part names per step."""
    steps = []
    for name in TABLES:
        t = pq.read_table(os.path.join(src, f"{name}.parquet"))
        os.makedirs(os.path.join(dst_root, f"{name}.parquet"), exist_ok=True)
        n = t.num_rows
        steps.append((name, t, [(k * n // parts, (k + 1) * n // parts) for k in range(parts)]))
    return steps


def write_part(dst_root, name, table, lo, hi, k):
    pq.write_table(table.slice(lo, hi - lo), os.path.join(dst_root, f"{name}.parquet", f"part-{k:03d}.parquet"))


def rows(df):
    return canon([tuple(r) for r in df.collect()])


def test_streaming_interactions_resume_without_loss_or_repeats(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    root, out, ckpt = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    steps = split_copy(src, root, 3)
    # First stop: the first part of purchases and lines only; reviews and buyers later.
    for name, table, ranges in steps:
        if name in ("purchases", "purchase_lines"):
            write_part(root, name, table, *ranges[0], 0)
    jobs.run_interactions(spark, root, out, ckpt)
    for name, table, ranges in steps:
        for k, (lo, hi) in enumerate(ranges):
            if not (k == 0 and name in ("purchases", "purchase_lines")):
                write_part(root, name, table, lo, hi, k)
    jobs.run_interactions(spark, root, out, ckpt)
    jobs.run_interactions(spark, root, out, ckpt)  # nothing new: no repeats
    got = spark.read.parquet(out)
    want = interactions_from_tables(Tables(spark, src))
    assert rows(got) == rows(want)


def test_interactions_need_no_state_store_and_come_once_whatever_part_is_last(spark, tmp_path):
    # made-up orders: a, b and c each lack the rows of another table at first; those of d come twice
    bought = datetime(2018, 1, 1)
    tables = {
        "purchases": [(o, f"c{o}", bought) for o in "abcd"],
        "buyers": [(f"c{o}", f"person {o}") for o in "abcd"],
        "purchase_lines": [(o, n, f"item {n}", 1.5) for o in "abcd" for n in (1, 2)],
        "reviews": [(o, f"r{o}", None if o == "d" else 4) for o in "abcd"],
    }
    for step in range(2):
        for last, (name, rows_) in zip("abcd", tables.items()):
            keys, values = jobs.PARTS[name]
            schema = StructType([SCHEMAS[name][c] for c in keys + values])
            now = [r for r in rows_ if (last in r[0]) == bool(step) or r[0].endswith("d")]
            spark.createDataFrame(now, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / f"{name}.parquet"))
        jobs.run_interactions(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "kept"))
        jobs.run_rating_cells(spark, str(tmp_path / "in"), str(tmp_path / "deltas"), str(tmp_path / "kept cells"))
        done = "d" if step == 0 else "abcd"
        got = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()]
        want = [(bought, f"person {o}", f"item {n}", 1.5, None if o == "d" else 4) for o in done for n in (1, 2)]
        assert canon(got) == canon(want)
    cells = [tuple(r) for r in jobs.cell_totals(spark, str(tmp_path / "deltas")).collect()]
    assert canon(cells) == canon([(f"person {o}", f"item {n}", 4.0, 1) for o in "abc" for n in (1, 2)])
    assert not list((tmp_path / "kept").rglob("state/0"))
    assert not list((tmp_path / "kept cells").rglob("state/0"))


def test_streaming_revenue_and_cells_match_batch(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    rev = jobs.streaming_monthly_revenue(spark, src)
    lines = Tables(spark, src).distinct("purchase_lines", "order_id", "order_item_id", "price", "freight_value")
    p = Tables(spark, src)["purchases"]
    from shoplens.functions import utc_month, utc_year

    want = (
        lines.join(p, "order_id")
        .groupBy(utc_year("order_purchase_timestamp").alias("year"), utc_month("order_purchase_timestamp").alias("month"))
        .agg(F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"), F.count(F.lit(1)).alias("lines"))
    )
    assert rows(rev) == rows(want)
    cells = jobs.streaming_rating_cells(spark, src)
    i = interactions_from_tables(Tables(spark, src)).where(F.col("review_score").isNotNull())
    want_cells = i.groupBy("customer_unique_id", "product_id").agg(
        F.avg("review_score").alias("rating"), F.count(F.lit(1)).alias("rated_rows")
    )
    assert rows(cells) == rows(want_cells)


def test_cell_merge_equals_scratch_and_rerun_is_noop(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    merged = upsert.rating_cells_upsert(spark, src)
    i = interactions_from_tables(Tables(spark, src))
    scratch = upsert.period_sums(i, None, None).select(
        "customer_unique_id", "product_id", "score_sum", "rated_rows",
        (F.col("score_sum") / F.col("rated_rows")).alias("rating"),
    )
    assert rows(merged) == rows(scratch)
    store = upsert.CellStore(spark, tempfile.mkdtemp(prefix="cells-"))
    store.create(upsert.period_sums(i, None, None), "all")
    assert store.merge(upsert.period_sums(i, None, None), "all") is False
    with pytest.raises(FileExistsError):
        store.create(upsert.period_sums(i, None, None), "again")


def test_loader_counts_and_schema_check(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    report = {r["table_name"]: r for r in loading.load_tables(spark, src, tempfile.mkdtemp(prefix="clean-")).collect()}
    assert set(report) == {"purchases", "buyers", "purchase_lines", "products", "reviews", "category_names"}
    for r in report.values():
        assert r["rows_kept"] == r["rows_distinct"] - r["orphans"]
        assert r["rows_kept"] <= r["rows_distinct"] <= r["rows_read"]
    assert report["purchase_lines"]["rows_distinct"] < report["purchase_lines"]["rows_read"]
    bad = tempfile.mkdtemp(prefix="bad-")
    t = pq.read_table(os.path.join(src, "buyers.parquet")).rename_columns(
        ["customer_id", "person", "customer_zip_code_prefix", "customer_city", "customer_state"]
    )
    pq.write_table(t, os.path.join(bad, "buyers.parquet"))
    with pytest.raises(SchemaMismatch):
        Tables(spark, bad)["buyers"]


def test_streams_read_a_folder_given_as_uri(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    for job in (jobs.streaming_interactions, jobs.streaming_monthly_revenue, jobs.streaming_rating_cells):
        assert job(spark, f"file:{src}").count() == job(spark, src).count() > 0


def test_small_files_share_a_batch_and_state_stays_small(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    for name, table, ranges in split_copy(src, str(tmp_path / "in"), 6):
        for k, (lo, hi) in enumerate(ranges):
            write_part(str(tmp_path / "in"), name, table, lo, hi, k)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        jobs.run_monthly_revenue(spark, str(tmp_path / "in"), str(tmp_path / "deltas"), str(tmp_path / "kept"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1000"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(list((tmp_path / "deltas").glob("batch=*"))) <= 2
    state = [p for p in (tmp_path / "kept" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(state) <= jobs.STATE_PARTITIONS * spark.sparkContext.defaultParallelism
