"""Distributed positions, pair and grid expansions, and the CSV readers."""

import os
import random
import tempfile

from pyspark.sql import functions as F

from shoplens.operators.indexing import dense_index, grid, upper_pairs, with_row_position
from shoplens.sources import read_csv_table, read_table


def test_row_positions_follow_the_order_across_partitions(spark):
    rnd = random.Random(1)
    keys = [f"k{rnd.randrange(10_000):05d}" for _ in range(3000)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, v long").repartition(7)
    got = with_row_position(df, ["key", "v"], "pos").collect()
    assert sorted(r["pos"] for r in got) == list(range(len(keys)))
    by_pos = [(r["key"], r["v"]) for r in sorted(got, key=lambda r: r["pos"])]
    assert by_pos == sorted(by_pos)


def test_dense_index_ranks_distinct_keys(spark):
    df = spark.createDataFrame([(f"u{i % 37}",) for i in range(200)], "user string")
    got = {r["user"]: r["i"] for r in dense_index(df, "user", "i").collect()}
    assert got == {user: i for i, user in enumerate(sorted({f"u{i % 37}" for i in range(200)}))}


def test_upper_pairs_and_grid_counts(spark):
    n = 23
    idx = spark.createDataFrame([(f"u{i:02d}", i) for i in range(n)], "user string, user_idx long")
    pairs = upper_pairs(idx, "user_idx", n).collect()
    assert len(pairs) == n * (n - 1) // 2
    assert all(r["a_user"] < r["b_user"] for r in pairs)
    cols = spark.createDataFrame([(f"p{j}", j) for j in range(5)], "item string, item_idx long")
    g = grid(idx.select("user"), cols, "item_idx", 5)
    assert g.count() == n * 5
    assert g.groupBy("item").count().where(F.col("count") != n).count() == 0


def test_csv_export_reads_with_declared_schema(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    buyers = read_table(spark, src, "buyers")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "buyers")
    buyers.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(out)
    back = read_csv_table(spark, out, "buyers")
    assert back.schema.simpleString() == buyers.schema.simpleString()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, buyers.collect()), key=str)
