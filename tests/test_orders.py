"""Jobs on whole orders with made-up rows, and the law that later purchases change no recommendation."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from shoplens.operators import orders
from shoplens.plans.backtest import CUTOFF
from shoplens.plans.context import order_data
from shoplens.plans.recommendations import recommend_from_scores
from shoplens.operators.recommend import cosine_scores
from shoplens.sources import ORDER_TABLES, column_report


def at(year, month, day=1):
    return datetime(year, month, day, 12, tzinfo=timezone.utc)


def test_cohorts_over_many_years(spark):
    bought = [("a", at(2011, 12, 31)), ("a", at(2012, 1)), ("a", at(2019, 3)), ("a", at(2019, 3)), ("b", at(2011, 12)), ("x", at(2012, 1)), ("b", None)]
    purchases = spark.createDataFrame(bought, "customer_id string, order_purchase_timestamp timestamp")
    buyers = spark.createDataFrame([("a", "A"), ("b", "B"), ("b", "B"), ("c", "C")], "customer_id string, customer_unique_id string")
    found = {tuple(r) for r in orders.purchase_cohorts(purchases, buyers).collect()}
    assert found == {("2011-12", 0, 2, 1.0), ("2011-12", 1, 1, 0.5), ("2011-12", 87, 1, 0.5)}


def test_products_of_a_very_large_order(spark):
    rows = [("big", f"p{i}") for i in range(60)] * 2 + [("small", "p0"), ("small", "p1"), ("other", "p0"), (None, "p1"), ("small", None)]
    found = {r[:2]: r[2:] for r in map(tuple, orders.bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect())}
    assert len(found) == 60 * 59
    assert found["p0", "p1"] == (2, 2 / 3, 2 * 3 / (3 * 2)) and found["p1", "p0"] == (2, 1.0, 1.0)
    assert found["p5", "p6"] == (1, 1.0, 3.0)


def test_later_purchases_change_no_recommendation(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in ORDER_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "purchases":
            df = df.where(F.col("order_purchase_timestamp") < F.lit(CUTOFF))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    found = []
    for root in (source, str(tmp_path)):
        past = order_data(spark, root, before=CUTOFF)
        recommended = recommend_from_scores(past, cosine_scores(past.model), 2)
        found.append(sorted((r[0], r[1], round(r[3], 9)) for r in recommended.collect()))
    assert found[0] == found[1] != []


def test_report_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert sorted(map(tuple, column_report(df, "t").collect())) == [("t", "a", 0, 0, 0, None), ("t", "b", 0, 0, 0, None)]
