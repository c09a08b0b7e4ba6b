"""Laws of the jobs whose exact output depends on a draw, an estimate or a choice."""

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import sales as sl
from shoplens.plans import clusters, core, explore, sales
from shoplens.plans.context import OrderData


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_offer_draw_takes_the_quota_of_each_month(spark, folder):
    data = OrderData(spark, folder)
    offers = sales._offers(data)
    n = {(r["year"], r["month"]): r["n"] for r in offers.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    acc = sl.accepted_offers(offers, 10, 7)
    got = {(r["year"], r["month"]): r["k"] for r in acc.groupBy("year", "month").agg(F.count(F.lit(1)).alias("k")).collect()}
    for key, count in n.items():
        assert got.get(key, 0) == want_quota(count, 10)
    assert acc.join(offers, ["year", "month", "customer_unique_id", "product_id", "offer_price"], "left_anti").count() == 0
    again = sl.accepted_offers(offers, 10, 7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, acc.collect()))


def test_offer_draw_is_the_start_of_a_hash_order(spark):
    """Months of made-up offers, one without an accepted offer; the draw must equal sorting each month."""
    months = {1: 700, 2: 3, 3: 5}
    rows = [(2017, m, f"c{i % 90}", f"p{i}", float(i)) for m, n in months.items() for i in range(n)]
    df = spark.createDataFrame(rows, "year int, month int, customer_unique_id string, product_id string, offer_price double")
    drawn = df.withColumn("h", F.xxhash64(F.lit(3), "customer_unique_id", "product_id")).collect()
    want = set()
    for m, n in months.items():
        order = sorted((r for r in drawn if r["month"] == m), key=lambda r: (r.h, r.customer_unique_id, r.product_id))
        want |= {tuple(r)[:5] for r in order[: want_quota(n, 10)]}
    assert set(map(tuple, sl.accepted_offers(df, 10, 3).collect())) == want


def want_quota(count, pct):
    if 0 < count < 5 and pct <= 10:
        return 1
    return int((Decimal(count) * pct / 100).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def test_half_even_quota(spark):
    def quota(n, pct):
        return spark.range(1).select(sl.quota(F.lit(n).cast("long"), F.lit(pct)).alias("q")).first()["q"]

    assert [quota(5, 10), quota(15, 10), quota(4, 10), quota(25, 10), quota(0, 10)] == [0, 2, 1, 2, 0]


def test_expected_uplift_at_full_acceptance_is_all_offers(spark, folder):
    data = OrderData(spark, folder)
    offers = sales._offers(data)
    total = {(r["year"], r["month"]): r["v"] for r in offers.groupBy("year", "month").agg(F.sum("offer_price").alias("v")).collect()}
    exp = sales.expected_uplift_by_percentage(spark, folder).where(F.col("pct") == 100).collect()
    for r in exp:
        assert r["expected_amount"] == pytest.approx(total.get((r["year"], r["month"]), 0.0))


def test_uplift_report_and_monthly_uplift_agree(spark, folder):
    up = {(r["year"], r["month"]): r for r in sales.monthly_uplift(spark, folder).collect()}
    rev = {(r["year"], r["month"]): r["revenue"] for r in sales.monthly_revenue(spark, folder).collect()}
    assert set(up) == set(rev)
    for key, r in up.items():
        assert r["revenue"] == pytest.approx(rev[key])
        assert r["new_revenue"] >= r["revenue"]


def test_fallback_modes_and_hits(spark, folder):
    fb = clusters.recommend_with_fallback(spark, folder)
    modes = fb.groupBy("customer_unique_id").agg(F.countDistinct("mode").alias("m"))
    assert modes.where(F.col("m") > 1).count() == 0
    hits = clusters.category_hits_per_user(spark, folder).collect()
    users = core.user_index(spark, folder).count()
    assert len(hits) == users
    for r in hits:
        assert 0 <= r["plain_hits"] <= r["plain_recs"] <= 2
        assert 0 <= r["cluster_hits"] <= r["cluster_recs"] <= 2


def test_approximate_counts_within_five_percent(spark, folder):
    approx = {(r["year"], r["month"]): r for r in explore.approx_distinct_counts(spark, folder).collect()}
    i = OrderData(spark, folder).interactions
    exact = i.agg(F.countDistinct("customer_unique_id").alias("u"), F.countDistinct("product_id").alias("p")).first()
    total = approx[(0, 0)]
    assert abs(total["users"] - exact["u"]) <= 0.05 * exact["u"]
    assert abs(total["items"] - exact["p"]) <= 0.05 * exact["p"]
    assert all(r["users"] <= r["rows"] and r["items"] <= r["rows"] for r in approx.values())
