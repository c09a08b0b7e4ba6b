"""Physical plan shapes the jobs rely on for scale."""

import os
import re

import pytest

from shoplens.operators.clusters import cluster_cosine
from shoplens.operators.interactions import interactions_from_tables
from shoplens.plans import clusters, core, recommendations, sales
from shoplens.plans.clusters import ClusterData, cluster_data
from shoplens.plans.context import order_data
from shoplens.sources import Tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job", [recommendations.recommend_top_k_cosine, recommendations.user_cosine_similarity, core.imputed_rating_matrix]
)
def test_no_cartesian_or_nested_loop_join(spark, folder, job):
    plan = physical(job(spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_top_k_uses_window_group_limit(spark, folder):
    assert "WindowGroupLimit" in physical(recommendations.recommend_top_k_cosine(spark, folder))


def test_year_job_prunes_partitions(spark, folder):
    plan = physical(core.interactions_for_year(spark, folder, 2017))
    assert "PartitionFilters: [isnotnull(purchase_year" in plan
    assert "(purchase_year" in plan and "= 2017)" in plan


def test_lines_and_reviews_are_shuffled_once(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(interactions_from_tables(Tables(spark, folder)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 5


def test_cluster_cells_stay_with_their_target(spark, folder):
    plan = physical(cluster_cosine(cluster_data(order_data(spark, folder)).cells))
    assert re.search(r"hashpartitioning\(target#\w+, \d", plan)
    assert not re.search(r"hashpartitioning\(target#\w+, [a-z]", plan)


def test_many_member_cells_give_the_same_cluster_cells(spark, folder, monkeypatch):
    data = order_data(spark, folder, item_number=40, user_number=60)
    columns = ["target", "member", "item", "rating", "similarity"]
    few = ClusterData(data).weighted_cells.select(*columns)
    want = {tuple(r[:4]): r.similarity for r in few.collect()}
    monkeypatch.setattr(clusters, "small_enough", lambda df, rows: False)
    many = ClusterData(data).weighted_cells.select(*columns)
    assert want and {tuple(r[:4]): r.similarity for r in many.collect()} == pytest.approx(want, abs=1e-9)


def test_the_draw_of_offers_reads_stored_offers(spark, folder):
    plan = sales.accepted_offers_sample(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan  # else the recommender runs again for each reading


def test_jobs_share_stored_tables_on_any_storage(spark, folder):
    assert order_data(spark, f"file:{folder}") is order_data(spark, f"file:{folder}")


def test_limits_are_parameters(spark, folder):
    rows = core.top_filter_interactions(spark, folder, item_number=7, user_number=5)
    assert rows.select("product_id").distinct().count() <= 7
    assert rows.select("customer_unique_id").distinct().count() == 5
    users = core.user_index(spark, folder, item_number=7, user_number=5)
    assert 0 < users.count() <= 5
