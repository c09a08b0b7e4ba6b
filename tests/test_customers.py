"""Order statistics, free places, offers and forecasts on small made-up rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from shoplens.operators.forecast import forecast, forecast_errors
from shoplens.operators.indexing import medians, values_at
from shoplens.plans.forecast import sales_forecast, sales_forecast_errors


def test_medians_of_a_large_and_small_groups(spark):
    draw = random.Random(1)
    groups = {"large": [draw.randint(0, 40) for _ in range(2001)], "even": [4, 1, 9, 2], "one": [7], "equal": [3] * 50}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    assert {r.g: r.m for r in medians(df, ["g"], "v", "m").collect()} == {g: statistics.median(v) for g, v in groups.items()}
    ends = values_at(df, ["g"], "v", lambda n: F.array(F.lit(1), n)).groupBy("g").agg(F.min("v"), F.max("v")).collect()
    assert {r[0]: r[1:] for r in ends} == {g: (min(v), max(v)) for g, v in groups.items()}


def test_a_straight_line_goes_on(spark):
    rows = [(c, m, share * (100.0 + 10 * m)) for c, share in (("a", 0.75), ("b", 0.25)) for m in range(20)] + [("gone", -30, 5.0)]
    monthly = spark.createDataFrame(rows, "product_category_name string, month int, revenue double")
    found = {(r[0], r[1]): r.revenue for r in forecast(monthly, 19).collect()}
    expected = {(c, m): share * (100 + 10 * m) for c, share in (("a", 0.75), ("b", 0.25), ("gone", 0)) for m in (20, 21, 22)}
    assert found == pytest.approx(expected)
    errors = forecast_errors(monthly, 19).first()
    assert errors.model_error == pytest.approx(0, abs=1e-9) and errors.repeat_error > 1


def test_forecast_of_one_month_and_of_none(spark):
    monthly = spark.createDataFrame([("a", 5, 8.0)], "product_category_name string, month int, revenue double")
    assert [r.revenue for r in forecast(monthly, 5).collect()] == [8.0] * 3
    assert forecast(monthly.where("month > 5"), 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_a_month(spark, data_dir, folder):
    errors = sales_forecast_errors(spark, f"{data_dir}/{folder}").first()
    assert errors.model_error <= errors.repeat_error


def test_three_months_for_each_category(spark, data_dir):
    rows = sales_forecast(spark, f"{data_dir}/odd").collect()
    assert {(r.year, r.month) for r in rows} == {(2018, 11), (2018, 12), (2019, 1)} and all(r.revenue >= 0 for r in rows)
    assert len(rows) == 3 * len({r.product_category_name for r in rows})
