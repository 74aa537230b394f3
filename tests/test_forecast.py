"""Forecasts beat a store's average where there is a pattern, and never see the days they forecast."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lakeload.plans import forecast
from lakeload.plans.landing import silver_weather
from lakeload.session import read_table


def errors(rows, averages):
    made = sum(abs(float(r.actual_sales) - r.forecast_sales) for r in rows)
    return made, sum(abs(float(r.actual_sales) - averages[r.store_id]) for r in rows)


@pytest.mark.parametrize("folder", ["0.01", "odd"])
def test_close_to_sales_and_blind_to_the_future(spark, folder):
    root = data_dir(folder) if folder != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = forecast.store_sales_forecast(spark, root).collect()
    stores, orders = read_table(spark, root, "stores"), read_table(spark, root, "retail_orders")
    assert len(rows) == 14 * stores.count()
    assert all(r.forecast_sales >= 0 for r in rows)
    days = forecast.with_sales(forecast.store_days(stores, forecast.LEARN_FROM, forecast.LEARN_TO), orders)
    averages = {r[0]: float(r[1]) for r in days.groupBy("store_id").agg(F.avg("actual_sales")).collect()}
    made, by_average = errors(rows, averages)
    assert made <= 1.1 * by_average


def test_later_orders_change_no_forecast(spark, scratch):
    root = data_dir("0.001")
    weather = silver_weather(spark, root)
    stores, orders = read_table(spark, root, "stores"), read_table(spark, root, "retail_orders")
    later = F.to_date("order_ts") > F.lit(forecast.LEARN_TO)
    changed = orders.withColumn("total_amount", F.when(later, F.lit(99)).otherwise(F.col("total_amount")).cast("decimal(14,2)"))
    found = []
    for name, some in (("as_sold", orders), ("changed", changed)):
        learning = forecast.with_sales(forecast.store_days(stores, forecast.LEARN_FROM, forecast.LEARN_TO), some)
        forecast.learn(learning, weather, f"{scratch}/{name}")
        days = forecast.store_days(stores, forecast.FORECAST_FROM, forecast.FORECAST_TO)
        found.append({(r.store_id, r.sales_date): r.forecast_sales for r in forecast.forecast(days, weather, f"{scratch}/{name}").collect()})
    assert found[0] == pytest.approx(found[1])


def test_weekdays_are_learned_and_unknown_stores_get_nothing(spark, scratch):
    days = forecast.store_days(spark.createDataFrame([("a",), ("b",), ("idle",)], "store_id string"), forecast.LEARN_FROM, forecast.LEARN_TO)
    size = F.when(F.col("store_id") == "idle", 0).when(F.col("store_id") == "a", 100).otherwise(1000)
    sold = days.withColumn("actual_sales", (size * F.when(F.dayofweek("sales_date") == 7, 3).otherwise(1)).cast("decimal(24,2)"))
    weather = spark.createDataFrame([], "store_id string, observed_date date, temperature_c double, rainfall_mm double, humidity_pct bigint")
    forecast.learn(sold, weather, f"{scratch}/model")
    ahead = forecast.store_days(spark.createDataFrame([("b",), ("idle",), ("new",)], "store_id string"), forecast.FORECAST_FROM, forecast.FORECAST_TO)
    made = {(r.store_id, r.sales_date.isoweekday()): r.forecast_sales for r in forecast.forecast(ahead, weather, f"{scratch}/model").collect()}
    assert made["b", 6] > 2 * made["b", 5] > 1000
    assert {v for (store, _), v in made.items() if store != "b"} == {0.0}


def test_no_sales_at_all(spark, scratch):
    days = forecast.store_days(spark.createDataFrame([("a",)], "store_id string"), forecast.LEARN_FROM, forecast.LEARN_TO)
    weather = spark.createDataFrame([], "store_id string, observed_date date, temperature_c double, rainfall_mm double, humidity_pct bigint")
    forecast.learn(days.withColumn("actual_sales", F.lit(0).cast("decimal(24,2)")), weather, f"{scratch}/model")
    assert {r.forecast_sales for r in forecast.forecast(days, weather, f"{scratch}/model").collect()} == {0.0}
