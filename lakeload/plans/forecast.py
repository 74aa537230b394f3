"""Forecast daily store sales from earlier sales, the calendar and the weather.

A store's sales of a day are its average times a factor that all stores share and
that depends on the weekday and the weather. The factor is a linear model, fitted
with Spark ML on the learning days, in which a store weighs as much as it sells.
The model and the averages are stored, so later days can be forecast without the
orders they were learned from.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.gold import MONEY_TOTAL, daily_store_sales
from lakeload.plans.landing import silver_weather
from lakeload.session import read_table, run_dir
from lakeload.sources import files

LEARN_FROM, LEARN_TO = _dt.date(2026, 6, 1), _dt.date(2026, 8, 17)
FORECAST_FROM, FORECAST_TO = _dt.date(2026, 8, 18), _dt.date(2026, 8, 31)
MEASURES = ("temperature_c", "rainfall_mm", "humidity_pct")
WEEKDAYS = range(2, 8)
#: A day's sales are forecast at no more than so many times the store's average.
MOST = 3.0


def store_days(stores: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Each row of ``stores`` with each day from ``start`` to ``end``."""
    days = F.sequence(F.lit(start), F.lit(end))
    return stores.select("store_id", F.explode(days).alias("sales_date"))


def with_sales(days: DataFrame, orders: DataFrame) -> DataFrame:
    """``days`` with the completed ``actual_sales`` of each, 0 without an order."""
    sales = daily_store_sales(orders).select("store_id", F.col("order_date").alias("sales_date"), "gross_sales")
    actual = F.coalesce("gross_sales", F.lit(0)).cast(MONEY_TOTAL).alias("actual_sales")
    return days.join(sales, ["store_id", "sales_date"], "left").select("store_id", "sales_date", actual)


def with_features(days: DataFrame, weather: DataFrame) -> DataFrame:
    """``days`` with numbers for the weekday and the weather; an unknown measure is 0 and marked as missing."""
    measured = weather.select("store_id", F.col("observed_date").alias("sales_date"), *MEASURES)
    joined = days.join(measured, ["store_id", "sales_date"], "left")
    weekday = {f"is_day_{d}": (F.dayofweek("sales_date") == d).cast("double") for d in WEEKDAYS}
    missing = {f"no_{m}": F.col(m).isNull().cast("double") for m in MEASURES}
    return joined.withColumns(weekday | missing).fillna(0.0, list(MEASURES)).withColumns({m: F.col(m).cast("double") for m in MEASURES})


def learn(days: DataFrame, weather: DataFrame, folder: str) -> None:
    """Fit the model on ``days`` with their ``actual_sales``, and store it with the stores' averages in ``folder``."""
    files.snapshot_write(days.groupBy("store_id").agg(F.avg("actual_sales").cast("double").alias("average")), f"{folder}/averages")
    averages = files.read_snapshot(days.sparkSession, f"{folder}/averages").where("average > 0")
    examples = with_features(days, weather).join(averages, "store_id").withColumn("factor", F.col("actual_sales").cast("double") / F.col("average"))
    inputs = [*(f"is_day_{d}" for d in WEEKDAYS), *MEASURES, *(f"no_{m}" for m in MEASURES)]
    regression = LinearRegression(labelCol="factor", predictionCol="predicted", weightCol="average", regParam=0.05)
    if examples.isEmpty():
        # Without a sale to learn from, every forecast is the average.
        return
    Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), regression]).fit(examples).write().save(f"{folder}/model")


def forecast(days: DataFrame, weather: DataFrame, folder: str) -> DataFrame:
    """``days`` with ``forecast_sales``, by the model stored in ``folder``; 0 for stores that it does not know."""
    spark = days.sparkSession
    known = days.join(files.read_snapshot(spark, f"{folder}/averages"), "store_id", "left")
    featured = with_features(known, weather)
    if files.path_exists(spark, f"{folder}/model"):
        featured = PipelineModel.load(f"{folder}/model").transform(featured)
    else:
        featured = featured.withColumn("predicted", F.lit(1.0))
    factor = F.least(F.greatest("predicted", F.lit(0.0)), F.lit(MOST))
    return featured.select(*days.columns, (F.coalesce("average", F.lit(0.0)) * factor).alias("forecast_sales"))


def store_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store's sales of the last two weeks of August, as they were and as forecast from the days before."""
    stores, orders, weather = read_table(spark, root, "stores"), read_table(spark, root, "retail_orders"), silver_weather(spark, root)
    folder = run_dir(spark, "sales_forecast")
    learn(with_sales(store_days(stores, LEARN_FROM, LEARN_TO), orders.where(F.to_date("order_ts") <= F.lit(LEARN_TO))), weather, folder)
    return forecast(with_sales(store_days(stores, FORECAST_FROM, FORECAST_TO), orders), weather, folder)
