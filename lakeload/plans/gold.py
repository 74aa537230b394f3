"""Reporting tables: daily store sales, product sales, customer summaries, sales beside weather.

Every report is a grouped aggregate with map-side partial aggregation, so hot
stores, products and customers are combined inside each task before the
shuffle. Joins meet only pre-aggregated or distinct keys where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.typing import convert
from lakeload.plans import landing
from lakeload.session import read_table, run_dir

MONEY_TOTAL = "decimal(24,2)"


def _completed():
    return F.col("status") == F.lit("completed")


def _sum_or_zero(c, when=None):
    value = F.when(when, c) if when is not None else c
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_TOTAL)


def daily_store_sales(orders: DataFrame) -> DataFrame:
    """Per store and order day: orders, completed orders, completed gross sales and discounts."""
    return orders.groupBy("store_id", F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_completed()).alias("completed_orders"),
        _sum_or_zero(F.col("total_amount"), _completed()).alias("gross_sales"),
        _sum_or_zero(F.col("discount_amount"), _completed()).alias("discounts"),
    )


def gold_daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily order counts and completed sales per store."""
    return daily_store_sales(read_table(spark, root, "retail_orders"))


def product_daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and order day: joined lines, units and line revenue.

    Lines are first combined per (order, product) inside each task, then meet
    the orders' (order_id, day) on the unique order key.
    """
    per_order = items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum("quantity").alias("__units"),
        F.sum("line_total").alias("__revenue"),
    )
    days = orders.select("order_id", F.to_date("order_ts").alias("order_date"))
    joined = per_order.join(days, "order_id", "inner")
    return joined.groupBy("product_id", "order_date").agg(
        F.sum("__lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("__units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("__revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
    )


def gold_product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily units and line revenue per product, from order lines joined to their orders."""
    return product_daily_sales(read_table(spark, root, "order_items"), read_table(spark, root, "retail_orders"))


def customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per ordering customer: known flag, orders, first and last order time, completed spend."""
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        _sum_or_zero(F.col("total_amount"), _completed()).alias("completed_spend"),
    )
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    return per_customer.join(known, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "orders",
        "first_order_ts",
        "last_order_ts",
        "completed_spend",
    )


def gold_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's order count, first and last order time and completed spend."""
    return customer_summary(read_table(spark, root, "retail_orders"), read_table(spark, root, "customers"))


def store_weather_sales(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily store sales beside the same day's clean weather observation (null when none)."""
    w = weather.select(
        "store_id",
        F.col("observed_date").alias("order_date"),
        "temperature_c",
        "rainfall_mm",
        "humidity_pct",
        "weather_code",
    )
    return sales.where(F.col("store_id").isNotNull()).select("store_id", "order_date", "completed_orders", "gross_sales").join(
        w, ["store_id", "order_date"], "left"
    )


def gold_store_weather_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each store's daily completed sales beside that day's clean weather."""
    out = run_dir(spark, "store_weather_sales")
    landed = landing.land_weather(spark, root, f"{out}/landing")
    clean = landing.latest_observations(landed, read_table(spark, root, "weather_responses"))
    return store_weather_sales(daily_store_sales(read_table(spark, root, "retail_orders")), clean)


def promotion_daily_sales(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion and order day: orders, completed orders and sales, and whether the promotion is
    known and the day falls inside its (typed) start and end dates.

    ``in_window`` is null when the promotion is unknown or a date does not convert.
    """
    sales = orders.where(F.col("promo_id").isNotNull()).groupBy("promo_id", F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_completed()).alias("completed_orders"),
        _sum_or_zero(F.col("total_amount"), _completed()).alias("gross_sales"),
        _sum_or_zero(F.col("discount_amount"), _completed()).alias("discounts"),
    )
    start, _ = convert(F.col("start_date"), "date")
    end, _ = convert(F.col("end_date"), "date")
    promos = promotions.where(F.col("promo_id").isNotNull()).select(
        "promo_id", F.lit(True).alias("__known"), start.alias("__start"), end.alias("__end")
    )
    joined = sales.join(promos, "promo_id", "left")
    return joined.select(
        "promo_id",
        "order_date",
        "orders",
        "completed_orders",
        "gross_sales",
        "discounts",
        F.coalesce(F.col("__known"), F.lit(False)).alias("known_promo"),
        ((F.col("order_date") >= F.col("__start")) & (F.col("order_date") <= F.col("__end"))).alias("in_window"),
    )


def gold_promotion_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per promotion, with whether the promotion is known and running that day."""
    return promotion_daily_sales(read_table(spark, root, "retail_orders"), read_table(spark, root, "promotions"))
