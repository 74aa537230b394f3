"""Approximate jobs stay within their stated error of the exact answers."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from lakeload.plans import profiles
from lakeload.session import read_table


def roots():
    return [data_dir("0.01"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")]


@pytest.mark.parametrize("method", ["exact", "sketch"])
@pytest.mark.parametrize("root", roots())
def test_daily_distinct_customers_within_5_percent(spark, root, method):
    got = profiles.approx_daily_distinct_customers(spark, root, method)
    orders = read_table(spark, root, "retail_orders")
    exact = orders.groupBy("store_id", F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("exact_orders"), F.count_distinct("customer_id").alias("exact")
    )
    joined = got.join(exact, [got.store_id.eqNullSafe(exact.store_id), got.order_date.eqNullSafe(exact.order_date)], "full")
    bad = joined.where(
        F.col("orders").isNull() | F.col("exact").isNull() | (F.col("orders") != F.col("exact_orders"))
        | (F.abs(F.col("customers_estimate") - F.col("exact")) > 0.05 * F.col("exact"))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("root", roots())
def test_order_value_quantiles_within_1_percent(spark, root):
    got = {r["store_id"]: r for r in profiles.approx_order_value_quantiles(spark, root).collect()}
    orders = read_table(spark, root, "retail_orders").where(F.col("total_amount").isNotNull())
    w = Window.partitionBy("store_id").orderBy("total_amount")
    ranked = orders.select("store_id", F.col("total_amount").cast("double").alias("v"), F.row_number().over(w).alias("i"), F.count(F.lit(1)).over(Window.partitionBy("store_id")).alias("n"))
    exact = {}
    for r in ranked.collect():
        exact.setdefault(r["store_id"], []).append((r["i"], r["v"], r["n"]))
    import math

    assert set(got) == set(exact)
    for store, rows in exact.items():
        rows.sort()
        n = rows[0][2]
        assert got[store]["orders_with_total"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = rows[max(1, math.ceil(q * n)) - 1][1]
            assert abs(got[store][col] - want) <= 0.01 * abs(want)


@pytest.mark.parametrize("root", roots())
def test_column_profile_within_5_percent(spark, root):
    got = profiles.column_profile_approx(spark, root).collect()
    for table in ("retail_orders", "order_items", "stream_events"):
        df = read_table(spark, root, table)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns], *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in df.columns], F.count(F.lit(1)).alias("__rows")).collect()[0]
        rows = {r["column_name"]: r for r in got if r["table_name"] == table}
        assert list(rows) == df.columns
        for c in df.columns:
            assert rows[c]["rows"] == exact["__rows"] and rows[c]["nulls"] == exact[f"n_{c}"]
            assert abs(rows[c]["distinct_estimate"] - exact[c]) <= 0.05 * exact[c]
