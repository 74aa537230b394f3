"""Approximate profiles: distinct counts and quantiles within a stated error.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are merged from partial aggregates, so memory per group is fixed whatever the
group's size and hot groups cost no more than others. Where groups are many
and small (distinct customers per store-day), exact two-level counting is
cheaper than a sketch per group and is used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import read_table

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% bound
# sits five deviations out.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 100_000


def distinct_per_group(df: DataFrame, keys, column: str, method: str = "exact", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: exact rows and the distinct non-null values of ``column`` (``rows``, ``estimate``).

    ``method="exact"`` counts in two partial aggregates: first the distinct
    (group, value) pairs, then the pairs per group. It shuffles at most one row
    per distinct pair, needs no per-group sketch memory and a hot group is
    combined inside each task, so it is the right choice for many small
    groups (such as store-days). ``method="sketch"`` keeps one HyperLogLog++
    sketch per group (a fixed buffer of about 13 KB at 1% error), which pays
    off for few groups with very many distinct values.
    """
    named = df.select(*keys, F.col(column).alias("__v"))
    key_names = named.columns[:-1]
    if method == "sketch":
        return named.groupBy(*key_names).agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("__v", rsd).cast("double").alias("estimate"),
        )
    pairs = named.groupBy(*key_names, "__v").agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy(*key_names).agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count("__v").cast("double").alias("estimate"),
    )


def approx_daily_distinct_customers(spark: SparkSession, root: str, method: str = "exact") -> DataFrame:
    """Distinct ordering customers per store and day (exact by default, so within any stated error; see :func:`distinct_per_group`)."""
    orders = read_table(spark, root, "retail_orders")
    out = distinct_per_group(orders, ["store_id", F.to_date("order_ts").alias("order_date")], "customer_id", method)
    return out.select("store_id", "order_date", F.col("rows").alias("orders"), F.col("estimate").alias("customers_estimate"))


def approx_quantiles_per_group(df: DataFrame, keys, column: str, quantiles, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group with a non-null ``column``: its count and approximate quantiles (values from the data)."""
    q = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx(column, list(quantiles), accuracy).alias("__q"),
    )
    return q.select(*keys, "count", *[F.col("__q")[i].cast("double").alias(f"q{i}") for i in range(len(quantiles))])


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order totals per store."""
    orders = read_table(spark, root, "retail_orders")
    q = approx_quantiles_per_group(orders, ["store_id"], "total_amount", [0.5, 0.9, 0.99])
    return q.select(
        "store_id",
        F.col("count").alias("orders_with_total"),
        F.col("q0").alias("p50"),
        F.col("q1").alias("p90"),
        F.col("q2").alias("p99"),
    )


def column_profile(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column: exact rows and nulls, estimated distinct non-null values.

    The table is read once and stacked into ``(column, hash of value)`` rows
    (nulls kept as null), then grouped by column: each group merges one
    distinct-count sketch from partial aggregates. A single ungrouped
    aggregate holding one large sketch per column is much slower, as every
    input row would touch every column's sketch buffer. Values are compared
    through a 64-bit hash, whose collisions are negligible next to the
    sketch error.
    """
    spark = df.sparkSession
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("__i"),
                        F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.xxhash64(F.col(c))).alias("__h"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )
    per_column = stacked.groupBy("__i").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__h").isNull()).alias("nulls"),
        F.approx_count_distinct("__h", rsd).cast("double").alias("distinct_estimate"),
    )
    names = spark.createDataFrame(list(enumerate(df.columns)), "__i int, column_name string")
    joined = names.join(per_column, "__i", "left")
    return joined.orderBy("__i").select(
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate"),
    )


def column_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and estimated distinct counts of every column of the largest tables."""
    frames = []
    for table in ("retail_orders", "order_items", "stream_events"):
        frames.append(column_profile(read_table(spark, root, table)).select(F.lit(table).alias("table_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
