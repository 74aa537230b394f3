"""Customer identity: ids that share an email or a phone form one identity cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import strip
from lakeload.operators.graph import connected_components
from lakeload.session import read_table


def identity_clusters(customers: DataFrame) -> DataFrame:
    """``(customer_id, cluster_id, cluster_size)`` over the transitive email/phone links.

    Emails match after trimming surrounding white space and lower-casing
    (empty ones never match); phones match exactly when non-null.
    """
    ids = customers.where(F.col("customer_id").isNotNull())
    email = F.lower(strip(F.col("email")))
    by_email = ids.where(email.isNotNull() & (email != F.lit(""))).select(
        F.col("customer_id").alias("node"), F.concat(F.lit("email:"), email).alias("attr")
    )
    by_phone = ids.where(F.col("phone").isNotNull()).select(
        F.col("customer_id").alias("node"), F.concat(F.lit("phone:"), F.col("phone")).alias("attr")
    )
    nodes = ids.select(F.col("customer_id").alias("node"))
    comp = connected_components(nodes, by_email.unionByName(by_phone))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Identity clusters of customer ids linked by shared emails or phones."""
    return identity_clusters(read_table(spark, root, "customers"))
