"""Row counts, reconciliation with expected counts, and labelled report unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_reports(frames) -> DataFrame:
    """Stack report frames by column name, keeping duplicates."""
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b), frames)


def labelled(df: DataFrame, **labels) -> DataFrame:
    """Prefix a report with constant label columns."""
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], "*")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table; an empty table counts 0."""
    return union_reports(
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    )


def expected_frame(spark: SparkSession, expected) -> DataFrame:
    """Expected counts as ``(table_name, expected)`` from pairs or a mapping."""
    if isinstance(expected, DataFrame):
        return expected.select("table_name", F.col("expected").cast("bigint"))
    pairs = list(expected.items()) if isinstance(expected, dict) else list(expected)
    return spark.createDataFrame([(str(n), int(c)) for n, c in pairs], "table_name string, expected bigint")


def reconcile_counts(spark: SparkSession, tables: dict[str, DataFrame], expected) -> DataFrame:
    """``(table_name, expected, actual, status)`` per expected entry.

    ``status`` is ``ok`` when the counts agree, ``mismatch`` when they differ and
    ``missing`` when the table does not exist. Tables not expected are ignored
    and not scanned (the expected names are a short list read on the driver).
    """
    want = expected_frame(spark, expected)
    wanted = {r["table_name"] for r in want.select("table_name").collect()}
    present = {name: df for name, df in tables.items() if name in wanted}
    actual = row_counts(present).withColumnRenamed("row_count", "actual") if present else None
    if actual is None:
        joined = want.withColumn("actual", F.lit(None).cast("bigint"))
    else:
        joined = want.join(actual, "table_name", "left")
    return joined.select(
        "table_name",
        "expected",
        "actual",
        F.when(F.col("actual").isNull(), "missing")
        .when(F.col("actual") == F.col("expected"), "ok")
        .otherwise("mismatch")
        .alias("status"),
    )
