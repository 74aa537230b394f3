"""Database tables read over JDBC with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    fetch_size: int = 1000,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a whole table. Timestamps without a zone stay without one.

    Parallel reads: give a numeric, date or timestamp ``partition_column`` with
    bounds and ``num_partitions`` (range splits), or ``predicates``, one WHERE
    clause per partition (for text keys, e.g. hash buckets). With neither, the
    table is read by one task.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    props.setdefault("preferTimestampNTZ", "true")
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def hash_predicates(column: str, buckets: int) -> list[str]:
    """WHERE clauses that put each row into one of ``buckets`` parts by a text key (PostgreSQL ``hashtext``).

    Rows without a key are in the first part.
    """
    # A bigint, since the absolute value of the least integer is none.
    bucket = f"coalesce(abs(hashtext({column}::text)::bigint) % {buckets}, 0)"
    return [f"{bucket} = {i}" for i in range(buckets)]


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write a frame to a database table over JDBC."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
