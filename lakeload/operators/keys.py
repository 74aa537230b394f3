"""Key checks: uniqueness, grains, references and orphans.

Keys are always pre-aggregated before they meet another table: a child table is
reduced to its distinct key values with a partial aggregate (so a hot key that
holds a third of the rows becomes one row per map task), and only those values
are joined to the parent's distinct keys. Joins of distinct keys carry no skew.

Keys that fail are usually few in a large table. They are found and counted first,
so that the table itself meets them where it is read and is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import row_fingerprint
from lakeload.session import BROADCAST_ROW_LIMIT, shared_dir


def counted(keys: DataFrame) -> DataFrame:
    """``keys``, worked out once and counted: sent to every task if they are few, and joined by a shuffle otherwise.

    Spark guesses the size of a filtered aggregate from that of the whole table.
    """
    shared_dir(keys.sparkSession)
    kept = keys.checkpoint()
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROW_LIMIT else kept


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, null_keys, distinct_keys, duplicated_keys, duplicate_rows, exact_copies.

    Distinct whole rows are counted first, grouped on the key and a 96-bit row
    fingerprint (so the shuffle carries three small columns, not the whole
    row), then rolled up per key; both are partial aggregates, so a heavily
    repeated key costs no more than any other.
    """
    whole = df.select(key, *row_fingerprint(df.columns)).groupBy(key, "__h1", "__h2").agg(F.count(F.lit(1)).alias("__n"))
    per_key = whole.groupBy(key).agg(
        F.sum("__n").alias("__rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
    )
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("__rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(k).alias("distinct_keys"),
        F.count_if(k.isNotNull() & (F.col("__rows") > 1)).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(k.isNotNull() & (F.col("__rows") > 1), F.col("__rows"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        (F.coalesce(F.sum("__rows"), F.lit(0)) - F.coalesce(F.sum("__distinct_rows"), F.lit(0))).cast("bigint").alias("exact_copies"),
    )


def grain_profile(df: DataFrame, keys) -> DataFrame:
    """One row: rows, distinct_keys, duplicate_rows, passed. A null is a key value."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    rows = F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint")
    distinct = F.count(F.lit(1)).cast("bigint")
    return per_key.agg(rows.alias("rows"), distinct.alias("distinct_keys")).select(
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("duplicate_rows"),
        ((F.col("rows") > 0) & (F.col("rows") == F.col("distinct_keys"))).alias("passed"),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null key values that are on two or more rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(key)
    )


def _flag_key(df: DataFrame, key: str, repeated: DataFrame, flag: str) -> DataFrame:
    return df.join(repeated.withColumn(flag, F.lit(True)), key, "left").withColumn(flag, F.col(key).isNull() | F.coalesce(F.col(flag), F.lit(False)))


def flag_repeated_key(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when the row's key is null or on another row too."""
    return _flag_key(df, key, counted(repeated_keys(df, key)), flag)


def collapse_copies(flagged: DataFrame, key: str, flag: str) -> DataFrame:
    """Keep identical rows once; ``flag`` of ``flag_repeated_key`` then tells of keys that are null or have differing rows.

    Only flagged rows can have copies, so the others are not shuffled.
    """
    distinct = flagged.where(flag).drop(flag).distinct()
    return flagged.where(~F.col(flag)).unionByName(_flag_key(distinct, key, repeated_keys(distinct, key), flag))


def child_value_counts(child: DataFrame, column: str) -> DataFrame:
    """``(value, n)``: rows per child value, nulls included as their own value."""
    return child.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def with_parent_match(values: DataFrame, parent: DataFrame, parent_column: str) -> DataFrame:
    """Add ``matched`` to a frame of distinct ``value``s: true when the parent has it."""
    keys = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(keys.withColumn("matched", F.lit(True)), "value", "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False))
    )


def missing_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null child values that no parent row holds (exact comparison)."""
    values = child.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    keys = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(keys, "value", "left_anti")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row ``value``: child rows whose value has no parent; a null value is an orphan."""
    matched = with_parent_match(child_value_counts(child, column), parent, parent_column)
    return matched.agg(F.coalesce(F.sum(F.when(~F.col("matched"), F.col("n"))), F.lit(0)).cast("bigint").alias("value"))


def reference_summary(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child_rows (non-null values), failure_count, missing_values."""
    counts = child_value_counts(child, column).where(F.col("value").isNotNull())
    matched = with_parent_match(counts, parent, parent_column)
    return matched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(~F.col("matched"), F.col("n"))), F.lit(0)).cast("bigint").alias("failure_count"),
        F.count_if(~F.col("matched")).cast("bigint").alias("missing_values"),
    )


def rejected_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows a foreign key would reject: a non-null value with no parent.

    The distinct missing values are usually few, so the children are not shuffled.
    """
    missing = counted(missing_values(child, column, parent, parent_column).withColumnRenamed("value", column))
    return child.join(missing, column, "left_semi")


def flag_missing_reference(child: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Add ``flag``: true when the row's non-null value has no parent.

    Without any parent, all values are missing. They are too many to send to every
    task, and need no join.
    """
    if parent.isEmpty():
        return child.withColumn(flag, F.col(column).isNotNull())
    missing = counted(missing_values(child, column, parent, parent_column).withColumnRenamed("value", column))
    return child.join(missing.withColumn(flag, F.lit(True)), column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
