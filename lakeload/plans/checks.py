"""Data-quality jobs over the raw operational tables and their neighbours.

Each job is a function of ``(spark, root)``, where ``root`` is the folder that
holds the raw tables, and returns its report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.functions import rules as R
from lakeload.functions.time import seconds_between
from lakeload.operators import counts, keys, quality
from lakeload.session import read_table, read_tables, run_dir
from lakeload.sources import files


def _operational(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, retail.OPERATIONAL)


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every mandatory column of the four operational tables."""
    t = _operational(spark, root)
    return counts.union_reports(
        counts.labelled(quality.null_counts(t[name], retail.MANDATORY[name]), table_name=name) for name in retail.OPERATIONAL
    )


def allowed_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside the allowed code sets, with the distinct bad values."""
    by_table: dict[str, list] = {}
    for table, column, values in retail.ALLOWED_VALUES:
        by_table.setdefault(table, []).append((column, values))
    return counts.union_reports(
        counts.labelled(quality.allowed_values_report(read_table(spark, root, table), specs), table_name=table)
        for table, specs in by_table.items()
    )


def lower_bound_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the lower bounds on money columns and line quantities."""
    by_table: dict[str, list] = {}
    for table, column, op, bound in retail.LOWER_BOUNDS:
        by_table.setdefault(table, []).append((column, op, bound))
    return counts.union_reports(
        counts.labelled(quality.lower_bound_report(read_table(spark, root, table), specs), table_name=table)
        for table, specs in by_table.items()
    )


def constant_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose currency code is not the home currency, per table."""
    return counts.union_reports(
        counts.labelled(
            quality.fixed_value_report(read_table(spark, root, table), "currency_code", retail.HOME_CURRENCY),
            table_name=table,
        )
        for table in retail.CURRENCY_TABLES
    )


def column_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose last update time is earlier than the order time."""
    orders = read_table(spark, root, "retail_orders")
    return orders.where(F.col("updated_at") < F.col("order_ts")).select(
        "order_id",
        "order_ts",
        "updated_at",
        seconds_between(F.col("updated_at"), F.col("order_ts")).alias("lag_seconds"),
    )


def email_check(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows whose email has no @ or starts with @."""
    customers = read_table(spark, root, "customers")
    return customers.where(R.email_at("email").failed).select("customer_id", "email")


def width_check(spark: SparkSession, root: str) -> DataFrame:
    """Longest text and over-width rows for every declared text column."""
    return counts.union_reports(
        counts.labelled(quality.width_report(read_table(spark, root, table), retail.WIDTHS[table]), table_name=table).select(
            "table_name", "column_name", "width", "max_length", "failure_count"
        )
        for table in retail.OPERATIONAL
    )


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated primary keys of each operational table, and exact copies."""
    frames = []
    for table in retail.OPERATIONAL:
        key = retail.PRIMARY_KEYS[table]
        profile = keys.key_profile(read_table(spark, root, table), key)
        frames.append(
            counts.labelled(profile, table_name=table, key_column=key).withColumn(
                "passed", (F.col("null_keys") == 0) & (F.col("duplicated_keys") == 0)
            )
        )
    return counts.union_reports(frames)


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Child rows the three declared foreign keys would reject (a null reference is accepted)."""
    t = _operational(spark, root)
    frames = []
    for ref in retail.REFERENCES:
        child = t[ref.child]
        first = child.columns[0]
        rejected = keys.rejected_rows(child, ref.child_column, t[ref.parent], ref.parent_column)
        frames.append(
            rejected.select(
                F.lit(ref.relation).alias("relation"),
                F.col(first).cast("string").alias("child_key"),
                F.col(ref.child_column).cast("string").alias("reference"),
            )
        )
    return counts.union_reports(frames)


def audit_operational_source(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four operational tables and orphan counts of their references, sorted."""
    t = _operational(spark, root)
    counted = counts.row_counts(t).select(F.lit("count").alias("report"), F.col("table_name").alias("name"), F.col("row_count").alias("value"))
    orphans = counts.union_reports(
        counts.labelled(
            keys.orphan_count(t[ref.child], ref.child_column, t[ref.parent], ref.parent_column),
            report="orphan",
            name=ref.orphan_name,
        )
        for ref in retail.REFERENCES
    )
    return counted.unionByName(orphans).orderBy("report", "name")


def cross_source_key_check(spark: SparkSession, root: str) -> DataFrame:
    """References the database never enforced, with failing rows and distinct missing values."""
    names = {r.child for r in retail.CROSS_SOURCE_REFERENCES} | {r.parent for r in retail.CROSS_SOURCE_REFERENCES}
    t = read_tables(spark, root, sorted(names))
    return counts.union_reports(
        counts.labelled(
            keys.reference_summary(t[r.child], r.child_column, t[r.parent], r.parent_column),
            check_name=r.relation,
        )
        for r in retail.CROSS_SOURCE_REFERENCES
    )


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw table."""
    return counts.row_counts(read_tables(spark, root, retail.RAW_TABLES))


def reconcile_counts(spark: SparkSession, root: str, expected) -> DataFrame:
    """Each raw table's row count against the caller's expected count: ok, mismatch or missing."""
    present = {}
    for name in retail.RAW_TABLES:
        present[name] = read_table(spark, root, name)
    return counts.reconcile_counts(spark, present, expected)


def grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw datasets with a declared grain: non-empty and each grain key once."""
    return counts.union_reports(
        counts.labelled(
            keys.grain_profile(read_table(spark, root, table), grain),
            dataset=table,
            grain=",".join(grain),
        )
        for table, grain in retail.GRAINS
    )


def schema_drift(spark: SparkSession, frames: dict[str, DataFrame], expected: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Compare each table's columns, order and types with its documented schema.

    Reads only schemas (no data); the result has one row per documented table.
    A table absent from ``frames`` reports every documented column missing.
    """
    rows = []
    for table, documented in expected.items():
        df = frames.get(table)
        actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields] if df is not None else []
        want = dict(documented)
        got = dict(actual)
        missing = sorted(n for n in want if n not in got)
        extra = sorted(n for n in got if n not in want)
        changes = sorted(
            f"{n}:{want[n]}->{got[n]}" for n in want if n in got and want[n] != got[n]
        )
        shared_want = [n for n, _ in documented if n in got]
        shared_got = [n for n, _ in actual if n in want]
        rows.append((table, missing, extra, changes, shared_want == shared_got))
    schema = "table_name string, missing_columns array<string>, extra_columns array<string>, type_changes array<string>, order_matches boolean"
    return spark.createDataFrame(rows, schema)


def schema_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Columns, order and types of every raw table against the documented schemas."""
    return schema_drift(spark, read_tables(spark, root, retail.RAW_TABLES), retail.SCHEMAS)


# ----------------------------------------------------------------------------
# The full rule set of the operational tables.


def operational_rules(table: str, df: DataFrame, parents: dict[str, DataFrame], key_rule: bool = True,
                      extra_mandatory=()) -> tuple[DataFrame, list[R.Rule]]:
    """The table with helper flags for its relational rules, and all of its rules.

    Relational rules (primary key, references) are decided by joins on
    pre-aggregated keys and carried as boolean columns; every other rule is a
    pure column expression. ``parents`` maps a parent table name to the rows
    references are checked against. ``key_rule=False`` leaves out the
    primary-key rule (for change feeds, where a key repeats by design).
    """
    rules: list[R.Rule] = [R.not_null(c) for c in list(extra_mandatory) + retail.MANDATORY[table]]
    rules += [R.allowed(c, v) for t, c, v in retail.ALLOWED_VALUES if t == table]
    rules += [R.lower_bound(c, op, b) for t, c, op, b in retail.LOWER_BOUNDS if t == table]
    if table in retail.CURRENCY_TABLES:
        rules.append(R.fixed_text("currency_code", retail.HOME_CURRENCY, "currency_code_pkr"))
    rules += [R.not_before(a, b) for a, b in retail.COLUMN_ORDER.get(table, [])]
    if table in retail.EMAIL_COLUMNS:
        rules.append(R.email_at(retail.EMAIL_COLUMNS[table]))
    rules += [R.width(c, n) for c, n in retail.WIDTHS[table]]

    original = df.columns
    flagged = df
    extra = []
    if key_rule:
        key = retail.PRIMARY_KEYS[table]
        flagged = keys.flag_repeated_key(df, key, "__pk_failed")
        rules.append(R.flag("__pk_failed", "primary_key"))
        extra.append("__pk_failed")
    for ref in retail.REFERENCES:
        if ref.child == table:
            flag = f"__ref_{ref.child_column}"
            flagged = keys.flag_missing_reference(flagged, ref.child_column, parents[ref.parent], ref.parent_column, flag)
            rules.append(R.flag(flag, f"{ref.child_column}_reference"))
            extra.append(flag)
    return flagged.select(*original, *extra), rules


def operational_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure count of every declared rule of the four operational tables, zeros included."""
    t = _operational(spark, root)
    frames = []
    for table in retail.OPERATIONAL:
        flagged, rules = operational_rules(table, t[table], t)
        frames.append(counts.labelled(quality.rule_counts(flagged, rules), table_name=table))
    return counts.union_reports(frames)


def rule_violations(spark: SparkSession, tables: dict[str, DataFrame], quarantine_root: str | None) -> DataFrame:
    """Every operational row breaking a rule, as ``(table_name, row_key, failed_rules)``.

    When ``quarantine_root`` is given, the failing rows of each table are also
    written there with all their columns and the rules they break.
    """
    frames = []
    for table in retail.OPERATIONAL:
        flagged, rules = operational_rules(table, tables[table], tables)
        original = tables[table].columns
        failing = quality.violations(flagged, rules).select(*original, "failed_rules")
        if quarantine_root:
            files.write_table(failing, f"{quarantine_root}/{table}")
            failing = files.read_snapshot(spark, f"{quarantine_root}/{table}")
        frames.append(
            failing.select(
                F.lit(table).alias("table_name"),
                F.col(original[0]).cast("string").alias("row_key"),
                "failed_rules",
            )
        )
    return counts.union_reports(frames)


def rule_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every operational row that breaks a rule, listing the rules it breaks."""
    return rule_violations(spark, _operational(spark, root), run_dir(spark, "quarantine"))
