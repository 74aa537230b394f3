"""Column and row checks that run in a single scan of a table.

Every report is a DataFrame. Per-table work is one aggregate with map-side
partial aggregation, so a check costs one pass over the data whatever its
number of rules; lists of bad values are made distinct in a distributed
group-by before they are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import rules as R


def _metrics_to_rows(df: DataFrame, rows) -> DataFrame:
    """Aggregate ``df`` once and lay the results out as one row per entry.

    ``rows`` holds, per output row, a pair ``(labels, metrics)``: literal label
    values and aggregate expressions (SQL text or columns). All metrics of all
    rows are evaluated in one global aggregate (one scan, partial aggregation
    on every partition).
    """
    aggs = []
    layout = []
    for i, (labels, metrics) in enumerate(rows):
        fields = [f"{R.literal(k)}, {R.literal(v)}" for k, v in labels.items()]
        for name, expr in metrics.items():
            alias = f"__m{i}_{name}"
            aggs.append((F.expr(expr) if isinstance(expr, str) else expr).alias(alias))
            fields.append(f"{R.literal(name)}, {alias}")
        layout.append(f"named_struct({', '.join(fields)})")
    return df.agg(*aggs).selectExpr(f"inline(array({', '.join(layout)}))")


def null_counts(df: DataFrame, columns) -> DataFrame:
    """``(column_name, failure_count)``: rows with a null in each column."""
    return _metrics_to_rows(df, [({"column_name": c}, {"failure_count": f"count_if({R.ident(c)} IS NULL)"}) for c in columns])


def _bad_value_report(df: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """``(label, failure_count, bad_values)`` for checks given as (label, failure SQL, value column).

    Failing values are tagged in one pass, counted per distinct value with a
    partial aggregate, then gathered per label; labels without failures report 0.
    """
    spark = df.sparkSession
    tagged = ", ".join(
        f"CASE WHEN {failed} THEN named_struct('label', {R.literal(label)}, 'value', CAST({R.ident(value)} AS STRING)) END"
        for label, failed, value in checks
    )
    per_value = (
        df.selectExpr(f"explode(filter(array({tagged}), x -> x IS NOT NULL)) AS f")
        .select("f.label", "f.value")
        .groupBy("label", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_label = per_value.groupBy("label").agg(
        F.sum("n").alias("failure_count"),
        F.array_sort(F.collect_list("value")).alias("bad_values"),
    )
    labels = spark.createDataFrame([(label,) for label, _, _ in checks], "label string")
    return labels.join(per_label, "label", "left").select(
        "label",
        F.coalesce("failure_count", F.lit(0)).cast("bigint").alias("failure_count"),
        F.coalesce("bad_values", F.array().cast("array<string>")).alias("bad_values"),
    )


def allowed_values_report(df: DataFrame, specs) -> DataFrame:
    """``(column_name, failure_count, bad_values)`` for exact allowed-value sets.

    ``specs`` is a list of ``(column, allowed values)``. A null passes.
    """
    checks = [(c, R.allowed(c, values).sql, c) for c, values in specs]
    return _bad_value_report(df, checks).withColumnRenamed("label", "column_name")


def fixed_value_report(df: DataFrame, column: str, value: str) -> DataFrame:
    """``(failure_count, bad_values)`` for fixed-width text that must equal ``value``."""
    checks = [(column, R.fixed_text(column, value, "fixed").sql, column)]
    return _bad_value_report(df, checks).drop("label")


def lower_bound_report(df: DataFrame, specs) -> DataFrame:
    """``(column_name, bound, failure_count, min_value)`` for ``(column, op, bound)`` specs.

    ``min_value`` is the smallest non-null value as plain decimal text.
    """
    rows = []
    for column, op, bound in specs:
        rows.append(
            (
                {"column_name": column, "bound": f"{op} {bound}"},
                {
                    "failure_count": f"count_if({R.lower_bound(column, op, bound).sql})",
                    "min_value": f"CAST(min({R.ident(column)}) AS STRING)",
                },
            )
        )
    return _metrics_to_rows(df, rows)


def width_report(df: DataFrame, widths) -> DataFrame:
    """``(column_name, width, max_length, failure_count)`` for ``(column, width)`` specs."""
    rows = []
    for column, size in widths:
        rows.append(
            (
                {"column_name": column, "width": size},
                {
                    "max_length": f"CAST(max({R.text_length_sql(column)}) AS INT)",
                    "failure_count": f"count_if({R.width(column, size).sql})",
                },
            )
        )
    return _metrics_to_rows(df, rows)


def rule_counts(df: DataFrame, rules) -> DataFrame:
    """``(rule_name, failure_count)``: one aggregate over the table for all rules."""
    return _metrics_to_rows(df, [({"rule_name": r.name}, {"failure_count": f"count_if({r.sql})"}) for r in rules])


def with_failed_rules(df: DataFrame, rules, column: str = "failed_rules") -> DataFrame:
    """Add the sorted array of rule names each row breaks."""
    return df.withColumn(column, R.failed_rule_names(rules))


def violations(df: DataFrame, rules, column: str = "failed_rules") -> DataFrame:
    """The rows that break at least one rule, with the names of the rules broken."""
    return with_failed_rules(df, rules, column).where(F.size(column) > 0)
