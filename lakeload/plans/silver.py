"""Clean tables: typed reference files and rule-checked operational tables.

Every clean table has a quarantine twin holding the rejected rows and why they
were rejected, so nothing disappears silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.operators import keys, quality
from lakeload.plans.checks import operational_rules
from lakeload.session import read_table, read_tables, run_dir, shared_dir
from lakeload.operators.typing import split_typed
from lakeload.sources import files

# Target types of the reference files (all supplied as text).
REFERENCE_TYPES = {
    "products": [
        ("product_id", "text"),
        ("product_name", "text"),
        ("category", "text"),
        ("supplier_id", "text"),
        ("cost_price", "decimal(14,2)"),
        ("list_price", "decimal(14,2)"),
        ("currency_code", "text"),
        ("active_flag", "boolean"),
    ],
    "stores": [
        ("store_id", "text"),
        ("store_name", "text"),
        ("city", "text"),
        ("region", "text"),
        ("latitude", "double"),
        ("longitude", "double"),
        ("opened_date", "date"),
        ("manager_name", "text"),
    ],
    "promotions": [
        ("promo_id", "text"),
        ("promo_name", "text"),
        ("promo_type", "text"),
        ("discount_value", "int"),
        ("category", "text"),
        ("start_date", "date"),
        ("end_date", "date"),
        ("active_flag", "boolean"),
    ],
    "suppliers": [
        ("supplier_id", "text"),
        ("supplier_name", "text"),
        ("contact_name", "text"),
        ("email", "text"),
        ("phone", "text"),
        ("city", "text"),
        ("lead_time_days", "int"),
        ("active_flag", "boolean"),
    ],
}


def typed_reference(spark: SparkSession, raw: DataFrame, name: str, out: str) -> DataFrame:
    """Write the typed table and its quarantine under ``out``; return the typed rows."""
    good, bad = split_typed(raw, REFERENCE_TYPES[name], materialize=True)
    files.write_table(good, f"{out}/{name}")
    files.write_table(bad, f"{out}/quarantine_{name}")
    return files.read_snapshot(spark, f"{out}/{name}")


def _reference_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return typed_reference(spark, read_table(spark, root, name), name, run_dir(spark, f"silver_{name}"))

    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Typed {name} reference file; rows with unconvertible values are quarantined."
    return job


silver_products = _reference_job("products")
silver_stores = _reference_job("stores")
silver_promotions = _reference_job("promotions")
silver_suppliers = _reference_job("suppliers")


# Tables whose identical repeated rows count once; elsewhere every row stands alone.
COLLAPSE_COPIES = ("customers", "order_items")


def clean_operational(table: str, df: DataFrame, parents: dict[str, DataFrame], collapse_copies: bool | None = None,
                      materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)`` rows of an operational table.

    With ``collapse_copies`` (default for customers and order lines) identical
    repeated rows count once, so the key rule on the distinct rows rejects
    exactly the keys with differing rows (conflicts). Every other declared rule, and
    the table's references to its raw parents, must hold too. Rejected rows
    carry ``failed_rules``.
    """
    if collapse_copies is None:
        collapse_copies = table in COLLAPSE_COPIES
    flagged, rules = operational_rules(table, df, parents)
    if collapse_copies:
        flagged = keys.collapse_copies(flagged, retail.PRIMARY_KEYS[table], "__pk_failed")
    checked = quality.with_failed_rules(flagged, rules).select(*df.columns, "failed_rules")
    if materialize:
        shared_dir(df.sparkSession)
        checked = checked.checkpoint()
    clean = checked.where(F.size("failed_rules") == 0).select(*df.columns)
    rejected = checked.where(F.size("failed_rules") > 0)
    return clean, rejected


def clean_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Write the clean table and its quarantine; return the clean rows."""
    t = read_tables(spark, root, retail.OPERATIONAL)
    clean, rejected = clean_operational(table, t[table], t, materialize=True)
    out = run_dir(spark, f"silver_{table}")
    files.write_table(clean, f"{out}/{table}")
    files.write_table(rejected, f"{out}/quarantine_{table}")
    return files.read_snapshot(spark, f"{out}/{table}")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Clean customers: one valid row per customer; conflicting and rule-breaking rows quarantined."""
    return clean_table(spark, root, "customers")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders: every order rule holds and the customer is known."""
    return clean_table(spark, root, "retail_orders")


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Clean order lines: one valid row per line whose order is known."""
    return clean_table(spark, root, "order_items")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Clean payments: every payment rule holds and the order is known."""
    return clean_table(spark, root, "payments")


def clean_order_updates(updates: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)`` changes of the order feed.

    One row per ``change_lsn`` (repeated deliveries once); a change is clean
    when ``change_lsn`` is present and every order rule holds (the order key
    repeats across changes by design, so it is not a key rule here) and its
    customer is known. The checked rows are checkpointed once for both outputs.
    """
    distinct = updates.dropDuplicates(["change_lsn"])
    flagged, rules = operational_rules("retail_orders", distinct, {"customers": customers}, key_rule=False, extra_mandatory=["change_lsn"])
    shared_dir(updates.sparkSession)
    checked = quality.with_failed_rules(flagged, rules).select(*updates.columns, "failed_rules").checkpoint()
    clean = checked.where(F.size("failed_rules") == 0).select(*updates.columns)
    return clean, checked.where(F.size("failed_rules") > 0)


def silver_order_updates(spark: SparkSession, root: str) -> DataFrame:
    """Clean order change feed: one row per committed change passing every order rule; the rest quarantined."""
    clean, rejected = clean_order_updates(read_table(spark, root, "order_updates"), read_table(spark, root, "customers"))
    out = run_dir(spark, "silver_order_updates")
    files.write_table(clean, f"{out}/order_updates")
    files.write_table(rejected, f"{out}/quarantine_order_updates")
    return files.read_snapshot(spark, f"{out}/order_updates")
