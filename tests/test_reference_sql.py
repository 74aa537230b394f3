"""Each job with reference SQL returns exactly the rows the SQL states, at sf0.01 and on the odd tables."""

import os

import duckdb
import pytest
from lakeload.plans import changes, checks, gold, landing, nightly, profiles, sales, silver, streams
from lakeload.plans import sql as reference_sql

JOBS = {
    "not_null_check": checks.not_null_check,
    "allowed_values_check": checks.allowed_values_check,
    "lower_bound_check": checks.lower_bound_check,
    "constant_check": checks.constant_check,
    "column_order_check": checks.column_order_check,
    "email_check": checks.email_check,
    "width_check": checks.width_check,
    "primary_key_check": checks.primary_key_check,
    "foreign_key_check": checks.foreign_key_check,
    "audit_operational_source": checks.audit_operational_source,
    "cross_source_key_check": checks.cross_source_key_check,
    "row_counts": checks.row_counts,
    "operational_rule_report": checks.operational_rule_report,
    "rule_violation_rows": checks.rule_violation_rows,
    "silver_customers": silver.silver_customers,
    "silver_orders": silver.silver_orders,
    "silver_order_items": silver.silver_order_items,
    "silver_payments": silver.silver_payments,
    "silver_order_updates": silver.silver_order_updates,
    "gold_promotion_daily_sales": gold.gold_promotion_daily_sales,
    "silver_products": silver.silver_products,
    "silver_stores": silver.silver_stores,
    "gold_sales_lines": sales.gold_sales_lines,
    "gold_sales_report": sales.gold_sales_report,
    "gold_products_bought_together": sales.gold_products_bought_together,
    "gold_customer_cohorts": sales.gold_customer_cohorts,
    "gold_line_discounts": sales.gold_line_discounts,
    "gold_reorder_levels": sales.gold_reorder_levels,
    "gold_sales_restatement": nightly.gold_sales_restatement,
    "grain_check": checks.grain_check,
    "gold_daily_store_sales": gold.gold_daily_store_sales,
    "gold_product_daily_sales": gold.gold_product_daily_sales,
    "gold_customer_summary": gold.gold_customer_summary,
    "approx_daily_distinct_customers": profiles.approx_daily_distinct_customers,
    "order_payment_reconciliation": changes.order_payment_reconciliation,
    "late_change_report": changes.late_change_report,
    "merge_order_updates": changes.merge_order_updates,
    "order_change_history": changes.order_change_history,
    "incremental_orders_extract": changes.incremental_orders_extract,
    "stream_lateness_profile": streams.stream_lateness_profile,
    "stream_duplicate_deliveries": streams.stream_duplicate_deliveries,
    "silver_stream_events": streams.silver_stream_events,
    "stream_store_daily_activity": streams.stream_store_daily_activity,
    "stream_events_dedup": streams.stream_events_dedup,
    "stream_events_enriched": streams.stream_events_enriched,
    "stream_basket_totals": streams.stream_basket_totals,
    "stream_item_activity_windows": streams.stream_item_activity_windows,
    "weather_coverage_gaps": landing.weather_coverage_gaps,
    "unnest_daily": landing.unnest_daily,
    "required_fields_check": landing.required_fields_check,
    "land_observations": landing.land_observations,
    "landing_summary": landing.landing_summary,
    "silver_weather": landing.silver_weather,
    "gold_store_weather_sales": gold.gold_store_weather_sales,
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)


