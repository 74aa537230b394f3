"""Reports of the sales mart on small rows that the test makes up."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from lakeload.plans import changes, sales


@pytest.mark.parametrize("most", [500, 7])
def test_large_orders_are_paired_in_full(spark, monkeypatch, most):
    monkeypatch.setattr(sales, "PAIRED_PRODUCTS", most)
    orders = {"big": [f"p{i}" for i in range(40)], "small": ["p3", "p1", "p1"], "one": ["p1"], None: ["p1", "p2"]}
    lines = [(order, product) for order, products in orders.items() for product in [*products, None]]
    found = sales.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    assert len(found) == 40 * 39 // 2
    by_pair = {(r.product_a, r.product_b): r for r in found}
    assert by_pair["p1", "p3"][2:] == (2, 3, 2, 2 * 3 / (3 * 2))
    assert by_pair["p0", "p39"][2:] == (1, 1, 1, 3.0)


def test_subtotals_count_orders_and_customers_once(spark):
    lines = [("o1", "c1", "North", "Tea", 1), ("o1", "c1", "North", "tea", 2), ("o1", "c1", "North", None, 4), ("o2", "c1", None, "Tea", 8), ("o3", "c2", "North", "Tea", 16)]
    rows = spark.createDataFrame(lines, "order_id string, customer_id string, region string, category string, quantity int").selectExpr(
        "*", "date'2026-06-09' as order_date", "'completed' as status", "cast(quantity as decimal(14,2)) as line_total", "cast(null as decimal(25,2)) as margin"
    )
    report = {(r.level, r.region, r.category): (r.orders, r.customers, r.units, float(r.margin)) for r in sales.sales_report(rows).collect()}
    assert report == {
        ("region_category", "North", "tea"): (2, 2, 19, 0),
        ("region_category", "North", None): (1, 1, 4, 0),
        ("region_category", None, "tea"): (1, 1, 8, 0),
        ("region", "North", None): (2, 2, 23, 0),
        ("region", None, None): (1, 1, 8, 0),
        ("category", None, "tea"): (3, 2, 27, 0),
        ("category", None, None): (1, 1, 4, 0),
        ("month", None, None): (3, 2, 31, 0),
    }


def test_shares_of_a_discount_add_up_to_it(spark):
    draw = random.Random(3)
    orders = [(f"o{i}", Decimal(draw.choice([0, 1, 7, 99999, 10**13])) / 100) for i in range(60)]
    lines = [(f"{o}-{n}", o, "p", Decimal(draw.choice([0, 0, 1, 333, 10**13])) / 100) for o, _ in orders[1:] for n in range(draw.randint(1, 12))]
    items = spark.createDataFrame(lines, "order_item_id string, order_id string, product_id string, line_total decimal(14,2)")
    rows = sales.line_discounts(items, spark.createDataFrame(orders, "order_id string, discount_amount decimal(14,2)")).collect()
    assert len(rows) == len(lines)
    for order, discount in orders[1:]:
        own = sorted((r for r in rows if r.order_id == order), key=lambda r: r.order_item_id)
        assert sum(r.discount_share for r in own) == discount
        total = sum(r.line_total for r in own)
        for r in own:
            fair = discount * r.line_total / total if total else discount / len(own)
            assert abs(r.discount_share - fair) <= Decimal("0.01") and r.net_total == r.line_total - r.discount_share


def test_peak_covers_the_busiest_days_within_the_lead_time(spark):
    day = lambda n: dt.date(2026, 6, 1) + dt.timedelta(n)
    sold = [(0, 5), (1, 1), (4, 3), (5, 3), (6, 3), (30, 8)]
    lines = [("s", f"p{t}", f"u{t}", day(n), "completed", q) for t in (None, 0, 1, 2, 3, 365) for n, q in sold]
    lines += [("s", "p3", "u3", day(5), "returned", 100)]
    rows = spark.createDataFrame(lines, "store_id string, product_id string, supplier_id string, order_date date, status string, quantity int")
    suppliers = spark.createDataFrame([(f"u{t}", t) for t in (None, 0, 1, 2, 3, 365)], "supplier_id string, lead_time_days int")
    found = {r.lead_time_days: (r.units_sold, r.peak_units) for r in sales.reorder_levels(rows, suppliers).collect()}
    assert found == {None: (23, None), 0: (23, None), 1: (23, 8), 2: (23, 8), 3: (23, 9), 365: (23, 23)}


def test_documents_hold_each_line_and_payment_once(spark):
    at = dt.datetime(2026, 6, 1, 8, 0, 0, 123456)
    orders = spark.createDataFrame([(o, "c", None, at, "completed", Decimal(1)) for o in "ab"], "order_id string, customer_id string, store_id string, order_ts timestamp_ntz, status string, total_amount decimal(14,2)")
    items = spark.createDataFrame([(i, o, "p", 1, Decimal(2)) for i, o in [("a-2", "a"), ("a-10", "a"), ("x-1", "x")]], "order_item_id string, order_id string, product_id string, quantity int, line_total decimal(14,2)")
    payments = spark.createDataFrame([(p, "a", at, "cash", "paid", Decimal(3)) for p in ("p3", "p1", "p2")], "payment_id string, order_id string, payment_ts timestamp_ntz, payment_method string, payment_status string, amount decimal(14,2)")
    found = {r.order_id: r for r in sales.order_documents(orders, items, payments).collect()}
    assert [line.order_item_id for line in found["a"].lines] == ["a-10", "a-2"]
    assert [p.payment_id for p in found["a"].payments] == ["p1", "p2", "p3"] and found["a"].payments[0].payment_ts == at
    assert (found["b"].lines, found["b"].payments, len(found)) == ([], [], 2)


def test_snapshot_changes_turn_one_snapshot_into_the_other(spark):
    shape = "order_id string, status string, amount int"
    earlier = spark.createDataFrame([("a", "x", 1), ("b", None, 2), ("c", "x", None), ("d", None, None), ("e", "x", 5)], shape)
    later = spark.createDataFrame([("a", "x", 1), ("b", "y", 3), ("c", "x ", None), ("d", None, None), ("f", None, None)], shape)
    found = changes.snapshot_changes(earlier, later)
    assert {r.order_id: (r.change_type, r.changed_columns) for r in found.collect()} == {
        "b": ("updated", ["amount", "status"]), "c": ("updated", ["status"]), "e": ("deleted", []), "f": ("inserted", []),
    }
    assert sorted(changes.apply_snapshot_changes(earlier, found).collect(), key=str) == sorted(later.collect(), key=str)
    assert changes.snapshot_changes(earlier, earlier).count() == 0
