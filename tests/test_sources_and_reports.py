"""HTTP fetch with an injected fetcher, schema drift, reconciliation, and typed reference files."""

import os
import re
from decimal import Decimal, InvalidOperation

import pytest
from lakeload import retail
from lakeload.operators import counts
from lakeload.plans import checks
from lakeload.sources import http


class FakeWeather:
    """Made-up service: answers from the URL, fails for one latitude."""

    def __call__(self, url):
        if "latitude=9.9" in url:
            raise TimeoutError("timed out after 30 s")
        if "latitude=8.8" in url:
            return 503, "busy"
        return 200, '{"daily": {"time": []}}'


def test_fetch_collects_bodies_and_errors(spark):
    stores = spark.createDataFrame([("S1", "https://h/a?latitude=1.0"), ("S2", "https://h/a?latitude=9.9"), ("S3", "https://h/a?latitude=8.8")], "store_id string, url string")
    got = {r["store_id"]: r for r in http.fetch(stores, FakeWeather(), partitions=2).collect()}
    assert got["S1"]["http_status"] == 200 and got["S1"]["error"] is None and got["S1"]["body"].startswith("{")
    assert got["S2"]["body"] is None and "timed out" in got["S2"]["error"]
    assert got["S3"]["http_status"] == 503 and got["S3"]["error"] == "HTTP 503"


def test_schema_drift_reports_missing_extra_types_and_order(spark):
    ok = spark.createDataFrame([], retail.ddl("stores"))
    drifted = spark.createDataFrame([], "order_item_id string, product_id string, order_id string, quantity bigint, unit_price decimal(14,2), extra int")
    rows = {r["table_name"]: r for r in checks.schema_drift(spark, {"stores": ok, "order_items": drifted}, {k: retail.SCHEMAS[k] for k in ("stores", "order_items", "payments")}).collect()}
    assert rows["stores"]["missing_columns"] == [] and rows["stores"]["order_matches"]
    d = rows["order_items"]
    assert d["missing_columns"] == ["currency_code", "line_total"]
    assert d["extra_columns"] == ["extra"]
    assert d["type_changes"] == ["quantity:int->bigint"]
    assert not d["order_matches"]
    assert rows["payments"]["missing_columns"] == sorted(retail.columns("payments"))


def test_reconcile_reports_ok_mismatch_and_missing(spark):
    tables = {"a": spark.range(3), "b": spark.range(0), "c": spark.range(5)}
    got = {r["table_name"]: (r["actual"], r["status"]) for r in counts.reconcile_counts(spark, tables, [("a", 3), ("b", 1), ("zz", 2)]).collect()}
    assert got == {"a": (3, "ok"), "b": (0, "mismatch"), "zz": (None, "missing")}


def _convert(text, kind):
    """Plain-Python statement of the conversion rules, for comparison."""
    if text is None:
        return True, None
    s = re.sub(r"^\s+|\s+$", "", text)
    if kind == "text":
        return True, s
    if kind == "boolean":
        return (s.lower() in ("true", "false")), s.lower() == "true"
    if kind == "int":
        ok = re.fullmatch(r"[+-]?[0-9]+", s) is not None and -(2**31) <= int(s) < 2**31
        return ok, int(s) if ok else None
    if kind == "double":
        try:
            return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s) is not None, float(s)
        except ValueError:
            return False, None
    if kind == "date":
        import datetime as dt

        try:
            return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s) is not None, dt.date.fromisoformat(s)
        except ValueError:
            return False, None
    try:
        value = Decimal(s)
    except InvalidOperation:
        return False, None
    m = re.fullmatch(r"[+-]?([0-9]*)(\.([0-9]*))?", s)
    if m is None or (m.group(1) == "" and not m.group(3)):
        return False, None
    digits = len(m.group(1).lstrip("0"))
    return len(m.group(3) or "") <= 2 and digits <= 12, value
