"""Nights of order changes against building all tables anew, with stops and repeated nights."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import multiset
from lakeload.plans import changes, gold, nightly, silver
from lakeload.session import read_table
from lakeload.sources import files


def rows(df):
    return multiset(df.select(*sorted(df.columns)).collect())


@pytest.fixture()
def tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return [read_table(spark, root, name) for name in ("retail_orders", "order_updates", "customers")]


def test_nights_come_to_what_a_full_build_gives(spark, scratch, tables, monkeypatch):
    orders, updates, customers = tables
    finish = nightly.OrderRefresh._finish

    def stop(self, night, *rest):
        if night.endswith("-03"):
            raise OSError("stopped")
        return finish(self, night, *rest)

    monkeypatch.setattr(nightly.OrderRefresh, "_finish", stop)
    with pytest.raises(OSError, match="stopped"):
        nightly.refresh_nights(spark, f"{scratch}/store", orders, updates, customers)
    monkeypatch.undo()
    refresh = nightly.refresh_nights(spark, f"{scratch}/store", orders, updates, customers)
    merged = changes.merged_orders(orders, updates).drop(changes.APPLIED_LSN)
    clean, rejected = silver.clean_operational("retail_orders", merged, {"customers": customers})
    assert rows(refresh.merged_orders()) == rows(merged)
    assert rows(refresh.clean_orders()) == rows(clean)
    assert rows(refresh.quarantine()) == rows(rejected)
    assert rows(refresh.daily_sales()) == rows(gold.daily_store_sales(merged))

    dated = {r.change_lsn: r for r in updates.select("change_lsn", "order_id", "updated_at").collect()}
    known = {r.order_id for r in orders.select("order_id").collect()}
    latest, nights = None, {}
    for lsn in sorted(dated):
        latest = max(latest or dated[lsn].updated_at, dated[lsn].updated_at)
        nights.setdefault(latest.date(), []).append(lsn)
    report = {r.run_date: r for r in refresh.report().collect()}
    assert set(report) == set(nights)
    for night, lsns in sorted(nights.items()):
        changed = {dated[lsn].order_id for lsn in lsns}
        told = report[night]
        assert (told.changes, told.inserted_orders, told.updated_orders) == (len(lsns), len(changed - known), len(changed & known))
        known |= changed
        assert told.clean_orders + told.rejected_orders == len(known)
        so_far = changes.merged_orders(orders, updates.where(F.col("change_lsn") <= max(lsns)))
        assert told.gross_sales == gold.daily_store_sales(so_far).agg(F.sum("gross_sales")).first()[0]

    before = rows(refresh.report()), refresh.nights()
    refresh.refresh(min(nights), updates)
    assert (rows(refresh.report()), refresh.nights()) == before


def test_sales_are_restated_once(spark, scratch, tables):
    orders, updates, _ = tables
    target = f"{scratch}/sales"
    files.snapshot_write(gold.daily_store_sales(orders), target)
    listed = nightly.restate_sales(spark, target, orders, updates).collect()
    assert listed
    merged = changes.merged_orders(orders, updates)
    after = rows(gold.daily_store_sales(merged))
    assert rows(files.read_snapshot(spark, target)) == after
    assert nightly.restate_sales(spark, target, merged, updates).count() == 0
    assert rows(files.read_snapshot(spark, target)) == after
