"""Jobs stopped in the middle of a swap lose nothing, and typed CSV rows must be whole."""

import pytest
from lakeload.plans import changes, landing
from lakeload.sources import files


class Stopped(Exception):
    pass


def stop_between_renames(monkeypatch):
    """The next swap ends after the old snapshot has moved away."""
    rename = files._rename

    def once(spark, source, target):
        if "/_staging/" in source:
            raise Stopped
        rename(spark, source, target)

    monkeypatch.setattr(files, "_rename", once)


def orders(spark, *rows):
    kinds = {"order_id": "string", "status": "string"}
    frame = spark.createDataFrame(rows, "order_id string, change_lsn long, status string")
    missing = [c for c in changes.ORDER_COLUMNS if c not in kinds]
    return frame.selectExpr("*", *[f"cast(null as string) as {c}" for c in missing])


def test_interrupted_merge_keeps_earlier_merges(spark, scratch, monkeypatch):
    target = f"{scratch}/lake/orders"
    base = orders(spark, ("O1", 0, "completed"), ("O2", 0, "completed")).drop("change_lsn")
    changes.merge_into(spark, target, orders(spark, ("O1", 1, "returned")), base)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_between_renames(patch)
        changes.merge_into(spark, target, orders(spark, ("O2", 2, "cancelled")), base)
    assert not files.path_exists(spark, target)
    assert files.read_snapshot(spark, target).count() == 2
    merged = changes.merge_into(spark, target, orders(spark, ("O2", 2, "cancelled")), base)
    assert {r["order_id"]: r["status"] for r in merged.collect()} == {"O1": "returned", "O2": "cancelled"}


def test_interrupted_landing_keeps_the_run(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("r1", "S1")], "run_id string, store_id string")
    files.jsonl_land(rows, f"{scratch}/landing/r1")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_between_renames(patch)
        files.jsonl_land(rows, f"{scratch}/landing/r1")
    assert landing.read_landing(spark, f"{scratch}/landing").select("run_id", "store_id").collect() == [("r1", "S1")]


def test_short_and_long_rows_and_partial_dates_are_malformed(spark, scratch):
    # Made-up rows: whole, too short, too long, and a date without its day.
    with open(f"{scratch}/rows.csv", "w") as out:
        out.write("id,day,price\nA,2026-06-01,1.005\nB,2026-06-01\nC,2026-06-01,1,2\nD,2026-06,1\n")
    schema = [("id", "string"), ("day", "date"), ("price", "decimal(9,2)")]
    read = files.csv_typed_scan(spark, f"{scratch}/rows.csv", schema)
    found = {r["id"]: r["malformed_columns"] for r in read.collect()}
    assert found == {"A": [], "B": ["_wrong_width"], "C": ["_wrong_width"], "D": ["day"]}
    assert str(read.where("id = 'A'").first()["price"]) == "1.01"
