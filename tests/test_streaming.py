"""The event stream jobs over several micro-batches, with a stop and restart in between."""

import datetime as dt
from decimal import Decimal

import pyspark.sql.functions as F

from helpers import multiset
from lakeload import retail
from lakeload.plans import streams
from lakeload.streaming.events import EventStreamJob, read_event_stream

T0 = dt.datetime(2026, 9, 1, 8, 0, tzinfo=dt.timezone.utc)


def event(eid, offset, etype, minutes, arrive_after_s, order="O1", store="S1", qty=1, price="10.00"):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (
        eid, offset, etype, ts, ts + dt.timedelta(seconds=arrive_after_s), order, "C1", store,
        None if etype == "checkout_completed" else "P1",
        None if etype == "checkout_completed" else qty,
        None if etype == "checkout_completed" else Decimal(price), "PKR",
    )


# Made-up deliveries: E2 is redelivered in the next file, E3 within the same
# file, E5 is a day late, E6 has a null store and a null quantity.
FILES = [
    [event("E1", 0, "order_item_added", 0, 1, qty=2), event("E2", 1, "order_item_added", 1, 1),
     event("E3", 2, "order_item_removed", 2, 1), event("E3", 3, "order_item_removed", 2, 200)],
    [event("E2", 4, "order_item_added", 1, 300), event("E4", 5, "checkout_completed", 70, 1)],
    [event("E5", 6, "order_item_added", 5, 86_400 + 60, order="O2", qty=3, price="2.50"),
     event("E6", 7, "order_item_removed", 75, 5, order="O2", store=None, qty=None)],
]


def write_files(spark, folder):
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, retail.ddl("stream_events")).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return [f"{folder}/part={i:03d}" for i in range(len(FILES))]


def run_in_steps(spark, scratch, **tables):
    src = f"{scratch}/src"
    parts = write_files(spark, f"{scratch}/staged")
    job = EventStreamJob(f"{scratch}/out", **tables)
    ck = f"{scratch}/checkpoint"
    import shutil

    for part in parts:
        # Files arrive one by one; each run drains what is there, then stops.
        shutil.copytree(part, f"{src}/{part.rsplit('/', 1)[1]}")
        job.run(read_event_stream(spark, src, files_per_batch=1), ck)
    # A restart with nothing new must not add anything.
    job.run(read_event_stream(spark, src, files_per_batch=1), ck)
    all_rows = spark.createDataFrame([r for rows in FILES for r in rows], retail.ddl("stream_events"))
    return job, all_rows


def test_bronze_keeps_every_delivery_once(spark, scratch):
    job, all_rows = run_in_steps(spark, scratch, bronze=True)
    got = job.bronze_table()
    assert got.count() == all_rows.count()
    assert got.select("stream_offset").distinct().count() == all_rows.count()
    assert got.where(F.col("_ingestion_ts").isNull() | F.col("_source_system").isNull()).count() == 0
    assert got.columns == retail.columns("stream_events") + ["_ingestion_ts", "_source_system", "_source_object"]


def test_dedup_windows_and_baskets_match_batch_computation(spark, scratch):
    job, all_rows = run_in_steps(spark, scratch, windows=True, baskets=True)
    firsts = streams.first_delivery_rows(all_rows)
    dedup = job.dedup_table()
    assert multiset(dedup.select(*firsts.columns).collect()) == multiset(firsts.collect())
    assert dedup.count() == 6

    windows = job.window_table()
    got_w = {(r["store_id"], r["window_start"]): (r["added_events"], r["removed_events"], r["net_quantity"]) for r in windows.collect()}
    # E5 is a day late but belongs to the 08:00 window of S1.
    assert got_w[("S1", T0.replace(tzinfo=None))] == (3, 1, 5)
    assert got_w[(None, (T0 + dt.timedelta(hours=1)).replace(tzinfo=None))] == (0, 1, 0)
    assert len(got_w) == 2

    baskets = {r["order_id"]: r for r in job.basket_table().collect()}
    assert baskets["O1"]["items_added"] == 2 and baskets["O1"]["items_removed"] == 1
    assert baskets["O1"]["net_quantity"] == 2 and baskets["O1"]["net_value"] == Decimal("20.00")
    assert baskets["O1"]["checked_out"] is True
    assert baskets["O2"]["net_quantity"] == 3 and baskets["O2"]["net_value"] == Decimal("7.50")
    assert baskets["O2"]["checked_out"] is False


class CrashOnce(EventStreamJob):
    """Fails once in the middle of batch 1, after its first deliveries were written."""

    crashed = False

    def _process(self, batch, batch_id):
        if batch_id == 1 and not CrashOnce.crashed:
            self.totals, saved = [], self.totals
            super()._process(batch, batch_id)
            self.totals = saved
            CrashOnce.crashed = True
            raise RuntimeError("simulated executor loss")
        super()._process(batch, batch_id)


def test_restart_after_a_crash_mid_batch_counts_every_event_once(spark, scratch):
    import shutil

    parts = write_files(spark, f"{scratch}/staged")
    src = f"{scratch}/src"
    for part in parts:
        shutil.copytree(part, f"{src}/{part.rsplit('/', 1)[1]}")
    job = CrashOnce(f"{scratch}/out", windows=True, bronze=True)
    ck = f"{scratch}/checkpoint"
    try:
        job.run(read_event_stream(spark, src, files_per_batch=1), ck)
    except Exception:
        pass
    assert CrashOnce.crashed
    job.run(read_event_stream(spark, src, files_per_batch=1), ck)
    all_rows = spark.createDataFrame([r for rows in FILES for r in rows], retail.ddl("stream_events"))
    assert job.bronze_table().count() == all_rows.count()
    firsts = streams.first_delivery_rows(all_rows)
    assert multiset(job.dedup_table().select(*firsts.columns).collect()) == multiset(firsts.collect())
    got = {(r["store_id"], r["window_start"]): (r["added_events"], r["removed_events"], r["net_quantity"]) for r in job.window_table().collect()}
    assert got[("S1", T0.replace(tzinfo=None))] == (3, 1, 5)


def test_random_delivery_sequences_match_batch_totals(spark, scratch):
    """Streamed tables equal one-shot batch computations over the same deliveries (made-up events)."""
    import random
    import shutil

    from lakeload.streaming.events import basket_deltas, window_deltas

    rnd = random.Random(11)
    rows, offset, clock = [], 0, 0.0
    for i in range(60):
        clock += rnd.uniform(5, 90)
        etype = rnd.choice(["order_item_added", "order_item_added", "order_item_removed", "checkout_completed"])
        late = rnd.choice([0, 0, 0, 4000, 90_000])
        row = event(f"E{i:03d}", offset, etype, clock / 60 - late / 60, 0, order=f"O{rnd.randint(1, 5)}",
                    store=rnd.choice(["S1", "S2", None]), qty=rnd.choice([1, 2, None]))
        row = row[:4] + (T0 + dt.timedelta(seconds=clock),) + row[5:]
        rows.append(row)
        offset += 1
        if rnd.random() < 0.3:
            again = row[:1] + (offset,) + row[2:4] + (row[4] + dt.timedelta(seconds=rnd.uniform(1, 500)),) + row[5:]
            rows.append(again)
            offset += 1
    rows.sort(key=lambda r: r[4])
    rows = [r[:1] + (i,) + r[2:] for i, r in enumerate(rows)]
    src = f"{scratch}/src"
    cuts = sorted(rnd.sample(range(1, len(rows)), 4))
    import glob
    import os

    os.makedirs(src)
    for n, (a, b) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
        spark.createDataFrame(rows[a:b], retail.ddl("stream_events")).coalesce(1).write.parquet(f"{scratch}/staged/p{n}")
        part = glob.glob(f"{scratch}/staged/p{n}/*.parquet")[0]
        shutil.copy(part, f"{src}/chunk-{n}.parquet")
        os.utime(f"{src}/chunk-{n}.parquet", (1_700_000_000 + n * 60, 1_700_000_000 + n * 60))
    job = EventStreamJob(f"{scratch}/out", windows=True, baskets=True)
    job.run(read_event_stream(spark, src, files_per_batch=1), f"{scratch}/checkpoint")
    all_rows = spark.createDataFrame(rows, retail.ddl("stream_events"))
    firsts = streams.first_delivery_rows(all_rows)
    assert multiset(job.dedup_table().select(*firsts.columns).collect()) == multiset(firsts.collect())
    assert multiset(job.window_table().collect()) == multiset(window_deltas(firsts).collect())
    assert multiset(job.basket_table().collect()) == multiset(basket_deltas(firsts).collect())


def test_old_files_and_files_out_of_order_lose_nothing(spark, scratch):
    """The first delivery comes in a file dated after the redelivery's, which is 30 days old."""
    import glob
    import os
    import shutil

    rows = [event("E1", 1, "order_item_added", 0, 1), event("E1", 2, "order_item_added", 0, 60), event("E2", 3, "order_item_added", 5, 1)]
    os.makedirs(f"{scratch}/src")
    for row, dated in zip(rows, [1_700_000_000, 1_700_000_000 - 30 * 86_400, 1_700_000_060]):
        spark.createDataFrame([row], retail.ddl("stream_events")).coalesce(1).write.parquet(f"{scratch}/staged/{row[1]}")
        target = f"{scratch}/src/{row[1]}.parquet"
        shutil.copy(glob.glob(f"{scratch}/staged/{row[1]}/*.parquet")[0], target)
        os.utime(target, (dated, dated))
    job = EventStreamJob(f"{scratch}/out", bronze=True, windows=True)
    job.run(read_event_stream(spark, f"{scratch}/src", files_per_batch=1))
    assert sorted(r["stream_offset"] for r in job.bronze_table().collect()) == [1, 2, 3]
    assert sorted((r["event_id"], r["stream_offset"]) for r in job.dedup_table().collect()) == [("E1", 1), ("E2", 3)]
    assert sum(r["added_events"] for r in job.window_table().collect()) == 2


def test_a_redelivery_that_is_read_first_leaves_no_trace(spark, scratch):
    """Made-up deliveries of one event: the later one is read first and has another day, order, store and quantity."""
    import glob
    import os
    import shutil

    from lakeload.streaming.events import basket_deltas, daily_activity, window_deltas

    first = event("E1", 1, "order_item_added", 0, 1, order="O1", store="S1", qty=2)
    again = event("E1", 9, "order_item_added", 24 * 60, 1, order="O2", store="S2", qty=0)
    again = again[:4] + (first[4] + dt.timedelta(seconds=90),) + again[5:]
    other = event("E2", 12, "order_item_removed", 3, 100_000, order="O3", store=None, qty=None)
    os.makedirs(f"{scratch}/src")
    for n, row in enumerate([again, first, other]):
        spark.createDataFrame([row], retail.ddl("stream_events")).coalesce(1).write.parquet(f"{scratch}/staged/{n}")
        shutil.copy(glob.glob(f"{scratch}/staged/{n}/*.parquet")[0], f"{scratch}/src/{n}.parquet")
        os.utime(f"{scratch}/src/{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    job = EventStreamJob(f"{scratch}/out", windows=True, baskets=True, activity=True, clean=True)
    for _ in range(2):
        job.run(read_event_stream(spark, f"{scratch}/src", files_per_batch=1))
    firsts = spark.createDataFrame([first, other], retail.ddl("stream_events"))
    assert multiset(job.dedup_table().collect()) == multiset(firsts.collect())
    assert multiset(job.window_table().collect()) == multiset(window_deltas(firsts).collect())
    assert multiset(job.basket_table().collect()) == multiset(basket_deltas(firsts).collect())
    assert multiset(job.activity_table().collect()) == multiset(daily_activity(firsts).collect())
    assert [r.stream_offset for r in job.clean_table().collect()] == [1]
    assert {r.stream_offset: r.failed_rules for r in job.quarantine_table().collect()} == {12: ["quantity_of_item", "store_id_not_null"]}
