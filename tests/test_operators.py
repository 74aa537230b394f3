"""Edge cases of the operators on small rows built here, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeload.functions import rules as R
from lakeload.operators import keys, quality
from lakeload.operators.graph import connected_components
from lakeload.plans import changes, identity, landing, loads
from lakeload.plans.bronze import same_rows
from lakeload.sources import files


def test_rules_pass_on_null_and_fail_only_not_null(spark):
    df = spark.createDataFrame(
        [(None, Decimal("0.00"), 0, "a@", "PKR  "), ("gold", Decimal("-1.00"), 1, "@a@b", "pkr"), ("Gold", None, None, None, None)],
        "tier string, amount decimal(14,2), quantity int, email string, currency string",
    )
    rules = [
        R.not_null("tier"),
        R.allowed("tier", ["Bronze", "Silver", "Gold"]),
        R.lower_bound("amount", ">=", 0),
        R.lower_bound("quantity", ">", 0),
        R.email_at("email"),
        R.fixed_text("currency", "PKR", "currency_code_pkr"),
    ]
    got = [r["failed_rules"] for r in quality.with_failed_rules(df, rules).collect()]
    assert got[0] == ["quantity_bound", "tier_not_null"]
    assert got[1] == ["amount_bound", "currency_code_pkr", "email_at", "tier_allowed"]
    assert got[2] == []


def test_width_counts_characters_after_trailing_spaces(spark):
    # Made-up names: one non-ASCII value of 3 characters, one padded value.
    df = spark.createDataFrame([("héé",), ("abc   ",), ("abcd",), (None,)], "name string")
    row = quality.width_report(df, [("name", 3)]).collect()[0]
    assert row["max_length"] == 4 and row["failure_count"] == 1


def test_key_profile_counts_nulls_repeats_and_copies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)], "k string, v int")
    r = keys.key_profile(df, "k").collect()[0]
    assert (r["rows"], r["null_keys"], r["distinct_keys"], r["duplicated_keys"], r["duplicate_rows"], r["exact_copies"]) == (6, 2, 2, 1, 3, 2)


def test_foreign_key_accepts_null_and_orphan_audit_counts_it(spark):
    parent = spark.createDataFrame([("p1",), ("p1",)], "id string")
    child = spark.createDataFrame([("c1", "p1"), ("c2", None), ("c3", "P1"), ("c3", "P1")], "cid string, ref string")
    rejected = keys.rejected_rows(child, "ref", parent, "id").collect()
    assert sorted(r["cid"] for r in rejected) == ["c3", "c3"]
    assert keys.orphan_count(child, "ref", parent, "id").collect()[0]["value"] == 3


def test_a_table_is_not_shuffled_to_meet_a_few_failing_keys(spark, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for a large table, whose failing keys Spark would guess to be many.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([("a", "p"), ("a", "q"), ("b", None), (None, "p")], "id string, ref string")
        parent = spark.createDataFrame([("p",)], "id string")
        flagged = keys.flag_missing_reference(keys.flag_repeated_key(rows, "id", "repeated"), "ref", parent, "id", "missing")
        for frame in (flagged, keys.rejected_rows(rows, "ref", parent, "id")):
            frame.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        found = {(r["id"], r["ref"], r["repeated"], r["missing"]) for r in flagged.collect()}
        assert found == {("a", "p", True, False), ("a", "q", True, True), ("b", None, False, False), (None, "p", True, False)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_without_parents_all_references_are_missing_and_nothing_is_joined(spark, capsys):
    rows = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", None)], "id string, ref string")
    flagged = keys.flag_missing_reference(rows, "ref", spark.createDataFrame([], "id string"), "id", "missing")
    flagged.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan
    assert sorted((r["id"], r["missing"]) for r in flagged.collect()) == [("a", True), ("b", True), ("c", False)]


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_copies_count_once_and_differing_rows_share_a_key(spark, monkeypatch, limit):
    monkeypatch.setattr(keys, "BROADCAST_ROW_LIMIT", limit)
    rows = [("copied", 1), ("copied", 1), ("differs", 1), ("differs", 1), ("differs", None), ("alone", 1), (None, 1), (None, 1)]
    flagged = keys.flag_repeated_key(spark.createDataFrame(rows, "id string, v int"), "id", "failed")
    found = [tuple(r) for r in keys.collapse_copies(flagged, "id", "failed").select("id", "v", "failed").collect()]
    expected = [("copied", 1, False), ("differs", 1, True), ("differs", None, True), ("alone", 1, False), (None, 1, True)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def _responses(spark, bodies, status=200, error=None, run="r1", start="2026-06-01", end="2026-06-03"):
    rows = [(run, f"S{i}", dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc), start, end, status, b, error) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "run_id string, store_id string, requested_at timestamp, start_date string, end_date string, http_status int, body string, error string")


def _body(times, short=None, extra=0, null_at=None):
    import json

    n = len(times)
    measures = {
        "temperature_2m_mean": [20.0 + i for i in range(n + extra)],
        "precipitation_sum": [0.0] * (n + extra),
        "relative_humidity_2m_mean": [50.5] * (n + extra),
        "wind_speed_10m_max": [5.0] * (n + extra),
        "weather_code": [1] * (n + extra),
    }
    if short:
        measures[short] = measures[short][: n - 1]
    if null_at is not None:
        measures["temperature_2m_mean"][null_at] = None
    return json.dumps({"daily": {"time": times, **measures}})


def test_unnest_edges(spark):
    days = ["2026-06-01", "2026-06-02", "2026-06-03"]
    bodies = [_body(days), _body([]), _body(days, short="weather_code"), _body(days, extra=2, null_at=1)]
    from lakeload.operators import weather

    rows = weather.unnest_daily(_responses(spark, bodies)).collect()
    by_store = {}
    for r in rows:
        by_store.setdefault(r["store_id"], []).append(r)
    assert sorted(by_store) == ["S0", "S3"]
    assert len(by_store["S3"]) == 3 and sorted(by_store["S3"], key=lambda r: r["day_index"])[1]["temperature_c"] is None


def test_required_fields_report(spark):
    import json

    days = ["2026-06-01", "2026-06-02"]
    no_code = json.loads(_body(days))
    del no_code["daily"]["weather_code"]
    no_code["daily"]["wind_speed_10m_max"] = None
    bodies = [_body(days), json.dumps(no_code), _body(days, short="precipitation_sum"), "{}"]
    from lakeload.operators import weather

    got = {r["store_id"]: r for r in weather.required_fields_report(_responses(spark, bodies)).collect()}
    assert got["S0"]["passed"] and got["S0"]["days"] == 2
    assert got["S1"]["missing_fields"] == ["weather_code"] and got["S1"]["short_fields"] == []
    assert got["S2"]["short_fields"] == ["precipitation_sum"]
    assert got["S3"]["days"] == 0 and len(got["S3"]["missing_fields"]) == 6 and not got["S3"]["passed"]


def _fallback(spark, rows):
    return spark.createDataFrame(rows, "store_id string, observed_date string, temperature_c string, rainfall_mm string, humidity_pct string, wind_speed_kmh string, weather_code string, source string")


def test_one_failed_store_switches_the_whole_run(spark):
    days = ["2026-06-01", "2026-06-02", "2026-06-03"]
    good = _responses(spark, [_body(days), _body(days)], run="ok")
    bad = _responses(spark, [_body(days), None], run="bad", start="2026-06-02", end="2026-06-03")
    fb = _fallback(spark, [
        ("S9", "2026-06-01", "30.1", "", "57.9", "4.0", "2", "dummy_fallback"),
        ("S9", "2026-06-02", "30.1", "", "57.9", "4.0", "2", "dummy_fallback"),
        ("S9", "2026-06-03", "", "1.0", "-57.9", "4.0", "61.0", "dummy_fallback"),
    ])
    rows = landing.landed_rows(good.unionByName(bad), fb).collect()
    runs = {}
    for r in rows:
        runs.setdefault(r["run_id"], []).append(r)
    assert {r["source"] for r in runs["ok"]} == {"open_meteo"} and len(runs["ok"]) == 6
    assert {r["source"] for r in runs["bad"]} == {"dummy_fallback"}
    assert sorted(r["observed_date"] for r in runs["bad"]) == ["2026-06-02", "2026-06-03"]
    last = [r for r in runs["bad"] if r["observed_date"] == "2026-06-03"][0]
    assert last["temperature_c"] is None and last["humidity_pct"] == -57.0 and last["weather_code"] == 61
    first = [r for r in runs["bad"] if r["observed_date"] == "2026-06-02"][0]
    assert first["rainfall_mm"] is None and first["humidity_pct"] == 57.0


def test_run_with_repeated_store_day_lands_nothing(spark):
    bad = _responses(spark, [None], run="dup")
    row = ("S9", "2026-06-01", "1", "1", "1", "1", "1", "dummy_fallback")
    rows = landing.landed_rows(bad, _fallback(spark, [row, row])).collect()
    assert rows == []
    # Optionally, exact copies count once; differing rows for one store-day still fail the run.
    assert len(landing.landed_rows(bad, _fallback(spark, [row, row]), collapse_copies=True).collect()) == 1
    other = row[:2] + ("2",) + row[3:]
    assert landing.landed_rows(bad, _fallback(spark, [row, other]), collapse_copies=True).collect() == []


def test_landing_keeps_null_fields_and_replaces_atomically(spark, scratch):
    days = ["2026-06-01"]
    responses = _responses(spark, [_body(days, null_at=0)], run="r1")
    fb = _fallback(spark, [("S9", "2026-06-01", "1", "1", "1", "1", "1", "dummy_fallback")])
    root = f"{scratch}/landing"
    first = landing.land(spark, responses, fb, root)
    assert first.count() == 1
    text = spark.read.text(f"{root}/r1").collect()[0][0]
    assert '"temperature_c":null' in text
    again = landing.land(spark, responses, fb, root)
    assert again.count() == 1


def test_snapshot_write_replaces_rows_and_schema_and_survives_failure(spark, scratch):
    path = f"{scratch}/t"
    files.snapshot_write(spark.createDataFrame([(1, "a")], "id int, v string"), path)
    files.snapshot_write(spark.createDataFrame([(2,)], "id int"), path)
    got = files.read_snapshot(spark, path)
    assert got.columns == ["id"] and [r[0] for r in got.collect()] == [2]
    boom = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("int").alias("id"))
    with pytest.raises(Exception):
        files.snapshot_write(boom, path)
    assert [r[0] for r in files.read_snapshot(spark, path).collect()] == [2]


def test_csv_round_trip_keeps_values(spark, scratch):
    # Made-up text with quotes, commas, newlines, padding and leading zeros.
    rows = [("0012", 'say "hi", ok', "  padded  ", "line1\nline2"), ("", None, "True", "é")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    files.csv_export(df, f"{scratch}/x.csv")
    back = files.csv_text_scan(spark, f"{scratch}/x.csv", df.columns, multi_line=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_identity_clusters_match_brute_force(spark):
    # Made-up customers linked through case-varied emails and shared phones.
    rows = [
        ("C1", " A@x.example ", None), ("C2", "a@x.example", "111"), ("C3", None, "111"), ("C4", "b@x", "222"),
        ("C5", "", None), ("C6", "", None), ("C3", "c@x", None), ("C7", "c@X ", "333"), ("C8", None, None),
    ]
    schema = "customer_id string, email string, phone string"
    df = spark.createDataFrame(rows, schema)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.identity_clusters(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    seen = {}
    for cid, email, phone in rows:
        find(cid)
        for key in ([("e", email.strip().lower())] if email and email.strip() else []) + ([("p", phone)] if phone else []):
            if key in seen:
                a, b = find(seen[key]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                seen[key] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    want = {c: (min(m), len(m)) for m in members.values() for c in m}
    assert got == want


def test_connected_components_long_chain(spark):
    n = 40
    nodes = spark.range(n).select(F.format_string("N%03d", "id").alias("node"))
    links = spark.range(n - 1).selectExpr("format_string('N%03d', id) AS node", "CAST(id AS STRING) AS attr").unionByName(
        spark.range(n - 1).selectExpr("format_string('N%03d', id + 1) AS node", "CAST(id AS STRING) AS attr")
    )
    comp = connected_components(nodes, links)
    assert {r["component"] for r in comp.collect()} == {"N000"}


def test_late_changes_across_many_ranges_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    base = dt.datetime(2026, 9, 1)
    rows = []
    for lsn in range(1, 400):
        rows.append((f"O{lsn % 17}", lsn, base + dt.timedelta(minutes=lsn * 3 + rnd.choice([0, 0, 0, -500, 7, 0]))))
    rows.append(rows[5])  # a change delivered twice
    df = spark.createDataFrame(rows, "order_id string, change_lsn bigint, updated_at timestamp_ntz")
    got = {r["change_lsn"]: r["lag_seconds"] for r in changes.late_changes(df, ranges=16).collect()}
    want = {}
    best = None
    for order, lsn, ts in sorted(set(rows), key=lambda r: r[1]):
        if best is not None and best > ts:
            want[lsn] = int((best - ts).total_seconds())
        best = ts if best is None or ts > best else best
    assert got == want


def test_merge_is_idempotent_and_order_free(spark):
    cols = "order_id string, customer_id string, store_id string, order_ts timestamp_ntz, updated_at timestamp_ntz, status string, channel string, promo_id string, subtotal decimal(14,2), discount_amount decimal(14,2), tax_amount decimal(14,2), total_amount decimal(14,2), currency_code string"
    t = dt.datetime(2026, 7, 1)
    base = spark.createDataFrame([("O1", "C1", "S1", t, t, "completed", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR")], cols)
    upd_cols = "order_id string, change_lsn bigint, " + cols.split(", ", 1)[1]
    u = [
        ("O1", 5, "C1", "S1", t, t, "returned", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR"),
        ("O1", 3, "C1", "S1", t, t + dt.timedelta(days=9), "cancelled", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR"),
        ("O2", 4, "C2", "S1", t, t, "completed", "online", None, Decimal(2), Decimal(0), Decimal(0), Decimal(2), "PKR"),
    ]
    updates = spark.createDataFrame(u, upd_cols)
    once = changes.merged_orders(base, updates)
    twice = changes.merged_orders(once, updates)
    split = changes.merged_orders(changes.merged_orders(base, updates.where("change_lsn = 5")), updates.where("change_lsn <> 5"))
    status = {r["order_id"]: r["status"] for r in once.collect()}
    assert {r["order_id"]: r["_change_lsn"] for r in once.collect()} == {"O1": 5, "O2": 4}
    assert status == {"O1": "returned", "O2": "completed"}
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(split.collect()) == sorted(once.collect())


def test_same_rows_sees_appended_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x")], "id int, v string")
    r = same_rows(a, b, ignore=()).collect()[0]
    assert (r["rows_first"], r["rows_second"], r["same_rows"]) == (2, 3, False)
    assert same_rows(a, a, ignore=()).collect()[0]["same_rows"]


def test_constrained_load_writes_only_clean_tables(spark, scratch):
    from lakeload import retail

    t = dt.datetime(2026, 7, 1)
    tables = {
        "customers": spark.createDataFrame([("C1", "A", "B", "a@x", None, None, "Gold", dt.date(2020, 1, 1), True)], retail.ddl("customers")),
        "retail_orders": spark.createDataFrame([("O1", "C1", "S1", t, t, "completed", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR")], retail.ddl("retail_orders")),
        "order_items": spark.createDataFrame([("O1-1", "O1", "P1", 0, Decimal(1), Decimal(1), "PKR")], retail.ddl("order_items")),
        "payments": spark.createDataFrame([("PAY1", "O1", t, "cash", "paid", Decimal(1), "PKR ")], retail.ddl("payments")),
    }
    report = {r["table_name"]: r for r in loads.constrained_load(spark, tables, f"{scratch}/db").collect()}
    assert report["customers"]["loaded"] and report["retail_orders"]["loaded"] and report["payments"]["loaded"]
    assert not report["order_items"]["loaded"] and report["order_items"]["failed_rows"] == 1
    assert not files.path_exists(spark, f"{scratch}/db/order_items")
    assert files.read_snapshot(spark, f"{scratch}/db/payments").count() == 1


def test_fallback_modes(spark):
    days = ["2026-06-01"]
    ok = _responses(spark, [_body(days)], run="ok", start="2026-06-01", end="2026-06-01")
    bad = _responses(spark, [None], run="bad", start="2026-06-01", end="2026-06-01")
    fb = _fallback(spark, [("S9", "2026-06-01", "1", "1", "1", "1", "1", "dummy_fallback")])
    all_fb = landing.landed_rows(ok, fb, mode="fallback").collect()
    assert [r["source"] for r in all_fb] == ["dummy_fallback"]
    assert [r["source"] for r in landing.landed_rows(ok, fb, mode="api").collect()] == ["open_meteo"]
    with pytest.raises(ValueError):
        landing.landed_rows(ok.unionByName(bad), fb, mode="api")
    with pytest.raises(ValueError):
        landing.landed_rows(ok, fb, mode="other")


def test_csv_typed_scan_follows_typed_load_rules(spark, scratch):
    path = f"{scratch}/typed.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write('id,name,amount,day\n1,,1.005,2026-06-01\n2,"",12345678901234,2026-06-31\n,"a ""b""",7,\n')
    rows = files.csv_typed_scan(spark, path, [("id", "int"), ("name", "string"), ("amount", "decimal(14,2)"), ("day", "date")]).collect()
    rows = sorted(rows, key=lambda r: (r["id"] is None, r["id"]))
    assert rows[0]["name"] is None and rows[0]["amount"] == Decimal("1.01") and rows[0]["malformed_columns"] == []
    assert rows[1]["name"] == "" and rows[1]["malformed_columns"] == ["amount", "day"]
    assert rows[2]["id"] is None and rows[2]["name"] == 'a "b"' and rows[2]["day"] is None and rows[2]["malformed_columns"] == []


def test_merge_into_snapshot_in_any_batch_order(spark, scratch):
    from lakeload import retail

    t = dt.datetime(2026, 7, 1)
    base = spark.createDataFrame([("O1", "C1", "S1", t, t, "completed", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR")], retail.ddl("retail_orders"))
    later = spark.createDataFrame([("O1", 9, "C1", "S1", t, t, "returned", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR")], retail.ddl("order_updates"))
    earlier = spark.createDataFrame([("O1", 2, "C1", "S1", t, t, "cancelled", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR"),
                                     ("O3", 3, "C3", "S1", t, t, "completed", "online", None, Decimal(3), Decimal(0), Decimal(0), Decimal(3), "PKR")], retail.ddl("order_updates"))
    target = f"{scratch}/orders"
    changes.merge_into(spark, target, later, base)
    out = changes.merge_into(spark, target, earlier)
    assert out.columns == retail.columns("retail_orders")
    # A frame read from a snapshot is collected before the snapshot is replaced again.
    merged = sorted(out.collect())
    assert {r["order_id"]: r["status"] for r in merged} == {"O1": "returned", "O3": "completed"}
    again = changes.merge_into(spark, target, earlier.unionByName(later))
    assert sorted(again.collect()) == merged
    state = spark.read.option("recursiveFileLookup", True).schema("last_change_lsn bigint, merged_at_utc string").json(f"{target}_merge_state")
    assert sorted(r["last_change_lsn"] for r in state.collect()) == [9, 9, 9]


def test_incremental_extract_laws(spark, scratch):
    from lakeload import retail

    t = dt.datetime(2026, 9, 3)
    def change(order, lsn, minutes):
        ts = t + dt.timedelta(minutes=minutes)
        return (order, lsn, "C1", "S1", t, ts, "completed", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR")
    rows = [change("O1", 1, -5), change("O1", 2, 0), change("O2", 3, 10), change("O2", 3, 10), change("O3", 4, 20)]
    feed = spark.createDataFrame(rows, retail.ddl("order_updates"))
    state = f"{scratch}/state"
    first = changes.extract_after_mark(spark, feed, state)
    got = sorted(r["change_lsn"] for r in first.collect())
    assert got == [3, 3, 4]
    assert changes.extract_after_mark(spark, feed, state).count() == 0
    # Later changes, one committed late with an old time: only the newer one is extracted.
    more = feed.unionByName(spark.createDataFrame([change("O4", 5, 30), change("O5", 6, 15)], retail.ddl("order_updates")))
    assert [r["change_lsn"] for r in changes.extract_after_mark(spark, more, state).collect()] == [5]
    stored = spark.read.parquet(f"{state}/changes")
    assert sorted(r["change_lsn"] for r in stored.collect()) == [3, 3, 4, 5]


def test_restart_before_the_mark_is_saved_repeats_the_same_extract(spark, scratch):
    from lakeload import retail

    t = dt.datetime(2026, 9, 4)
    feed = spark.createDataFrame(
        [("O1", 1, "C1", "S1", t, t, "completed", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR")],
        retail.ddl("order_updates"),
    )
    state = f"{scratch}/state"
    changes.extract_after_mark(spark, feed, state)
    # Simulate a stop after the extract was written but before the mark was saved.
    import shutil

    shutil.rmtree(f"{state}/mark")
    again = changes.extract_after_mark(spark, feed, state)
    assert again.count() == 1
    assert spark.read.parquet(f"{state}/changes").count() == 1


def test_history_of_a_very_busy_order_spans_partitions(spark):
    from lakeload import retail

    t = dt.datetime(2026, 7, 1)

    def row(order, lsn, minutes, status="completed"):
        ts = t + dt.timedelta(minutes=minutes)
        return (order, lsn, "C1", "S1", t, ts, status, "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(lsn), "PKR")

    busy = [row("O5", lsn, (lsn * 7) % 50) for lsn in range(1, 301)]
    other = [row("O1", 1000, 5), row("O9", 1001, 3), row("O9", 1001, 3)]
    updates = spark.createDataFrame(busy + other, retail.ddl("order_updates"))
    base_rows = [(o, "C1", "S1", t, t, "completed", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(1), "PKR") for o in ("O1", "O5")]
    base = spark.createDataFrame(base_rows, retail.ddl("retail_orders"))
    got = changes.change_history(base, updates, ranges=7)
    rows = {(r["order_id"], r["version"]): r for r in got.collect()}
    busy_rows = sorted((r for r in rows.values() if r["order_id"] == "O5"), key=lambda r: r["version"])
    assert [r["version"] for r in busy_rows] == list(range(1, 302))
    assert busy_rows[0]["change_lsn"] is None and [r["change_lsn"] for r in busy_rows[1:]] == list(range(1, 301))
    for a, b in zip(busy_rows, busy_rows[1:]):
        assert a["valid_to"] == b["valid_from"] and not a["is_current"]
    assert busy_rows[-1]["is_current"] and busy_rows[-1]["valid_to"] is None
    assert [r["version"] for r in rows.values() if r["order_id"] == "O9"] == [1]
    assert rows[("O1", 2)]["is_current"] and rows[("O1", 1)]["valid_to"] == t + dt.timedelta(minutes=5)


def test_csv_raw_scan_drops_a_byte_order_mark(spark, scratch):
    path = f"{scratch}/bom.csv"
    with open(path, "w", encoding="utf-8-sig") as out:
        out.write('store_id,name\nS1,"a, ""b"""\nS2,  padded  \n')
    df = files.csv_raw_scan(spark, path)
    assert df.columns == ["store_id", "name"]
    assert sorted(tuple(r) for r in df.collect()) == [("S1", 'a, "b"'), ("S2", "  padded  ")]


def test_malformed_fallback_measure_fails_the_landing(spark):
    bad = _responses(spark, [None], run="r")
    fb = _fallback(spark, [("S9", "2026-06-01", "abc", "1", "1", "1", "1", "dummy_fallback")])
    with pytest.raises(Exception):
        landing.landed_rows(bad, fb).collect()


def test_fingerprint_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("x", None)], "a string, b string")
    r = keys.key_profile(df.withColumn("k", F.lit("k")).select("k", "a", "b"), "k").collect()[0]
    assert r["rows"] == 3 and r["exact_copies"] == 1


class DailyFake:
    """Made-up weather service: a body computed from the URL, failing for one store."""

    def __init__(self, fail_latitude=None):
        self.fail_latitude = fail_latitude

    def __call__(self, url):
        import json
        from urllib.parse import parse_qs, urlparse

        q = parse_qs(urlparse(url).query)
        if self.fail_latitude and q["latitude"][0] == self.fail_latitude:
            raise TimeoutError("timed out")
        days = ["2026-06-01", "2026-06-02"]
        lat = float(q["latitude"][0])
        daily = {"time": days, "temperature_2m_mean": [lat, lat + 1], "precipitation_sum": [0.0, 0.1],
                 "relative_humidity_2m_mean": [50.0, 51.0], "wind_speed_10m_max": [3.0, 4.0], "weather_code": [1, 2]}
        return 200, json.dumps({"daily": daily})


def test_fetched_run_lands_api_rows_or_falls_back(spark, scratch):
    stores = spark.createDataFrame([("S1", "10.5", "60.1"), ("S2", "20.5", "61.0")], "store_id string, latitude string, longitude string")
    fb = _fallback(spark, [("S9", "2026-06-01", "1", "1", "1", "1", "1", "dummy_fallback")])
    ok = landing.fetch_weather_run(spark, stores, "live-1", f"{scratch}/r1", DailyFake(), "2026-06-01", "2026-06-02")
    rows = landing.land(spark, ok, fb, f"{scratch}/landing").collect()
    assert sorted((r["store_id"], r["observed_date"], r["temperature_c"], r["source"]) for r in rows) == [
        ("S1", "2026-06-01", 10.5, "open_meteo"), ("S1", "2026-06-02", 11.5, "open_meteo"),
        ("S2", "2026-06-01", 20.5, "open_meteo"), ("S2", "2026-06-02", 21.5, "open_meteo"),
    ]
    failing = landing.fetch_weather_run(spark, stores, "live-2", f"{scratch}/r2", DailyFake("20.5"), "2026-06-01", "2026-06-02")
    fb_rows = landing.landed_rows(failing, fb).collect()
    assert [(r["store_id"], r["source"]) for r in fb_rows] == [("S9", "dummy_fallback")]


def test_constrained_load_parses_text_and_rejects_a_malformed_value(spark, scratch):
    from lakeload import retail

    def text_frame(table, rows):
        return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in retail.columns(table)))

    tables = {
        "customers": text_frame("customers", [("C1", "A", "B", "a@x", None, None, "Gold", "2020-01-01", "true"),
                                              ("C2", "A", "B", "b@x", None, None, "Gold", "2020-13-01", "true")]),
        "retail_orders": text_frame("retail_orders", [("O1", None, "S1", "2026-07-01 10:00:00", "2026-07-01 10:00:00", "completed", "store", None, "1.005", "0", "0", "1", "PKR")]),
        "order_items": text_frame("order_items", [("O1-1", "O1", "P1", "2", "1.00", "2.00", "PKR")]),
        "payments": text_frame("payments", [("PAY1", "O1", "2026-07-01 10:05:00", "cash", "paid", "1.00", "PKR")]),
    }
    report = {r["table_name"]: r for r in loads.constrained_load(spark, tables, f"{scratch}/db").collect()}
    # The month 13 date does not parse: customers is rejected and nothing is written for it.
    assert not report["customers"]["loaded"] and report["customers"]["failed_rows"] == 1
    assert not files.path_exists(spark, f"{scratch}/db/customers")
    # The order's null customer fails only its not-null rule.
    assert not report["retail_orders"]["loaded"] and report["retail_orders"]["failed_rows"] == 1
    # Children of a rejected parent fail their reference rule.
    assert not report["order_items"]["loaded"] and not report["payments"]["loaded"]
