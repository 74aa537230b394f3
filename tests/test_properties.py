"""Range-split change-feed algorithms agree with a sequential brute force on random feeds."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeload import retail
from lakeload.plans import changes

T0 = dt.datetime(2026, 9, 1)

feeds = st.lists(
    st.tuples(st.sampled_from(["O1", "O2", "O3", "O4"]), st.integers(0, 500), st.integers(-300, 300)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: r[1],
)


def _rows(feed):
    return [
        (order, lsn, "C1", "S1", T0, T0 + dt.timedelta(minutes=m), "completed", "store", None,
         Decimal(1), Decimal(0), Decimal(0), Decimal(lsn), "PKR")
        for order, lsn, m in feed
    ]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds, ranges=st.integers(1, 9), with_base=st.sets(st.sampled_from(["O1", "O2", "O5"])))
def test_change_history_matches_brute_force(spark, feed, ranges, with_base):
    updates = spark.createDataFrame(_rows(feed) + _rows(feed[:1]), retail.ddl("order_updates"))
    base_rows = [(o, "C1", "S1", T0, T0, "completed", "store", None, Decimal(1), Decimal(0), Decimal(0), Decimal(0), "PKR") for o in sorted(with_base)]
    base = spark.createDataFrame(base_rows, retail.ddl("retail_orders"))
    got = {(r["order_id"], r["version"]): (r["change_lsn"], r["valid_from"], r["valid_to"], r["is_current"]) for r in changes.change_history(base, updates, ranges).collect()}
    want = {}
    orders = {o for o, _, _ in feed} | set(with_base)
    for order in orders:
        versions = ([(None, T0)] if order in with_base else []) + sorted((lsn, T0 + dt.timedelta(minutes=m)) for o, lsn, m in feed if o == order)
        for i, (lsn, ts) in enumerate(versions):
            nxt = versions[i + 1][1] if i + 1 < len(versions) else None
            want[(order, i + 1)] = (lsn, ts, nxt, i + 1 == len(versions))
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds, ranges=st.integers(1, 9))
def test_late_changes_match_brute_force(spark, feed, ranges):
    updates = spark.createDataFrame(_rows(feed), retail.ddl("order_updates"))
    got = {r["change_lsn"]: (r["prior_max_updated_at"], r["lag_seconds"]) for r in changes.late_changes(updates, ranges).collect()}
    want = {}
    best = None
    for order, lsn, m in sorted(feed, key=lambda r: r[1]):
        ts = T0 + dt.timedelta(minutes=m)
        if best is not None and best > ts:
            want[lsn] = (best, int((best - ts).total_seconds()))
        best = ts if best is None or ts > best else best
    assert got == want


links = st.lists(st.tuples(st.integers(0, 14), st.integers(0, 6)), max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=links, extra=st.sets(st.integers(0, 14)))
def test_connected_components_match_union_find(spark, pairs, extra):
    from lakeload.operators.graph import connected_components

    node_ids = sorted({n for n, _ in pairs} | extra) or [0]
    nodes = spark.createDataFrame([(f"N{n:02d}",) for n in node_ids], "node string")
    edges = spark.createDataFrame([(f"N{n:02d}", f"A{a}") for n, a in pairs], "node string, attr string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    parent = {f"N{n:02d}": f"N{n:02d}" for n in node_ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for n, a in pairs:
        name = f"N{n:02d}"
        if a in first:
            x, y = find(first[a]), find(name)
            parent[max(x, y)] = min(x, y)
        else:
            first[a] = name
    assert got == {n: find(n) for n in parent}
