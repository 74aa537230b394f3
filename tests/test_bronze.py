"""Raw tables from reference files and readers, their verification and their audit."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.operators.lineage import LINEAGE_COLUMNS, stamp_extraction, utc_now
from lakeload.plans import bronze, landing
from lakeload.session import read_table
from lakeload.sources import files
from lakeload.sources.jdbc import hash_predicates


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_reference_files_are_copied_from_csv(spark, scratch, root):
    for name in retail.REFERENCE_FILES:
        files.csv_export(read_table(spark, root, name), f"{scratch}/in/{name}.csv")
    reader = bronze.reference_csv(spark, f"{scratch}/in")
    for _ in range(2):  # a rerun replaces the rows
        listed = {r["table_name"]: r for r in bronze.build_bronze(spark, root, reference_reader=reader, out=f"{scratch}/out").collect()}
        for name in retail.REFERENCE_FILES:
            source, stored = read_table(spark, root, name), files.read_snapshot(spark, f"{scratch}/out/bronze/{name}")
            assert stored.columns == listed[name]["columns"] == [*source.columns, *LINEAGE_COLUMNS]
            assert sorted(stored.drop(*LINEAGE_COLUMNS).collect(), key=str) == sorted(source.collect(), key=str)
            origin = stored.select("_source_system", "_source_object", F.col("_ingestion_ts").isNotNull()).distinct().collect()
            assert [tuple(r) for r in origin] == [("flat_file", f"data/source/flat_files/{name}.csv", True)]
        assert len(listed) == 9


def test_verification_fails_when_a_reader_drops_a_row(spark, root):
    lossy = lambda table: read_table(spark, root, table).where(F.col("payment_id") != first if table == "payments" else F.lit(True))
    first = read_table(spark, root, "payments").agg(F.min("payment_id")).first()[0]
    with pytest.raises(ValueError, match="failed for: payments$"):
        bronze.verify_bronze(spark, root, database_reader=lossy)


def test_audit_finds_lost_and_changed_tables(spark, scratch):
    frames = {n: spark.createDataFrame([(1, "x"), (2, None)], "id int, v string") for n in ("same", "more", "narrow", "turned")}
    sources = [bronze.BronzeSource(n, "s", n, lambda df=df: df) for n, df in frames.items()]
    bronze.build(spark, sources, f"{scratch}/bronze")
    bronze.require_unchanged(bronze.audit_manifest(spark, scratch))
    stored = {n: files.read_snapshot(spark, f"{scratch}/bronze/{n}") for n in frames}
    files.snapshot_write(stored["more"].unionAll(stored["more"]), f"{scratch}/bronze/more")
    files.snapshot_write(stored["narrow"].drop("v"), f"{scratch}/bronze/narrow")
    files.snapshot_write(stored["turned"].select(*reversed(stored["turned"].columns)), f"{scratch}/bronze/turned")
    report = bronze.audit_manifest(spark, scratch)
    found = {r["table_name"]: (r["path"], r["listed_rows"], r["stored_rows"], r["missing_columns"], r["status"]) for r in report.collect()}
    assert found == {
        "same": ("bronze/same", 2, 2, [], "ok"),
        "more": ("bronze/more", 2, 4, [], "changed"),
        "narrow": ("bronze/narrow", 2, 2, ["v"], "changed"),
        "turned": ("bronze/turned", 2, 2, [], "changed"),
    }
    with pytest.raises(ValueError, match="more .changed., narrow"):
        bronze.require_unchanged(report)


def test_audit_names_an_absent_table(spark, scratch):
    source = bronze.BronzeSource("a", "s", "a", lambda: spark.createDataFrame([(1,)], "id int"))
    bronze.build(spark, [source], f"{scratch}/first/bronze")
    # The manifest alone, as if the tables beside it had been lost.
    manifest = spark.read.text(f"{scratch}/first/bronze/_manifest/*")
    manifest.write.text(f"{scratch}/second/bronze/_manifest/1")
    row = bronze.audit_manifest(spark, f"{scratch}/second").first()
    assert (row["status"], row["stored_rows"], row["missing_columns"]) == ("missing", 0, sorted(["id", *LINEAGE_COLUMNS]))


def test_hash_predicates_put_every_row_in_one_part():
    db = duckdb.connect()
    # Stands in for PostgreSQL's function of that name: signed 32-bit values, the least one included.
    db.sql("create macro hashtext(t) as case t when '7' then -2147483648 else (hash(t) % 4294967296)::bigint - 2147483648 end")
    db.sql("create table t as select case when i % 9 = 0 then null else i::text end as k from range(1000) r(i)")
    sizes = [db.execute(f"select count(*) from t where {p}").fetchone()[0] for p in hash_predicates("k", 4)]
    assert sum(sizes) == 1000 and min(sizes) > 0


def test_extraction_stamp_is_one_utc_instant(spark):
    before = utc_now().isoformat()
    stamps = {r[0] for r in stamp_extraction(spark.range(20).repartition(3)).select("_extraction_ts").collect()}
    assert len(stamps) == 1 and before <= min(stamps) <= utc_now().isoformat() and min(stamps).endswith("+00:00")


def test_fallback_rows_meet_runs_by_inclusive_dates(spark):
    days = [f"2026-{m:02}-{d:02}" for m in (6, 7, 8) for d in (1, 15, 28)]
    ranges = [("a", "2026-06-15", "2026-08-01"), ("reversed", "2026-08-01", "2026-06-01"), ("one", "2026-07-15", "2026-07-15"), ("none", "x", "y")]
    runs = spark.createDataFrame(ranges, "run_id string, __start string, __end string")
    found = landing._fallback_for_runs(spark.createDataFrame([(d,) for d in days], "observed_date string"), runs).collect()
    want = {(n, d) for n, a, b in ranges for d in days if a <= d <= b}
    assert len(found) == len(want) and {(r["run_id"], r["observed_date"]) for r in found} == want
