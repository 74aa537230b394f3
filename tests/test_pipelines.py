"""Pipeline edge cases: verifier defects, export gating, request encoding."""

import pytest
from pyspark.sql import functions as F

from lakeload.operators import weather
from lakeload.operators.lineage import add_lineage
from lakeload.plans import bronze, loads
from lakeload.sources import files


def test_verify_reports_missing_table_and_lineage_without_crashing(spark, scratch):
    root = f"{scratch}/bronze"
    good = add_lineage(spark.createDataFrame([(1,), (2,)], "id int"), "s", "o")
    files.snapshot_write(good, f"{root}/good")
    # One row with two null lineage values counts once.
    nulls = good.withColumn("_source_system", F.when(F.col("id") == 1, F.lit(None)).otherwise(F.lit("s"))).withColumn(
        "_source_object", F.when(F.col("id") == 1, F.lit(None)).otherwise(F.lit("o"))
    )
    files.snapshot_write(nulls, f"{root}/nulls")
    files.snapshot_write(good.drop("_source_object"), f"{root}/no_lineage")
    report = {r["table_name"]: r for r in bronze.verify(spark, root, {"good": 2, "nulls": 2, "no_lineage": 2, "absent": 5}).collect()}
    assert report["good"]["passed"]
    assert report["nulls"]["metadata_nulls"] == 1 and not report["nulls"]["passed"]
    assert report["no_lineage"]["actual"] == 2 and not report["no_lineage"]["passed"]
    assert report["absent"]["actual"] == 0 and not report["absent"]["passed"]
    with pytest.raises(ValueError):
        bronze.require_passed(bronze.verify(spark, root, {"absent": 1}))


def test_lineage_columns_come_last_and_replace_same_names(spark):
    df = spark.createDataFrame([("x", "old")], "a string, _source_system string").repartition(3)
    out = add_lineage(df, "sys", "obj")
    assert out.columns == ["a", "_ingestion_ts", "_source_system", "_source_object"]
    assert out.select("_source_system").distinct().collect()[0][0] == "sys"


def test_export_fails_before_writing_on_missing_or_wrong_counts(spark, scratch):
    tables = {"a": spark.createDataFrame([(1,)], "x int"), "b": spark.createDataFrame([(1,), (2,)], "x int")}
    groups = {"a": "g1", "b": "g2"}
    with pytest.raises(ValueError):
        loads.prepare(spark, tables, {"a": 1, "b": 3}, groups, f"{scratch}/out1")
    assert not files.path_exists(spark, f"{scratch}/out1")
    with pytest.raises(ValueError):
        loads.prepare(spark, tables, {"a": 1, "missing": 1}, groups, f"{scratch}/out2")
    assert not files.path_exists(spark, f"{scratch}/out2")
    manifest = loads.prepare(spark, tables, {"b": 2}, groups, f"{scratch}/out3").collect()
    assert [(r["dataset"], r["file"], r["rows"]) for r in manifest] == [("b", "g2/b.csv", 2)]
    assert not files.path_exists(spark, f"{scratch}/out3/g1")


def test_request_urls_are_form_encoded(spark):
    # Made-up coordinates exercising the encoder: space, tilde, star and slash.
    stores = spark.createDataFrame([("S1", "1.5 ~*", "2/3")], "store_id string, latitude string, longitude string")
    url = weather.build_requests(stores, "http://h/x", "2026-06-01", "2026-06-02").collect()[0]["url"]
    assert url == (
        "http://h/x?latitude=1.5+~%2A&longitude=2%2F3&start_date=2026-06-01&end_date=2026-06-02"
        "&daily=temperature_2m_mean%2Cprecipitation_sum%2Crelative_humidity_2m_mean%2Cwind_speed_10m_max%2Cweather_code"
        "&timezone=Asia%2FKarachi"
    )
    with pytest.raises(ValueError):
        weather.build_requests(stores, "http://h/x", "2026-06-02", "2026-06-01")


@pytest.mark.parametrize("table", ["customers", "retail_orders", "stream_events", "weather_responses", "products"])
def test_exported_csv_reads_back_to_the_same_values(spark, scratch, table):
    import os

    from pyspark.sql import functions as F


    from lakeload import retail
    from lakeload.session import read_table

    source = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), table)
    manifest = loads.prepare(spark, {table: source}, {table: source.count()}, retail.SOURCE_GROUPS, f"{scratch}/export").collect()
    back = files.csv_typed_scan(spark, f"{scratch}/export/{manifest[0]['file']}", retail.SCHEMAS[table], multi_line=True)
    assert back.where(F.size("malformed_columns") > 0).count() == 0
    # The export writes whole seconds, so compare with the source cut to seconds.
    cut = source.select(
        *[F.date_trunc("second", F.col(c)).cast(k).alias(c) if k.startswith("timestamp") else F.col(c) for c, k in retail.SCHEMAS[table]]
    )
    assert sorted(back.drop("malformed_columns").collect(), key=str) == sorted(cut.collect(), key=str)



def test_snapshot_write_works_for_other_formats(spark, scratch):
    path = f"{scratch}/orc_table"
    first = files.snapshot_write(spark.createDataFrame([(1, "a"), (2, None)], "id int, v string"), path, fmt="orc")
    second = files.snapshot_write(spark.createDataFrame([(3, "c")], "id int, v string"), path, fmt="orc")
    assert first["rows"] == 2 and second["rows"] == 1 and second["previous"] is not None
    assert [tuple(r) for r in files.snapshot_scan(spark, path, "orc").collect()] == [(3, "c")]
    assert sorted(tuple(r) for r in files.snapshot_scan(spark, second["previous"], "orc").collect()) == [(1, "a"), (2, None)]


def test_jsonl_land_keeps_nulls_and_non_ascii(spark, scratch):
    # Made-up store names with non-ASCII text.
    df = spark.createDataFrame([("S1", "Lāhaur", None), ("S2", "Kōṭ", 1.5)], "store_id string, name string, rain double")
    path = f"{scratch}/landing.jsonl"
    assert files.jsonl_land(df, path)["rows"] == 2
    lines = sorted(r[0] for r in spark.read.text(path).collect())
    assert lines[0] == '{"store_id":"S1","name":"Lāhaur","rain":null}'
    back = files.jsonl_scan(spark, path, "store_id string, name string, rain double")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
