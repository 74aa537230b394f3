"""Raw ("bronze") snapshots: copy every source, stamp lineage, verify, and prove reruns are idempotent.

Nine snapshots: the four operational tables (typed, from the database), the
four reference files (all text) and the weather landing (JSON Lines). Each is
replaced atomically on every run; the manifest is saved after all tables.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.functions.text import row_fingerprint
from lakeload.operators import counts
from lakeload.operators.lineage import LINEAGE_COLUMNS, add_lineage, utc_now
from lakeload.plans import landing
from lakeload.session import read_table, run_dir
from lakeload.sources import files

# The landing's fields in alphabetical order, as a JSON reader presents them.
LANDING_READ_SCHEMA = ", ".join(
    f"`{name}` {kind}"
    for name, kind in sorted(
        (part.strip().split(" ", 1) for part in landing.LANDING_SCHEMA.split(",")), key=lambda p: p[0]
    )
)


@dataclass(frozen=True)
class BronzeSource:
    """One source of a raw snapshot."""

    table_name: str
    source_system: str
    source_object: str
    read: Callable[[], DataFrame]


def retail_sources(spark: SparkSession, root: str, landing_root: str, database_reader=None,
                   reference_reader=None) -> list[BronzeSource]:
    """The nine retail sources.

    ``database_reader(table)`` reads an operational table with its declared
    types (e.g. :func:`lakeload.sources.jdbc.jdbc_scan`), ``reference_reader(name)``
    a reference file as text (e.g. :func:`reference_csv`). Tables without a reader
    come from the extracts under ``root``.
    """
    db = database_reader or (lambda t: read_table(spark, root, t))
    reference = reference_reader or (lambda t: read_table(spark, root, t))
    out = [BronzeSource(t, retail.SYSTEM_DATABASE, t, (lambda t=t: db(t))) for t in retail.OPERATIONAL]
    out += [
        BronzeSource(t, retail.SYSTEM_FLAT_FILE, retail.FLAT_FILE_OBJECT.format(name=t), (lambda t=t: reference(t)))
        for t in retail.REFERENCE_FILES
    ]
    out.append(
        BronzeSource(
            "weather",
            retail.SYSTEM_WEATHER_LANDING,
            retail.WEATHER_LANDING_OBJECT,
            lambda: landing.read_landing(spark, landing_root, LANDING_READ_SCHEMA),
        )
    )
    return out


def reference_csv(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """A reader of the headed files ``<name>.csv`` in ``folder``, every column as text."""
    return lambda name: files.csv_raw_scan(spark, f"{folder.rstrip('/')}/{name}.csv")


def source_counts(spark: SparkSession, root: str, landing_root: str) -> dict[str, int]:
    """Rows of each source, counted apart from any load: table rows under ``root`` and lines of the landing."""
    tables = {t: read_table(spark, root, t) for t in [*retail.OPERATIONAL, *retail.REFERENCE_FILES]}
    found = {r["table_name"]: r["row_count"] for r in counts.row_counts(tables).collect()}
    landed = landing.landing_paths(spark, landing_root)
    return found | {"weather": spark.read.text(landed).count() if landed else 0}


MANIFEST_SCHEMA = "table_name string, source_system string, source_object string, row_count bigint, columns array<string>"
SAVED_MANIFEST_SCHEMA = (
    "generated_at_utc string, write_mode string, tables array<struct<table_name: string, source_system: string, "
    "source_object: string, row_count: bigint, columns: array<string>, path: string>>"
)


def build(spark: SparkSession, sources: list[BronzeSource], bronze_root: str, fmt: str = "parquet",
          concurrency: int = 4) -> tuple[DataFrame, dict]:
    """Write every source as a snapshot under ``bronze_root/<table_name>``.

    Tables are written as concurrent Spark jobs (``concurrency`` at a time),
    all stamped with the same ingestion instant; each commits on its own.
    Returns the manifest frame and, per table, the path its previous snapshot
    was moved to (None on a first run). The saved manifest also has each table's
    path, relative to the folder that holds ``bronze_root``.
    """
    ingested_at = utc_now()

    def write(src: BronzeSource):
        stamped = add_lineage(src.read(), src.source_system, src.source_object, ingested_at)
        result = files.snapshot_write(stamped, f"{bronze_root}/{src.table_name}", fmt)
        return (src.table_name, src.source_system, src.source_object, result["rows"], stamped.columns), result["previous"]

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        written = list(pool.map(write, sources))
    rows = [row for row, _ in written]
    previous = {row[0]: prev for row, prev in written}
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    layer = bronze_root.rstrip("/").rpartition("/")[2]
    placed = [(*row, f"{layer}/{row[0]}") for row in rows]
    record = spark.createDataFrame([(ingested_at.isoformat(), "overwrite", placed)], SAVED_MANIFEST_SCHEMA)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    record.coalesce(1).write.mode("errorifexists").json(f"{bronze_root}/_manifest/{stamp}")
    return manifest, previous


def build_bronze(spark: SparkSession, root: str, database_reader=None, reference_reader=None,
                 out: str | None = None) -> DataFrame:
    """Land the weather, then copy all nine sources into raw snapshots with lineage; returns the manifest.

    Readers as in :func:`retail_sources`. Tables go to ``<out>/bronze``, by default in a fresh folder.
    """
    out = out or run_dir(spark, "bronze")
    landing.land_weather(spark, root, f"{out}/landing/weather")
    sources = retail_sources(spark, root, f"{out}/landing/weather", database_reader, reference_reader)
    manifest, _ = build(spark, sources, f"{out}/bronze")
    return manifest


def read_manifest(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The tables that the latest saved manifest under ``bronze_root`` lists, one row each."""
    saved = files.file_names(spark, f"{bronze_root}/_manifest")
    if not saved:
        raise ValueError(f"no manifest under {bronze_root}")
    record = spark.read.schema(SAVED_MANIFEST_SCHEMA).json(f"{bronze_root}/_manifest/{saved[-1]}")
    return record.select(F.inline("tables"))


def audit_manifest(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """Compare the tables stored under ``out`` with the manifest in ``<out>/bronze``, without any source.

    One row per listed table, with ``status`` ``missing`` (no such table), ``changed``
    (other rows or columns, or columns in another order) or ``ok``. The report is
    saved under ``<out>/audits``; pass it to :func:`require_unchanged` to fail the run.
    """
    frames = []
    for listed in read_manifest(spark, f"{out}/bronze").collect():  # a row per table, not per record
        path = f"{out}/{listed['path']}"
        present = files.current_path(spark, path) is not None
        table = files.read_snapshot(spark, path, fmt) if present else spark.createDataFrame([], "none int")
        columns = table.columns if present else []
        same = F.lit(columns == listed["columns"]) & (F.col("stored_rows") == listed["row_count"])
        frames.append(
            table.agg(F.count(F.lit(1)).alias("stored_rows")).select(
                F.lit(listed["table_name"]).alias("table_name"),
                F.lit(listed["source_system"]).alias("source_system"),
                F.lit(listed["path"]).alias("path"),
                F.lit(listed["row_count"]).cast("bigint").alias("listed_rows"),
                "stored_rows",
                F.lit(sorted(set(listed["columns"]) - set(columns))).cast("array<string>").alias("missing_columns"),
                F.when(F.lit(not present), "missing").when(same, "ok").otherwise("changed").alias("status"),
            )
        )
    report = counts.union_reports(frames)
    saved = f"{out}/audits/{utc_now():%Y%m%dT%H%M%S%f}"
    files.write_table(report.coalesce(1), saved, "json")
    return spark.read.schema(report.schema).json(saved)


def require_unchanged(report: DataFrame) -> None:
    """Fail when a table of an audit report is lost or changed."""
    bad = [f"{r['table_name']} ({r['status']})" for r in report.where(F.col("status") != "ok").collect()]
    if bad:
        raise ValueError(f"stored tables differ from their manifest: {', '.join(sorted(bad))}")


def verify(spark: SparkSession, bronze_root: str, expected, fmt: str = "parquet") -> DataFrame:
    """``(table_name, expected, actual, metadata_nulls, passed)`` per expected table.

    An absent table reads as 0 rows and fails; an absent lineage column fails
    its table without stopping the others. A row with several null lineage
    values counts once.
    """
    frames = []
    exp = expected.items() if isinstance(expected, dict) else expected
    for table, want in exp:
        path = f"{bronze_root}/{table}"
        if not files.path_exists(spark, path):
            frames.append(
                spark.createDataFrame([(table, int(want), 0, 0, False)], "table_name string, expected bigint, actual bigint, metadata_nulls bigint, passed boolean")
            )
            continue
        df = files.read_snapshot(spark, path, fmt)
        present = [c for c in LINEAGE_COLUMNS if c in df.columns]
        any_null = F.lit(False)
        for c in present:
            any_null = any_null | F.col(c).isNull()
        complete = len(present) == len(LINEAGE_COLUMNS)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("actual"), F.count_if(any_null).alias("metadata_nulls")).select(
                F.lit(table).alias("table_name"),
                F.lit(int(want)).cast("bigint").alias("expected"),
                F.col("actual").cast("bigint").alias("actual"),
                F.col("metadata_nulls").cast("bigint").alias("metadata_nulls"),
                ((F.col("actual") == F.lit(int(want))) & F.lit(complete) & (F.col("metadata_nulls") == 0)).alias("passed"),
            )
        )
    return counts.union_reports(frames)


def require_passed(report: DataFrame) -> None:
    """Fail when any row of a verification report did not pass (call after saving the report)."""
    failed = [r["table_name"] for r in report.where(~F.col("passed")).select("table_name").collect()]
    if failed:
        raise ValueError(f"raw snapshot verification failed for: {', '.join(sorted(failed))}")


def verify_bronze(spark: SparkSession, root: str, expected: dict[str, int] | None = None, database_reader=None,
                  reference_reader=None) -> DataFrame:
    """Build the raw snapshots, read them back and verify counts and lineage.

    ``expected`` gives the rows of each table as the sources report them; by
    default the extracts under ``root`` are counted, apart from the load. The full
    report is saved before the run fails on any table that did not pass.
    """
    out = run_dir(spark, "bronze")
    build_bronze(spark, root, database_reader, reference_reader, out)
    expected = expected or source_counts(spark, root, f"{out}/landing/weather")
    report = verify(spark, f"{out}/bronze", expected)
    files.write_table(report.coalesce(1), f"{out}/verification", "json")
    saved = spark.read.schema(report.schema).json(f"{out}/verification")
    require_passed(saved)
    return saved


def same_rows(first: DataFrame, second: DataFrame, ignore=("_ingestion_ts",)) -> DataFrame:
    """One row: rows_first, rows_second, same_rows (equal multisets over all but ``ignore``).

    Rows are counted per side for each distinct row in one shuffle, grouped on
    a 96-bit row fingerprint rather than every column; the multisets are equal
    when every distinct row has the same count on both sides.
    """
    cols = [c for c in first.columns if c not in ignore]
    tagged = first.select(*row_fingerprint(cols), F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        second.select(*row_fingerprint(cols), F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    per_row = tagged.groupBy("__h1", "__h2").agg(F.sum("__a").alias("__a"), F.sum("__b").alias("__b"))
    return per_row.agg(
        F.coalesce(F.sum("__a"), F.lit(0)).cast("bigint").alias("rows_first"),
        F.coalesce(F.sum("__b"), F.lit(0)).cast("bigint").alias("rows_second"),
        (F.count_if(F.col("__a") != F.col("__b")) == 0).alias("same_rows"),
    )


def rerun_idempotence_check(spark: SparkSession, root: str) -> DataFrame:
    """Build the raw snapshots twice on unchanged inputs and compare the two versions of every table."""
    out = run_dir(spark, "bronze_rerun")
    landing_root = f"{out}/landing/weather"
    landing.land_weather(spark, root, landing_root)
    sources = retail_sources(spark, root, landing_root)
    build(spark, sources, f"{out}/bronze")
    _, previous = build(spark, sources, f"{out}/bronze")
    frames = []
    for src in sources:
        first = files.read_snapshot(spark, previous[src.table_name])
        second = files.read_snapshot(spark, f"{out}/bronze/{src.table_name}")
        frames.append(counts.labelled(same_rows(first, second), table_name=src.table_name))
    return counts.union_reports(frames)
