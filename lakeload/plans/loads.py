"""Source preparation (count check, grouped CSV export, manifest) and the constrained load."""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeload import retail
from lakeload.functions import rules as R
from lakeload.operators import counts
from lakeload.operators.typing import parse
from lakeload.plans.checks import operational_rules
from lakeload.session import read_tables, run_dir
from lakeload.sources import files

SOURCE_MANIFEST_SCHEMA = "dataset string, source_group string, rows bigint, columns array<string>, file string"


def prepare(spark: SparkSession, tables: dict[str, DataFrame], expected, groups: dict[str, str], export_root: str) -> DataFrame:
    """Check every expected dataset and count, then export each as headed CSV and save a manifest.

    All datasets and counts are checked before anything is written: a missing
    dataset or a wrong count fails the job with nothing exported. Datasets not
    expected are ignored. Each export goes to ``<group>/<dataset>.csv`` (a
    folder of headed part files written in parallel).
    """
    report = counts.reconcile_counts(spark, tables, expected).collect()
    missing = sorted(r["table_name"] for r in report if r["status"] == "missing")
    wrong = sorted(f"{r['table_name']} (expected {r['expected']}, found {r['actual']})" for r in report if r["status"] == "mismatch")
    if missing or wrong:
        raise ValueError(f"source check failed; missing: {missing}; wrong counts: {wrong}")
    def export(r):
        name = r["table_name"]
        rel = f"{groups[name]}/{name}.csv"
        files.csv_export(tables[name], f"{export_root}/{rel}")
        return (name, groups[name], int(r["actual"]), tables[name].columns, rel)

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(export, report))
    manifest = spark.createDataFrame(rows, SOURCE_MANIFEST_SCHEMA)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{export_root}/_manifest/{stamp}")
    return manifest


def prepare_sources(spark: SparkSession, root: str, expected) -> DataFrame:
    """Check the twelve raw datasets against ``expected`` counts, export them by source group, record a manifest.

    ``expected`` maps dataset names to counts (a mapping, pairs or a frame of
    ``(table_name, expected)``).
    """
    tables = read_tables(spark, root, retail.RAW_TABLES)
    return prepare(spark, tables, expected, retail.SOURCE_GROUPS, run_dir(spark, "prepare_sources"))


def typed_with_rules(df: DataFrame, table: str) -> tuple[DataFrame, list[R.Rule]]:
    """Parse a table into its declared types; a non-null value that does not parse breaks ``<column>_type``."""
    cols = []
    rules = []
    for name, kind in retail.SCHEMAS[table]:
        source = F.col(name)
        if df.schema[name].dataType.simpleString() == kind:
            cols.append(source.alias(name))
            continue
        parsed = parse(source, kind)
        cols.append(parsed.alias(name))
        cols.append((source.isNotNull() & parsed.isNull()).alias(f"__type_{name}"))
        rules.append(R.flag(f"__type_{name}", f"{name}_type"))
    return df.select(*cols), rules


LOAD_REPORT_SCHEMA = "table_name string, failed_rows bigint, loaded boolean, rows_loaded bigint"


def constrained_load(spark: SparkSession, tables: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Load the operational tables parents first, each only if every row passes every rule.

    References are checked against each parent as loaded (empty when it was
    rejected). Each table takes one pass: its typed rows are written to a
    staging folder while an observation counts the rows breaking a rule; the
    staging folder is renamed into place only when that count is zero, and
    otherwise removed, so a rejected table writes nothing.
    """
    loaded: dict[str, DataFrame] = {}
    report = []
    for table in retail.OPERATIONAL:
        typed, type_rules = typed_with_rules(tables[table], table)
        flagged, rules = operational_rules(table, typed, loaded)
        obs = Observation(f"load_{table}_{uuid.uuid4().hex[:8]}")
        observed = flagged.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(R.any_failed(rules + type_rules)).alias("failed"),
        ).select(*retail.columns(table))
        target = f"{target_root}/{table}"
        staging = files.staging_path(target)
        files.write_table(observed, staging)
        failed, rows = int(obs.get["failed"]), int(obs.get["rows"])
        if failed == 0:
            files.replace_atomically(spark, staging, target)
            loaded[table] = files.read_snapshot(spark, target)
            report.append((table, 0, True, rows))
        else:
            files.remove_own_staging(spark, staging)
            loaded[table] = spark.createDataFrame([], retail.ddl(table))
            report.append((table, failed, False, 0))
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def constrained_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the four operational tables parents first, each only if all its rows pass every rule."""
    return constrained_load(spark, read_tables(spark, root, retail.OPERATIONAL), f"{run_dir(spark, 'constrained_load')}/tables")

