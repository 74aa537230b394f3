"""File scans and sinks: Parquet snapshots, CSV and JSON Lines.

New rows are written to a staging folder beside the target. Only a complete
write is put in place, by two renames through Hadoop's ``FileSystem``: the
previous snapshot moves to a hidden ``_replaced`` folder, then the new one takes
its name. A job that stops between the two loses nothing: while the target is
missing, its latest displaced snapshot counts as the current one. Displaced
snapshots are never deleted by this library; retention is the operator's choice. With ``fmt="delta"`` the write goes through Delta's own
atomic overwrite instead.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.typing import parse


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists on the cluster file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``, sorted; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def displaced(spark: SparkSession, parent: str) -> dict[str, str]:
    """The latest displaced snapshot of each table that ever was in ``parent``, by table name."""
    fs, p = _fs(spark, f"{parent}/_replaced")
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []
    found = [re.fullmatch(r"(.*)-[0-9]{20}-[0-9a-f]{12}", n) for n in names]
    return {m[1]: f"{parent}/_replaced/{m[0]}" for m in found if m}


def current_path(spark: SparkSession, target: str) -> str | None:
    """Where the table at ``target`` is now: there, or displaced by a swap that was interrupted."""
    if path_exists(spark, target):
        return target
    parent, _, name = target.rstrip("/").rpartition("/")
    return displaced(spark, parent).get(name)


def replace_atomically(spark: SparkSession, staging: str, target: str) -> str | None:
    """Move a completely written ``staging`` folder to ``target``.

    A previous ``target`` is moved to ``<parent>/_replaced/<name>-<time>-<id>``: a
    hidden folder that Spark's file listing and partition discovery skip.
    Returns that path, or None when there was no previous target.
    """
    previous = None
    if path_exists(spark, target):
        parent, _, name = target.rstrip("/").rpartition("/")
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        previous = f"{parent}/_replaced/{name}-{stamp}-{uuid.uuid4().hex[:12]}"
        _rename(spark, target, previous)
    _rename(spark, staging, target)
    return previous


def remove_own_staging(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder written earlier in the same run (never a caller's path)."""
    if "/_staging/" not in staging:
        raise ValueError(f"not a staging folder: {staging}")
    fs, p = _fs(spark, staging)
    fs.delete(p, True)


def staging_path(target: str) -> str:
    """A fresh hidden staging folder beside ``target``."""
    parent, _, name = target.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, **options) -> None:
    """Write a new table at ``path`` (which must not exist yet)."""
    writer = df.write.format(fmt).mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table's current snapshot by path."""
    return spark.read.format(fmt).load(current_path(spark, path) or path)


def snapshot_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table's current snapshot by path (same as :func:`read_snapshot`)."""
    return read_snapshot(spark, path, fmt)


def snapshot_write(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, metrics=None) -> dict:
    """Replace the table at ``path`` with ``df``'s rows and schema.

    The row count, and any ``metrics`` (name to aggregate column), are
    observed while writing, with no second pass over the source. Returns
    ``{"rows": n, "previous": path-or-None, **metrics}``.
    """
    spark = df.sparkSession
    obs = Observation(f"snapshot_{uuid.uuid4().hex[:8]}")
    extra = [expr.alias(name) for name, expr in (metrics or {}).items()]
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra)
    if fmt == "delta":
        writer = observed.write.format("delta").mode("overwrite").option("overwriteSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        previous = None
    else:
        staging = staging_path(path)
        write_table(observed, staging, fmt, partition_by)
        previous = replace_atomically(spark, staging, path)
    seen = obs.get
    return {"previous": previous, **{k: seen[k] for k in seen}, "rows": int(seen["rows"])}


def csv_raw_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed CSV with every column read as text.

    Quotes are escaped by doubling, as CSV writers do; a byte-order mark is
    dropped. Set ``multi_line`` for quoted values that span lines.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )


# Marks an unquoted empty field while reading typed CSV, so that it can be told
# apart from a quoted empty string ("").
_UNQUOTED_EMPTY = "\u0000"
#: Holds a CSV row whose number of fields is not that of the columns.
WRONG_WIDTH = "_wrong_width"


def csv_text_scan(spark: SparkSession, path: str, columns, multi_line: bool = False, widths: bool = False) -> DataFrame:
    """A headed CSV read by position into the given column names, all as text.

    An unquoted empty field becomes null and a quoted ``""`` an empty string. With
    ``widths``, a row with too few or too many fields has its text in one more
    column, ``_wrong_width``, which is null in all others.
    """
    schema = ", ".join(f"`{c}` string" for c in [*columns, *[WRONG_WIDTH] * widths])
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("enforceSchema", True)
        .option("columnNameOfCorruptRecord", WRONG_WIDTH)
        .schema(schema)
        .csv(path)
    )
    return df


def csv_typed_scan(spark: SparkSession, path: str, schema, multi_line: bool = False) -> DataFrame:
    """A headed CSV parsed by position into a declared schema.

    ``schema`` is a list of ``(column, Spark type)``. Values are read as text
    first, so nothing is silently dropped, then cast; ``malformed_columns``
    lists the columns whose non-null text did not parse (an empty unquoted
    field is null, a quoted ``""`` is an empty string), and ``_wrong_width`` for
    a row with too few or too many fields. Decimals round half up
    to their scale; a value too large for its type is malformed.
    """
    text = csv_text_scan(spark, path, [c for c, _ in schema], multi_line, widths=True)
    values = []
    flags = []
    for column, kind in schema:
        src = F.col(column)
        parsed = parse(src, kind)
        values.append(parsed.alias(column))
        flags.append(F.when(src.isNotNull() & parsed.isNull(), F.lit(column)))
    flags.append(F.when(F.col(WRONG_WIDTH).isNotNull(), F.lit(WRONG_WIDTH)))
    malformed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return text.select(*values, malformed.alias("malformed_columns"))


def jsonl_scan(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """JSON Lines; with no schema, Spark infers one (fields come back alphabetically)."""
    reader = spark.read.option("encoding", "UTF-8").options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def jsonl_land(df: DataFrame, path: str, **options) -> dict:
    """Write JSON Lines with null fields kept and swap them in atomically.

    Validation must happen before this call: a failure while writing leaves the
    previous landing in place.
    """
    spark = df.sparkSession
    staging = staging_path(path)
    obs = Observation(f"land_{uuid.uuid4().hex[:8]}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("encoding", "UTF-8")
        .options(**options)
        .json(staging)
    )
    rows = int(obs.get["rows"])
    previous = replace_atomically(spark, staging, path)
    return {"rows": rows, "previous": previous}


def csv_export(df: DataFrame, path: str) -> None:
    """Write headed UTF-8 CSV: quotes doubled, values unpadded, timestamps ``yyyy-MM-dd HH:mm:ss`` (instants in UTC).

    The output is a folder of part files, each with the header line, so the
    export is written by all tasks in parallel.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timeZone", "UTC")
        .option("encoding", "UTF-8")
        .csv(path)
    )
