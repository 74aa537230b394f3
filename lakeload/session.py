"""Session helpers: where jobs keep their outputs, and how raw tables are read."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows up to which a side whose size was counted may be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    context). When the session names none, the warehouse folder (also shared
    on a cluster) is used and registered as the checkpoint folder, so
    ``DataFrame.checkpoint()`` works too.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    base = base or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lakeload"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/lakeload/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str) -> str:
    """Where a raw table named ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table (a Parquet dataset named ``<name>.parquet``) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Read several raw tables under ``root`` by name."""
    return {n: read_table(spark, root, n) for n in names}


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
