"""Lineage columns stamped on raw snapshots and landed records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("_ingestion_ts", "_source_system", "_source_object")


def utc_now() -> _dt.datetime:
    """The current instant, in UTC."""
    return _dt.datetime.now(_dt.timezone.utc)


def add_lineage(df: DataFrame, source_system: str, source_object: str, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Append ``_ingestion_ts``, ``_source_system`` and ``_source_object``, in that order, last.

    ``_ingestion_ts`` is one instant for the whole run (pass the same
    ``ingested_at`` to every table of a run). Same-named source columns are
    replaced, and the lineage columns always come last.
    """
    ts = ingested_at or utc_now()
    base = df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns])
    return base.select(
        "*",
        F.lit(ts).cast("timestamp").alias("_ingestion_ts"),
        F.lit(source_system).alias("_source_system"),
        F.lit(source_object).alias("_source_object"),
    )


def tag_source(df: DataFrame, tag: str) -> DataFrame:
    """Set ``source`` to ``tag``, replacing any existing value."""
    return df.withColumn("source", F.lit(tag))


def stamp_extraction(df: DataFrame, extracted_at: _dt.datetime | None = None) -> DataFrame:
    """Append ``_extraction_ts``: one ISO-8601 UTC text value for the whole batch."""
    ts = (extracted_at or utc_now()).astimezone(_dt.timezone.utc).isoformat()
    return df.withColumn("_extraction_ts", F.lit(ts))
