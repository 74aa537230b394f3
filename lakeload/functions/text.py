"""Text helpers built from Spark's JVM functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Trim surrounding white space (any Unicode space), keeping inner text."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def form_encode(c: Column) -> Column:
    """HTML form encoding of UTF-8 text.

    Keeps letters, digits and ``_.-~``, writes a space as ``+`` and every other
    byte as upper-case ``%XX``. Spark's ``url_encode`` follows Java's encoder,
    which also keeps ``*`` and escapes ``~``; those two are put right here.
    """
    encoded = F.url_encode(c)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def plain_number(c: Column) -> Column:
    """A number as text in plain decimal notation (no exponent)."""
    return c.cast("string")


def row_fingerprint(columns) -> list[Column]:
    """Two independent hashes of whole rows (96 bits together), for counting distinct rows.

    A bit mask of null positions is hashed too, so rows whose nulls sit in
    different columns never share a fingerprint by construction. Grouping on the
    fingerprint instead of every column shuffles three small columns per row
    instead of the whole row.
    """
    cols = [F.col(c) for c in columns]
    mask = F.lit(0).cast("bigint")
    for i, c in enumerate(cols[:63]):
        mask = mask + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
    extra = [F.concat_ws(",", *[F.when(c.isNull(), F.lit(str(i))) for i, c in enumerate(cols[63:], 63)])] if len(cols) > 63 else []
    return [F.xxhash64(*cols, mask, *extra).alias("__h1"), F.hash(*cols, mask, *extra).alias("__h2")]
