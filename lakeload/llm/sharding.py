"""Spread rows over shards with a weighted hash tree of regions, racks and shards.

A row descends the tree. At each level every child draws a number from the row's
key and the child's name, scaled by the weight of everything below that child,
and the best draw wins. Changing a weight therefore moves rows only into or out
of the subtree that holds it, and a new region takes rows only into itself.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.running import running_total
from lakeload.session import read_table, shared_dir


class Shard(NamedTuple):
    """One leaf of the tree: where it stands and its share of the rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def layout(shards: int) -> list[Shard]:
    """The standard layout of ``shards`` equal shards.

    The first eight stand in two regions of two racks each. Each further shard is a
    region of its own, so from eight shards on, adding one moves rows to that shard alone.
    """
    return [
        Shard(f"region-{n // 4}", f"rack-{n // 2 % 2}", n) if n < 8 else Shard(f"region-{n - 6}", "rack-0", n)
        for n in range(shards)
    ]


def _descend(key: Column, leaves: list[Shard], path: str, depth: int) -> Column:
    """The shard number that ``key`` reaches below the node ``path``."""
    if depth == 3:
        return F.lit(leaves[0].number)
    children: dict[str, list[Shard]] = {}
    for leaf in leaves:
        children.setdefault(str(leaf[depth]), []).append(leaf)
    if len(children) == 1:
        ((name, below),) = children.items()
        return _descend(key, below, f"{path}/{name}", depth + 1)
    draws = []
    for i, (name, below) in enumerate(children.items()):
        # A uniform draw in (0, 1) from 52 bits; an exponential waiting time with the child's weight as its rate.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 12)
        uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**52))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(sum(s.weight for s in below)))).alias("wait"), F.lit(i).alias("child")))
    winner = F.array_min(F.array(*draws))["child"]
    # element_at would evaluate every subtree; a chain of conditions descends into one.
    chosen = None
    for i, (name, below) in enumerate(children.items()):
        inner = _descend(key, below, f"{path}/{name}", depth + 1)
        chosen = F.when(winner == i, inner) if chosen is None else chosen.when(winner == i, inner)
    return chosen


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The number of the shard that takes ``key``. Shards of weight 0 take nothing; a null key is a key."""
    live = [s for s in shards if s.weight > 0]
    if not live:
        raise ValueError("no shard has a positive weight")
    return _descend(key, live, "", 0)


def place(rows: DataFrame, key: str, shards: list[Shard], after: list[Shard] | None = None) -> DataFrame:
    """``rows`` with ``shard`` and a gapless ``slot`` from 0 in each shard, and ``grown_shard`` under ``after``.

    The result depends on the rows and the layout alone, not on partitioning.
    Repeated keys share a shard and take different slots. Empty input gives an
    empty result. ``rows`` must not have columns of these names.
    """
    shared_dir(rows.sparkSession)
    placed = rows.withColumn("shard", shard_of(F.col(key), shards))
    if after is not None:
        placed = placed.withColumn("grown_shard", shard_of(F.col(key), after))
    ties = [c for c in rows.columns]
    placed = placed.withColumns({"__hash": F.xxhash64(F.col(key), F.lit("slot")), "__one": F.lit(1)}).checkpoint()
    return running_total(placed, "shard", ["__hash", *ties], "__one", "slot").drop("__hash", "__one")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among eight, its slot there, and its shard once a ninth is added.

    A null text has size 1 and the checksum of no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return place(documents, "doc_id", layout(8), layout(9)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )
