"""Connected components of a graph of any shape.

The edges are rewritten until every node points straight at the smallest id it
can reach. Each round has two steps: every node's larger neighbours are pointed
at its smallest neighbour, and then its smaller ones are. Long chains shrink by a
large share each round, whatever the order of their ids, so there is no limit on
rounds. Minimums are partial aggregates, and each round is checkpointed to the
shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.session import shared_dir


def _pointed_at_least(edges: DataFrame, smaller: bool) -> DataFrame:
    """One step over ``(a, b)`` edges with a > b: neighbours of each node now point at its smallest one."""
    ways = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = ways.join(least, "a")
    if smaller:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where(F.col("a") > F.col("b")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that an edge ``(a, b)`` joins to a smaller one.

    A component is named by its smallest node, which has no row itself. Edges with
    a null end, and from a node to itself, join nothing.
    """
    shared_dir(edges.sparkSession)
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.col("a").isNull() | F.col("b").isNull())
    current = ends.toDF("a", "b", "open").where(~F.col("open") & (F.col("a") > F.col("b"))).select("a", "b")
    current = current.distinct().checkpoint()
    state = None
    while True:
        current = _pointed_at_least(_pointed_at_least(current, smaller=False), smaller=True).checkpoint()
        # The edges no longer change once their number and the sum of their hashes stay the same.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)``: each node's component labelled by its smallest node id.

    ``nodes`` has a ``node`` column; ``links`` has ``(node, attr)`` pairs, and
    nodes sharing an ``attr`` value are connected, through any number of steps.
    """
    least = links.groupBy("attr").agg(F.min("node").alias("b"), F.max("node").alias("most"))
    # An attribute held by one node links nothing; most are unique, so few are left.
    shared = least.where(F.col("b") < F.col("most")).select("attr", "b")
    labels = component_labels(links.join(shared, "attr").select(F.col("node").alias("a"), "b"))
    found = nodes.select("node").distinct().join(labels, "node", "left")
    return found.select("node", F.coalesce("component", "node").alias("component"))
