"""Group documents whose sets of word n-grams nearly agree, by an exact vertical join.

All n-grams have one global order, rare ones first. How common they are is counted
over all documents, in a table of fixed size that several n-grams share an entry of.
Linked sets agree on so much that they meet in the first few n-grams of each.
Only those become rows. They are dealt by n-gram, so that each task holds one
fragment of the order, for all documents. What a pair shares is counted fragment
by fragment and summed. The sum limits how much the whole sets can share, and so
do a few bits that are kept of each set. The pairs that may still reach the limit
are compared in full.

Documents with the same set are one node of the graph of links.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.shingles import Shingler, mixed
from lakeload.operators.graph import component_labels
from lakeload.session import read_table, shared_dir

#: Documents that a task turns into n-grams at once.
BLOCK = 1024
#: The table of counts has 2 to this power entries, and travels in so many parts.
COUNTER_BITS = 22
COUNTER_PARTS = 64
#: Up to so many ids, about 40 bytes each, are sent to every task.
BROADCAST_ROWS = 500_000


def node_of(grams: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mixed(np.array([mixed(grams).sum() + np.uint64(len(grams))])).view(np.int64)[0])


def entry_of(grams: np.ndarray) -> np.ndarray:
    """Where n-grams are counted."""
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def marks_of(grams: np.ndarray) -> bytes:
    """About one bit for each n-gram of a set. Every n-gram flips the bit that its hash picks."""
    bits = max(64, 1 << len(grams).bit_length())
    flips = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def least_difference(marks: bytes, other: bytes) -> int:
    """At least so many n-grams are in only one of two sets, as each of them flips one bit."""
    size = min(len(marks), len(other))
    one, two = (np.bitwise_xor.reduce(np.frombuffer(m, dtype=np.uint8).reshape(-1, size), axis=0) for m in (marks, other))
    return int.from_bytes((one ^ two).tobytes(), "big").bit_count()


def described(texts: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, node, marks)`` of each text; rows with a ``part`` hold a task's counts of n-grams instead."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        counts = np.zeros(2**COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at : at + BLOCK]
                sets = [shingler.shingles(t) for t in rows["text"]]
                np.add.at(counts, entry_of(np.concatenate(sets)), 1)
                ids = rows["doc_id"].astype("Int64")
                known = {"n_shingles": [len(s) for s in sets], "node": [node_of(s) for s in sets], "marks": [marks_of(s) for s in sets]}
                yield pd.DataFrame({"doc_id": ids, **known, "part": None, "counts": None})
        if counts.any():
            parts = [zlib.compress(p.tobytes(), 1) for p in np.split(counts, COUNTER_PARTS)]
            yield pd.DataFrame({"doc_id": None, "n_shingles": None, "node": None, "marks": None, "part": range(COUNTER_PARTS), "counts": parts})

    return texts.mapInPandas(describe, "doc_id long, n_shingles long, node long, marks binary, part int, counts binary")


def total_counts(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts: a table of fixed size, whatever the number of documents."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(c), dtype=np.int64) for c in group["counts"])
        return pd.DataFrame({"part": group["part"].iloc[:1], "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})

    rows = parts.groupBy("part").applyInPandas(add, "part int, counts binary").collect()
    found = b"".join(bytes(r["counts"]) for r in sorted(rows, key=lambda r: r["part"]))
    return np.frombuffer(found, dtype=np.int32) if found else np.zeros(2**COUNTER_BITS, dtype=np.int32)


def first_grams(texts: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``(gram, node, size)``: the first (100 - p) % of each set, and one more, rare n-grams first.

    A task returns equal sets once.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                nodes, sizes, firsts = [], [], [np.empty(0, dtype=np.uint64)]
                for text in batch["text"].iloc[at : at + BLOCK]:
                    grams = shingler.shingles(text)
                    node = node_of(grams)
                    if len(grams) and node not in seen:
                        seen.add(node)
                        kept = len(grams) + 1 - -(-len(grams) * percent // 100)
                        firsts.append(grams[np.argsort(counts[entry_of(grams)], kind="stable")[:kept]])
                        nodes.append(node)
                        sizes.append(len(grams))
                times = [len(f) for f in firsts[1:]]
                yield pd.DataFrame(
                    {
                        "gram": np.concatenate(firsts).view(np.int64),
                        "node": np.repeat(np.array(nodes, dtype=np.int64), times),
                        "size": np.repeat(np.array(sizes, dtype=np.int64), times),
                    }
                )

    return texts.mapInPandas(spread, "gram long, node long, size long")


def may_agree(shared: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether sets that share so many of their first n-grams can be linked.

    Of the set whose first n-grams end earlier in the order, only the rest can be shared as well.
    """
    smaller, larger = F.least(size, other), F.greatest(size, other)
    rest = F.ceil(larger * percent / 100) - 1
    # The sets differ, so that at least one n-gram of the larger is not shared.
    most = F.least(shared + rest, smaller, larger - 1)
    return most * (100 + percent) >= percent * (size + other)


def unmarked(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` ``(a, b)`` of nodes whose marks do not rule out that they are linked."""

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = np.array([least_difference(m, o) for m, o in zip(batch["marks"], batch["other_marks"], strict=True)], dtype=np.int64)
            both = batch["size"] + batch["other"]
            yield batch.loc[(both - apart) * (100 + percent) >= 2 * percent * both, ["a", "b"]]

    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = documents.join(ends, "node").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("marks").alias("marks")).checkpoint()
    both = pairs.join(sets.toDF("b", "other", "other_marks"), "b").join(sets.withColumnRenamed("node", "a"), "a")
    return both.mapInPandas(pick, "a long, b long")


def agreeing(pairs: DataFrame, texts: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` ``(a, b)`` of nodes whose whole sets are linked."""
    pairs = unmarked(pairs.checkpoint(), documents, percent).checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = documents.join(ends, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    # Texts are shuffled only if the ids are too many for every task to hold.
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at : at + BLOCK]
                sets = [shingler.shingles(t) for t in rows["text"]]
                # Rows that share an id can differ in text.
                right = [node_of(s) == node for s, node in zip(sets, rows["node"], strict=True)]
                yield pd.DataFrame({"node": rows["node"], "grams": [s.tobytes() for s in sets]})[right]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for grams, other in zip(batch["grams"], batch["other"], strict=True):
                one, two = np.frombuffer(grams, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
                both = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.loc[linked, ["a", "b"]]

    held = texts.join(chosen, "doc_id").select("node", "text").mapInPandas(take, "node long, grams binary").checkpoint()
    # The smaller node can be in many pairs: its set is joined first, while rows are short.
    both = pairs.join(held.toDF("b", "other"), "b").join(held.toDF("a", "grams"), "a")
    return both.mapInPandas(compare, "a long, b long").checkpoint()


def links(first: DataFrame, texts: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all nodes that any links join."""
    same = Window.partitionBy("gram")
    met = first.withColumns({"least": F.min(F.struct("node", "size")).over(same), "most": F.max("node").over(same)})
    met = met.where(F.col("least.node") < F.col("most")).select("gram", "node", "size", "least").distinct().checkpoint()

    # Each node is compared with the smallest that it meets. That joins most of a large group by few pairs.
    stars = met.where(F.col("node") > F.col("least.node")).groupBy(F.col("node").alias("a"), F.col("least.node").alias("b"))
    stars = stars.agg(F.count("*").alias("shared"), F.first("size").alias("size"), F.first("least.size").alias("other"))
    near = may_agree(F.col("shared"), F.col("size"), F.col("other"), percent)
    found = agreeing(stars.where(near).select("a", "b"), texts, documents, width, percent)

    # Then all pairs that are still apart. One of each is outside the group that most holders of the n-gram are in.
    grouped = met.join(component_labels(found), "node", "left")
    grouped = grouped.select("gram", "node", "size", F.coalesce("component", "node").alias("group")).checkpoint()
    largest = grouped.groupBy("gram").agg(F.mode("group").alias("largest"), F.min("group").alias("low"), F.max("group").alias("high"))
    outside = grouped.join(largest.where("low < high").drop("low", "high"), "gram").where("group != largest")
    others = grouped.toDF("gram", "other_node", "other", "other_group")
    apart = outside.join(others, "gram").where("group != other_group and (other_group = largest or node > other_node)")
    apart = apart.groupBy(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b"))
    # The bound is the same whichever of the two sizes comes first.
    apart = apart.agg(F.count("*").alias("shared"), F.min(F.least("size", "other")).alias("size"), F.max(F.greatest("size", "other")).alias("other"))
    return found.unionByName(agreeing(apart.where(near).select("a", "b"), texts, documents, width, percent))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row of ``documents``.

    Two documents are linked when their sets of ``width``-word n-grams have at
    least ``percent`` in common: the size of the intersection against that of the
    union. ``component_id`` is the smallest id reachable over links. Texts without
    words have an empty set and no links, nor have rows without an id. Rows that
    share an id count as one document.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = described(texts, width).checkpoint()
    counts = total_counts(rows.where("part is not null").select("part", "counts"))
    every = rows.where("part is null").select("doc_id", "n_shingles", "node")
    filled = rows.where("doc_id is not null and n_shingles > 0").select("doc_id", "node", "n_shingles", "marks")
    known = filled.select("doc_id", "node")

    named = texts.where("doc_id is not null")
    found = links(first_grams(named, width, percent, counts), named, filled, width, percent)
    one = known.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    one = known.join(one, "doc_id").where("node > b").select(F.col("node").alias("a"), "b")
    labels = component_labels(found.unionByName(one))

    grouped = known.distinct().join(labels, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("group"))
    # Most documents are alone in their group and are named by their own id.
    least = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.max("doc_id").alias("most"))
    least = least.where("component_id < most").select("group", "component_id")
    moved = grouped.join(least, "group").select("doc_id", "component_id").distinct()
    return every.join(moved, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies: sets of three-word n-grams with 90 % in common."""
    return near_duplicates(read_table(spark, root, "documents"), width=3, percent=90)
