"""Find the documents that match each of a set of texts best, by the terms they share.

Only terms of the searched texts matter, so each document is reduced to a vector
of those terms with their counts. The vectors, their terms ordered by frequency,
are stored once. Each task builds a tree of the vectors it reads: documents whose
vectors begin alike share a path. A node knows the highest count of each term and
the smallest length below it, which bounds every score there, so the search goes
down from the most promising child and leaves a branch out only once its bound is
below an item's best documents so far.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.texts import slices
from lakeload.session import read_table, run_dir

TOP = 20
#: Characters of searched texts that are searched for at once; one longer text is searched for alone.
BATCH_CHARS = 400_000
#: Counts of terms in one tree, which bounds its memory.
TREE_COUNTS = 2_000_000
#: Documents that a leaf holds before it is split, if their vectors differ.
LEAF_DOCUMENTS = 64
#: Groups that an item's best documents are first cut down in, so that none grows with the table.
SPREAD = 64

#: ASCII characters other than letters and digits part the terms; A-Z are lower-cased.
FOLDED = bytes((b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32) for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return text.encode().translate(FOLDED).split()


@dataclass
class Queries:
    """Searched texts as weights: item ``items[j]`` gives term ``t`` the weight ``weights[j]``, for ``j`` in ``begins[t]:begins[t + 1]``."""

    begins: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    count: int

    def scores(self, rows: np.ndarray, terms: np.ndarray, gains: np.ndarray, height: int, alive: np.ndarray) -> np.ndarray:
        """``height`` rows of the scores of the ``alive`` items: each row's gains times the items' weights, summed."""
        sizes = self.begins[terms + 1] - self.begins[terms]
        at = np.repeat(self.begins[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        place = np.full(self.count, -1)
        place[alive] = np.arange(len(alive))
        column = place[self.items[at]]
        used = column >= 0
        out = np.zeros(height * len(alive), dtype=np.int64)
        np.add.at(out, (np.repeat(rows, sizes) * len(alive) + column)[used], (np.repeat(gains, sizes) * self.weights[at])[used])
        return out.reshape(height, len(alive))


def gain(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; it grows with the count and falls with the length."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * lengths)


class TermTree:
    """A tree of documents by their term vectors, given as flat arrays: document ``i`` has the entries ``begins[i]:begins[i + 1]``.

    Terms are numbered by frequency and ascend within a document.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, begins: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        keys = terms.astype(">u4").tobytes()
        vectors = [keys[4 * a : 4 * b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
        order = sorted(range(len(ids)), key=vectors.__getitem__)
        self.vectors = [vectors[i] for i in order]
        self.ids, self.lengths = ids[order], lengths[order]
        sizes = np.diff(begins)[order]
        self.begins = np.r_[0, np.cumsum(sizes)]
        at = np.repeat(begins[:-1][order] - self.begins[:-1], sizes) + np.arange(len(terms))
        self.terms, self.counts = terms[at], counts[at]
        self.root = self._node(0, len(ids), 0) if len(ids) else None

    def _node(self, low: int, high: int, depth: int) -> tuple:
        """``(low, high, children, terms, highest counts, smallest length)`` of the documents ``low`` to ``high``, alike up to ``depth``."""
        vectors = self.vectors
        while high - low > LEAF_DOCUMENTS and vectors[low][: depth + 4] == vectors[high - 1][: depth + 4] != vectors[high - 1][:depth]:
            depth += 4  # a path that all documents share
        children: list[tuple] = []
        if high - low > LEAF_DOCUMENTS and vectors[low] != vectors[high - 1]:
            start = low
            while start < high:
                stop = self._alike(start, high, depth + 4)
                # Small neighbours share a leaf.
                while stop < high and (after := self._alike(stop, high, depth + 4)) - start <= LEAF_DOCUMENTS:
                    stop = after
                children.append(self._node(start, stop, depth + 4) if stop - start > LEAF_DOCUMENTS else self._leaf(start, stop))
                start = stop
        if not children:
            return self._leaf(low, high)
        terms, counts = self._highest(np.concatenate([c[3] for c in children]), np.concatenate([c[4] for c in children]))
        return low, high, children, terms, counts, min(c[5] for c in children)

    def _leaf(self, low: int, high: int) -> tuple:
        inside = slice(self.begins[low], self.begins[high])
        return low, high, [], *self._highest(self.terms[inside], self.counts[inside]), self.lengths[low:high].min()

    def _alike(self, start: int, high: int, depth: int) -> int:
        """The end of the documents from ``start`` on whose vectors begin alike up to ``depth``."""
        begin, low = self.vectors[start][:depth], start + 1
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.vectors[middle][:depth] == begin else (low, middle)
        return low

    @staticmethod
    def _highest(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((counts, terms))
        last = np.flatnonzero(np.diff(terms[order], append=-1))
        return terms[order][last], counts[order][last]

    def best(self, queries: Queries, top: int) -> Iterator[tuple[int, int, int]]:
        """``(item, id, score)`` of each item's ``top`` documents that score above 0, ties to the smaller id."""
        found_ids = np.full((queries.count, top), np.iinfo(np.int64).max)
        found = np.zeros((queries.count, top), dtype=np.int64)
        nodes = [(self.root, np.full(queries.count, np.iinfo(np.int64).max))] if self.root else []
        while nodes:
            (low, high, children, *_), bounds = nodes.pop()
            # An equal score can still win by its id.
            alive = np.flatnonzero((bounds >= found[:, -1]) & (bounds > 0))
            if not len(alive):
                continue
            if children:
                sizes = [len(c[3]) for c in children]
                gains = gain(np.concatenate([c[4] for c in children]), np.repeat([c[5] for c in children], sizes))
                rows = np.repeat(np.arange(len(children)), sizes)
                below = np.zeros((len(children), queries.count), dtype=np.int64)
                below[:, alive] = queries.scores(rows, np.concatenate([c[3] for c in children]), gains, len(children), alive)
                promise = np.argsort(below.max(axis=1), kind="stable")
                nodes += [(children[i], below[i]) for i in promise]
                continue
            inside = slice(self.begins[low], self.begins[high])
            rows = np.repeat(np.arange(high - low), np.diff(self.begins[low : high + 1]))
            scores = queries.scores(rows, self.terms[inside], gain(self.counts[inside], self.lengths[low:high][rows]), high - low, alive)
            for column in np.flatnonzero((scores >= np.maximum(found[alive, -1], 1)).any(axis=0)):
                item = alive[column]
                ids = np.r_[found_ids[item], self.ids[low:high]]
                both = np.r_[found[item], scores[:, column]]
                order = np.lexsort((ids, -both))[:top]
                found_ids[item], found[item] = ids[order], both[order]
        for item, place in zip(*np.nonzero(found), strict=True):
            yield int(item), int(found_ids[item, place]), int(found[item, place])


def term_vectors(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: each document's number of terms, and which of ``terms`` it has how often."""
    places = {term: i for i, term in enumerate(terms)}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = places.get
        for batch in batches:
            sizes, which, counts = [], [], []
            for part in slices(batch["text"].tolist()):
                for text in part:
                    words = terms_of(text)
                    sizes.append(len(words))
                    known = np.fromiter((p for p in map(find, words) if p is not None), dtype=np.int32)
                    held, times = np.unique(known, return_counts=True)
                    which.append(held)
                    counts.append(times)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "terms": which, "counts": counts})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(vectors, "doc_id long, n long, terms array<int>, counts array<long>")


def _search(vectors: DataFrame, texts: list[list[bytes]], terms: list[bytes], top: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents for each of ``texts``, at least ``top`` of them where there are."""
    documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One number for each searched term.
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(terms))]
    order = sorted(range(len(terms)), key=lambda t: (-held.get(t, 0), t))
    rank = np.empty(len(terms), dtype=np.int64)
    rank[order] = np.arange(len(terms))
    places = {term: i for i, term in enumerate(terms)}
    entries = sorted((int(rank[t]), item, weight[t] * words.count(terms[t])) for item, words in enumerate(texts) for t in {places[w] for w in words})
    of_term, items, weights = np.array(entries, dtype=np.int64).reshape(-1, 3).T
    queries = Queries(np.searchsorted(of_term, np.arange(len(terms) + 1)), items, weights, len(texts))

    def tree_of(parts: list[pd.DataFrame]) -> TermTree:
        part = pd.concat(parts)
        sizes = part["terms"].map(len).to_numpy()
        ranks = rank[np.concatenate([*part["terms"], np.empty(0, dtype=np.int64)]).astype(np.int64)]
        inside = np.lexsort((ranks, np.repeat(np.arange(len(part)), sizes)))
        counts = np.concatenate([*part["counts"], np.empty(0, dtype=np.int64)]).astype(np.int64)[inside]
        lengths = 75 + 25 * part["n"].to_numpy() * documents // max(1, total)
        return TermTree(part["doc_id"].to_numpy(), lengths, np.r_[0, np.cumsum(sizes)], ranks[inside], counts)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            parts.append(batch)
            size += batch["terms"].map(len).sum()
            if size >= TREE_COUNTS:
                yield pd.DataFrame(tree_of(parts).best(queries, top), columns=["item", "doc_id", "score"])
                parts, size = [], 0
        if parts:
            yield pd.DataFrame(tree_of(parts).best(queries, top), columns=["item", "doc_id", "score"])

    matching = vectors.where(F.size("terms") > 0)
    return matching.mapInPandas(search, "item int, doc_id long, score long")


def _batches(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items, each as its key and text, in lists of bounded length; only one list is on Spark's driver at a time."""
    batch: list[tuple[str, str]] = []
    size = 0
    for key, text in items.toLocalIterator():
        if batch and size + len(text) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append((key, text))
        size += len(text) + 100
    if batch:
        yield batch


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents for each item, best first, ties to the smaller ``doc_id``.

    ``documents`` has a unique ``doc_id``, ``items`` an ``item_id`` of any type, and both a
    ``text``; other columns are ignored. Terms are runs of letters, digits and
    characters beyond ASCII. A document scores for each shared term, the more so the
    rarer the term, the more often it stands there and the shorter the document; a term
    that an item repeats counts as often. Documents without a shared term are left out,
    and so are items without a match. Null texts hold no terms. Equal items are one;
    unlike texts under one ``item_id`` are searched for together, as one text.
    """
    spark = documents.sparkSession
    kind = items.schema["item_id"].dataType
    told = items.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    joined = told.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    keyed = joined.select(F.to_json(F.struct("item_id")).alias("key"), "text")
    folder = run_dir(spark, "term_vectors")
    results: list[DataFrame] = []
    for number, batch in enumerate(_batches(keyed)):
        texts = [terms_of(text) for _, text in batch]
        terms = sorted({term for words in texts for term in words})
        if not terms:
            continue
        path = f"{folder}/{number}"
        term_vectors(documents, terms).write.parquet(path)
        found = _search(spark.read.parquet(path), texts, terms, top)
        keys = F.from_json(F.lit(json.dumps([key for key, _ in batch])), "array<string>")
        results.append(found.withColumn("key", F.get(keys, "item")).drop("item"))
    if not results:
        results = [spark.createDataFrame([], "doc_id long, score long, key string")]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    best = [F.desc("score"), F.asc("doc_id")]
    near = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("key", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*best))).where(F.col("rank") <= top)
    item = F.from_json("key", f"item_id {kind.simpleString()}")["item_id"]
    return ranked.select(item.alias("item_id"), "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
