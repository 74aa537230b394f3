"""Exact top-k inner products of integer vectors from an index in order of impact.

In a block of rows, components are postings in segments of descending size. A
segment adds its part to the scores of many queries at once, by one matrix
product. What the later segments can still add to a row is bounded by the
lengths of the query and of the row's remaining components. The search stops
once that proves that few rows can be among the best, and those are scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.blocks import is_finite, matrix, nearest
from lakeload.session import read_table, shared_dir

BEST = 20
#: Where a segment ends, as shares of the largest component. The last segment holds the rest.
SEGMENTS = (1 / 8, 1 / 32)
#: Queries that are scored together.
TOGETHER = 256
#: Rows for each one asked for, up to which exact scores cost less than another segment.
FEW = 4


class ImpactIndex:
    """The rows of one block in segments of descending impact, for queries with components up to ``highest``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, highest: int):
        self.ids, self.vectors = ids, vectors
        sizes = np.abs(vectors)
        largest = int(sizes.max(initial=0))
        bound = largest * highest * max(1, vectors.shape[1])
        # Floating-point numbers hold small integers exactly, and multiply much faster.
        kind = np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64
        self.segments = []
        above = largest
        for limit in [*(largest * s for s in SEGMENTS if kind != np.int64), -1]:
            segment = np.where((sizes > limit) & (sizes <= above), vectors, 0).astype(kind)
            rest = np.linalg.norm(np.where(sizes <= limit, vectors, 0).astype(np.float64), axis=1)
            self.segments.append((segment.T.copy(), rest))
            above = limit

    def possible(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray | None]:
        """Which rows can be among each query's ``k`` highest scores, and all scores if they are known by then."""
        lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
        count = len(self.ids)
        # So many rows, one of each group, prove that the k-th best score is no lower than theirs.
        groups = min(count, max(8 * k, count // 32))
        sofar = 0
        for number, (segment, rest) in enumerate(self.segments, 1):
            sofar = sofar + queries.astype(segment.dtype) @ segment
            if number == len(self.segments):
                least = greatest = sofar
            else:
                # Two more than the bound make up for rounding.
                slack = (np.outer(lengths, rest) * (1 + 1e-5) + 2).astype(segment.dtype)
                least, greatest = sofar - slack, sofar + slack
            if count > k:
                heads = least[:, : count // groups * groups].reshape(len(queries), -1, groups).max(axis=1)
                left = greatest >= np.partition(heads, groups - k, axis=1)[:, groups - k, None]
            else:
                left = np.ones(least.shape, dtype=bool)
            if number < len(self.segments) and np.count_nonzero(left) <= FEW * k * len(queries):
                return left, None
        return left, sofar

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query id, row id, score)`` of each query's ``k`` best rows other than its own."""
        left, scores = self.possible(queries, k + 1)  # one more, as the query's own row does not count
        asked, row = np.nonzero(left & (self.ids != query_ids[:, None]))
        if scores is None:
            exact = np.einsum("ij,ij->i", queries[asked], self.vectors[row])
        else:
            exact = scores[asked, row].astype(np.int64)
        order = np.lexsort((self.ids[row], -exact, asked))
        asked, row, exact = asked[order], row[order], exact[order]
        first = np.searchsorted(asked, np.arange(len(queries)))
        top = np.arange(len(asked)) - first[asked] < k
        return query_ids[asked[top]], self.ids[row[top]], exact[top]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of a block, as ``(query_id, vec_id, score)``."""
    found = [(np.empty(0, dtype=np.int64),) * 3]
    if len(queries) and len(rows):
        both = matrix(pd.concat([rows["vector"], queries["vector"]]), np.int64)
        vectors, asked = both[: len(rows)], both[len(rows) :]
        index = ImpactIndex(rows["vec_id"].to_numpy(), vectors, int(np.abs(asked).max(initial=0)))
        ids = queries["vec_id"].to_numpy()
        found += [index.search(ids[i : i + TOGETHER], asked[i : i + TOGETHER], k) for i in range(0, len(ids), TOGETHER)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)), strict=True)))


def top_products(vectors: DataFrame, is_query: Column, k: int = BEST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: exactly the ``k`` highest inner products of each query.

    ``vectors`` has ``vec_id`` and an integer ``vector``; ``is_query`` is a condition
    on its rows. All rows but the query's own are candidates; ties go to the
    smaller id. Null vectors and rows without an id take no part; a vector without
    components scores 0 with every other.
    """
    shared_dir(vectors.sparkSession)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    rows = usable.select("vec_id", "vector", is_query.alias("asks")).checkpoint()
    queries = rows.where("asks").drop("asks")
    return nearest(rows.drop("asks"), queries, lambda asked, block: search_block(asked, block, k), k, "long")


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The highest integer scores of every twentieth embedding, each component taken in steps of 1/64."""
    steps = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * 64))
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.when(is_finite(F.col("embedding")), steps).alias("vector")
    )
    return top_products(vectors, F.col("vec_id") % 20 == 0)
