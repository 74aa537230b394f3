"""Answer a set of vector queries against all rows of a table, in blocks.

Rows are dealt into blocks and queries into chunks, both of bounded size and by
a hash of their id. A task meets one chunk with one block and returns each
query's best rows there; the best of all blocks are the answer. No task grows
with the table, and no pair of query and row is ever a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
CHUNK_QUERIES = 2048


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has no null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & usable


def matrix(vectors: pd.Series, dtype) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.fromiter(map(len, vectors), dtype=np.int64, count=len(vectors))
    out = np.zeros((len(vectors), sizes.max(initial=0)), dtype=dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate([*vectors, np.empty(0, dtype=dtype)])
    return out


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    k: int,
    score: str,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows of each query.

    ``rows`` and ``queries`` have a ``vec_id``. ``search`` gets a chunk of queries
    and a block of rows and returns ``(query_id, vec_id, score)``, at least each
    query's ``k`` best in that block. ``score`` is the score's type. Both tables
    are read twice, so pass stored ones.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    chunks = max(1, -(-queries.count() // CHUNK_QUERIES))
    place = F.xxhash64("vec_id")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    dealt_rows = rows.withColumns({"block": F.pmod(place, F.lit(blocks)), "chunk": each(chunks)})
    dealt_queries = queries.withColumns({"chunk": F.pmod(place, F.lit(chunks)), "block": each(blocks)})
    found = (
        dealt_queries.groupBy("block", "chunk")
        .cogroup(dealt_rows.groupBy("block", "chunk"))
        .applyInPandas(search, f"query_id long, vec_id long, score {score}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
