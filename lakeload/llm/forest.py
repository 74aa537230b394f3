"""Find near neighbours by inner product with a forest of random-projection trees.

Each tree cuts the space with random hyperplanes at the median. A query opens
the leaves of all trees in one order: a priority queue holds the branches it
passed by, nearest hyperplane first. The rows in the opened leaves are its
candidates, and those are ranked by their exact inner products. Vectors of about
the same length share a forest, so that a few very long ones do not blur the rest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.blocks import best, is_finite, matrix, nearest
from lakeload.session import read_table, shared_dir

#: Trees are fitted on at most this many vectors, chosen by a hash of their id; all vectors are indexed.
SAMPLE = 20_000
TREES, DEPTH = 8, 8
#: Leaves that a query opens at least, of TREES * 2**DEPTH. This many find over 0.9 of the true neighbours
#: even among vectors without clusters, where neighbours are hardly nearer than the rest.
OPENED = 220
NEIGHBOURS = 20


class Forest:
    """Hyperplanes of ``TREES`` complete trees, stored in heap order."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 7):
        self.longest = longest
        draw = np.random.default_rng(seed)
        points = self.lifted(sample)
        inner = 2**DEPTH - 1
        self.normals = np.zeros((TREES, inner, points.shape[1]))
        self.offsets = np.zeros((TREES, inner))
        for tree in range(TREES):
            members = [points, *[None] * (2 * inner)]
            for node in range(inner):
                here = members[node]
                tries = draw.standard_normal((points.shape[1], 32))
                tries /= np.linalg.norm(tries, axis=0)
                # Of a few random directions, the one along which the points differ most.
                normal = tries[:, np.argmax((here[:1000] @ tries).std(0))] if len(here) else tries[:, 0]
                along = here @ normal
                self.normals[tree, node] = normal
                self.offsets[tree, node] = np.median(along) if len(here) else 0.0
                right = along >= self.offsets[tree, node]
                members[2 * node + 1], members[2 * node + 2], members[node] = here[~right], here[right], None

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all of them the length of the longest.

        Among those the highest inner product is the smallest angle.
        """
        rest = np.maximum(self.longest**2 - (vectors**2).sum(1), 0)
        return np.c_[vectors, np.sqrt(rest)]

    def _margins(self, points: np.ndarray) -> np.ndarray:
        return np.einsum("pd,tnd->ptn", points, self.normals, optimize=True) - self.offsets

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        margins = self._margins(self.lifted(vectors))
        node = np.zeros(margins.shape[:2], dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (np.take_along_axis(margins, node[..., None], 2)[..., 0] >= 0)
        return node - (2**DEPTH - 1) + np.arange(TREES) * 2**DEPTH

    def opened(self, vectors: np.ndarray, sizes: list[int], k: int) -> list[list[int]]:
        """The leaves that each query opens, most promising first.

        ``sizes`` has the number of rows in each leaf. A query goes on until it has
        met ``k`` rows besides itself or no leaf is left.
        """
        # A query's length does not change the order of its products, but must match that of the lifted rows.
        scale = self.longest / np.linalg.norm(vectors, axis=1, keepdims=True)
        flat = np.c_[vectors * scale, np.zeros(len(vectors))]
        out = []
        for margins in self._margins(flat):
            trees = margins.tolist()
            queue, found = [(-np.inf, tree, 0) for tree in range(TREES)], []
            met = [0] * TREES  # No row is in two leaves of one tree.
            while queue and (len(found) < OPENED or max(met) <= k):
                passed, tree, node = heapq.heappop(queue)
                while node < 2**DEPTH - 1:
                    margin = trees[tree][node]
                    near = 2 * node + 1 + (margin >= 0)
                    heapq.heappush(queue, (max(passed, abs(margin)), tree, 4 * node + 3 - near))
                    node = near
                found.append(node - (2**DEPTH - 1) + tree * 2**DEPTH)
                met[tree] += sizes[found[-1]]
            out.append(found)
        return out


def rerank(queries: pd.DataFrame, rows: pd.DataFrame, k: int, count: int) -> pd.DataFrame:
    """The ``k`` highest exact inner products of each query among the rows in its opened leaves, of ``count``."""
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    if len(queries) and len(rows):
        ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"], np.float64)
        leaves = np.stack(rows["leaves"]).ravel()
        by_leaf = np.argsort(leaves, kind="stable")
        start = np.searchsorted(leaves[by_leaf], np.arange(count + 1))
        members = by_leaf // TREES
        for query, vector, opened in zip(queries["vec_id"], queries["vector"], queries["leaves"], strict=True):
            mask = np.zeros(len(ids), dtype=bool)
            mask[np.concatenate([members[start[leaf] : start[leaf + 1]] for leaf in opened])] = True
            mask &= ids != query
            near = np.flatnonzero(mask)
            scores = vectors[near, : len(vector)] @ np.asarray(vector, dtype=np.float64)[: vectors.shape[1]]
            top = best(ids[near], scores, k)
            found.append((query, ids[near][top], scores[top]))
    return pd.DataFrame(
        {
            "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
            "vec_id": np.concatenate([np.empty(0, dtype=np.int64), *[f[1] for f in found]]),
            "score": np.concatenate([np.empty(0), *[f[2] for f in found]]),
        }
    )


def neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` highest inner products of each query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on its
    rows. All other rows are candidates. Scores are exact, in double precision on
    the original vectors; ties go to the smaller id. Vectors that are null, zero,
    or hold null or non-finite components take no part, nor do rows without an id.
    """
    shared_dir(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", vector.alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = usable.withColumn("length", length).withColumn("band", F.round(F.log2("length")).cast("int"))
    bands = usable.groupBy("band").agg(F.max("length").alias("longest"), F.max(F.size("vector")).alias("width")).collect()
    width = max((b["width"] for b in bands), default=1)

    def padded(batch) -> np.ndarray:
        out = np.zeros((len(batch), width))
        values = matrix(batch, np.float64)
        out[:, : values.shape[1]] = values
        return out

    forests = {}
    for band, longest, _ in sorted(bands):
        members = usable.where(F.col("band") == band).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE)
        forests[band] = Forest(padded(members.select("vector").toArrow()["vector"].to_pylist()), longest)
    first = {band: i * TREES * 2**DEPTH for i, band in enumerate(forests)}

    @F.pandas_udf("array<int>")
    def own(batch: pd.Series, band: pd.Series) -> pd.Series:
        out = np.zeros((len(batch), TREES), dtype=np.int64)
        for one in band.unique():
            places = np.flatnonzero(band == one)
            for i in range(0, len(places), 1000):
                part = places[i : i + 1000]
                out[part] = forests[one].leaves(padded(batch.iloc[part])) + first[one]
        return pd.Series(list(out))

    @F.pandas_udf("array<int>")
    def opened(batch: pd.Series) -> pd.Series:
        out: list[list[int]] = [[] for _ in range(len(batch))]
        for i in range(0, len(batch), 1000):
            part = padded(batch.iloc[i : i + 1000])
            for band, forest in forests.items():
                held = sizes[first[band] : first[band] + TREES * 2**DEPTH]
                for leaves, more in zip(out[i : i + 1000], forest.opened(part, held, k), strict=True):
                    leaves.extend(leaf + first[band] for leaf in more)
        return pd.Series(out)

    rows = usable.select("vec_id", "vector", own("vector", "band").alias("leaves")).checkpoint()
    sizes = [0] * (len(forests) * TREES * 2**DEPTH)
    for leaf, count in rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[leaf] = count
    queries = usable.where("asks").select("vec_id", "vector", opened("vector").alias("leaves")).checkpoint()
    return nearest(rows, queries, lambda asked, block: rerank(asked, block, k, len(sizes)), k, "double")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    return neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
