"""Vector searches against brute force over small vectors that the test makes up."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeload.llm import blocks
from lakeload.llm.forest import neighbours
from lakeload.llm.impact_index import ImpactIndex, search_block, top_products


def brute(vectors, queries, k=20):
    return {
        q: sorted(((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q))[:k]
        for q in queries
    }


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    rows = draw.standard_normal((3000, 12)) * draw.uniform(0.2, 3, (3000, 1))
    rows[100:160] = rows[100]  # equal vectors
    return {i: [float(x) for x in row] for i, row in enumerate(rows)}


def test_forest_finds_most_neighbours_and_scores_are_exact(spark, vectors, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 700)
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [math.nan] * 12), (9060, [None] * 12), (9080, []), (None, [1.0] * 12)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(4)
    rows = neighbours(table, F.col("vec_id") % 20 == 0).collect()
    want = brute(vectors, range(0, 3000, 20))
    assert {r.query_id for r in rows} == set(want)
    for r in rows:
        assert r.score == pytest.approx(np.dot(vectors[r.query_id], vectors[r.vec_id])) and r.vec_id != r.query_id
    hits = sum(len({i for _, i in want[q]} & {r.vec_id for r in rows if r.query_id == q}) for q in want)
    assert hits / (20 * len(want)) > 0.9
    assert neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_forest_finds_all_rows_of_a_small_table(spark, vectors):
    few = {i: vectors[i] for i in range(5)}
    rows = neighbours(spark.createDataFrame([*few.items()], "vec_id long, embedding array<double>"), F.lit(True)).collect()
    found = {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in few}
    assert found == {q: [i for _, i in near] for q, near in brute(few, few).items()}


def test_one_very_long_vector_does_not_hide_other_neighbours(spark):
    draw = np.random.default_rng(8)
    rows = draw.standard_normal((6000, 24))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[7] *= 1000
    unlike = {i: [float(x) for x in row] for i, row in enumerate(rows)}
    table = spark.createDataFrame([*unlike.items()], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours(table, F.col("vec_id") % 100 == 0).collect()}
    want = {(q, i) for q, near in brute(unlike, range(0, 6000, 100)).items() for _, i in near}
    assert len(found & want) / len(want) > 0.9


def test_impact_order_is_exact(spark, vectors, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 700)
    monkeypatch.setattr(blocks, "CHUNK_QUERIES", 60)
    whole = {i: [math.floor(8 * x) for x in v] for i, v in vectors.items()}
    table = spark.createDataFrame([*whole.items(), (9000, None)], "vec_id long, vector array<long>").repartition(4)
    rows = top_products(table, F.col("vec_id") % 20 == 0).collect()
    found = {q: [(-r.score, r.vec_id) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 3000, 20)}
    assert found == brute(whole, range(0, 3000, 20))


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, -4]), (2, [0, 0])], "vec_id long, vector array<long>")
    rows = top_products(table, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 2, 0), (2, 1, -5)]


def test_vectors_without_components_take_part(spark):
    table = spark.createDataFrame([(0, []), (1, [2]), (2, [-3, 1]), (3, [])], "vec_id long, vector array<long>")
    rows = top_products(table, F.col("vec_id") < 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in rows] == [(0, 1, 0), (0, 2, 0), (0, 3, 0), (1, 0, 0), (1, 3, 0), (1, 2, -6)]


def test_the_search_stops_early_with_proof():
    draw = np.random.default_rng(1)
    rows = draw.integers(-3, 4, (4000, 30))
    rows[:40] += 12
    index = ImpactIndex(np.arange(4000), rows, 5)
    possible, scores = index.possible(np.full((1, 30), 5), 20)
    assert scores is None and possible.sum() <= 80
    assert set(np.argsort(-(rows @ np.full(30, 5)))[:20]) <= set(np.flatnonzero(possible[0]))


@pytest.mark.parametrize("scale", [9, 900, 200_000, 300_000_000])  # each kind of number
@pytest.mark.parametrize("width", [3, 768])
def test_best_rows_of_a_block_are_exact(scale, width):
    draw = np.random.default_rng(scale + width)
    rows = (draw.standard_normal((700, width)) ** 3 * scale / 9).astype(np.int64)
    rows[100:400] = rows[100]  # equal vectors, so scores tie
    block = pd.DataFrame({"vec_id": draw.permutation(700), "vector": list(rows)})
    found = search_block(block.iloc[:300], block, 20)
    scores = rows[:300] @ rows.T
    for at in range(300):
        order = np.lexsort((block["vec_id"], -scores[at]))
        want = [(block["vec_id"][i], scores[at, i]) for i in order if i != at][:20]
        own = found[found["query_id"] == block["vec_id"][at]]
        assert list(zip(own["vec_id"], own["score"])) == want
