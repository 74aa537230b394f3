"""Ranked search by shared terms against scoring every document, on small rows."""

import math
import random
import re
from collections import Counter

import pytest

from lakeload.llm import term_tree
from lakeload.llm.term_tree import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(documents, items, top):
    held = [(i, terms(text)) for i, text in documents]
    with_terms = sum(1 for _, t in held if t)
    total = sum(t.total() for _, t in held)
    frequency = Counter(term for _, t in held for term in t)
    rows = []
    for item, text in items:
        scores = []
        for i, t in held:
            m = 75 + 25 * t.total() * with_terms // total
            score = sum(
                times * math.floor(1000 * math.log((2 * with_terms + 2) / (2 * frequency[term] + 1))) * (10**9 * t[term] // (1000 * t[term] + 12 * m))
                for term, times in terms(text).items()
                if t[term]
            )
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("leaf", "tree", "batch"), [(64, 2_000_000, 400_000), (2, 40, 150)])
def test_equals_scoring_all(spark, monkeypatch, leaf, tree, batch):
    monkeypatch.setattr(term_tree, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(term_tree, "TREE_COUNTS", tree)
    monkeypatch.setattr(term_tree, "BATCH_CHARS", batch)
    rng = random.Random(leaf)
    words = ["the", "The", "of", "é", "a1", "x_y", "deep-sea", "ÀB", "zeta", "rare", "odd.", "of,the"]

    def text(most):
        return " ".join(rng.choices(words, weights=[9, 5, 8, 3, 3, 2, 2, 2, 1, 1, 1, 2], k=rng.randint(0, most)))

    documents = [(i, text(30)) for i in range(180)] + [(i, "the rare zeta") for i in range(180, 230)] + [(230, None), (231, ""), (232, "...")]
    documents.append((233, "rare " * 30_000))
    items = [(i, text(12)) for i in range(9)] + [(9, None), (10, "?!"), (11, "absent"), (12, "the the rare")]
    frame = spark.createDataFrame([(i, t, i) for i, t in documents], "doc_id long, text string, score long").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items + items[-1:]], "item_id int, text string, doc_id string")
    assert sorted(map(tuple, ranked_documents(frame, asked, top=5).collect())) == plain_ranking(documents, items, 5)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), (None, "b")], "item_id string, text string")
    assert ranked_documents(documents.limit(0), items).collect() == []
    assert ranked_documents(documents, items.limit(0)).collect() == []
    assert {r.item_id for r in ranked_documents(documents, items).collect()} == {"x", None}
