"""The mix against a loop that shares the corpus by hand, and against its schedule."""

from collections import defaultdict

import pytest

from lakeload.llm.mixing import mix, training_order


def targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, cut = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in cut]
        rest = total - sum(cut.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return cut | share
        cut |= {s: most * sizes[s] for s in above}


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up documents: one source holds most words, one is tiny, one is null; empty and null texts among them.
    rows, n = [], 0
    for source, count, words in (("b", 900, 40), ("a", 60, 20), ("c", 300, 10), (None, 30, 5), ("Z", 1, 3), ("é", 200, 30)):
        for i in range(count):
            rows.append((n, source, None if i % 50 == 49 else " ".join(["w"] * (words + i % 7)) if i % 31 else " \n", i))
            n += 1
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(5).cache()


def test_targets_and_taken_words(documents):
    rows = mix(documents).collect()
    assert len(rows) == documents.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len((r.row.text or "").split()) and r.taken == r.copies * r["size"] <= 3 * r["size"]
        sizes[r.row.source] += r["size"]
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    assert target == pytest.approx(targets_by_hand(sizes))
    assert all(abs(taken[s] - target[s]) <= 25 for s in taken)
    assert all(r.source_size == sizes[r.row.source] for r in rows)


def test_training_times_follow_the_schedule(documents):
    # Sources in order: Z a b c é null. The one at place 0 or 3 starts at 1.5 times its mean rate, the third at half.
    early = defaultdict(list)
    for r in mix(documents).collect():
        early[r.row.source] += [(t < 0.5, r["size"]) for t in r.times]
    share = {s: sum(n for e, n in x if e) / sum(n for _, n in x) for s, x in early.items() if s not in ("Z", None)}
    assert share["c"] == pytest.approx(0.625, abs=0.03)
    assert share["a"] == pytest.approx(0.5, abs=0.06)
    assert share["b"] == pytest.approx(0.375, abs=0.03)


def test_reruns_agree_and_order_keeps_every_copy(documents):
    first, second = (sorted(map(str, mix(documents.repartition(n)).collect())) for n in (2, 7))
    assert first == second
    ordered = training_order(documents)
    assert ordered.columns == documents.columns
    assert ordered.count() == sum(r.copies for r in mix(documents).collect())


def test_nothing_to_mix(documents):
    assert mix(documents.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix(documents, weights=(1,), ramps=((3.0, 1.0),))
