"""Near-duplicate groups against a comparison of all pairs, over texts that the test makes up."""

import random
import re

import pytest

from lakeload.llm import jaccard
from lakeload.llm.jaccard import near_duplicates


def grams(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def by_hand(texts, width, percent):
    sets = [grams(t, width) for t in texts]
    label = list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    def word():
        return "".join(draw.choices("abcdefgh", k=3))

    passage = [word() for _ in range(60)]
    out = [None, "", " \n", "One", "one", "one two", "one two three", "ONE two\tthree", "x " * 5000, "é é é é", "É é é é"]
    for _ in range(120):
        base = [word() for _ in range(draw.choice([4, 12, 40, 150, 400]))]
        if draw.random() < 0.3:
            base += passage
        for _ in range(draw.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 40))):
                copy[draw.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    cloud = [word() for _ in range(100)]
    for _ in range(60):
        copy = list(cloud)
        copy[draw.randrange(100)] = copy[draw.randrange(100)] = word()
        out.append(" ".join(copy))
    draw.shuffle(out)
    return out


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1024), (5, 80, 16)])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles string")
    found = near_duplicates(rows.repartition(5), width, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == by_hand(texts, width, percent)


def test_counts_of_ngrams_are_those_of_all_documents(spark):
    rows = spark.range(30_000).selectExpr("id as doc_id", "concat('one passage ', id) as text").repartition(3)
    described = jaccard.described(rows, 2)
    counts = jaccard.total_counts(described.where("part is not null").select("part", "counts"))
    passage = jaccard.Shingler(2).shingles("one passage")
    assert counts.sum() == 60_000 and counts[jaccard.entry_of(passage)][0] >= 30_000


def test_missing_ids_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "a b c d")], "doc_id int, text string")
    found = near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(2, 2), (4, 2), (4, 2)] and len(found) == 4
    assert near_duplicates(rows.limit(0)).count() == 0


def test_sizes_rule_out_pairs_before_their_texts_are_compared(spark):
    sets = spark.createDataFrame([(6, 100, 50), (6, 100, 100), (1, 10, 10), (2, 20, 19)], "shared long, size long, other long")
    near = sets.select(jaccard.may_agree(sets.shared, sets["size"], sets.other, 90).alias("near"))
    assert [r.near for r in near.collect()] == [False, True, False, True]


def test_marks_never_exceed_the_true_difference():
    shingler, draw = jaccard.Shingler(1), random.Random(3)
    for words in (3, 60, 70, 500, 4000):
        one = [str(n) for n in range(words)]
        other = one[draw.randint(0, words // 4) :] + [f"x{n}" for n in range(draw.randint(0, words // 4))]
        sets = [shingler.shingles(" ".join(w)) for w in (one, other)]
        found = jaccard.least_difference(*map(jaccard.marks_of, sets))
        assert len(set(one) ^ set(other)) // 2 <= found <= len(set(one) ^ set(other))
