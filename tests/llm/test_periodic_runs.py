"""Runs of repeated words against a plain search of all periods, and the report over odd rows."""

import hashlib
import random

from lakeload.llm.periodic_runs import repetition_report, runs_of, runs_of_texts


def plain_runs(words, repeats=4, least=6):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(least, repeats * period):
                found[start, length] = min(period, found.get((start, length), period))
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(rng, size):
    letters = rng.choice([1, 2, 3, 5])
    words = []
    while len(words) < size:
        if rng.random() < 0.4:
            words += [rng.randrange(letters) for _ in range(rng.randint(1, 6))] * rng.randint(2, 6)
        else:
            words.append(rng.randrange(letters))
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(1500):
        words = repetitive_words(rng, rng.randint(0, 60))
        expected = plain_runs(words)
        assert runs_of(words) == expected
        texts = [[b"%d" % w for w in words], [], [b"0"] * 7]
        assert runs_of_texts(texts) == [sorted(expected, key=lambda r: (r[0], r[2])), [], [(0, 7, 1)]]


def test_other_limits_of_repetition():
    rng = random.Random(6)
    for _ in range(300):
        words = repetitive_words(rng, rng.randint(0, 40))
        for repeats, least in ((2, 2), (3, 9), (5, 1)):
            texts = [[b"%d" % w for w in words]]
            assert sorted(runs_of_texts(texts, repeats, least)[0]) == plain_runs(words, repeats, least)


def test_report_on_odd_rows(spark):
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (3, " \t\n", "x"),
        (4, "a\tb  a b a b a b  end", "x"),
        (5, "go " * 9 + "stop " + "no yes " * 4, "x"),
        (5, "plain words", None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found string")
    report = sorted(map(tuple, repetition_report(documents).collect()), key=lambda r: (r[0], r[1]))

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    none = (0, None, None, None, None, sha(""))
    assert report == [
        (1, *none, sha("")),
        (2, *none, sha("")),
        (3, *none, sha("")),
        (4, *none, sha("a b a b a b a b  end")),
        (5, *none, sha("plain words")),
        (5, 2, 0, 9, 1, 9000, sha("0,9,1\n10,8,2\n"), sha("go stop no yes")),
    ]


def test_report_on_no_rows(spark):
    assert repetition_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
