"""Removal of repeated passages against a scan that remembers every string."""

import bisect
import random

import numpy as np
import pytest

from lakeload.llm import repeated_passages
from lakeload.llm.repeated_passages import same_strings, without_repeats


def plain_removal(documents, width):
    seen, kept = set(), {}
    for doc_id, text in sorted(documents, key=lambda d: d[0]):
        data = (text or "").encode()
        stays = np.ones(len(data), dtype=bool)
        for start in range(len(data) - width + 1):
            string = data[start : start + width]
            if string in seen:
                stays[start : start + width] = False
            seen.add(string)
        spans = np.flatnonzero(np.diff(np.r_[True, stays, True].astype(int))).reshape(-1, 2)
        kept[doc_id] = (np.frombuffer(data, dtype=np.uint8)[stays].tobytes(), [(a, b - a) for a, b in spans.tolist()])
    return kept


@pytest.mark.parametrize("width", [10, 11, 12, 100])
def test_equal_numbers_mean_equal_strings(width):
    rng = random.Random(width)
    data = bytes(rng.choices(b"ab", k=900)) + b"ab" * 200 + bytes(rng.choices(b"abc", k=300)) * 2
    starts = np.array(sorted(rng.sample(range(len(data) - width + 1), 900)))
    strings = [data[i : i + width] for i in starts]
    in_order = sorted(strings)
    assert same_strings(np.frombuffer(data, dtype=np.uint8), starts, width).tolist() == [bisect.bisect_left(in_order, s) for s in strings]


@pytest.mark.parametrize("most", [2000, 3])
def test_equals_a_scan_of_all_strings(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "BUCKET_SEGMENTS", most)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(repeated_passages, "PIECE", 2500)
    rng = random.Random(most)
    words = ["the", "sea", "élan", "of", "lamp", "wörter", "stone", "-", "\n", "日本"]

    def text(size):
        return " ".join(rng.choices(words, k=size))

    passage, article = text(60), text(900)
    documents = [(i, text(rng.randint(0, 60))) for i in range(40)]
    documents += [(i, text(rng.randint(0, 15)) + passage[rng.randint(0, 9) :] + text(rng.randint(0, 15))) for i in range(40, 70)]
    documents += [(70, article), (71, article), (72, article[:1500] + "!" + article[1500:]), (73, article[200:] + article[:900])]
    documents += [(74, None), (75, ""), (76, "a" * 99), (77, "a" * 100), (78, "a" * 350), (79, "ab" * 300), (80, "a" * 99)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rng.sample(documents, len(documents))], "doc_id long, text string, first string")
    found = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.spans]) for r in without_repeats(frame.repartition(3)).collect()}
    assert found == plain_removal(documents, 100)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
