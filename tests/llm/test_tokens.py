"""Token counts, ids and decoded texts against the tokenizer library itself."""

import random
import struct
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm.bpe import Codec, encoded_documents
from lakeload.llm.texts import read_vocabulary, slices
from lakeload.llm.token_counts import token_count

# Pieces of made-up text: white space of all kinds, letters that change when lower-cased, special tokens.
PIECES = [*"ab AB\n\t    'stZé<|>12Σİß한Ǆ́.,!`\x1c\x85", "<|endoftext|>", "<|startoftext|>", "   ", "'re", "aaaa", " the"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    made = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(3000)]
    return [*made, *made[:50], "", None, " " * 999, "a" * 3000, "word " * 60000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_counts_equal_the_library(spark, texts):
    vocabulary = read_vocabulary(None, "byte_bpe_50k.json")
    rows = documents(spark, texts).select("doc_id", token_count(F.col("text"), vocabulary).alias("n")).collect()
    want = Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert {r.doc_id: r.n for r in rows} == {i: len(e.ids) for i, e in enumerate(want)}


def test_ids_and_decoding_equal_the_library(spark, texts):
    vocabulary = read_vocabulary(None, "word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    rows = encoded_documents(documents(spark, texts), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{row.n_tokens}I", row.ids)) == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_very_long_words_equal_the_library_and_take_seconds():
    vocabulary = read_vocabulary(None, "word_bpe_49k.json")
    draw = random.Random(6)
    # Made-up words: an embedded file, a run of one letter, and letters that merge often.
    words = ["".join(draw.choices(letters, k=n)) for letters, n in [("abcdefghijklmnopqrstuvwxyz", 200_000), ("a", 5001), ("the", 3000), ("ñé한a", 1500)]]
    started = time.process_time()
    ids = Codec(vocabulary).encode(["x ".join(words), *words])
    assert time.process_time() - started < 30
    library = Tokenizer.from_str(vocabulary)
    for text, own in zip(["x ".join(words), *words], ids, strict=True):
        assert list(struct.unpack(f"<{len(own) // 4}I", own)) == library.encode(text, add_special_tokens=False).ids


def test_no_documents(spark):
    assert encoded_documents(documents(spark, ["a"]).limit(0), read_vocabulary(None, "word_bpe_49k.json")).count() == 0


def test_slices_keep_order_and_bound():
    parts = list(slices(["aa", "b", "cccccc", "", "d"], 3))
    assert parts == [["aa", "b"], ["cccccc"], ["", "d"]]
