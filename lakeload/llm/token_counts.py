"""Count the tokens of whole texts without making their ids.

A byte-level vocabulary splits a text into pre-tokens and each pre-token into
pieces, whatever stands around it. So pieces are counted once for each distinct
pre-token of a task, those counts are joined to the pre-tokens of each text, and
summed. Nothing is shuffled: each task keeps its own table of distinct
pre-tokens, which is far smaller than a table of pre-tokens by document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.texts import read_vocabulary, slices
from lakeload.session import read_table

#: How many distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: A space between white space and more white space or the end: one pre-token may then hold several of them.
SPACES = r"\s (?:\s|\Z)"
#: Longer texts count as over the limit.
TOKEN_LIMIT = 1024


class PieceCounter:
    """Counts tokens with one byte-level tokenizer, working each distinct pre-token out once.

    A pre-token here is a word with the space before it and the marks attached to it.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([SPACES, *added]))
        self.pieces: dict[str, int] = {}

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.pieces]
        if len(self.pieces) + len(new) > REMEMBERED:
            self.pieces.clear()
            new = list(words)
        for i in range(0, len(new), 50_000):
            part = new[i : i + 50_000]
            self.pieces.update(zip(part, self._lengths([f" {w}" for w in part]), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        words = [[t] if self.whole.search(t) else t.split(" ") for t in texts]
        # What opens a text has no space before it. Texts with unusual spacing are one such opening.
        counts = self._lengths([w[0] for w in words])
        self._learn({word for of_text in words for word in of_text[1:]})
        find = self.pieces.__getitem__
        return [n + sum(map(find, of_text[1:])) for n, of_text in zip(counts, words, strict=True)]


def token_count(text: Column, vocabulary: str) -> Column:
    """How many tokens each text has under a byte-level tokenizer file's content.

    Agrees with the tokenizer's own encoding without special tokens around the
    text; strings of special tokens inside it are single tokens. Null counts as empty.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            yield pd.Series([n for part in slices(batch.tolist()) for n in counter.count(part)], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    vocabulary = read_vocabulary(tokenizer_dir, "byte_bpe_50k.json")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return documents.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
