"""Encode whole texts to byte-pair ids and decode them again, merging many words at once.

The symbols of all new words of a batch lie in one flat array. In each round the
rank of every neighbouring pair is found by binary search over the sorted keys
of the merge list, each word's lowest-ranked pair is merged wherever it stands
in the word, and words without a known pair are done.

A round reads the whole array, so it pays for many short words. A very long
word, such as a file embedded in a text, takes thousands of rounds and is merged
alone: a queue holds its pairs by rank, and a merge touches only its neighbours.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.texts import read_vocabulary, slices
from lakeload.session import read_table

#: How many distinct words a task remembers before it starts afresh, and their characters in all.
REMEMBERED = 400_000
REMEMBERED_CHARS = 8_000_000
#: Characters from which a word is merged alone.
LONG = 1000
NO_RANK = np.iinfo(np.int64).max


class MergeList:
    """The merges of a vocabulary as sorted pair keys."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        self.width = max(vocabulary.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], dtype=np.int64)
        into = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.into = keys[order], order, into[order]
        self.of_pair: dict[int, tuple[int, int]] | None = None  # made for the first long word
        # Byte-level characters all lie below 512: their ids inside a word and at its end.
        self.inner, self.final = np.full(512, -1), np.full(512, -1)
        for code in range(512):
            self.inner[code] = vocabulary.get(chr(code), -1)
            self.final[code] = vocabulary.get(chr(code) + suffix, -1)

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The characters of all words in one flat array, as ids, and the number of each one's word."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.inner[codes]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[codes[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        known = symbols >= 0  # characters without an id are left out
        return word[known], symbols[known]

    def _pairs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place in the merge list of each pair of neighbours, and whether it is there at all."""
        pair = symbols[:-1] * self.width + symbols[1:]
        place = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return place, self.keys[place] == pair

    def _encode_long(self, word: str) -> np.ndarray:
        """The ids of one word. A merge costs the same however long the word is."""
        symbols = self._symbols([word])[1]
        place, known = self._pairs(symbols)
        count = len(symbols)
        at = np.flatnonzero(known)
        # Rank and position in one number, so that the lowest rank comes first, from the left.
        queue = (self.rank[place[at]] * count + at).tolist()
        heapq.heapify(queue)
        if self.of_pair is None:
            self.of_pair = dict(zip(self.keys.tolist(), zip(self.rank.tolist(), self.into.tolist())))
        ids, after, before = symbols.tolist(), [*range(1, count + 1)], [*range(-1, count - 1)]
        while queue:
            rank, left = divmod(heapq.heappop(queue), count)
            right = after[left]
            if ids[left] < 0 or right == count:
                continue
            merge = self.of_pair.get(ids[left] * self.width + ids[right])
            if merge is None or merge[0] != rank:
                continue  # one of the two has changed since
            ids[left], ids[right] = merge[1], -1
            after[left] = after[right]
            if after[left] < count:
                before[after[left]] = left
            for first, second in ((before[left], left), (left, after[left])):
                if first >= 0 and second < count:
                    new = self.of_pair.get(ids[first] * self.width + ids[second])
                    if new is not None:
                        heapq.heappush(queue, new[0] * count + first)
        return np.array([i for i in ids if i >= 0], dtype=np.int64)

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word; ``words`` are non-empty and in byte-level characters."""
        if any(len(w) >= LONG for w in words):
            ids = iter(self.encode([w for w in words if len(w) < LONG]))
            return [self._encode_long(w) if len(w) >= LONG else next(ids) for w in words]
        if not words:
            return []
        word, symbols = self._symbols(words)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            place, known = self._pairs(symbols)
            known &= word[:-1] == word[1:]
            rank = np.append(np.where(known, self.rank[place], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            ready = lowest == NO_RANK
            if ready.any():
                done.append((word[ready], symbols[ready]))
            merge = (rank == lowest) & ~ready
            # In a run like "aaa" the pairs overlap: take every second one from the left.
            at = np.arange(len(merge))
            merge &= (at - np.maximum.accumulate(np.where(merge, -1, at))) % 2 == 1
            left = np.flatnonzero(merge)
            symbols[left] = self.into[place[left]]
            keep = ~ready
            keep[left + 1] = False
            word, symbols = word[keep], symbols[keep]
        if not done:
            return [np.empty(0, dtype=np.int64) for _ in words]
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return np.split(symbols[order], np.cumsum(np.bincount(word, minlength=len(words)))[:-1])


class Codec:
    """Encodes and decodes with a tokenizer whose words end at white space, remembering every distinct word.

    The tokenizer file's own normaliser and splitter prepare the words; the
    merging is done here. Decoding joins the tokens' strings with spaces, as for
    any tokenizer file that names no decoder.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        content = json.loads(vocabulary)
        model = content["model"]
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokenizer = Tokenizer.from_str(vocabulary)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        if self._words("a b") != ["a", "b"] or any(" " in t for t in self.added):
            raise ValueError("this tokenizer keeps white space in its tokens")
        if content["decoder"] is not None:
            raise ValueError("this tokenizer has a decoder of its own")
        # Whether plain words may skip the tokenizer's general machinery.
        self.plain = self._words("Ab,") == ["ab", ","] and self._words("aB.") == ["ab", "."]
        self.special = re.compile("|".join(sorted(map(re.escape, self.added), key=len, reverse=True)) or r"(?!)")
        self.merges = MergeList(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.added.items()}
        self.of_word: dict[str, bytes] = {}
        self.of_chunk: dict[str, bytes] = {}
        self.chars = 0

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self.split(self.normalize(text))]

    def _parts(self, chunk: str) -> list[str | int]:
        """The words of a run of characters between spaces, and the ids of special tokens among them."""
        if self.plain and chunk.isascii():
            if chunk.isalpha():
                return [chunk.lower()]
            if chunk[:-1].isalpha() and chunk[-1] in ",.":
                return [chunk[:-1].lower(), chunk[-1]]
        parts, at = [], 0
        for found in self.special.finditer(chunk):
            parts += [*self._words(chunk[at : found.start()]), self.added[found.group()]]
            at = found.end()
        return parts + self._words(chunk[at:])

    def _learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.of_chunk]
        size = sum(map(len, new))
        if len(self.of_chunk) + len(new) > REMEMBERED or self.chars + size > REMEMBERED_CHARS:
            self.of_chunk.clear()
            self.of_word.clear()
            new = list(chunks)
            self.chars, size = 0, sum(map(len, new))
        self.chars += size
        parts = [self._parts(c) for c in new]
        words = list({w for own in parts for w in own if isinstance(w, str) and w not in self.of_word})
        self.of_word.update((w, x.astype("<u4").tobytes()) for w, x in zip(words, self.merges.encode(words), strict=True))
        for chunk, own in zip(new, parts, strict=True):
            self.of_chunk[chunk] = b"".join(
                [self.of_word[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in own]
            )

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [t.split(" ") for t in texts]
        self._learn({c for of_text in chunks for c in of_text})
        find = self.of_chunk.__getitem__
        return [b"".join(map(find, of_text)) for of_text in chunks]

    def decode(self, ids: bytes) -> str:
        """The text of ids from ``encode``."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encoded_documents(documents: DataFrame, vocabulary: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` of every document's whole ``text``, after the columns to ``keep``.

    ``vocabulary`` is a tokenizer file's content. ``ids`` is binary: little-endian
    unsigned 32-bit integers, equal to the tokenizer's own encoding without
    special tokens around the text; strings of special tokens inside it become
    those tokens. ``decoded`` is the text decoded from the ids. A null text is
    encoded like an empty one, to no ids.
    """
    kept = [*keep, "doc_id"]
    rows = documents.select(*kept, F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(vocabulary)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"].tolist()):
                ids = codec.encode(texts)
                yield pd.DataFrame(
                    {
                        **{c: batch[c].iloc[at : at + len(texts)] for c in kept},
                        "n_tokens": [len(x) // 4 for x in ids],
                        "ids": ids,
                        "decoded": [codec.decode(x) for x in ids],
                    }
                )
                at += len(texts)

    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in kept)
    return rows.mapInPandas(run, f"{kinds}n_tokens long, ids binary, decoded string")


def document_encodings(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary(tokenizer_dir, "word_bpe_49k.json")
    encoded = encoded_documents(read_table(spark, root, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
