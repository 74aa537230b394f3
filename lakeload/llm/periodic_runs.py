"""Find stretches of a text that repeat the same few words over and over, and collapse them.

The words of a text are read into a suffix automaton, whose suffix links form a
tree. The path from a prefix to the root holds all strings that end with its
last word; a link-cut tree keeps, for pieces of such paths, where their strings
ended last. Each appended word recolours its path. A piece that last ended ``d``
words ago and holds a string of at least ``d`` words shows a square: ``d`` words
that follow themselves. Squares are extended to whole runs.

In ordinary text hardly a word can lie in a run. Every three words inside a run
stand at least three times in it, so stretches where that holds are cut out first,
for many texts at once, and only they are read into an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.shingles import mixed
from lakeload.llm.texts import slices

#: A run repeats its period this many times at least, and has this many words at least.
REPEATS = 4
LEAST_WORDS = 6

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class SuffixTree:
    """The suffix-link tree of a word sequence, cut into paths of strings that ended at the same word last.

    Nodes are numbered from 1 (the empty string); 0 is none. Each path is kept in
    a splay tree ordered by depth, and its last end at that tree's root.
    """

    def __init__(self, words: list[int]):
        self.longest = [0, 0]
        links = [0, 0]
        steps: list[dict[int, int]] = [{}, {}]
        self.prefixes: list[int] = []
        last = 1
        for word in words:
            new = len(links)
            self.longest.append(self.longest[last] + 1)
            links.append(1)
            steps.append({})
            at = last
            while at and word not in steps[at]:
                steps[at][word] = new
                at = links[at]
            if at:
                to = steps[at][word]
                if self.longest[to] != self.longest[at] + 1:
                    twin = len(links)
                    self.longest.append(self.longest[at] + 1)
                    links.append(links[to])
                    steps.append(steps[to].copy())
                    links[to] = twin
                    while at and steps[at].get(word) == to:
                        steps[at][word] = twin
                        at = links[at]
                    to = twin
                links[new] = to
            self.prefixes.append(new)
            last = new
        self.parent = links
        self.upper = [0] * len(links)
        self.lower = [0] * len(links)
        self.ended = [-1] * len(links)

    def _lift(self, node: int) -> None:
        """Make ``node`` the root of its path's splay tree."""
        parent, upper, lower = self.parent, self.upper, self.lower
        while True:
            above = parent[node]
            if not above or (upper[above] != node and lower[above] != node):
                return
            top = parent[above]
            inner = top and (upper[top] == above or lower[top] == above)
            if inner:
                self._rotate(above if (upper[top] == above) == (upper[above] == node) else node)
            self._rotate(node)
            # The root of a splay tree holds its path's last end: take it over from the former root.
            self.ended[node] = self.ended[top if inner else above]

    def _rotate(self, node: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        above = parent[node]
        top = parent[above]
        if top:
            if upper[top] == above:
                upper[top] = node
            elif lower[top] == above:
                lower[top] = node
        parent[node] = top
        if upper[above] == node:
            moved = upper[above] = lower[node]
            lower[node] = above
        else:
            moved = lower[above] = upper[node]
            upper[node] = above
        if moved:
            parent[moved] = above
        parent[above] = node

    def append(self, end: int) -> Iterator[tuple[int, int]]:
        """Recolour the path of the prefix that ends at ``end``.

        Gives, for each piece met, the word where its strings ended before and the longest one's length.
        """
        node = self.prefixes[end]
        below = 0
        while node:
            self._lift(node)
            if self.ended[node] >= 0:
                yield self.ended[node], self.longest[node]
            cut = self.lower[node]
            if cut:
                self.ended[cut] = self.ended[node]
            self.lower[node] = below
            below = node
            node = self.parent[node]
        self.ended[below] = end


def runs_of(words: list[int], repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run: a longest stretch that repeats its period ``repeats`` times or more."""
    tree = SuffixTree(words)
    seen_to: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}
    for end in range(len(words)):
        for before, longest in tree.append(end):
            period = end - before
            if period > longest or seen_to.get(period, -1) >= end:
                continue
            first = before
            while first and words[first - 1] == words[first - 1 + period]:
                first -= 1
            # The last word of the first period matches too, so the run starts where the matches start.
            stop = end + 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            seen_to[period] = stop - 1
            length = stop - first
            if length >= max(least, repeats * period):
                found[first, length] = min(period, found.get((first, length), period))
    return sorted((first, length, period) for (first, length), period in found.items())


def _stretches(words: np.ndarray, texts: np.ndarray, repeats: int, least: int) -> Iterator[tuple[int, int]]:
    """Where runs can lie: ``(start, stop)`` of stretches within which every three words recur often enough."""
    if repeats < 3 or least < 3:
        cuts = np.flatnonzero(np.diff(texts)) + 1
        yield from zip([0, *cuts], [*cuts, len(words)], strict=True)
        return
    odd = np.uint64(0x9E3779B97F4A7C15)
    ids = words.astype(np.uint64)
    threes = mixed(mixed(ids[:-2] * odd + ids[1:-1]) * odd + ids[2:]) if len(ids) > 2 else ids[:0]
    at = np.arange(len(threes))
    at = at[texts[:-2] == texts[2:]] if len(at) else at
    group = texts[at].astype(np.uint64)
    while len(at):
        # Equal hashes of unlike words only keep more than need be.
        _, which, counts = np.unique(threes[at] ^ mixed(group + odd), return_inverse=True, return_counts=True)
        often = counts[which] >= repeats - 1
        kept, of = at[often], group[often]
        new = np.flatnonzero((np.diff(kept) != 1) | (np.diff(of) != 0)) + 1
        starts = np.r_[0, new] if len(kept) else new
        sizes = np.diff(np.r_[starts, len(kept)])
        long = sizes >= least - 2
        stays = np.repeat(long, sizes)
        if stays.all() and len(kept) == len(at):
            yield from zip(at[starts], at[starts] + sizes + 2, strict=True)
            return
        at, group = kept[stays], np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)[stays]


def runs_of_texts(texts: list[list[bytes]], repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    known: dict[bytes, int] = {}
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ids = np.fromiter((known.setdefault(w, len(known)) for words in texts for w in words), dtype=np.int64, count=sizes.sum())
    of = np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum(sizes) - sizes
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(ids):
        for start, stop in _stretches(ids, of, repeats, least):
            text = of[start]
            shift = int(start - begins[text])
            found[text] += [(first + shift, length, period) for first, length, period in runs_of(ids[start:stop].tolist(), repeats, least)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run repeats, joined by single spaces."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [w for w, stays in zip(words, keep, strict=True) if stays]).decode()


def repetition(documents: DataFrame, repeats: int = REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)``: each document's runs, and its text in which each run is left with its first period.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    parted by ASCII white space and compared exactly. A run is a stretch of ``least``
    words or more that repeats its smallest period at least ``repeats`` times and
    that neither neighbour continues; runs are ordered by start, then period. Null
    counts as empty: no runs, and an empty text.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs: list[list[dict[str, int]]] = []
            texts: list[str] = []
            for part in slices(batch["text"].tolist()):
                # Splitting bytes parts them at ASCII white space only.
                words = [t.encode().split() for t in part]
                of_part = runs_of_texts(words, repeats, least)
                runs += [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in of_part]
                texts += [collapsed(w, found) for w, found in zip(words, of_part, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs, "collapsed": texts})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(search, f"doc_id long, runs {RUNS}, collapsed string")


def _longest_first(runs: Column) -> Column:
    """The run that repeats its period most often, ties to the smaller start, then period; null without runs."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.get(runs, F.lit(0)), better)


def repetition_report(documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the most repetitive one, and digests of all runs and of the collapsed text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The
    digest of the runs is taken over lines of ``start,length,period``.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = repetition(documents).withColumns({"most": _longest_first(F.col("runs")), "lines": F.array_join(lines, "")})
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(F.expr("1000 * most.length div most.period")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
