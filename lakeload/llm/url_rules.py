"""Judge URLs by many wildcard rules at once with a bit-parallel automaton.

All rules' patterns are packed one after another into the bits of a few machine
words. A set bit means that a pattern has matched so far up to that place. Each
character of a URL moves every pattern on with one shift and two masks, for all
URLs of a batch together, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import read_table

LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    """``site`` is a host and the start of a path, like ``example.com/en/``; ``verdict`` is allow or block."""

    site: str
    verdict: str


#: The rules for the crawl's language sections.
SITE_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


class Automaton:
    """Wildcard patterns over whole strings, matched together.

    ``*`` stands for any run of characters without a slash, ``**`` for any run,
    ``?`` for one character that is no slash. Everything else stands for itself.
    """

    def __init__(self, patterns: Sequence[str]):
        steps: list[tuple[str, str]] = []  # for each bit: the character that leads to it, the run that keeps it
        self.first, self.last = [], []
        for pattern in patterns:
            self.first.append(len(steps))
            steps.append(("", ""))
            i = 0
            while i < len(pattern):
                if pattern[i] == "*":
                    stars = 2 if pattern[i : i + 2] == "**" else 1
                    steps[-1] = (steps[-1][0], max(steps[-1][1], "*" * stars))
                    i += stars
                else:
                    steps.append((pattern[i], ""))
                    i += 1
            self.last.append(len(steps) - 1)
        self.words = max(1, -(-len(steps) // 64))
        letters = sorted({c for c, _ in steps if c and c != "?"} | {"/"})
        self.alphabet = np.array([ord(c) for c in letters], dtype=np.uint32)
        # One row of masks for each known character, and a last one for all others.
        self.enter = np.zeros((len(letters) + 1, self.words), dtype=np.uint64)
        self.stay = np.zeros_like(self.enter)
        for bit, (char, run) in enumerate(steps):
            word, mask = bit // 64, np.uint64(1 << (bit % 64))
            for row, letter in enumerate([*letters, ""]):
                if char and (char == letter or (char == "?" and letter != "/")):
                    self.enter[row, word] |= mask
                if run == "**" or (run == "*" and letter != "/"):
                    self.stay[row, word] |= mask
        self.start = np.zeros(self.words, dtype=np.uint64)
        for bit in self.first:
            self.start[bit // 64] |= np.uint64(1 << (bit % 64))

    def run(self, texts: Sequence[str]) -> np.ndarray:
        """The state after each whole text: an array of ``words`` machine words for each."""
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        place = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[np.minimum(place, len(self.alphabet) - 1)] == codes
        rows = np.where(known, place, len(self.alphabet))
        order = np.argsort(-lengths, kind="stable")
        begin = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        # Texts that still have a character at position i are the first ones in order of length.
        going = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        for i, n in enumerate(going):
            char, now = rows[begin[:n] + i], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.enter[char]) | (now & self.stay[char])
        back = np.empty_like(state)
        back[order] = state
        return back

    def accepts(self, state: np.ndarray, pattern: int) -> np.ndarray:
        """Which of the texts that ended in ``state`` match a pattern."""
        bit = self.last[pattern]
        return (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), *LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The index of the longest rule that fits, or null.

    A rule fits its host and all hosts below it, if the path starts with the rule's.
    """
    ranked = sorted(range(len(rules)), key=lambda i: len(rules[i].site))
    patterns = [p for i in ranked for p in (f"{rules[i].site}**", f"*.{rules[i].site}**")]
    automaton = Automaton(patterns)

    @F.pandas_udf("int")
    def longest(urls: pd.Series) -> pd.Series:
        state = automaton.run(urls.tolist())
        best = np.full(len(urls), -1)
        for place, rule in enumerate(ranked):
            best[automaton.accepts(state, 2 * place) | automaton.accepts(state, 2 * place + 1)] = rule
        return pd.Series(best)

    found = longest(F.concat(host, path))
    return F.when(found >= 0, found)


def judge(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (its site, or null) and ``verdict`` for column ``url``.

    Urls that no rule fits get the verdict ``otherwise``. A null url, or one
    without ``://``, has an empty host and path. Existing columns of these names
    are replaced. Needs no shuffle.
    """
    if any("*" in r.site or "?" in r.site or "/" not in r.site for r in rules):
        raise ValueError("a rule names a host and the start of a path, without wildcards")
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    sites, verdicts = (F.array(*[F.lit(r[i]) for r in rules]) for i in (0, 1))
    judged = parts.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    return judged.withColumns(
        {
            "rule": F.get(sites, F.col("rule")),
            "verdict": F.coalesce(F.get(verdicts, F.col("rule")), F.lit(otherwise)),
        }
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict")
