"""Word n-grams of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of the distinct hashes of their runs of ``width`` words.

    ASCII white space parts the words; A-Z are lower-cased and nothing else is.
    """

    def __init__(self, width: int):
        self.width = width

    def shingles(self, text: str | None) -> np.ndarray:
        """The set of a text; with fewer words than ``width``, all of them are one shingle; without words it is empty."""
        # Methods of bytes know the letters and white space of ASCII only.
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        runs = np.full(max(1, len(words) - self.width + 1), min(len(words), self.width), dtype=np.uint64)
        for i in range(min(len(words), self.width)):
            runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)])
        runs.sort()
        return runs[np.append(True, runs[1:] != runs[:-1])]
