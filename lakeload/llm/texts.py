"""What the text operators share: tokenizer files, and batches cut to a bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

#: Characters of text that a task works on at once. One longer text is worked on alone.
SLICE_CHARS = 2_000_000


def read_vocabulary(folder: str | None, name: str) -> str:
    """The content of a tokenizer file, read on the driver and shipped with the tasks (a few MB at most).

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def slices(texts: Sequence[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of at most ``most`` characters or a single text."""
    part: list[str] = []
    size = 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
