"""Character n-grams of many texts at once, as integers."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np

#: Characters handled together; a longer text is handled alone.
CHUNK = 1 << 18


@functools.cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about CHUNK characters together, with the index of the first."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def letter_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All trigrams of lower-cased letters and word ends, and the index of each one's text.

    Runs of other characters count as one space; trigrams across two words are
    left out.  A trigram is one integer, 21 bits per character.
    """
    texts = [t.lower() for t in texts]
    joined = " ".join(["", *texts, ""])
    lengths = np.array([len(t) + 1 for t in texts])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.concatenate([np.repeat(np.arange(len(texts)), lengths), [len(texts) - 1]])
    points = np.where(letters()[points], points, 32)
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 32) | (points[:-1] != 32)
    points, owner = points[keep].astype(np.int64), owner[keep]
    whole = points[1:-1] != 32
    codes = (points[:-2] << 42 | points[1:-1] << 21 | points[2:])[whole]
    return codes, owner[1:-1][whole]
