"""Words of many texts at once, as Arrow and numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts that are handled together have about so many bytes.
PIECE_BYTES = 1 << 22


def pieces(texts: pa.StringArray, size: int = PIECE_BYTES) -> Iterator[pa.StringArray]:
    """Slices of about ``size`` bytes; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    starts = [*np.flatnonzero(np.diff(sizes, prepend=-1)).tolist(), len(texts)]
    yield from (texts.slice(a, b - a) for a, b in zip(starts, starts[1:]))


@dataclass
class Words:
    """Text i has the words ``codes[offsets[i]:offsets[i + 1]]``, which are places in ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.StringArray

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split(texts: pa.StringArray) -> Words:
    """Split at ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    words = flat.filter(real).dictionary_encode()
    return Words(offsets, words.indices.to_numpy().astype(np.int64), words.dictionary)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every pair (a, b) of unsigned 64-bit values; the order of the two counts."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
