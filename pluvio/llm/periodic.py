"""Find stretches of texts that repeat with a period.

A run is a stretch of words that repeats at least EXPONENT times and that no
neighbouring word continues.  Periods of one word are runs of equal words.  For
longer ones, positions are picked at the scales 1, 2, 4, ... by the hashes of
the words that follow.  As only these words decide, a run has picks one period
apart, with equal words behind them, and the nearest such pair proposes the
period.  Stretches already known to repeat with a far smaller period are left
out of the picking, so it stays sparse there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm import words as w

#: A run holds its period at least so often, and at least LEAST_WORDS words.
EXPONENT, LEAST_WORDS = 4, 6
#: Hash of windows that are left out of the picking.
LEFT_OUT = np.uint64(0xFFFFFFFFFFFFFFFF)

RUNS = "doc_id long, words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _picked(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose window of ``scale`` words, or the next one, has the least hash of all between.

    ``names`` are the hashes of all windows.  Windows that repeat four times or more lie in known ``runs``.
    """
    start, length, period = runs[(runs[:, 2] * EXPONENT <= scale) & (runs[:, 1] >= scale)].T
    if scale >= LEAST_WORDS and len(start):
        edges = np.bincount(start, minlength=len(names) + 1) - np.bincount(start + length - scale + 1, minlength=len(names) + 1)
        names = np.where(np.cumsum(edges)[: len(names)] > 0, LEFT_OUT, names)
    least, size = names, 1
    while size < scale:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:-1], least[1:])
    at_end = (least == names[: len(least)]) | (least == names[scale : scale + len(least)])
    return np.flatnonzero(at_end & (least != LEFT_OUT))


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many values at the start of ``a`` equal those of ``b``."""
    at, size = 0, 32
    while at < len(a):
        other = np.flatnonzero(a[at : at + size] != b[at : min(at + size, len(a))])
        if len(other):
            return at + int(other[0])
        at, size = at + size, 2 * size
    return len(a)


def _grown(text: np.ndarray, first: np.ndarray, period: np.ndarray, context: int) -> np.ndarray:
    """Whole runs (start, length, period) around pairs of positions one period apart with equal contexts."""
    order = np.lexsort((first, period))
    first, period = first[order], period[order]
    new = np.ones(len(first), bool)
    new[1:] = (period[1:] != period[:-1]) | (first[1:] - first[:-1] >= context)
    ends = np.roll(new, -1)
    runs = []
    for a, last, q in zip(first[new].tolist(), first[ends].tolist(), period[new].tolist()):
        b = last + q + context
        b += _alike(text[b:], text[b - q :])
        a -= _alike(text[:a][::-1], text[: a + q][::-1])
        if b - a >= EXPONENT * q:
            runs.append((a, b - a, q))
    return np.array(runs, np.int64).reshape(-1, 3)


def find_runs(text: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, length, period) of the integers ``text``, by start, then period.

    Texts can stand one after another if a value that occurs only once follows
    each; ``longest`` is the length of the longest of them.
    """
    edges = np.flatnonzero(np.diff(text, prepend=text[:1] - 1, append=text[-1:] - 1))
    length = np.diff(edges)
    long = length >= LEAST_WORDS
    runs = np.stack([edges[:-1][long], length[long], np.ones(long.sum(), np.int64)], axis=1)
    names, scale = w.mixed(text.astype(np.uint64), text.astype(np.uint64)), 1
    while 2 * scale * EXPONENT <= longest:
        double = w.mixed(names[:-scale], names[scale:])
        contexts = w.mixed(double[: -2 * scale], double[2 * scale :])
        at = _picked(names, scale, runs)
        at = at[at < len(contexts)]
        context = contexts[at]
        order = np.argsort(context, kind="stable")
        equal = context[order[1:]] == context[order[:-1]]
        first = at[order[:-1][equal]]
        period = at[order[1:][equal]] - first
        fits = (period >= 2 * scale) & (period < 4 * scale)
        runs = np.concatenate([runs, _grown(text, first[fits], period[fits], 4 * scale)])
        names, scale = double, 2 * scale
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _described(doc_ids: pa.Array, texts: pa.StringArray) -> pa.RecordBatch:
    split = w.split(texts)
    n = len(texts)
    lengths = np.diff(split.offsets)
    place = np.arange(len(split.codes)) + split.owner
    text = np.empty(len(split.codes) + n, np.int64)
    text[place] = split.codes
    text[split.offsets[1:] + np.arange(n)] = len(split.distinct) + np.arange(n)
    runs = find_runs(text, int(lengths.max(initial=0)))
    start, length, period = runs.T
    owner = np.searchsorted(split.offsets[1:] + np.arange(n), start, side="right")
    repeated = np.bincount(start + period, minlength=len(text) + 1) - np.bincount(start + length, minlength=len(text) + 1)
    kept = (np.cumsum(repeated)[:-1] == 0)[place]
    bounds = np.concatenate([[0], np.cumsum(kept)])[split.offsets]
    rest = split.distinct.take(pa.array(split.codes[kept]))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rest), " ")
    fields = [pa.array(start - (split.offsets[:-1] + np.arange(n))[owner]), pa.array(length), pa.array(period)]
    found = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    counts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(lengths), pa.ListArray.from_arrays(pa.array(counts, pa.int32()), found), collapsed],
        ["doc_id", "words", "runs", "collapsed"],
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    Words end at ASCII white space and ``words`` counts them.  ``runs`` holds
    start (from 0), length and smallest period of each run in words, by start,
    then period; a run has at least LEAST_WORDS words and EXPONENT periods.
    ``collapsed`` is the text with one space between words and only the first
    period of every run.  A null or empty text has no words and no runs;
    repeated rows are described one by one.  Memory grows with the longest text,
    by about a hundred bytes a word.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in w.pieces(batch.column(1)):
                yield _described(batch.column(0).slice(done, len(some)), some)
                done += len(some)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(describe, RUNS)
