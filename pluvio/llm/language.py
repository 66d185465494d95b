"""Language identification with bit-sliced Bloom filters of character trigrams.

One table of bit masks serves all languages: a trigram sets its language's bit
in a few slots, and the AND of those slots gives every language that contains
the trigram.  For a text, each language's hits are counted, corrected for the
filter's false positives, and the language with the most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm import ngrams

UNDETERMINED = "und"
#: A language's filter holds the trigrams that make up at least this share of its text,
#: so it never has more than 1 / LEAST_SHARE entries, however large the corpus.
LEAST_SHARE = 2e-5
SLOT_BITS = 20
#: Odd multipliers; the highest bits of the product are the slot.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Distinct trigrams that a training task holds before it passes its counts on.
HELD_COUNTS = 2_000_000


@dataclass
class LanguageFilter:
    """Languages, their false-positive rates, and the masks: one row per 64 languages."""

    languages: list[str]
    false_rate: np.ndarray
    masks: np.ndarray


def _slots(codes: np.ndarray) -> Iterator[np.ndarray]:
    for factor in HASHES:
        yield (codes.astype(np.uint64) * np.uint64(factor)) >> np.uint64(64 - SLOT_BITS)


def train(samples: DataFrame) -> LanguageFilter:
    """Fit the filters to all rows of ``samples`` (text, lang); rows with a null are ignored.

    Every task counts the trigrams of its texts and the counts are summed by a
    grouped aggregation.  Only frequent trigrams reach the driver, a bounded
    number per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, pd.Series] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                names = pa.array([lang]).take(pa.array(np.zeros(len(counts), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(counts.index.to_numpy()), pa.array(counts.to_numpy())], ["lang", "code", "n"]
                )
            held.clear()

        for batch in batches:
            rows = batch.to_pandas()
            for lang, texts in rows.groupby("lang")["text"]:
                for _, some in ngrams.chunks(texts.tolist()):
                    codes, n = np.unique(ngrams.letter_trigrams(some)[0], return_counts=True)
                    new = pd.Series(n, index=codes)
                    held[lang] = held[lang].add(new, fill_value=0).astype("int64") if lang in held else new
                if sum(map(len, held.values())) > HELD_COUNTS:
                    yield from flush()
        yield from flush()

    known = samples.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE).toPandas()
    size = frequent.groupby("lang")["total"].first()
    languages = sorted(size.index, key=lambda lang: (-size[lang], lang))  # a tie goes to the one with more text
    masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
    false_rate = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        bit, row = np.uint64(1 << (i % 64)), masks[i // 64]
        for slots in _slots(frequent.loc[frequent["lang"] == lang, "code"].to_numpy()):
            row[slots] |= bit
        false_rate[i] = np.mean((row & bit) != 0) ** len(HASHES)
    return LanguageFilter(languages, false_rate, masks)


def classify(texts: list[str | None], filters: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; see :func:`predict`."""
    best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    for first, some in ngrams.chunks(texts):
        codes, owner = ngrams.letter_trigrams(some)
        if not len(codes) or not filters.languages:
            continue
        slots = list(_slots(codes))
        total = np.bincount(owner, minlength=len(some))
        hits = np.empty((len(filters.languages), len(some)))
        for row, masks in enumerate(filters.masks):
            held = np.bitwise_and.reduce([masks[s] for s in slots])
            for i in range(64 * row, min(64 * row + 64, len(filters.languages))):
                found = (held >> np.uint64(i % 64)) & np.uint64(1)
                hits[i] = np.bincount(owner, weights=found, minlength=len(some))
        rate = filters.false_rate[:, None]
        share = np.clip((hits - total * rate) / (np.maximum(total, 1) * (1 - rate)), 0, 1)
        winner = share.argmax(axis=0)
        for i in np.flatnonzero(total):
            best[first + i], score[first + i] = filters.languages[winner[i]], share[winner[i], i]
    return best, score


def predict(docs: DataFrame, filters: LanguageFilter) -> Column:
    """Struct (lang_pred, score) for the ``text`` column of ``docs``.

    ``score`` is the corrected share of the text's trigrams that the predicted
    language contains.  A text that is null or has no letter is ``und`` with
    score 0, and so is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def classified(texts: pd.Series) -> pd.DataFrame:
        best, score = classify([t if isinstance(t, str) else None for t in texts], shared.value)
        return pd.DataFrame({"lang_pred": best, "score": score})

    return classified(docs["text"])
