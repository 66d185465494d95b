"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_distance`` bits are linked.  The 64
bits are cut into ``max_distance // 2 + 1`` segments: if two fingerprints
differed in two or more bits of every segment, they would differ in more bits
than allowed, so in some segment they differ in at most one.  Each segment is
therefore indexed once per bit with that bit deleted, an equality join on these
variants finds every candidate, and the whole bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.storage import stage
from pluvio.operators.components import connected_components

BITS = 64


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text``.

    Letters A-Z are lower-cased and words end at ASCII white space.  Every
    shingle of ``shingle_words`` words votes with the bits of its XXH64, repeats
    included; a text with fewer words is one shingle, one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    starts = starts.tolist()
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], seed) for a, b in zip(starts, starts[n:])], dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) for every row of ``docs`` (doc_id, text); null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(score, "doc_id long, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _segments(max_distance: int) -> list[range]:
    """Ranges of bit positions, as equal as possible."""
    n = max_distance // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:])]


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of different values of ``prints.bits`` at most ``max_distance`` bits apart, each once.

    Spark takes the variants for as small as the fingerprints they come from,
    so the join is told to sort both sides instead of sending one to every task.
    """
    segments = _segments(max_distance)
    masks = [sum(1 << bit for bit in segment) for segment in segments]
    variants = F.array(
        *[
            F.struct(
                F.lit(_signed(1 << bit)).alias("deleted"),
                F.col("bits").bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))).alias("kept"),
            )
            for segment, mask in zip(segments, masks)
            for bit in segment
        ]
    )
    index = prints.select("bits").distinct().select("bits", F.inline(variants))
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    return a.join(
        b.hint("merge"),
        (F.col("a.deleted") == F.col("b.deleted"))
        & (F.col("a.kept") == F.col("b.kept"))
        & (F.col("a.bits") < F.col("b.bits"))
        & (F.bit_count(differing) <= max_distance)
        & (F.col("a.deleted") == _first_variant(differing, segments, masks)),
    ).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def _first_variant(differing: Column, segments: list[range], masks: list[int]) -> Column:
    """The one variant that reports a pair: of the first segment with at most one differing bit."""
    choices = []
    for segment, mask in zip(segments, masks):
        part = differing.bitwiseAND(F.lit(_signed(mask)))
        lowest = F.lit(_signed(1 << segment[0]))
        choices.append(F.when(F.bit_count(part) <= 1, F.when(part == 0, lowest).otherwise(part)))
    return F.coalesce(*choices)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its fingerprint and near-duplicate group.

    Returns (doc_id, fingerprint, component_id).  ``component_id`` is the
    smallest doc_id that links of at most ``max_distance`` bits reach.  Null and
    empty texts have fingerprint zero and are linked like any other; rows that
    repeat are all returned; a null doc_id is kept but never names a group.
    Equal fingerprints are merged before the join, so a group of exact copies
    costs no more than one document.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(links(prints, max_distance))
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    rooted = stage(
        classes.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits")),
        "classes",
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("bits", "component_id")
    return prints.join(members, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
