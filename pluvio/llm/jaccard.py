"""Link documents by the Jaccard similarity of their word shingles.

All shingles have one order, rare ones first.  Two sets that are similar enough
share one of the first few shingles of each, so an equality join on these
prefixes finds every pair.  Set sizes, the places of the shared shingle and a
small histogram of both sets rule most pairs out, and a finer histogram most of
the rest.  The others are verified once, by their texts.

A shingle that many near copies hold would pair each with each.  So the most
central of its sets is compared with all others first.  What these links join
is one group, and afterwards only sets of different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm import words as w
from pluvio.llm.storage import stage
from pluvio.operators.components import connected_components

#: Shingles are counted in so many slots, by hash; the slots' totals give the order.
SLOT_BITS = 18
#: A set's histogram counts its shingles in eight cells of 16 bits, four to a column.
CELLS, CELL_BITS = 8, 16
#: A finer histogram rules out long texts, whose eight cells look alike; it is only compared for candidate pairs.
FINE_CELLS = 256
#: Rows whose texts are asked for are marked, by hash, in so many bits: 2**18 words of 64, whatever the corpus.
MARK_BITS = 24


def _shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each, and the text of each."""
    split = w.split(pc.ascii_lower(texts))
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in split.distinct.to_pylist()], np.uint64)
    counts, owner = np.diff(split.offsets), split.owner
    size = np.minimum(counts, width)
    at = np.flatnonzero(np.arange(len(owner)) - split.offsets[owner] <= (counts - size)[owner])
    owner, hashed = owner[at], hashes[split.codes]
    shingles = hashed[at]
    for step in range(1, width):
        longer = size[owner] > step
        shingles[longer] = w.mixed(shingles[longer], hashed[at[longer] + step])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], owner[new]


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def slot_totals(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all texts fall into each slot; 2**SLOT_BITS numbers whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for texts in w.pieces(batch.column(0)):
                totals += np.bincount(_shingles(texts, width)[0] >> np.uint64(64 - SLOT_BITS), minlength=len(totals))
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals[slots])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(1 << SLOT_BITS, np.int64)
    totals[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return totals


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(row, doc_id, name, size, low, high, cells, prefix) for every row of ``docs`` (row, doc_id, text).

    They describe the set of distinct shingles of ``width`` lower-cased words; a
    text with fewer words is one shingle, one without words has none.  ``name``
    is a 128-bit hash of the set, ``low`` and ``high`` are its histogram, ``cells`` a finer one.
    ``prefix`` holds its first shingles in the order of rarity; sets that are
    similar by ``percent`` share one of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(slot_totals(docs, width))

    def describe(texts: pa.StringArray) -> list[pa.Array]:
        n = len(texts)
        values, owner = _shingles(texts, width)
        size = np.bincount(owner, minlength=n)
        names = []
        for salt in (1, 2):
            total = np.zeros(n, np.uint64)
            np.add.at(total, owner, w.mixed(values, np.full_like(values, salt)))
            names.append(pa.array(total.view(np.int64)))
        cells = np.bincount(owner * CELLS + (values & np.uint64(CELLS - 1)).astype(np.int64), minlength=n * CELLS).reshape(-1, CELLS)
        packed = np.minimum(cells, (1 << CELL_BITS) - 1).astype("<u2").view("<i8")
        fine = np.bincount(owner * FINE_CELLS + (values % np.uint64(FINE_CELLS)).astype(np.int64), minlength=n * FINE_CELLS)
        fine = pa.array(np.minimum(fine, np.iinfo(np.int16).max).astype(np.int16))
        fine = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * FINE_CELLS, pa.int32()), fine)
        order = np.lexsort((values, shared.value[values >> np.uint64(64 - SLOT_BITS)], owner))
        place = np.arange(len(values)) - np.concatenate([[0], np.cumsum(size)])[owner]
        first = place < (size - (size * percent + 99) // 100 + 1)[owner]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=n))])
        prefix = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[order][first].view(np.int64)))
        name = pa.StructArray.from_arrays(names, ["a", "b"])
        return [name, pa.array(size), pa.array(packed[:, 0]), pa.array(packed[:, 1]), fine, prefix]

    def all_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in w.pieces(batch.column(2)):
                ids = [batch.column(i).slice(done, len(texts)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(ids + describe(texts), ["row", "doc_id", "name", "size", "low", "high", "cells", "prefix"])
                done += len(texts)

    schema = "row long, doc_id long, name struct<a:long,b:long>, size long, low long, high long, cells array<short>, prefix array<long>"
    return docs.select("row", "doc_id", "text").mapInArrow(all_, schema)


def _possible(percent: int) -> Column:
    """Whether the rows ``a`` and ``b`` of one shingle can be similar, by size, place and histogram."""
    both = F.col("a.size") + F.col("b.size")
    shared = F.ceil(both * percent / F.lit(100 + percent))
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    apart = F.lit(0).cast("long")
    for half in ("low", "high"):
        for i in range(CELLS // 2):
            x, y = (F.shiftright(f"{side}.{half}", CELL_BITS * i).bitwiseAND(F.lit((1 << CELL_BITS) - 1)) for side in "ab")
            apart += F.abs(x - y)
    similar_size = F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent
    return similar_size & (left >= shared) & (apart <= both - 2 * shared)


def _candidates(a: DataFrame, b: DataFrame, condition: str, percent: int) -> DataFrame:
    """Different pairs (a, b) of rows, smaller first, that hold the same shingle and can be similar."""
    joined = a.alias("a").join(b.alias("b"), F.expr(f"a.shingle = b.shingle and {condition}") & _possible(percent))
    return joined.select(F.least("a.row", "b.row").alias("a"), F.greatest("a.row", "b.row").alias("b")).distinct()


def asked(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """All rows of ``rows`` (row, ...) that ``pairs`` (a, b) name, and few others.

    Every task gets the marks of the rows that are asked for, so it drops most
    others where it reads them.  If very many rows are asked for, more of the
    others pass, but none that is asked for is lost.
    """

    def marked(some: DataFrame) -> DataFrame:
        mark = F.xxhash64("row").bitwiseAND(F.lit((1 << MARK_BITS) - 1))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), mark.bitwiseAND(F.lit(63)).cast("int"))
        return some.withColumns({"word": F.shiftright(mark, 6), "bit": bit})

    marks = marked(pairs.select(F.explode(F.array("a", "b")).alias("row"))).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = marked(rows).join(F.broadcast(marks), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return found.select(*rows.columns)


def _beside(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the other columns of both rows, as a_... and b_...

    Both sides are sorted whatever their size, so no task has to hold all rows.
    """
    found = asked(rows, pairs)
    for side in "ab":
        named = [F.col(c).alias(side if c == "row" else f"{side}_{c}") for c in rows.columns]
        pairs = pairs.join(found.select(*named).hint("merge"), side)
    return pairs


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b: rows of ``sets``) that can be similar by their finer histograms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(i).flatten().to_numpy().reshape(-1, FINE_CELLS).astype(np.int64) for i in (3, 4))
            both = batch.column(2).to_numpy()
            shared = -(-both * percent // (100 + percent))
            possible = pa.array(np.abs(x - y).sum(axis=1) <= both - 2 * shared)
            yield batch.select(["a", "b"]).filter(possible)

    both = _beside(pairs, sets.select("row", "size", "cells"))
    return both.select("a", "b", (F.col("a_size") + F.col("b_size")).alias("both"), "a_cells", "b_cells").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b: rows of ``docs``) whose sets are similar by ``percent``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in w.pieces(batch.column(2)):
                n = len(texts)
                own, other = _shingles(texts, width), _shingles(batch.column(3).slice(done, n), width)
                values, owner = (np.concatenate(both) for both in zip(own, other))
                order = np.lexsort((values, owner))
                values, owner = values[order], owner[order]
                twice = owner[1:][(values[1:] == values[:-1]) & (owner[1:] == owner[:-1])]
                shared = np.bincount(twice, minlength=n)
                linked = shared * 100 >= (np.bincount(owner, minlength=n) - shared) * percent
                yield batch.select(["a", "b"]).slice(done, n).filter(pa.array(linked))
                done += n

    both = _beside(pairs, docs.select("row", "text")).select("a", "b", "a_text", "b_text")
    return both.mapInArrow(compare, "a long, b long")


def links(sets: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of rows that join all similar sets; pairs within a known group are spared.

    Only the rows of ``sets`` that ``classes`` (row) names are compared.
    """
    described, sets = sets, sets.join(classes, "row", "left_semi")
    entries = sets.select("row", F.posexplode("prefix").alias("place", "shingle"))
    held = entries.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1").select("shingle")
    shared = entries.join(held, "shingle").join(sets.select("row", "size", "low", "high"), "row")
    shared = stage(shared, "shared-shingles")
    heads = shared.groupBy("shingle").agg(F.min_by("row", "place").alias("head"))
    central = shared.join(heads, "shingle").where("row = head")
    pairs = stage(_candidates(central, shared, "a.row <> b.row", percent), "pairs")
    linked = stage(_verified(stage(_alike(pairs, described, percent), "alike"), docs, width, percent), "linked")

    groups = connected_components(linked)
    grouped = shared.join(groups, F.col("row") == F.col("node"), "left").withColumn("root", F.coalesce("root", "row")).drop("node")
    held = grouped.groupBy("shingle", "root").agg(F.count("*").alias("rows")).groupBy("shingle")
    largest = held.agg(F.max_by("root", "rows").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    mixed = stage(grouped.join(largest.drop("groups"), "shingle"), "mixed-shingles")
    apart = "a.root <> b.root and (b.root = b.largest or a.row < b.row)"
    more = stage(_candidates(mixed.where("root <> largest"), mixed, apart, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    return linked.unionByName(_verified(stage(_alike(more, described, percent), "alike"), docs, width, percent))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its group of similar documents.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` hundredths of their union.  Returns (doc_id, n_shingles,
    component_id); the last is the smallest doc_id that links reach.  Texts
    without words link with nothing.  Repeated rows are all returned; a null
    doc_id is kept but never names a group.  Equal sets are compared once.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), "documents")
    sets = stage(signatures(rows, width, percent), "signatures")
    named = sets.where("size > 0").groupBy("name").agg(F.min("row").alias("row"), F.min("doc_id").alias("first"))
    classes = stage(named, "classes")
    roots = connected_components(links(sets, classes.select("row"), rows, width, percent))
    grouped = classes.join(roots, F.col("row") == F.col("node"), "left")
    grouped = stage(grouped.select("name", "first", F.coalesce("root", "row").alias("root")), "groups")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "root").select("name", "component_id")
    return sets.select("doc_id", "name", "size").join(members, "name", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
