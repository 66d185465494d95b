"""Find benchmark items in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed
placeholders, other words are lower-cased.  Names are known by their capital, so
each window is also taken with its names as plain words, which a copy in other
case shares.  Windows are matched by hash, and matches at one offset form an
alignment.  Its slots must be consistent: where an item repeats a value, the
document must repeat its own; otherwise only windows with the item's own values
count.  So it is with windows of placeholders alone, as any table of numbers has
them.  A word more or less in the document starts a new alignment, so all
alignments of an item count together.  Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.storage import stage

UNITS = (
    "mm cm m km in ft mi mg g kg lb oz t ml l s sec min h hr kb mb gb w kw v hz "
    "inches feet miles grams kilograms pounds litres liters seconds minutes hours days weeks months years "
    "dollars euros cents percent degrees"
).split()
#: Private-use characters that mark a name or a unit in front of the word.
NAME, UNIT = "\ue000", "\ue001"
#: Letters of scripts without spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese): each is a word.
APART = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\x{20000}-\x{3ffff}"
WORD = rf"[{NAME}{UNIT}]?[\p{{L}}\p{{M}}&&[^{APART}]]+|[{APART}&&\p{{L}}]\p{{M}}*|[0-9]+(?:[.,][0-9]+)*"
#: Template codes of numbers, names and units; other words have their hash.
SLOTS = (1, 2, 3)


def words(text: Column) -> Column:
    """Words and numbers of a text; capitalised words inside a sentence are marked as names."""
    marked = F.regexp_replace(text, r"([\p{Ll},;]\s+)(\p{Lu}\p{Ll})", f"$1{NAME}$2")
    marked = F.regexp_replace(marked, rf"(?i)([0-9]\s*)({'|'.join(UNITS)})\b", f"$1{UNIT}$2")
    return F.regexp_extract_all(marked, F.lit(WORD), F.lit(0))


def template(words_: Column, names: bool = True) -> Column:
    """One code per word: its placeholder's, or the hash of the lower-cased word; names are plain words unless ``names``."""

    def code(word: Column) -> Column:
        number, name, unit = (F.lit(s).cast("long") for s in SLOTS)
        return (
            F.when((word >= "0") & (word < ":"), number)
            .when(word < NAME, F.xxhash64(F.lower(word)))
            .when(word < UNIT, name if names else F.xxhash64(F.lower(F.substring(word, 2, 1 << 30))))
            .when(F.startswith(word, F.lit(UNIT)), unit)
            .otherwise(F.xxhash64(F.lower(word)))
        )

    return F.transform(words_, code)


def values(words_: Column) -> Column:
    """The lower-cased words without marks."""
    return F.transform(words_, lambda word: F.lower(F.translate(word, NAME + UNIT, "")))


def windows(codes: Column, width: int) -> Column:
    """Hash of every run of ``width`` codes; none if there are fewer."""
    starts = F.sequence(F.lit(1), F.size(codes) - width + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, width)))
    return F.when(F.size(codes) >= width, hashes).otherwise(F.array().cast("array<long>"))


def _places(texts: DataFrame, width: int, shorter: list[int]) -> DataFrame:
    """Replace ``words`` by (place, hash), a row for every window of ``width`` words, with and without name slots.

    For each length in ``shorter``, windows of so many words follow, by their own values.
    """
    kept = [c for c in texts.columns if c != "words"]
    coded = texts.select(*kept, "words", template(F.col("words")).alias("codes"), template(F.col("words"), names=False).alias("plain"))
    own = F.transform(values(F.col("words")), lambda word: F.xxhash64(word)) if shorter else F.lit(None).cast("array<long>")
    coded = coded.select(*kept, "codes", "plain", own.alias("own"))
    hashed = coded.select(
        *kept,
        windows(F.col("codes"), width).alias("slotted"),
        F.when(F.array_contains("codes", F.lit(SLOTS[1]).cast("long")), windows(F.col("plain"), width)).alias("plain"),
        *[windows(F.col("own"), n).alias(f"own{n}") for n in shorter],
    )
    differing = F.zip_with("slotted", "plain", lambda a, b: F.when(a != b, b))
    every = F.concat("slotted", F.coalesce(differing, F.array().cast("array<long>")), *[f"own{n}" for n in shorter])
    rows = hashed.select(*kept, F.size("slotted").alias("n"), F.posexplode(every).alias("at", "hash")).where("hash is not null")
    return rows.select(*kept, (F.col("at") % F.greatest("n", F.lit(1))).alias("place"), "hash")


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity) for every benchmark item that a document holds.

    ``similarity`` is the share of the item's template windows that occur in the
    document in consistent alignments.  An item with fewer than ``width`` words
    is one window and must occur with its own values, as so few words fit too
    many others.  Documents (doc_id, text) that share a doc_id are judged
    together; without doc_id or text they take no part, nor do items (item_id,
    text) without words.  The item windows are written first, so Spark knows
    their size and broadcasts them only if that is small.
    """
    items = benchmark.where("text is not null").select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = stage(items.withColumn("item", F.monotonically_increasing_id()), "items")
    length = F.size("words")
    shorter = sorted(r[0] for r in items.where(length < width).select(length).distinct().collect())
    index = _places(items.where(length >= width).select("item", "words"), width, [])
    for n in shorter:
        index = index.unionByName(_places(items.where(length == n).select("item", "words"), width, [n]))
    index = stage(index, "item_windows")

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", words(F.col("text")).alias("words"))
    found = _places(texts, width, shorter).withColumnRenamed("place", "at").join(index, "hash")
    sizes = items.select(
        "item",
        "item_id",
        F.greatest(length - width + 1, F.lit(1)).alias("windows"),
        ((length >= width) & F.exists(template(F.col("words")), lambda c: c.isin(*SLOTS))).alias("has_slots"),
    )
    alignments = found.groupBy("doc_id", "item", (F.col("at") - F.col("place")).alias("shift")).agg(F.collect_set("place").alias("places"))
    together = alignments.groupBy("doc_id", "item").agg(F.collect_list(F.struct("shift", "places")).alias("runs")).join(sizes, "item")
    enough = F.size(F.array_distinct(F.flatten("runs.places"))) >= F.col("windows") * least_similarity
    alignments = stage(together.where(enough).select("doc_id", *sizes.columns, F.inline("runs")), "alignments")
    sound = alignments.where("not has_slots").unionByName(_consistent(alignments.where("has_slots"), docs, items, width))
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("places"))))
    return (
        sound.groupBy("doc_id", "item", "item_id")
        .agg((covered / F.first("windows")).alias("similarity"))
        .where(F.col("similarity") >= least_similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def _consistent(alignments: DataFrame, docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Alignments in which equal values of the item stand for equal values of the document.

    Of the others, and of windows without an ordinary word, those are left in
    which the document has the item's own values.  Only the documents that have
    such an alignment are read in full again.
    """
    ids = stage(alignments.select("doc_id").distinct(), "slotted")
    texts = docs.select("doc_id", "text").join(ids, "doc_id").select("doc_id", words(F.col("text")).alias("doc_words"))
    texts = texts.select("doc_id", values(F.col("doc_words")).alias("doc_values"))
    known = items.select("item", template(F.col("words")).alias("codes"), values(F.col("words")).alias("values"))
    joined = alignments.join(known, "item").join(texts, "doc_id")
    places = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + width - 1))))
    slots = F.filter(places, lambda p: F.get("codes", p).isin(*SLOTS))
    pairs = F.array_distinct(
        F.transform(slots, lambda p: F.struct(F.get("values", p).alias("item"), F.get("doc_values", p + F.col("shift")).alias("doc")))
    )

    def same(p: Column) -> Column:
        return F.slice("values", p + 1, width) == F.slice("doc_values", p + F.col("shift") + 1, width)

    def worded(p: Column) -> Column:
        return F.exists(F.slice("codes", p + 1, width), lambda code: ~code.isin(*SLOTS))

    sound = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"])))
    return (
        joined.withColumn("pairs", pairs)
        .withColumn("sound", sound)
        .withColumn("places", F.filter("places", lambda p: (F.col("sound") & worded(p)) | same(p)))
        .select(*alignments.columns)
        .distinct()
    )
