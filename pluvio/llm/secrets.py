"""Find credentials in texts: patterns, and strings that look random.

A long string is judged by two first-order Markov models of its characters, one
of random strings and one of ordinary identifiers.  Both are trained on labelled
samples and compared by their log-likelihood ratio.  Everything here is built
from column functions.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrays import let, running

#: Pattern, group that holds the secret, and its least length, by kind.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
#: Weight of a character's own frequency, in observed pairs.
SMOOTHING = 5.0
#: Largest ratio of one pair, so that a few rare characters do not decide.
MOST = 2.5
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Strings of so many characters of the alphabet are judged by the models.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: So are their parts, as a name or path in front hides a key: first cut at =, except padding, then also at /.
PARTS = (
    r"(?<==)[A-Za-z0-9+/_-]{20,}+={0,2}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?==+[A-Za-z0-9+/_-])",
    r"(?<=[=/])[A-Za-z0-9+_-]{20,}+={0,2}|(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}+(?=/|=+[A-Za-z0-9+/_-])",
)

SPAN = "struct<start:int,place:int,end:int,kind:string,value:string>"


def find_spans(text: Column, pattern: str, kind: str, place: int) -> Column:
    """Leftmost non-overlapping matches as an array of spans, in code points.

    Splitting at the matches gives the text between them; the lengths of both,
    in turn, give every position.
    """
    def spans(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running(F.zip_with(between, found, lambda gap, value: F.length(gap) + F.length(value)), operator.add, F.lit(0))
        return F.zip_with(
            found,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value")
            ),
        )

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def pattern_spans(text: Column) -> Column:
    """Spans of the KINDS patterns whose secret is long enough."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        spans = find_spans(text, pattern, kind, place)
        found.append(F.filter(spans, _holds(pattern, group, least)))
    return F.concat(*found)


def _holds(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    """Whether ``group`` of a span's match has ``least`` characters."""
    return lambda span: F.length(F.regexp_extract(span["value"], pattern, group)) >= least


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from ``samples`` (value, is_random).

    One entry per pair of characters of ALPHABET, so the table has the same
    size whatever the samples; other characters are ignored.  Each model is
    smoothed towards how often the second character occurs at all.  Without
    samples every ratio is 0.
    """
    pairs = samples.where(F.length("value") > 1).select(
        "is_random",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substr("value", i, F.lit(2)))).alias("pair"),
    )
    alphabet = F.lit(ALPHABET)
    codes = pairs.select(
        "is_random",
        F.position(F.substr("pair", F.lit(1), F.lit(1)), alphabet).alias("a"),
        F.position(F.substr("pair", F.lit(2), F.lit(1)), alphabet).alias("b"),
    )
    rows = codes.where("a > 0 and b > 0").groupBy("is_random", "a", "b").count().collect()
    counts = {(r["is_random"], r["a"] - 1, r["b"] - 1): r["count"] for r in rows}
    n = len(ALPHABET)
    chances = []
    for kind in (True, False):
        seen = np.zeros((n, n))
        for (is_random, a, b), count in counts.items():
            if is_random == kind:
                seen[a, b] = count
        alone = (seen.sum(axis=0) + 1) / (seen.sum() + n)
        chances.append((seen + SMOOTHING * alone) / (seen.sum(axis=1, keepdims=True) + SMOOTHING))
    return np.clip(np.log(chances[0] / chances[1]), -MOST, MOST).ravel().tolist()


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier ``value`` is as a random string than as an identifier (natural log)."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    alphabet = F.lit(ALPHABET)
    codes = F.transform(F.split(value, ""), lambda c: F.position(c, alphabet))

    def step(state: Column, code: Column) -> Column:
        known = (state["last"] > 0) & (code > 0)
        ratio = F.get(table, (state["last"] - 1) * len(ALPHABET) + code - 1)
        return F.struct(code.alias("last"), (state["sum"] + F.when(known, ratio).otherwise(0.0)).alias("sum"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(codes, start, step, lambda state: state["sum"])


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, by one pass over both in order of their starts."""
    last = F.lit((1 << 31) - 1)

    def marked(spans: Column, taken: bool) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(not taken).alias("asked"), s["end"].alias("end"), s.alias("span"))
        )

    def free(both: Column) -> Column:
        ends = F.transform(both, lambda s: F.when(s["asked"], 0).otherwise(s["end"]))
        starts = F.transform(F.reverse(both), lambda s: F.when(s["asked"], last).otherwise(s["start"]))
        before, after = running(ends, F.greatest, F.lit(0)), F.reverse(running(starts, F.least, last))
        clear = F.zip_with(F.zip_with(both, before, lambda s, end: F.when(s["asked"] & (end <= s["start"]), s["span"])), after,
                           lambda span, start: F.when(start >= span["end"], span))
        return F.filter(clear, lambda span: span.isNotNull())

    return let(F.array_sort(F.concat(marked(others, True), marked(spans, False))), free)


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 1.0) -> DataFrame:
    """(doc_id, base, added) for every row of ``docs`` (doc_id, text).

    ``base`` holds the spans of the patterns, ``added`` those of strings that
    the models call random by at least ``least_ratio`` per character and that
    no pattern covers; both are arrays ordered by start, then kind.  Where the
    whole string is not random, its parts are judged.  A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = (CANDIDATE, *PARTS)
    long = [find_spans(text, pattern, RANDOM, len(KINDS)).alias(f"long{i}") for i, pattern in enumerate(patterns)]
    found = docs.select("doc_id", F.array_sort(pattern_spans(text)).alias("base"), *long)
    found = found.withColumn("added", F.array().cast(f"array<{SPAN}>"))

    def random(span: Column) -> Column:
        return log_ratio(span["value"], ratios) >= F.length(span["value"]) * least_ratio

    for i in range(len(patterns)):
        free = F.when(F.size(f"long{i}") > 0, F.filter(_apart(F.col(f"long{i}"), F.concat("base", "added")), random))
        found = found.withColumn("added", F.concat("added", F.coalesce(free, F.array().cast(f"array<{SPAN}>"))))
    return found.select("doc_id", "base", F.array_sort("added").alias("added"))


def labelled_samples(docs: DataFrame, rows: int = 2000) -> DataFrame:
    """(value, is_random) from at most ``rows`` documents, those whose ids hash lowest.

    Ordinary samples are the words of eight or more characters in their texts.
    Random ones are the secrets that patterns find there, and digests of the
    ids in the alphabets in which keys are usually written.
    """
    picked = docs.where("doc_id is not null").select("doc_id", F.xxhash64("doc_id").alias("mark")).orderBy("mark", "doc_id").limit(rows)
    text = docs.join(picked.select("doc_id"), "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    plain = text
    for pattern, _, _ in KINDS.values():
        plain = plain.withColumn("text", F.regexp_replace("text", pattern, " "))
    words = plain.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_]{8,}"), F.lit(0))).alias("value"))
    found = [F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) for pattern, group, _ in KINDS.values()]
    secrets = text.select(F.explode(F.concat(*found)).alias("value"))
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    made = F.array(digest, F.upper(digest), F.base64(F.unhex(digest)))
    random_ = secrets.unionByName(picked.select(F.explode(made).alias("value")))
    return words.withColumn("is_random", F.lit(False)).unionByName(random_.withColumn("is_random", F.lit(True)))
