"""Filter URLs by rules, and by character models of accepted and rejected URLs.

The models are Markov models of variable order: a character's probability
comes from the longest context seen before, smoothed by the shorter ones.  A
URL's score is the difference of its log-likelihoods per character, and the
threshold is set on labelled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Longest context in bytes; with the next byte and the order an n-gram fits into 56 bits.
ORDER = 5
#: Weight of the shorter contexts' estimate, in observations.
SMOOTHING = 2.0
#: N-grams rarer than this share of a class's characters are left to shorter contexts,
#: so a model has at most ORDER / LEAST_SHARE entries beside the single characters.
LEAST_SHARE = 2e-6
#: Scores are counted in so many bins between -SPAN and SPAN to set the threshold.
BINS, SPAN = 2000, 5.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), upper, lower), F.regexp_extract(text, parts, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` ("host/path": verdict) that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(
            F.when(((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start)), rule)
        )
    return F.coalesce(*fits, F.lit(None).cast("string"))


@dataclass
class UrlModel:
    """Sorted n-gram codes with their counts for both classes, and the threshold."""

    codes: dict[str, np.ndarray]
    counts: dict[str, np.ndarray]
    threshold: float = 0.0


def _ngrams(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every byte with each context: (ORDER + 1, bytes); and each byte's URL."""
    data = [b"\x00" * ORDER + u.encode("utf-8", "surrogatepass") + b"\x00" for u in urls]
    points = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    lengths = np.array([len(d) for d in data])
    owner = np.repeat(np.arange(len(urls)), lengths)
    place = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    code, out = points.copy(), []
    for order in range(ORDER + 1):
        if order:
            code = code | np.concatenate([np.zeros(order, np.int64), points[:-order]]) << (8 * order)
        out.append(code | order << 56)
    real = place >= ORDER
    return np.stack(out)[:, real], owner[real]


def _count(labelled: DataFrame) -> DataFrame:
    """(verdict, code, n) over all rows of ``labelled`` (url, verdict)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for verdict, urls in batch.to_pandas().groupby("verdict")["url"]:
                codes, n = np.unique(_ngrams(urls.tolist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([verdict] * len(codes)), pa.array(codes), pa.array(n)], ["verdict", "code", "n"])

    return labelled.select("url", "verdict").mapInArrow(count, "verdict string, code long, n long").groupBy("verdict", "code").agg(F.sum("n").alias("n"))


def _log_likelihood(codes: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-probability of every byte, from the shortest context to the longest."""
    chance = np.full(codes.shape[1], 1 / 256)
    contexts = known >> 8
    starts = np.flatnonzero(np.diff(contexts, prepend=-1)) if len(known) else np.zeros(0, np.int64)
    totals = np.add.reduceat(counts, starts) if len(known) else np.zeros(0)
    contexts = contexts[starts]
    for row in codes:
        seen, total = _look_up(known, counts, row), _look_up(contexts, totals, row >> 8)
        chance = (seen + SMOOTHING * chance) / (total + SMOOTHING)
    return np.log(chance)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def score_urls(urls: list[str], model: UrlModel) -> np.ndarray:
    """Per URL, how much likelier it is as an accepted one, per character; 0 if a class is unknown."""
    if len(model.codes) < 2 or not urls:
        return np.zeros(len(urls))
    codes, owner = _ngrams(urls)
    ratio = np.subtract(*(_log_likelihood(codes, model.codes[v], model.counts[v]) for v in (ALLOW, BLOCK)))
    return np.bincount(owner, ratio, len(urls)) / np.bincount(owner, minlength=len(urls))


def score(pages: DataFrame, model: UrlModel) -> Column:
    """:func:`score_urls` for the ``url`` column of ``pages``; null counts as empty."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(urls: pd.Series) -> pd.Series:
        return pd.Series(score_urls(urls.fillna("").tolist(), shared.value), dtype="float64")

    return scored(pages["url"])


def train(labelled: DataFrame) -> UrlModel:
    """Fit both models to ``labelled`` (url, verdict) and set the threshold.

    Every URL counts: four fifths, by their checksum, train the models and the
    rest sets the threshold where the two classes' error rates add up to the
    least.  Only frequent n-grams and the counts per score bin reach the driver.
    """
    known = labelled.where("url is not null and verdict is not null").select("url", "verdict")
    held_out = F.crc32(F.col("url").cast("binary")) % 5 == 0
    counts = _count(known.where(~held_out))
    totals = counts.where(f"code < {1 << 56}").groupBy("verdict").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "verdict").where((F.col("code") < 1 << 56) | (F.col("n") >= F.col("total") * LEAST_SHARE))
    rows = frequent.select("verdict", "code", "n").toPandas().sort_values("code")
    by_verdict = dict(list(rows.groupby("verdict")))
    model = UrlModel({v: r["code"].to_numpy() for v, r in by_verdict.items()}, {v: r["n"].to_numpy(float) for v, r in by_verdict.items()})
    rest = known.where(held_out)
    place = F.floor((score(rest, model) + SPAN) * (BINS / (2 * SPAN)))
    seen = rest.select("verdict", F.greatest(F.lit(0), F.least(F.lit(BINS - 1), place)).cast("int").alias("bin"))
    table = np.zeros((2, BINS))
    for r in seen.groupBy("verdict", "bin").count().collect():
        table[int(r["verdict"] == ALLOW), r["bin"]] = r["count"]
    if table.sum(axis=1).all():
        blocked, allowed = (np.concatenate([[0], np.cumsum(row)]) / row.sum() for row in table)
        errors = (1 - blocked) + allowed  # of a threshold before each bin
        best = np.flatnonzero(errors <= errors.min() + 1e-12)
        model.threshold = best.mean() * 2 * SPAN / BINS - SPAN
    return model


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): (page_id, host, path, rule, verdict, score).

    The longest rule that fits decides.  Other URLs are judged by the models,
    which learn from the URLs that rules decide; without examples of both
    verdicts they allow everything.  A null URL is empty.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()])
    judged = judged.withColumn("by_rule", by_rule)
    model = train(judged.select("url", F.col("by_rule").alias("verdict")))
    return judged.withColumn("score", score(judged, model)).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("by_rule", F.when(F.col("score") >= model.threshold, ALLOW).otherwise(BLOCK)).alias("verdict"),
        "score",
    )
