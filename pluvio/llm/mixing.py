"""Mix sources to target weights by balanced sampling.

The cube method starts from every document's inclusion probability, the
fractional part of the number of copies its source needs.  It moves the
probabilities of a few documents at a time in a direction that changes neither
the expected number of words nor the expected number of documents, until one of
them is 0 or 1.  What remains undecided is a handful of documents per bucket;
these meet in ever fewer buckets.  Once a source has one bucket, its last ones,
with a dozen held back, are landed: of all choices the one closest to the
expected totals is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.storage import stage

#: No document is taken more often than this.
MOST_COPIES = 3
#: Rows that one bucket holds on average.
BUCKET_ROWS = 4096
#: Documents of each source that are held back for the landing.
LANDING = 12
#: Closer to 0 or 1 than this counts as decided.
EXACT = 1e-9

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per source of ``sizes`` (source, size): words there are, and words to take.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total.  No target exceeds MOST_COPIES times its source's words: sources
    are capped in ascending order of words per weight, and what they leave is
    shared by the others.  Returns (source, rows, source_size, target, capped).
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (rank % len(weights) + 1).cast("int"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("_most", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * MOST_COPIES
    left = F.col("_all") - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    share = left / (F.col("_weights") - F.coalesce(F.sum("_weight").over(earlier), F.lit(0)))
    fair = F.sum(F.when(~F.col("capped"), F.col("_weight"))).over(everything)
    spare = F.col("_all") - F.coalesce(F.sum(F.when(F.col("capped"), cap)).over(everything), F.lit(0))
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_all", F.sum("source_size").over(everything))
        .withColumn("_weights", F.sum("_weight").over(everything))
        .withColumn("_most", cap / F.col("_weight"))
        .withColumn("capped", share >= F.col("_most"))
        .withColumn(
            "target",
            F.when(F.col("capped"), cap.cast("double")).otherwise(spare * F.col("_weight") / fair),
        )
        .select("source", "rows", "source_size", "target", "capped")
    )


def _flight(size: list[float], chance: list[float], order: Iterable[int], draws: Iterator[float]) -> list[int]:
    """Decide the entries of ``chance`` in ``order``, in place; returns the one or two left open."""
    open_: list[int] = []
    for i in order:
        if EXACT < chance[i] < 1 - EXACT:
            open_.append(i)
            if len(open_) == 3:
                a, b, c = (size[k] for k in open_)
                _move(chance, open_, (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0), draws)
    return open_


def _land(size: list[float], chance: list[float], open_: list[int]) -> None:
    """Decide the last few entries together: the choice that misses the expected totals least."""
    choices = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    units = np.array([(size[k], 1.0) for k in open_]).reshape(-1, 2)
    missed = np.abs(choices @ units - np.array([chance[k] for k in open_]) @ units).sum(axis=1)
    for k, taken in zip(open_, choices[missed.argmin()]):
        chance[k] = float(taken)


def _move(chance: list[float], open_: list[int], along: tuple[float, ...], draws: Iterator[float]) -> None:
    """Move to where the line leaves the unit cube, either way, keeping every chance on average."""
    ahead = min(((1 - chance[k]) if u > 0 else chance[k]) / abs(u) for k, u in zip(open_, along) if u)
    back = min((chance[k] if u > 0 else (1 - chance[k])) / abs(u) for k, u in zip(open_, along) if u)
    step = ahead if next(draws) * (ahead + back) < back else -back
    for k, u in zip(open_, along):
        moved = chance[k] + step * u
        chance[k] = 0.0 if moved <= EXACT else 1.0 if moved >= 1 - EXACT else moved
    open_[:] = [k for k in open_ if 0.0 < chance[k] < 1.0]


def _decide(rows: DataFrame, pass_number: int) -> DataFrame:
    def balance(group: pd.DataFrame) -> pd.DataFrame:
        last = group["buckets"].iloc[0] == 1
        group = group.sort_values(["size", "mark", "doc_id"], ignore_index=True)
        seed = [pass_number, *(int(m) & 0xFFFFFFFF for m in group["mark"].iloc[[0, -1]]), len(group)]
        random = np.random.default_rng(seed)
        size, chance = group["size"].astype(float).tolist(), group["chance"].tolist()
        order = random.permutation(len(group)).tolist()
        kept = set(np.linspace(0, len(group) - 1, LANDING).astype(int).tolist()) if last else set()  # of all lengths
        open_ = _flight(size, chance, (i for i in order if i not in kept), iter(random.random(len(group)).tolist()))
        if last:
            _land(size, chance, open_ + sorted(kept))
        group["chance"] = chance
        return group

    return rows.groupBy("source", "bucket").applyInPandas(balance, rows.schema)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns (doc_id, source, size, source_size, target, copies).  ``size`` is
    the number of words (null text: 0); ``copies`` is 0 to MOST_COPIES.  The
    words taken from a source come within a few of its target unless it has
    only a handful of documents.  The choice depends on the rows alone, so reruns agree; repeated
    rows are decided one by one.  A source of any size is split over buckets.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    mark = F.xxhash64("doc_id", "size")
    sizes = stage(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size")).withColumn("mark", mark),
        "sizes",
    )
    targets = stage(source_targets(sizes, weights), "targets")
    copies = F.when(F.col("capped"), F.lit(float(MOST_COPIES))).otherwise(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )
    buckets = F.ceil(F.col("rows") / BUCKET_ROWS)
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        sizes["*"],
        "source_size",
        "target",
        F.floor(copies).cast("int").alias("whole"),
        (copies - F.floor(copies)).alias("chance"),
        F.pmod(F.col("mark"), buckets).cast("long").alias("bucket"),
        buckets.cast("long").alias("buckets"),
    )
    decided, number = [], 0
    while True:
        most = rows.agg(F.max("buckets")).first()[0] or 1
        rows = stage(_decide(rows, number), "mix")
        if most == 1:
            decided.append(rows)
            break
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(rows.where(~undecided))
        fewer = F.ceil(F.col("buckets") * 2 / BUCKET_ROWS).cast("long")
        rows = rows.where(undecided).withColumn("buckets", fewer).withColumn("bucket", F.pmod("bucket", "buckets"))
        number += 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("int").alias("copies")
    )
