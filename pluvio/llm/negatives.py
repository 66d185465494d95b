"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products with an anchor.  The anchors of a block form a
shortest spanning tree.  A row's score at an anchor differs from that at the
parent anchor by at most the distance of the two anchors times the row's norm,
so bounds pass down the tree, and only rows whose bounds reach into the wanted
window are scored.

Rows and anchors are dealt into blocks and each block of anchors meets each
block of rows in a task of its own; the best rows of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.storage import stage

#: Vectors per block of rows and of anchors.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 512
#: Room for rounding in bounds, relative to the largest score.
SLACK = 1e-9

VECTOR = "row long, vec_id long, label long, vector array<long>"


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(child, parent, distance) of a shortest spanning tree, parents first; the root's parent is -1."""
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    waiting, tree, new = np.ones(len(points), bool), [], 0
    while True:
        waiting[new] = False
        tree.append((new, int(parent[new]), float(nearest[new]) if parent[new] >= 0 else 0.0))
        if not waiting.any():
            return tree
        distance = np.sqrt(((points - points[new]) ** 2).sum(axis=1))
        closer = waiting & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], new
        new = int(np.where(waiting, nearest, np.inf).argmin())


def scores_in_window(
    anchors: np.ndarray, rows: np.ndarray, window: Callable[[int, np.ndarray], tuple[float, float]]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that can score within its window, and their exact scores.

    ``window(anchor, least)`` gives the window's ends; ``least`` are lower bounds of all rows' scores.
    """
    norms = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
    whole = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1] < 2**53
    kind = float if whole else np.int64
    a, x = anchors.astype(kind), rows.astype(kind)
    tree = spanning_tree(anchors.astype(float))
    children = np.bincount([parent + 1 for _, parent, _ in tree], minlength=len(anchors) + 1)[1:]
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for child, parent, distance in tree:
        if parent < 0:
            low, high = np.full(len(x), -np.inf), np.full(len(x), np.inf)
        else:
            reach = distance * norms
            reach += SLACK * (reach + np.abs(bounds[parent]).max()) + SLACK
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        least, most = window(child, low)
        asked = np.flatnonzero((high >= least) & (low <= most))
        exact = (x @ a[child] if len(asked) == len(x) else x[asked] @ a[child]).astype(np.int64)
        if children[child]:
            low[asked] = high[asked] = exact
            bounds[child] = low, high
        yield child, asked, exact


def _blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def _meet(anchors: DataFrame, rows: DataFrame, keys: list[str], blocks: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """``search`` in every pair of blocks of anchors and rows with equal ``keys``."""

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(count))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return df.withColumn("length", F.size("vector")).withColumn(own, block).withColumn(other, every)

    keys = ["length", "anchor_block", "row_block", *keys]
    left = dealt(anchors, "anchor_block", blocks[0], "row_block", blocks[1]).groupBy(*keys)
    right = dealt(rows, "row_block", blocks[1], "anchor_block", blocks[0]).groupBy(*keys)
    return left.cogroup(right).applyInPandas(search, schema)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64, copy=False)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    ``vectors`` has (vec_id: long, label, vector: array<long>); rows with a null
    in any of them take no part.  An anchor's positives are the ``positives``
    other rows of its label that score highest.  For each, the ``negatives``
    rows of other labels are returned that score highest among those with
    ``least`` to ``most`` hundredths of the positive's score.  Ties go to the
    smaller vec_id.  Rows with the same vec_id are anchors and candidates of
    their own.  Vectors only meet those of their own length.  Returns
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    known = vectors.where("vec_id is not null and label is not null and vector is not null")
    known = known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", is_anchor.alias("anchor"))
    rows = stage(known.withColumn("row", F.monotonically_increasing_id()), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    blocks = _blocks(anchors.count(), BLOCK_ANCHORS), _blocks(rows.count(), BLOCK_ROWS)

    def nearest(asked: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(some):
            own = asked["row"].to_numpy()
            names, ids = some["row"].to_numpy(), some["vec_id"].to_numpy()

            def window(anchor: int, low: np.ndarray) -> tuple[float, float]:
                k = positives + 1  # the anchor itself may be among them
                return (float(np.partition(low, -k)[-k]) if len(low) > k else -np.inf), np.inf

            for anchor, at, scores in scores_in_window(_matrix(asked["vector"]), _matrix(some["vector"]), window):
                other = names[at] != own[anchor]
                at, scores = at[other], scores[other]
                best = np.lexsort((names[at], ids[at], -scores))[:positives]
                found.append(pd.DataFrame({"anchor": own[anchor], "row": names[at][best], "vec_id": ids[at][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor": [], "row": [], "vec_id": [], "score": []}, dtype="int64")

    near = _meet(anchors, rows, ["label"], blocks, nearest, "anchor long, row long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id", "row"))
    near = near.withColumn("place", place).where(F.col("place") <= positives)
    pairs = stage(near.select("anchor", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    listed = pairs.groupBy("anchor").agg(F.collect_list("place").alias("places"), F.collect_list("positive_score").alias("bars"))
    asked = stage(anchors.join(listed, F.col("row") == F.col("anchor")).drop("anchor"), "anchors")

    def hard(asked: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(some):
            own, labels = asked["row"].to_numpy(), asked["label"].to_numpy()
            places, bars = asked["places"].to_list(), asked["bars"].to_list()
            names, ids, others = (some[c].to_numpy() for c in ("row", "vec_id", "label"))

            def window(anchor: int, low: np.ndarray) -> tuple[float, float]:
                wanted = [int(b) for b in bars[anchor] if b >= 0]
                return (min(wanted) * least / 100 - 1, max(wanted) * most / 100 + 1) if wanted else (np.inf, -np.inf)

            for anchor, at, scores in scores_in_window(_matrix(asked["vector"]), _matrix(some["vector"]), window):
                other = others[at] != labels[anchor]
                at, scores = at[other], scores[other]
                order = np.lexsort((names[at], ids[at], -scores))
                at, scores = at[order], scores[order]
                for place, bar in zip(places[anchor], bars[anchor]):
                    inside = np.flatnonzero((scores * 100 >= bar * least) & (scores * 100 <= bar * most))[:negatives]
                    rest = {"row": names[at][inside], "vec_id": ids[at][inside], "score": scores[inside]}
                    found.append(pd.DataFrame({"anchor": own[anchor], "anchor_id": asked["vec_id"].iat[anchor], "place": place} | rest))
        columns = ["anchor", "anchor_id", "place", "row", "vec_id", "score"]
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns}, dtype="int64")

    schema = "anchor long, anchor_id long, place long, row long, vec_id long, score long"
    best = _meet(asked, rows, [], blocks, hard, schema)
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id", "row"))
    return best.withColumn("rank", rank).where(F.col("rank") <= negatives).join(pairs, ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
