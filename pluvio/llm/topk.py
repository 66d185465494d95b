"""Exact top-k search by inner product over sorted lists.

Each component of the vectors is a list sorted by value.  For a query, a list is
read from the end where the query's component makes scores highest.  What has
been read bounds every row's score from below and above; rows whose upper bound
is under the k-th lower bound are out.  Reading stops when few rows are left, or
at the end of the lists, and the remaining rows' scores are then resolved.

Rows and queries are dealt into blocks, each block of queries meets each block
of rows in a task of its own, and the best rows of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.storage import stage

#: Vectors per block of rows and of queries.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048
#: How far into the sorted lists each pass reads, from the best end.
DEPTHS = (0.02, 0.1, 0.4, 1.0)
#: Queries whose bounds are held at a time.
BATCH = 128


def _best_rows(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the rows that can be among its k best, ties included.

    ``own`` (queries, rows) marks the rows that are the query itself.  Bounds
    are whole numbers below 2**53 for usual vectors, so they are exact.
    """
    n = len(rows)
    values = rows.astype(float)
    order = np.argsort(values, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    low, high = values.min(axis=0), values.max(axis=0)
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    waiting = np.arange(len(queries))
    for depth in DEPTHS:
        read = int(np.ceil(n * depth))
        from_top, from_bottom = rank >= n - read, rank < read
        top = np.take_along_axis(values, order[n - read : n - read + 1], axis=0)[0]
        bottom = np.take_along_axis(values, order[read - 1 : read], axis=0)[0]
        # A component that has not been read lies between the list's far end and the last value read.
        least = np.where(from_top, values, low), np.where(from_bottom, values, high)
        most = np.where(from_top, values, top), np.where(from_bottom, values, bottom)
        rest = []
        for some in np.array_split(waiting, -(-len(waiting) // BATCH)) if len(waiting) else []:
            lower = up[some] @ least[0].T + down[some] @ least[1].T
            lower[own[some]] = -np.inf
            upper = lower if depth == 1 else up[some] @ most[0].T + down[some] @ most[1].T
            bar = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(some), -np.inf)
            can = (upper >= bar[:, None]) & ~own[some]
            done = (can.sum(axis=1) <= 4 * k) | (depth == 1)
            for q, mask in zip(some[done], can[done]):
                yield q, np.flatnonzero(mask)
            rest.append(some[~done])
        waiting = np.concatenate(rest) if rest else waiting[:0]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k highest-scoring other rows of ``vectors`` for each row that ``is_query`` picks.

    ``vectors`` has (vec_id: long, vector: array<long>) without nulls.  Returns
    (query_id, rank, vec_id, score); ties go to the smaller vec_id.  Rows that
    share a vec_id are queries and results of their own; fewer than k rows are
    all returned.  Vectors only meet queries of their own length.
    """
    rows = vectors.select("vec_id", "vector", is_query.alias("asked"), F.monotonically_increasing_id().alias("row"))
    rows = stage(rows.withColumn("length", F.size("vector")), "vectors")
    asked = rows.where("asked")
    row_blocks = _blocks(rows.count(), BLOCK_ROWS)
    query_blocks = _blocks(asked.count(), BLOCK_QUERIES)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(blocks))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return df.select("row", "vec_id", "vector", "length", block.alias(own), every.alias(other))

    columns = ["query", "query_id", "row", "vec_id", "score"]

    def search(asked: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(some):
            q, x = np.stack(asked["vector"].to_numpy()), np.stack(some["vector"].to_numpy())
            own, rows, ids = asked["row"].to_numpy(), some["row"].to_numpy(), some["vec_id"].to_numpy()
            for i, kept in _best_rows(q, x, own[:, None] == rows[None, :], k):
                scores = x[kept] @ q[i]
                best = np.lexsort((rows[kept], ids[kept], -scores))[:k]
                values = own[i], asked["vec_id"].iat[i], rows[kept][best], ids[kept][best], scores[best]
                found.append(pd.DataFrame(dict(zip(columns, values))))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns}, dtype="int64")

    keys = ["length", "query_block", "row_block"]
    left = dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
    right = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    best = left.cogroup(right).applyInPandas(search, ", ".join(f"{c} long" for c in columns))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def scaled(embedding: Column, scale: int) -> Column:
    """floor(scale * x) for each component; null if the vector is null or has a null or non-finite component."""
    wide = F.transform(embedding, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale)))
