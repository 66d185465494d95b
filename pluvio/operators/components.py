"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import fresh_folder


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without links of a node to itself."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node of its component.

    Returns (node, root), one row per node that has a link.  In each pass every
    node merges into its smallest neighbour and the links are redrawn between
    the merged nodes, so the link table shrinks until none is left.  Each pass
    is a grouped minimum and two joins on written tables; nothing but whether
    links remain reaches the driver.
    """
    edges = _stored(_distinct(links.select("a", "b")), "links")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    first = True
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = _stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("into")), "merges")
        if first:
            roots, first = merged.select("node", F.col("into").alias("root")), False
        else:
            moved = merged.select(F.col("node").alias("root"), "into")
            roots = _stored(roots.join(moved, "root", "left").select("node", F.coalesce("into", "root").alias("root")), "roots")
        a = merged.select(F.col("node").alias("a"), F.col("into").alias("x"))
        b = merged.select(F.col("node").alias("b"), F.col("into").alias("y"))
        edges = _stored(_distinct(edges.join(a, "a").join(b, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))), "links")
    return roots
