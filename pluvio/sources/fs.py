"""Listing and renaming folders through Hadoop's FileSystem API.

These calls work on any filesystem the cluster is configured for (HDFS,
object stores, local disk) and touch only metadata, never file contents.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = _path(spark, location)
    return bool(fs.exists(path))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    path, fs = _path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def read_text(spark: SparkSession, location: str) -> str:
    """Content of a small UTF-8 file."""
    path, fs = _path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file; fails if it exists."""
    path, fs = _path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of ``column`` for which a ``column=value`` folder exists under ``root``.

    Spark's commit protocol moves a partition folder into place only when
    its job commits, so every listed folder is complete.
    """
    path, fs = _path(spark, root)
    if not fs.exists(path):
        return []
    prefix = column + "="
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(_unescape(name[len(prefix):]))
    return sorted(out)


def _unescape(value: str) -> str:
    """Undo the percent-escaping Spark applies to partition folder names."""
    from urllib.parse import unquote

    return unquote(value)


def files_under(spark: SparkSession, root: str) -> int:
    """Number of data files (not starting with '_' or '.') below ``root``."""
    path, fs = _path(spark, root)
    if not fs.exists(path):
        return 0
    it = fs.listFiles(path, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def below(file_path: Column, root: str) -> Column:
    """The part of a file's URI below folder ``root``, whatever scheme either is written with."""
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    return F.substring_index(file_path, f"{folder}/", -1)
