"""Text files as lines with exact numbers, read in splits.

A large file is read by many tasks, and none of them knows how many lines
come before its split.  The lines are therefore stored once with the order in
which their task read them; the stored splits are counted, and the counts of a
file's earlier splits give each line its number.  Storing them first also
keeps numbers right if tasks run again with other splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pluvio.session import fresh_folder
from pluvio.sources import fs

_SPLIT = ["file_path", "split_start"]

#: A micro-batch takes files of about so many bytes: each has a fixed cost, which small files then share.
BATCH_BYTES = 128 << 20


def _with_place(texts: DataFrame, root: str) -> DataFrame:
    return texts.select(
        fs.below(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def scan_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Lines of all files below ``root``: file_path below it, split_start (byte), line.

    Only a line feed ends a line, and one at the end of a file adds no line.
    An empty file has no lines.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return _with_place(reader.text(root), root)


def file_stream(spark: SparkSession, files_per_trigger: int | None = None) -> DataStreamReader:
    """Reader of arriving files, in micro-batches of ``BATCH_BYTES`` or of a given number of files."""
    if files_per_trigger is None:
        return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.option("maxFilesPerTrigger", files_per_trigger)


def stream_lines(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The same columns as :func:`scan_lines`, from files as they arrive below ``root``."""
    reader = file_stream(spark, files_per_trigger).option("lineSep", "\n").option("recursiveFileLookup", "true")
    return _with_place(reader.text(root), root)


def number_lines(scanned: DataFrame) -> DataFrame:
    """(file_path, line_number from 1, line) of scanned lines (a batch of them, if streamed).

    The table of splits is stored too, so Spark knows its size: it is
    broadcast below Spark's threshold, and beyond it lines and splits are
    shuffled by split.
    """
    spark, folder = scanned.sparkSession, fresh_folder(scanned.sparkSession, "lines")
    scanned.withColumn("read_order", F.monotonically_increasing_id()).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    splits = lines.groupBy(*_SPLIT).agg(F.min("read_order").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    splits.select(*_SPLIT, (before + 1 - F.col("first")).alias("shift")).write.parquet(f"{folder}/splits")
    placed = lines.join(spark.read.parquet(f"{folder}/splits"), _SPLIT)
    return placed.select("file_path", (F.col("read_order") + F.col("shift")).alias("line_number"), "line")
