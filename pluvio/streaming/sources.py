"""Streaming sources: landed raw files and recorded responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.sources import lines


def raw_file_stream(spark: SparkSession, landing_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines (file_path, split_start, line) from files as they land.

    A file is the unit of progress, committed with the micro-batch, but many
    tasks can read it.  Jobs that report line numbers count them per batch.
    A batch is bounded by its bytes, unless ``files_per_trigger`` is given.
    ``file_path`` is the path relative to ``landing_root``.
    """
    return lines.stream_lines(spark, landing_root, files_per_trigger)


def response_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of recorded responses from Parquet files arriving in ``folder``."""
    return lines.file_stream(spark, files_per_trigger).schema(schema).parquet(folder)
