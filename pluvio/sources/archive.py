"""Copying landed raw files to an archive under their own relative names.

Lines are routed to tasks by file, sorted by line number within each task,
and streamed out by a ``mapInPandas`` writer that keeps one output stream
open at a time.  Memory is bounded by an Arrow batch, not by the size of a
file, and a retried task rewrites the same objects with the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCHIVE_RESULT = "archive_path string, file_path string, lines bigint"


def archive_name(prefix: str, file_path: Column) -> Column:
    """Object name: prefix without surrounding '/', then '/', then file_path."""
    p = prefix.strip("/")
    return F.concat(F.lit(p + "/"), file_path) if p else file_path


def _writer(root: str):
    """Executor-side function streaming each file's lines to ``root/<name>``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        current, stream, count, name = None, None, 0, None
        done: list[tuple[str, str, int]] = []

        def close() -> None:
            if stream is not None:
                stream.close()
                done.append((name, current, count))

        for batch in batches:
            for file_path, archive_path, line in zip(batch["file_path"], batch["archive_path"], batch["line"]):
                if file_path != current:
                    close()
                    current, name, count = file_path, archive_path, 0
                    target = f"{base.rstrip('/')}/{archive_path}"
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    stream = filesystem.open_output_stream(target)
                stream.write(line.encode("utf-8") + b"\n")
                count += 1
            if done:
                yield pd.DataFrame(done, columns=["archive_path", "file_path", "lines"])
                done.clear()
        close()
        if done:
            yield pd.DataFrame(done, columns=["archive_path", "file_path", "lines"])

    return write


def archive_raw_files(
    raw: DataFrame, archive_root: str | None, report_path: str, prefix: str = ""
) -> DataFrame | None:
    """Write every raw file's lines, in line order, to ``archive_root``.

    Returns one row per file (archive_path, file_path, lines), read back from
    ``report_path``, or None when no archive root is set (the step is
    skipped).  The copy runs exactly once, inside the job that writes the
    report, so later actions on the result never repeat it.  Objects of the
    same name are overwritten: archiving twice gives the same objects and
    rows.  All lines of one file go to one task, which streams them out.
    """
    if not archive_root:
        return None
    named = raw.select("file_path", "line_number", "line", archive_name(prefix, F.col("file_path")).alias("archive_path"))
    routed = named.repartition("file_path").sortWithinPartitions("file_path", "line_number")
    written = routed.mapInPandas(_writer(archive_root), ARCHIVE_RESULT)
    written.write.mode("overwrite").parquet(report_path)
    return raw.sparkSession.read.parquet(report_path)


# DuckDB SQL of the archive report for the prefix "archive", as an independent check.
RAW_ARCHIVE_SQL = """
SELECT 'archive/' || file_path AS archive_path, file_path, CAST(count(*) AS BIGINT) AS lines
FROM weather_raw_lines GROUP BY file_path
"""
