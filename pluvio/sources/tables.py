"""Reading the source tables and materializing built tables as Parquet."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pluvio.sources import fs

#: Name of the folders' partition column; the column that it copies stays in the files.
PART = "part"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw lines: file_path, line_number, line."""
    return read_source(spark, data_dir, "weather_raw_lines").select("file_path", "line_number", "line")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded archive-API responses, one row per request."""
    return read_source(spark, data_dir, "weather_responses")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location catalog."""
    return read_source(spark, data_dir, "weather_locations")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared data checks."""
    return read_source(spark, data_dir, "quality_rules")


def _commits(path: str) -> str:
    return f"{path}/_commits"


def _current(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """Number of the newest commit and its content; a commit that is cut off doesn't count."""
    numbers = sorted((int(name) for name in fs.names(spark, _commits(path))), reverse=True)
    for number in numbers:
        try:
            return numbers[0], json.loads(fs.read_text(spark, f"{_commits(path)}/{number:09d}"))
        except ValueError:
            continue
    return (numbers[0] if numbers else 0), None


def table_exists(spark: SparkSession, path: str) -> bool:
    return _current(spark, path)[1] is not None


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``, or only the partitions that ``df`` has.

    The rows go to a folder of their own.  A small commit file then names the
    folders that make up the table, so readers see the old table as a whole
    until the new one is complete, and a write that stops changes nothing.  Two
    writers at once can't both commit.  Older folders stay; see
    :func:`unused_folders`.
    """
    spark = df.sparkSession
    number, before = _current(spark, path)
    version = f"{number + 1:09d}-{uuid.uuid4().hex}"
    if partition_by:
        df.withColumn(PART, F.col(partition_by)).write.partitionBy(PART).parquet(f"{path}/{version}")
        folders = {name: f"{version}/{name}" for name in fs.names(spark, f"{path}/{version}") if name.startswith(f"{PART}=")}
        folders = (before["folders"] if before else {}) | folders
    else:
        df.write.parquet(f"{path}/{version}")
        folders = {"": version}
    fs.write_new(spark, f"{_commits(path)}/{number + 1:09d}", json.dumps({"schema": df.schema.json(), "folders": folders}))


def read_table(spark: SparkSession, path: str, parts: list | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`: all of it, or only some values of the column that it is partitioned by."""
    table = _current(spark, path)[1]
    if table is None:
        raise FileNotFoundError(f"there is no complete table at {path}")
    wanted = None if parts is None else {f"{PART}={value}" for value in parts}
    folders = [f"{path}/{folder}" for part, folder in table["folders"].items() if wanted is None or part in wanted]
    schema = StructType.fromJson(json.loads(table["schema"]))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def table_folder(spark: SparkSession, path: str) -> str:
    """The one folder that holds a table without partitions, as catalogs want it."""
    table = _current(spark, path)[1]
    return f"{path}/{table['folders']['']}"


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier writes that the table no longer uses; whoever owns it may remove them once no reader needs them."""
    table = _current(spark, path)[1]
    used = {folder.split("/")[0] for folder in table["folders"].values()} if table else set()
    return [f"{path}/{name}" for name in fs.names(spark, path) if name[:1].isdigit() and name not in used]
