"""What a new build of silver changed, found without reading the days that stayed the same.

Each stored build has a small table with a checksum per day beside it.  Two
builds are compared by these first, and only the days that differ are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pluvio import schemas as S
from pluvio.operators.difference import checksums, compare_rows, unequal_parts
from pluvio.plans.bronze import build_bronze
from pluvio.plans.incremental import DEFAULT_CUTOFF, SILVER_AS_OF_SQL, read_silver_store, silver_at, write_silver_store
from pluvio.plans.silver import SILVER_DAILY_WEATHER_SQL, silver_from_bronze
from pluvio.session import fresh_folder
from pluvio.sources import tables

DAY = "weather_date"


def store_build(silver: DataFrame, root: str) -> None:
    """Store a build of silver under ``root``, with the checksums of its days."""
    write_silver_store(silver, f"{root}/silver")
    stored = read_silver_store(silver.sparkSession, f"{root}/silver")
    tables.write_table(checksums(stored, DAY), f"{root}/checksums")


def differing_days(spark: SparkSession, old_root: str, new_root: str) -> list[dt.date]:
    """Days on which two stored builds differ."""
    old, new = (tables.read_table(spark, f"{root}/checksums") for root in (old_root, new_root))
    return sorted(row[DAY] for row in unequal_parts(old, new, DAY).collect())


def build_difference(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """Rows that two stored builds don't share, with what changed in them."""
    days = differing_days(spark, old_root, new_root)
    old, new = (read_silver_store(spark, f"{root}/silver", days) for root in (old_root, new_root))
    return compare_rows(old, new, S.SILVER_KEY)


def silver_build_difference(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build silver from the versions ingested by ``cutoff`` and from all, and return the rows that differ."""
    root = fresh_folder(spark, "builds")
    build_bronze(tables.raw_lines(spark, data_dir)).write.parquet(f"{root}/bronze")
    bronze = spark.read.parquet(f"{root}/bronze")
    store_build(silver_at(bronze, cutoff), f"{root}/old")
    store_build(silver_from_bronze(bronze), f"{root}/new")
    return build_difference(spark, f"{root}/old", f"{root}/new")


# DuckDB SQL that compares both builds row by row, as an independent check.
_OTHERS = [c for c in S.SILVER_COLUMNS if c not in S.SILVER_KEY]
SILVER_BUILD_DIFFERENCE_SQL = f"""
WITH o AS ({SILVER_AS_OF_SQL}), n AS ({SILVER_DAILY_WEATHER_SQL}),
compared AS (
  SELECT weather_date, location_id,
    CASE WHEN o.precipitation_class IS NULL THEN 'added' WHEN n.precipitation_class IS NULL THEN 'removed' ELSE 'changed' END AS change,
    concat_ws(',', {', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _OTHERS)}) AS columns
  FROM o FULL JOIN n USING (weather_date, location_id)
)
SELECT weather_date, location_id, change, CASE WHEN change = 'changed' THEN columns ELSE '' END AS changed_columns
FROM compared WHERE change <> 'changed' OR columns <> ''
"""
