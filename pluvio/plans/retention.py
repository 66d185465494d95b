"""Which landed files still decide a silver row, and archiving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.operators.dedup import require_keys
from pluvio.plans.bronze import parse_raw_lines
from pluvio.plans.silver import VERSION_ORDER_COLUMNS, version_order
from pluvio.session import fresh_folder
from pluvio.sources import archive, tables


def file_needs(raw: DataFrame) -> DataFrame:
    """Per file: its lines, those that no other version beats, and whether it is needed.

    Versions that tie at the top are all unbeaten, so their files stay.  Silver
    and gold built from the needed files alone equal those built from all.
    Copies within a file are counted before the ranking.
    """
    keyed = require_keys(parse_raw_lines(raw).where("reason is null"), S.SILVER_KEY)
    versions = keyed.groupBy("file_path", *S.SILVER_KEY, *VERSION_ORDER_COLUMNS).agg(F.count("*").alias("copies"))
    place = F.rank().over(Window.partitionBy(*S.SILVER_KEY).orderBy(*version_order()))
    deciding = versions.withColumn("place", place).where("place = 1").groupBy("file_path").agg(F.sum("copies").alias("deciding"))
    lines = raw.groupBy("file_path").agg(F.count("*").alias("lines"))
    return lines.join(deciding, "file_path", "left").select(
        "file_path",
        "lines",
        F.coalesce("deciding", F.lit(0).cast("long")).alias("deciding_rows"),
        F.col("deciding").isNotNull().alias("needed"),
    )


def archive_unneeded(raw: DataFrame, needs: DataFrame, archive_root: str, report_path: str) -> DataFrame:
    """Copy every file that ``needs`` calls not needed to the archive; returns (archive_path, file_path, lines).

    The report is written when all copies are complete.  The landed files
    themselves stay: whoever owns the landing folder removes those reported.
    """
    unneeded = needs.where("not needed").select("file_path")
    return archive.archive_raw_files(raw.join(unneeded, "file_path", "left_semi"), archive_root, report_path)


def raw_retention(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Whether each landed file is still needed to build silver and gold; copies the others to an archive.

    The archive and its report go to ``folder`` (default: a fresh one).
    """
    folder = folder or fresh_folder(spark, "retention")
    raw = tables.raw_lines(spark, data_dir)
    tables.write_table(file_needs(raw), f"{folder}/needs")
    needs = tables.read_table(spark, f"{folder}/needs")
    archive_unneeded(raw, needs, f"{folder}/archive", f"{folder}/archived")
    return needs
