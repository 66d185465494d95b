"""The full refresh: ingest, archive, build every layer, check.

Steps run in a fixed order and the first failing step stops the refresh:
ingest recorded responses (a failed ingestion run lands nothing and is only
reported), archive the raw files, write bronze, silver and both gold tables,
then write the check report and fail when an error-severity rule failed.
Every step reads what the previous one wrote, so lineage never spans steps
and a lost executor only repeats work of the current step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pluvio.plans import ingest
from pluvio.operators.sets import union_all_by_name
from pluvio.plans.layers import Layers, build_layers, register_tables, run_checks
from pluvio.session import fresh_folder
from pluvio.sources import archive, tables


@dataclass(frozen=True)
class RefreshResult:
    """What a refresh produced: the per-run ingestion report and the checks."""

    ingestion: DataFrame
    archive: DataFrame | None
    layers: Layers
    checks: DataFrame


def refresh(
    spark: SparkSession,
    responses: DataFrame,
    landed_lines: DataFrame,
    rules: DataFrame,
    warehouse: str,
    landing_root: str,
    archive_root: str | None = None,
    archive_prefix: str = "",
    fail_on_error: bool = True,
    register: bool = False,
) -> RefreshResult:
    """Run every step of a refresh into ``warehouse``.

    ``landed_lines`` are raw lines landed before (file_path, line_number,
    line); records landed from ``responses`` under ``landing_root`` are read
    back as raw lines and parsed like any other.  With ``register`` the
    built tables are also exposed as ``bronze.*``, ``silver.*`` and
    ``gold.*`` catalog tables.  Replaying a refresh on the
    same inputs leaves every table and the report unchanged: landed runs are
    never rewritten and each table is replaced as a whole.
    """
    report = ingest.ingest_into(spark, responses, landing_root)
    report_path = f"{warehouse}/ingest/run_report"
    tables.write_table(report, report_path)
    ingestion = tables.read_table(spark, report_path)

    raw = landed_lines
    if ingest.landed_runs(spark, landing_root):
        raw = union_all_by_name([landed_lines, ingest.read_landed(spark, landing_root)])
    archived = archive.archive_raw_files(raw, archive_root, f"{warehouse}/archive/report", archive_prefix)

    layers = build_layers(spark, raw, warehouse)
    if register:
        register_tables(spark, layers)
    checks = run_checks(spark, rules, layers, fail_on_error)
    return RefreshResult(ingestion, archived, layers, checks)


def full_refresh(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Refresh from the source tables into a fresh warehouse; return the check report.

    The returned report covers the tables built from the landed raw lines
    and the records ingested from the recorded responses together.
    """
    root = fresh_folder(spark, "refresh")
    result = refresh(
        spark,
        tables.responses(spark, data_dir),
        tables.raw_lines(spark, data_dir),
        tables.quality_rules(spark, data_dir),
        warehouse=f"{root}/warehouse",
        landing_root=f"{root}/landing",
        archive_root=f"{root}/archive",
        archive_prefix="archive",
        fail_on_error=fail_on_error,
    )
    return result.checks


def raw_archive(spark: SparkSession, data_dir: str, archive_root: str | None = None, prefix: str = "archive") -> DataFrame:
    """Copy every landed raw file to an archive; one row per file.

    Without ``archive_root`` a fresh folder under the work root is used.
    """
    root = fresh_folder(spark, "archive")
    target = archive_root or f"{root}/objects"
    result = archive.archive_raw_files(tables.raw_lines(spark, data_dir), target, f"{root}/report", prefix)
    return result if result is not None else spark.createDataFrame([], archive.ARCHIVE_RESULT)


# DuckDB SQL of the refresh's check report: the landed raw lines plus the
# records ingested from the responses, written back as JSON lines.
def _refresh_sql() -> str:
    from pluvio.plans.ingest import INGEST_RESPONSES_SQL
    from pluvio.plans.layers import check_report_sql

    lines = (
        "(SELECT file_path, line_number, line FROM weather_raw_lines "
        "UNION ALL SELECT 'landed' AS file_path, 0 AS line_number, CAST(to_json(x) AS VARCHAR) AS line "
        f"FROM ({INGEST_RESPONSES_SQL}) x)"
    )
    return f"SELECT *, failures = 0 AS passed FROM ({check_report_sql(lines)})"


FULL_REFRESH_SQL = _refresh_sql()
