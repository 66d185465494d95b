"""Materializing the medallion layers and checking them.

``build_layers`` parses the raw lines once, writes bronze and its quarantine
next to each other, then builds silver from the written bronze and both gold
tables from the written silver.  Writing each layer cuts the lineage, so a
lost executor only recomputes the current layer, and silver is read (not
recomputed) by both gold tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.operators.quality import check_suite, raise_on_error
from pluvio.plans.bronze import bronze_from_parsed, parse_raw_lines, quarantine_from_parsed
from pluvio.plans.gold import gold_by_city_from_silver, gold_daily_state_from_silver
from pluvio.plans.silver import silver_from_bronze
from pluvio.session import fresh_folder
from pluvio.sources import tables


@dataclass(frozen=True)
class Layers:
    """Locations of the built tables under one warehouse folder."""

    root: str

    @property
    def parsed(self) -> str:
        return f"{self.root}/bronze/parsed_raw_lines"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/{S.BRONZE_TABLE}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/bronze/quarantine_raw_lines"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{S.SILVER_TABLE}"

    @property
    def gold_city(self) -> str:
        return f"{self.root}/gold/{S.GOLD_CITY_TABLE}"

    @property
    def gold_state(self) -> str:
        return f"{self.root}/gold/{S.GOLD_STATE_TABLE}"

    @property
    def check_report(self) -> str:
        return f"{self.root}/checks/check_report"

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The four checked tables by the names the data checks use."""
        return {
            S.BRONZE_TABLE: tables.read_table(spark, self.bronze),
            S.SILVER_TABLE: tables.read_table(spark, self.silver),
            S.GOLD_CITY_TABLE: tables.read_table(spark, self.gold_city),
            S.GOLD_STATE_TABLE: tables.read_table(spark, self.gold_state),
        }


def build_bronze_layer(spark: SparkSession, raw: DataFrame, layers: Layers) -> None:
    """Parse raw lines once, into a table; write bronze and the quarantine from it.

    Raises when there is no raw line at all, so an empty landing area never
    silently empties every table.
    """
    if raw.isEmpty():
        raise FileNotFoundError("the raw landing area holds no line to build bronze from")
    tables.write_table(parse_raw_lines(raw), layers.parsed)
    parsed = tables.read_table(spark, layers.parsed)
    tables.write_table(bronze_from_parsed(parsed), layers.bronze)
    tables.write_table(quarantine_from_parsed(parsed), layers.quarantine)


def build_silver_layer(spark: SparkSession, layers: Layers) -> None:
    tables.write_table(silver_from_bronze(tables.read_table(spark, layers.bronze)), layers.silver)


def build_gold_layers(spark: SparkSession, layers: Layers) -> None:
    silver = tables.read_table(spark, layers.silver)
    tables.write_table(gold_by_city_from_silver(silver), layers.gold_city)
    tables.write_table(gold_daily_state_from_silver(silver), layers.gold_state)


def register_tables(spark: SparkSession, layers: Layers, namespaces: tuple[str, str, str] = ("bronze", "silver", "gold")) -> None:
    """Expose the written layers as catalog tables ``<namespace>.<table>``.

    Each namespace is a database located under the warehouse folder; the
    tables are external and point at the folders of the last build, so they are
    registered again after each rebuild, which never touches the data.
    """
    bronze_db, silver_db, gold_db = namespaces
    entries = [
        (bronze_db, S.BRONZE_TABLE, layers.bronze),
        (bronze_db, "quarantine_raw_lines", layers.quarantine),
        (silver_db, S.SILVER_TABLE, layers.silver),
        (gold_db, S.GOLD_CITY_TABLE, layers.gold_city),
        (gold_db, S.GOLD_STATE_TABLE, layers.gold_state),
    ]
    for db in namespaces:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{layers.root}/{db}.db'")
    for db, name, path in entries:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
        spark.catalog.createTable(f"{db}.{name}", path=tables.table_folder(spark, path), source="parquet")


def build_layers(spark: SparkSession, raw: DataFrame, root: str) -> Layers:
    """Build bronze, quarantine, silver and both gold tables under ``root``."""
    layers = Layers(root)
    build_bronze_layer(spark, raw, layers)
    build_silver_layer(spark, layers)
    build_gold_layers(spark, layers)
    return layers


def run_checks(spark: SparkSession, rules: DataFrame, layers: Layers, fail_on_error: bool = True) -> DataFrame:
    """Evaluate the rules on the written tables, write the report, then maybe fail.

    The report is always written first; with ``fail_on_error`` a failed
    error-severity rule then raises :class:`DataCheckFailed`.
    """
    report = check_suite(spark, rules, layers.read(spark))
    tables.write_table(report.coalesce(1), layers.check_report)
    written = tables.read_table(spark, layers.check_report)
    if fail_on_error:
        raise_on_error(written)
    return written


def data_check_suite(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Build all layers from the raw lines and report every declared check.

    Returns the report; the layers and the report are written to a fresh
    folder under the work root.  ``fail_on_error`` raises after the report
    when an error-severity rule fails.
    """
    layers = build_layers(spark, tables.raw_lines(spark, data_dir), fresh_folder(spark, "checks"))
    return run_checks(spark, tables.quality_rules(spark, data_dir), layers, fail_on_error)


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")


def reconcile(spark: SparkSession, raw: DataFrame, layers: Layers) -> DataFrame:
    """One row comparing row counts across raw, bronze, silver and gold.

    Each count is a one-row aggregate; they are stacked as (metric, value)
    rows and folded into one row by a single global aggregate.
    """
    t = layers.read(spark)
    one = F.count(F.lit(1))
    metrics = [
        _metric(raw, "raw_lines", one),
        _metric(tables.read_table(spark, layers.quarantine), "quarantined_lines", one),
        _metric(t[S.BRONZE_TABLE], "bronze_rows", one),
        _metric(t[S.SILVER_TABLE], "silver_rows", one),
        _metric(t[S.GOLD_CITY_TABLE], "gold_city_rows", one),
        _metric(t[S.GOLD_STATE_TABLE], "gold_state_rows", one),
        _metric(t[S.GOLD_CITY_TABLE], "sum_total_days", F.coalesce(F.sum("total_days"), F.lit(0))),
        _metric(
            t[S.GOLD_STATE_TABLE], "sum_monitored_locations", F.coalesce(F.sum("monitored_locations"), F.lit(0))
        ),
    ]
    stacked = metrics[0]
    for m in metrics[1:]:
        stacked = stacked.unionByName(m)
    names = [
        "raw_lines",
        "quarantined_lines",
        "bronze_rows",
        "silver_rows",
        "gold_city_rows",
        "gold_state_rows",
        "sum_total_days",
        "sum_monitored_locations",
    ]
    row = stacked.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names])
    consistent = (
        (F.col("bronze_rows") + F.col("quarantined_lines") == F.col("raw_lines"))
        & (F.col("sum_total_days") == F.col("silver_rows"))
        & (F.col("sum_monitored_locations") == F.col("silver_rows"))
    )
    return row.select(*names, consistent.alias("consistent"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and check in one row that their row counts agree."""
    raw = tables.raw_lines(spark, data_dir)
    layers = build_layers(spark, raw, fresh_folder(spark, "reconcile"))
    return reconcile(spark, raw, layers)


# DuckDB SQL for the reconciliation row, as an independent check.
def _reconciliation_sql() -> str:
    from pluvio.plans.bronze import PARSED_LINES_SQL
    from pluvio.plans.gold import GOLD_WEATHER_BY_CITY_SQL, GOLD_WEATHER_DAILY_STATE_SQL
    from pluvio.plans.silver import SILVER_DAILY_WEATHER_SQL

    return f"""
WITH parsed AS ({PARSED_LINES_SQL}),
c AS (
  SELECT
    (SELECT count(*) FROM weather_raw_lines) AS raw_lines,
    (SELECT count(*) FROM parsed WHERE rejected IS NOT NULL) AS quarantined_lines,
    (SELECT count(*) FROM parsed WHERE rejected IS NULL) AS bronze_rows,
    (SELECT count(*) FROM ({SILVER_DAILY_WEATHER_SQL})) AS silver_rows,
    (SELECT count(*) FROM ({GOLD_WEATHER_BY_CITY_SQL})) AS gold_city_rows,
    (SELECT count(*) FROM ({GOLD_WEATHER_DAILY_STATE_SQL})) AS gold_state_rows,
    (SELECT coalesce(sum(total_days), 0) FROM ({GOLD_WEATHER_BY_CITY_SQL})) AS sum_total_days,
    (SELECT coalesce(sum(monitored_locations), 0) FROM ({GOLD_WEATHER_DAILY_STATE_SQL})) AS sum_monitored_locations
)
SELECT CAST(raw_lines AS BIGINT) AS raw_lines, CAST(quarantined_lines AS BIGINT) AS quarantined_lines,
  CAST(bronze_rows AS BIGINT) AS bronze_rows, CAST(silver_rows AS BIGINT) AS silver_rows,
  CAST(gold_city_rows AS BIGINT) AS gold_city_rows, CAST(gold_state_rows AS BIGINT) AS gold_state_rows,
  CAST(sum_total_days AS BIGINT) AS sum_total_days, CAST(sum_monitored_locations AS BIGINT) AS sum_monitored_locations,
  bronze_rows + quarantined_lines = raw_lines AND sum_total_days = silver_rows AND sum_monitored_locations = silver_rows
    AS consistent
FROM c
"""


LAYER_RECONCILIATION_SQL = _reconciliation_sql()


def check_report_sql(lines_source: str = "weather_raw_lines", tables: tuple[str, ...] | None = None) -> str:
    """DuckDB SQL of the check report over tables built from ``lines_source``.

    Every cell of the four tables is unpivoted to (table_name, column_name,
    text) and each rule row counts its failures with a correlated subquery;
    ``tables`` limits the rules to some of the tables.
    """
    from pluvio.plans.bronze import BRONZE_DAILY_WEATHER_SQL
    from pluvio.plans.gold import GOLD_WEATHER_BY_CITY_SQL, GOLD_WEATHER_DAILY_STATE_SQL
    from pluvio.plans.silver import SILVER_DAILY_WEATHER_SQL

    built = {
        S.BRONZE_TABLE: BRONZE_DAILY_WEATHER_SQL,
        S.SILVER_TABLE: SILVER_DAILY_WEATHER_SQL,
        S.GOLD_CITY_TABLE: GOLD_WEATHER_BY_CITY_SQL,
        S.GOLD_STATE_TABLE: GOLD_WEATHER_DAILY_STATE_SQL,
    }
    ctes = ", ".join(
        f"t{i} AS ({sql.replace('FROM weather_raw_lines', 'FROM ' + lines_source)}), "
        f"u{i} AS (SELECT COLUMNS(*)::VARCHAR FROM t{i})"
        for i, sql in enumerate(built.values())
    )
    cells = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, column_name, v FROM u{i} "
        "UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))"
        for i, name in enumerate(built)
    )
    only = ""
    if tables:
        only = "WHERE r.table_name IN (" + ", ".join(f"'{t}'" for t in tables) + ")"
    return f"""
WITH {ctes}, cells AS ({cells})
SELECT CAST(r.rule_id AS BIGINT) AS rule_id, r.table_name, r.column_name, r.check_name, r.severity,
  CAST(CASE r.check_name
    WHEN 'not_null' THEN (SELECT count(*) FROM cells c
                          WHERE c.table_name = r.table_name AND c.column_name = r.column_name AND c.v IS NULL)
    WHEN 'unique' THEN (SELECT count(*) FROM (SELECT c.v FROM cells c
                          WHERE c.table_name = r.table_name AND c.column_name = r.column_name AND c.v IS NOT NULL
                          GROUP BY c.v HAVING count(*) > 1))
    WHEN 'accepted_values' THEN (SELECT count(DISTINCT c.v) FROM cells c
                          WHERE c.table_name = r.table_name AND c.column_name = r.column_name AND c.v IS NOT NULL
                          AND NOT list_contains(r.accepted_values, c.v))
  END AS BIGINT) AS failures
FROM quality_rules r {only}
"""


def _with_passed(sql: str) -> str:
    return f"SELECT *, failures = 0 AS passed FROM ({sql})"


DATA_CHECK_SUITE_SQL = _with_passed(check_report_sql())

STREAM_CHECK_COUNTS_SQL = _with_passed(check_report_sql(tables=(S.BRONZE_TABLE, S.SILVER_TABLE)))
