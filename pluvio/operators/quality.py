"""Declarative data checks: not_null, unique and accepted_values.

Each check reduces a table to one failure count.  The suite evaluates a
rules table (rule_id, table_name, column_name, check_name, accepted_values,
severity) against named tables and returns one report row per rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schemas import CHECK_REPORT_DDL


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of distinct non-null values occurring more than once."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def accepted_values_failures(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """One row: the number of distinct non-null values outside ``values``, as exact text."""
    c = F.col(column).cast("string")
    outside = df.where(c.isNotNull() & ~c.isin(*values)).select(c.alias("v")).distinct()
    return outside.agg(F.count(F.lit(1)).alias("failures"))


def _not_null_batch(df: DataFrame, rules: list[tuple[int, str]]) -> DataFrame:
    """Failure counts of several not_null rules on one table in one pass."""
    counts = df.agg(*[F.count_if(F.col(col).isNull()).alias(f"r{rid}") for rid, col in rules])
    pairs = ", ".join(f"{rid}L, r{rid}" for rid, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule_id, failures)")


def check_suite(spark: SparkSession, rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every rule against ``tables`` and report failures per rule.

    The rules table is configuration (one row per declared check), so it is
    read to plan the checks; the checks themselves run as Spark aggregations
    over the tables.  Not-null rules of a table share one scan.  Rules do not
    affect one another.  Output: rule_id, table_name, column_name,
    check_name, severity, failures, passed.
    """
    declared = [r.asDict() for r in rules.select(
        "rule_id", "table_name", "column_name", "check_name", "accepted_values", "severity"
    ).collect()]
    parts: list[DataFrame] = []
    not_null: dict[str, list[tuple[int, str]]] = {}
    for rule in declared:
        table = tables.get(rule["table_name"])
        if table is None:
            raise KeyError(f"no table named {rule['table_name']!r} for rule {rule['rule_id']}")
        rid, col, check = int(rule["rule_id"]), rule["column_name"], rule["check_name"]
        if check == "not_null":
            not_null.setdefault(rule["table_name"], []).append((rid, col))
        elif check == "unique":
            parts.append(unique_failures(table, col).select(F.lit(rid).cast("bigint").alias("rule_id"), "failures"))
        elif check == "accepted_values":
            values = list(rule["accepted_values"] or [])
            parts.append(
                accepted_values_failures(table, col, values).select(
                    F.lit(rid).cast("bigint").alias("rule_id"), "failures"
                )
            )
        else:
            raise ValueError(f"unknown check {check!r} in rule {rid}")
    for name, batch in not_null.items():
        parts.append(_not_null_batch(tables[name], batch))
    if parts:
        failures = parts[0]
        for p in parts[1:]:
            failures = failures.unionByName(p)
    else:
        failures = spark.createDataFrame([], "rule_id bigint, failures bigint")
    report = rules.select(
        F.col("rule_id").cast("bigint").alias("rule_id"), "table_name", "column_name", "check_name", "severity"
    ).join(failures, "rule_id", "left")
    report = report.withColumn("failures", F.coalesce(F.col("failures").cast("bigint"), F.lit(0).cast("bigint")))
    report = report.withColumn("passed", F.col("failures") == 0)
    names = [f.split()[0] for f in CHECK_REPORT_DDL.split(", ")]
    return report.select(*names)


class DataCheckFailed(RuntimeError):
    """Raised after the report is written when an error-severity rule fails."""


def raise_on_error(report: DataFrame) -> None:
    """Raise :class:`DataCheckFailed` if any error-severity rule failed."""
    failed = report.where((F.col("severity") == "error") & ~F.col("passed")).select("rule_id").collect()
    if failed:
        ids = ", ".join(str(r.rule_id) for r in failed)
        raise DataCheckFailed(f"error-severity data checks failed: rules {ids}")
