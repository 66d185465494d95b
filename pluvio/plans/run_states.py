"""The layer tables as they stood after each of many runs, and the data checks that failed then.

The runs of a batch are numbered from 1; 0 stands for all runs before it.  A row
of a table is kept with the runs [from_run, to_run) in which the table held it,
``to_run`` NULL if it still does.  So many runs are brought in together, at the
cost of their own records and not of one rebuild each, and the state after any
of them can be read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.weather import precipitation_class
from pluvio.plans.history import block_sums, covering_blocks, holding_blocks
from pluvio.plans.restatements import stays_in_silver
from pluvio.plans.silver import TIE_BREAK_COLUMNS, VERSION_ORDER_COLUMNS


def after_run(periods: DataFrame, number: int) -> DataFrame:
    """The table's rows after run ``number``."""
    return periods.where((F.col("from_run") <= number) & (F.col("to_run").isNull() | (F.col("to_run") > number))).drop("from_run", "to_run")


def silver_periods(versions: DataFrame) -> DataFrame:
    """Silver rows by run, with ``change``: 'new' or 'replaced' if a run brought the key or outranked its row.

    ``versions`` has bronze columns and run_number.  Among versions that
    silver's order can't tell apart the remaining columns decide which row is
    kept, as in a rebuild; that replaces nothing.
    """
    stays = stays_in_silver(versions, "run_number", [*VERSION_ORDER_COLUMNS, *TIE_BREAK_COLUMNS])
    rank = F.struct(*VERSION_ORDER_COLUMNS)
    before = F.lag(rank).over(Window.partitionBy(*S.SILVER_KEY).orderBy("from_run"))
    change = F.when(before.isNull(), "new").when(rank > before, "replaced")
    stays = stays.withColumn("precipitation_class", precipitation_class("precipitation_sum"))
    return stays.withColumn("change", F.when(F.col("from_run") > 0, change)).select(*S.SILVER_COLUMNS, "from_run", "to_run", "change")


def summary_periods(silver: DataFrame, keys: Sequence[str], metrics: Sequence[Column], runs: int) -> DataFrame:
    """Rows of a gold table by run, from those of ``silver``: a new one whenever a run changes a group.

    ``metrics`` are built from :func:`~pluvio.plans.history.block_sums`, so a
    change costs a few blocks of runs, however many rows the group has.
    """
    named = silver.withColumn("group", F.to_json(F.struct(*keys)))
    end = F.coalesce("to_run", F.lit(runs + 1))
    partial = named.select("*", F.inline(covering_blocks(F.col("from_run"), end, runs + 1))).groupBy("group", "level", "block").agg(*block_sums())
    changes = named.select("group", *keys, F.explode(F.array("from_run", "to_run")).alias("at")).where("at is not null").distinct()
    changes = changes.withColumn("until", F.lead("at").over(Window.partitionBy("group").orderBy("at")))
    held = changes.select("*", F.inline(holding_blocks(F.col("at"), runs + 1))).join(partial, ["group", "level", "block"])
    states = held.groupBy("group", *keys, "at", "until").agg(*metrics)
    return states.drop("group").withColumnsRenamed({"at": "from_run", "until": "to_run"})


def _moves() -> Column:
    """A row's arrival and its end, as (at, change)."""
    return F.inline(
        F.array(
            F.struct(F.col("from_run").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("to_run").alias("at"), F.lit(-1).alias("change")),
        )
    )


def _faulty_rows(periods: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """(rule_id, at, change): rows that break not_null and accepted_values rules, as they come and go."""
    broken = []
    for rule in rules:
        value = F.col(rule["column_name"])
        text = value.cast("string")
        fault = value.isNull() if rule["check_name"] == "not_null" else text.isNotNull() & ~text.isin(*(rule["accepted_values"] or []))
        broken.append(F.when(fault, F.lit(rule["rule_id"]).cast("long")))
    found = periods.select(F.explode(F.array_compact(F.array(*broken))).alias("rule_id"), "from_run", "to_run")
    return found.select("rule_id", _moves())


def _repeated_values(periods: DataFrame, rule: Row) -> DataFrame:
    """(rule_id, at, change): values that begin and cease to occur more than once."""
    moves = periods.select(F.col(rule["column_name"]).alias("value"), "from_run", "to_run").where("value is not null").select("value", _moves())
    counts = moves.where("at is not null").groupBy("value", "at").agg(F.sum("change").alias("change"))
    series = Window.partitionBy("value").orderBy("at")
    repeated = counts.withColumn("repeated", (F.sum("change").over(series) > 1).cast("int"))
    change = F.col("repeated") - F.coalesce(F.lag("repeated").over(series), F.lit(0))
    return repeated.select(F.lit(rule["rule_id"]).cast("long").alias("rule_id"), "at", change.alias("change"))


def failed_rules(periods: Mapping[str, DataFrame], rules: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_number, failed_rules) of every run in ``runs`` (run_number) after which a data check fails."""
    declared = rules.select("rule_id", "table_name", "column_name", "check_name", "accepted_values").collect()
    numbers = rules.select(F.col("rule_id").cast("long").alias("rule_id")).crossJoin(runs.select(F.col("run_number").alias("at")))
    moves = numbers.withColumn("change", F.lit(0))
    for name, table in periods.items():
        own = [r for r in declared if r["table_name"] == name]
        by_row = [r for r in own if r["check_name"] != "unique"]
        if by_row:
            moves = moves.unionByName(_faulty_rows(table, by_row))
        for rule in own:
            if rule["check_name"] == "unique":
                moves = moves.unionByName(_repeated_values(table, rule))
    changes = moves.where("at is not null").groupBy("rule_id", "at").agg(F.sum("change").alias("change"))
    faults = changes.withColumn("faults", F.sum("change").over(Window.partitionBy("rule_id").orderBy("at")))
    failing = faults.where("faults > 0 and at > 0").groupBy(F.col("at").alias("run_number"))
    return failing.agg(F.sort_array(F.collect_list("rule_id")).alias("failed_rules"))
