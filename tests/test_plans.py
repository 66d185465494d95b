"""Physical plans keep the properties the design relies on."""

from __future__ import annotations

import os

from pluvio.plans import bronze, gold, silver
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data():
    return os.path.join(data_root(), "sf0.01")


def test_silver_limits_versions_before_the_shuffle(spark):
    plan = _plan(silver.silver_daily_weather(spark, _data()))
    # A partial WindowGroupLimit below the exchange and a final one above it.
    assert plan.count("WindowGroupLimit") >= 2
    first_limit = plan.rfind("WindowGroupLimit")
    exchange = plan.rfind("Exchange hashpartitioning(weather_date")
    assert first_limit > exchange


def test_layers_run_without_python(spark):
    for df in (
        bronze.bronze_daily_weather(spark, _data()),
        silver.silver_daily_weather(spark, _data()),
        gold.gold_weather_by_city(spark, _data()),
        gold.gold_weather_daily_state(spark, _data()),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_parse_runs_once_under_filters(spark):
    plan = _plan(silver.silver_daily_weather(spark, _data()))
    assert plan.count("from_json") == 1


def test_gold_aggregates_partially_with_one_extra_exchange(spark):
    plan = _plan(gold.gold_weather_daily_state(spark, _data()))
    assert "partial_count" in plan
    # One exchange for silver's key and one for the summary's key.
    assert plan.count("Exchange hashpartitioning") == 2
