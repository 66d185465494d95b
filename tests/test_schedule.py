"""The daily schedule reports what plain Python counts, and ends where a full rebuild does."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pluvio import schemas as S
from pluvio.plans import fetching, ingest, run_states, schedule
from pluvio.plans.bronze import build_bronze
from pluvio.plans.gold import gold_by_city_from_silver, gold_daily_state_from_silver
from pluvio.plans.layers import Layers
from pluvio.plans.silver import silver_from_bronze
from pluvio.sources import http, tables


def _failures(rule, table):
    values = [row[rule["column_name"]] for row in table]
    if rule["check_name"] == "not_null":
        return sum(v is None for v in values)
    counts = Counter(v for v in values if v is not None)
    if rule["check_name"] == "unique":
        return sum(n > 1 for n in counts.values())
    return sum(str(v) not in rule["accepted_values"] for v in counts)


def _expected(bronze_by_run, runs, rules):
    """(new_days, replaced_days, failed rules) after each of ``runs``."""

    def order(row):
        return tuple((row[c] is not None, row[c]) if row[c] is not None else (False,) for c in ("ingested_at", "batch_id", "city"))

    silver, bronze, out = {}, [], {}
    for run in runs:
        before = dict(silver)
        for row in bronze_by_run[run]:
            bronze.append(row)
            key = row["weather_date"], row["location_id"]
            if None not in key and (key not in silver or order(row) > order(silver[key])):
                silver[key] = row
        built = {
            S.BRONZE_TABLE: bronze,
            S.SILVER_TABLE: [r | {"precipitation_class": "dry"} for r in silver.values()],
            S.GOLD_CITY_TABLE: [dict(zip(S.GOLD_CITY_KEY, k)) for k in {tuple(r[c] for c in S.GOLD_CITY_KEY) for r in silver.values()}],
            S.GOLD_STATE_TABLE: [dict(zip(S.GOLD_STATE_KEY, k)) for k in {tuple(r[c] for c in S.GOLD_STATE_KEY) for r in silver.values()}],
        }
        replaced = sum(silver[k] is not before[k] for k in before)
        out[run] = len(silver) - len(before), replaced, sorted(r["rule_id"] for r in rules if _failures(r, built[r["table_name"]]))
    return out


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_schedule_matches_plain_python_and_a_full_rebuild(spark, sf001, scratch):
    log = schedule.scheduled_daily_runs(spark, sf001, f"{scratch}/s").collect()
    requests = tables.read_source(spark, sf001, "weather_fetch_requests")
    transport = fetching.recorded_transport(tables.read_source(spark, sf001, "weather_fetch_attempts"))
    report = {r["run_id"]: r for r in fetching.ingest_live(requests, transport, f"{scratch}/all", f"{scratch}/landing").collect()}
    assert {r["run_id"] for r in log} == set(report) and len(log) == len(report)

    landed = ingest.read_landed(spark, f"{scratch}/landing")
    by_run = defaultdict(list)
    for run in (r["run_id"] for r in log if r["status"] != schedule.FETCH_FAILED):
        by_run[run] = [r.asDict() for r in build_bronze(landed.where(landed.file_path.startswith(f"run_id={run}/"))).collect()]
    order = [r["run_id"] for r in sorted(log, key=lambda r: (r["run_at"], r["run_id"])) if r["run_id"] in by_run]
    rules = [r.asDict() for r in tables.quality_rules(spark, sf001).collect()]
    expected = _expected(by_run, order, rules)
    errors = {r["rule_id"] for r in rules if r["severity"] == "error"}
    for row in log:
        assert row["records"] == report[row["run_id"]]["records"]
        if not report[row["run_id"]]["succeeded"]:
            assert tuple(row)[2:] == (schedule.FETCH_FAILED, 0, 0, 0, None)
            continue
        assert (row["new_days"], row["replaced_days"], row["failed_rules"]) == expected[row["run_id"]]
        assert row["status"] == (schedule.CHECKS_FAILED if errors & set(row["failed_rules"]) else schedule.SUCCEEDED)

    built = Layers(f"{scratch}/s/warehouse").read(spark)
    bronze = build_bronze(landed)
    silver = silver_from_bronze(bronze)
    _same(built[S.BRONZE_TABLE].select(*S.BRONZE_COLUMNS), bronze.select(*S.BRONZE_COLUMNS))
    _same(built[S.SILVER_TABLE].select(*S.SILVER_COLUMNS), silver)
    _same(built[S.GOLD_CITY_TABLE].select(*S.GOLD_CITY_KEY, "total_days"), gold_by_city_from_silver(silver).select(*S.GOLD_CITY_KEY, "total_days"))
    counts = [*S.GOLD_STATE_KEY, "monitored_locations"]
    _same(built[S.GOLD_STATE_TABLE].select(*counts), gold_daily_state_from_silver(silver).select(*counts))
    assert sum(r["new_days"] for r in log) == silver.count()


def test_a_stopped_schedule_goes_on_where_it_stopped(spark, sf001, scratch, monkeypatch):
    whole = schedule.scheduled_daily_runs(spark, sf001, f"{scratch}/whole")
    started, write_state = [], schedule.incremental.write_state_store

    def stop_at_the_second(state, path):
        started.append(path)
        if len(started) == 2:
            raise OSError("the disk is gone")
        write_state(state, path)

    monkeypatch.setattr(schedule.incremental, "write_state_store", stop_at_the_second)
    with pytest.raises(OSError):
        schedule.scheduled_daily_runs(spark, sf001, f"{scratch}/stopped")
    _same(schedule.scheduled_daily_runs(spark, sf001, f"{scratch}/stopped"), whole)


def test_due_runs_share_their_steps_and_end_as_if_taken_one_after_another(spark, sf001, scratch):
    requests = tables.read_source(spark, sf001, "weather_fetch_requests")
    rules = tables.quality_rules(spark, sf001)
    answer, rounds = fetching.recorded_transport(tables.read_source(spark, sf001, "weather_fetch_attempts")), []

    def transport(asked):
        rounds.append(asked)
        return answer(asked)

    whole = schedule.run_schedule(requests, transport, rules, f"{scratch}/whole").select(*schedule.LOG_COLUMNS)
    runs = schedule.runs_in_order(requests)
    assert len(rounds) <= http.ATTEMPTS < len(runs)

    early = requests.where(requests.run_id.isin([r["run_id"] for r in runs[:5]]))
    assert schedule.run_schedule(early, transport, rules, f"{scratch}/parts").count() == 5
    _same(schedule.run_schedule(requests, transport, rules, f"{scratch}/parts").select(*schedule.LOG_COLUMNS), whole)

    layers = Layers(f"{scratch}/whole/warehouse")
    states = f"{layers.root}/states/batch-000001"
    silver = silver_from_bronze(tables.read_table(spark, layers.bronze).where("run_number <= 5"))
    _same(run_states.after_run(tables.read_table(spark, f"{states}/silver"), 5).select(*S.SILVER_COLUMNS), silver)
    for name, build, stored in (("gold_city", gold_by_city_from_silver, S.GOLD_CITY_COLUMNS), ("gold_state", gold_daily_state_from_silver, S.GOLD_STATE_COLUMNS)):
        exact = [c for c in stored if not c.startswith(("avg_", "total_precipitation"))]
        _same(run_states.after_run(tables.read_table(spark, f"{states}/{name}"), 5).select(*exact), build(silver).select(*exact))
