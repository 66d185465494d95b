"""Streaming jobs over small landed files made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from pluvio import schemas as S
from pluvio.plans import incremental
from pluvio.plans.bronze import build_bronze
from pluvio.plans.ingest import read_landed_records
from pluvio.streaming import pipelines
from pluvio.streaming.responses import responses_ingest_stream, run_report
from pluvio.streaming.sources import raw_file_stream, response_stream


def _record(day: dt.date, mean: float, ingested: str) -> str:
    return json.dumps({
        "time": day.isoformat(), "temperature_2m_max": mean + 5, "temperature_2m_min": mean - 5,
        "temperature_2m_mean": mean, "precipitation_sum": 0.0, "rain_sum": 0.0, "wind_speed_10m_max": 10.0,
        "location_id": "loc_a", "city": "Alfa", "state": "SP", "country": "BR", "latitude": -23.5,
        "longitude": -46.6, "source": "weather-archive-api", "source_url": "https://example.invalid",
        "_ingested_at": ingested, "_batch_id": ingested[:19].replace("-", "").replace("T", "").replace(":", ""),
    })


def _land(root: str, run_date: str, name: str, lines: list[str]) -> None:
    folder = os.path.join(root, "raw", "daily_weather", f"dt={run_date}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _run(spark, landing, out, ckpt):
    q = (
        pipelines.late_data_daily_state(raw_file_stream(spark, landing, files_per_trigger=1), "7 days")
        .writeStream.outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", ckpt)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def test_versions_later_than_the_bound_are_dropped(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    start = dt.date(2024, 3, 1)
    _land(landing, "2024-03-22", "a.jsonl",
          [_record(start + dt.timedelta(days=i), 20.0, "2024-03-22T00:00:00Z") for i in range(20)])
    _run(spark, landing, out, ckpt)
    # A revision of the first day arrives after the watermark has passed it.
    _land(landing, "2024-04-30", "b.jsonl", [
        _record(start, 35.0, "2024-04-30T00:00:00Z"),
        _record(dt.date(2024, 4, 28), 21.0, "2024-04-30T00:00:00Z"),
    ])
    _run(spark, landing, out, ckpt)
    _land(landing, "2024-06-01", "c.jsonl", [_record(dt.date(2024, 5, 30), 22.0, "2024-06-01T00:00:00Z")])
    _run(spark, landing, out, ckpt)
    rows = spark.read.parquet(out).collect()
    days = [r.weather_date for r in rows]
    assert len(days) == len(set(days))
    first = [r for r in rows if r.weather_date == start]
    assert first and first[0].avg_temperature_celsius == 20.0


def test_gold_is_recomputed_when_a_batch_is_repeated_after_a_stop(spark, scratch):
    silver_path, gold_path = f"{scratch}/silver", f"{scratch}/gold"

    def bronze(*lines):
        rows = [("f", i, line) for i, line in enumerate(lines)]
        return build_bronze(spark.createDataFrame(rows, "file_path string, line_number bigint, line string"))

    first, second = (bronze(_record(dt.date(2024, 3, d), 20.0 * d, "2024-03-22T00:00:00Z")) for d in (1, 2))
    won, _ = incremental.merge_into_silver(spark, silver_path, first)
    incremental.refresh_gold_city(spark, gold_path, incremental.read_silver_store(spark, silver_path), won)
    incremental.merge_into_silver(spark, silver_path, second)  # stopped before gold was refreshed
    won, _ = incremental.merge_into_silver(spark, silver_path, second)
    incremental.refresh_gold_city(spark, gold_path, incremental.read_silver_store(spark, silver_path), won)
    rows = incremental.read_gold_city_store(spark, gold_path).collect()
    assert [(r["total_days"], r["avg_temperature_celsius"]) for r in rows] == [(2, 30.0)]


def test_small_files_share_a_micro_batch(spark, scratch):
    for i in range(20):
        _land(f"{scratch}/landing", "2024-03-22", f"{i}.jsonl", [_record(dt.date(2024, 3, 1 + i), 20.0, "2024-03-22T00:00:00Z")])
    out = [f"{scratch}/{name}" for name in ("bronze", "quarantine", "checkpoint")]
    pipelines.raw_to_bronze(raw_file_stream(spark, f"{scratch}/landing"), *out).awaitTermination()
    batches = spark.read.parquet(out[0]).groupBy(pipelines.BATCH_COLUMN).count().collect()
    assert [r["count"] for r in batches] == [20]


def test_small_files_of_responses_share_a_micro_batch(spark, scratch):
    spark.range(8).repartition(8).write.parquet(f"{scratch}/incoming")
    sizes = []
    stream = response_stream(spark, f"{scratch}/incoming", "id long").writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    stream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [8]


def test_late_responses_correct_a_landed_run(spark, scratch):
    # Made-up responses: two valid ones of run a, then a third, then a broken one.
    good = json.dumps({"daily": {"time": ["2026-01-01"], **{m: [1.0] for m in S.MEASURES}}})
    at = dt.datetime(2026, 1, 3)
    schema = "response_id bigint, run_id string, batch_id string, requested_at timestamp, location_id string, city string, state string, country string, latitude double, longitude double, request_url string, status_code int, body string"
    landed = []
    for i, (runs, status) in enumerate([("aab", 200), ("a", 200), ("a", 500)]):
        rows = [(10 * i + j, run, "20260103000000", at, "l", "c", "s", "BR", 1.0, 1.0, "u", status, good) for j, run in enumerate(runs)]
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        responses_ingest_stream(spark, f"{scratch}/incoming", df.schema, f"{scratch}/state", f"{scratch}/landing", f"{scratch}/checkpoint").awaitTermination()
        landed.append(read_landed_records(spark, f"{scratch}/landing").count())
    assert landed == [3, 4, 1]
    assert {r["run_id"]: (r["responses"], r["succeeded"]) for r in run_report(spark, f"{scratch}/state").collect()} == {"a": (4, False), "b": (1, True)}
