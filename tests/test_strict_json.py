"""Lines and response bodies count only if they are exactly one JSON object."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.rawjson import json_token, token_kind, value_kind
from pluvio.functions.timefmt import iso_day
from pluvio.plans import bronze, ingest, publish

GOOD = {"time": "2024-05-01", "temperature_2m_max": 20.5, "location_id": "a"}


@pytest.mark.parametrize(
    "line, reason",
    [
        (json.dumps(GOOD), None),
        (f"  {json.dumps(GOOD)}\t\r", None),
        ("{}", None),
        (json.dumps(GOOD) * 2, "not_json"),
        (f"{json.dumps(GOOD)},{json.dumps(GOOD)}", "not_json"),
        ("{}],[{}", "not_json"),
        (json.dumps(GOOD) + " x}", "not_json"),
        (json.dumps(GOOD)[:-5], "not_json"),
        ("{'time': '2024-05-01'}", "not_json"),
        ("null", "not_json"),
        ("[1]", "not_json"),
        ("", "not_json"),
        (json.dumps(GOOD | {"time": "2024-05-01\n"}), "bad_date"),
        (json.dumps(GOOD | {"rain_sum": "12\n"}), "bad_number"),
        (json.dumps(GOOD | {"rain_sum": "12.5"}), None),
    ],
)
def test_lines(spark, line, reason):
    raw = spark.createDataFrame([("f", 1, line)], "file_path string, line_number long, line string")
    assert bronze.parse_raw_lines(raw).first()["reason"] == reason


def test_nested_keys_are_not_top_level(spark):
    lines = ['{"x": {"time": 1, "y": [{"time": 2}]}, "time": "a"}', '{"x": {"time": 1}}', '{"time": null}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(token_kind(json_token("line", "time"))).collect()] == ["text", "absent", "null"]
    assert df.select(iso_day(F.lit("2024-05-01\n"))).first()[0] is None


def test_kinds_of_values_come_from_the_top_level_at_any_depth(spark):
    deep = '{"x": ' * 8 + '{"time": 1}' + "}" * 8
    values = {"1": "number", "-1.5e3": "number", '"1"': "text", "null": "null", "NaN": "nan", "true": "other", "[1]": "other", '{"time": 1}': "other"}
    lines = {deep: "absent", '{"time": 1, "time": 2}': "number"} | {f'{{"time": {v}, "y": "time"}}': kind for v, kind in values.items()}
    lines |= {f'{deep[:-1]}, "time": {v}}}': kind for v, kind in values.items() if v != "NaN"}
    df = spark.createDataFrame([(line,) for line in lines], "line string").withColumn("parsed", F.try_parse_json("line"))
    assert {r[0]: r[1] for r in df.select("line", value_kind(F.col("line"), F.col("parsed"), "time")).collect()} == lines


def test_bodies(spark):
    daily = {"time": ["2024-05-01"]} | {m: [1.5] for m in S.MEASURES}
    bodies = {
        json.dumps({"latitude": 1, "longitude": 2, "daily": daily}) + "\n": ("ok", 1),
        json.dumps({"daily": daily | {"rain_sum": "none"}}): ("missing_variable", 1),
        json.dumps({"daily": [1, 2]}): ("empty", 0),
        json.dumps({"daily": daily | {"rain_sum": [1, None]}}): ("ragged", 1),
        json.dumps({"daily": daily})[:-3]: ("not_json", None),
        "<html>": ("not_json", None),
    }
    now = dt.datetime(2024, 5, 3)
    rows = [(i, "r", "b", now, "l", "c", "s", "BR", 1.0, 2.0, "u", 200, "t", body) for i, body in enumerate(bodies)]
    ddl = (
        "response_id long, run_id string, batch_id string, requested_at timestamp, location_id string, city string, state string, "
        "country string, latitude double, longitude double, request_url string, status_code int, content_type string, body string"
    )
    found = ingest.validate_responses(spark.createDataFrame(rows, ddl)).orderBy("response_id").collect()
    assert [(r["outcome"], r["days"]) for r in found] == list(bodies.values())


def test_published_countries_read_back_exactly(spark, sf01, scratch):
    rows = [(dt.date(2024, 5, 1 + i), "s", c) for i, c in enumerate([None, "", "01", "BR"])]
    keys = spark.createDataFrame(rows, "weather_date date, state string, country string")
    template = publish.gold_weather_daily_state(spark, sf01).limit(1).drop(*keys.columns)
    gold = keys.crossJoin(template).select(*S.GOLD_STATE_COLUMNS)
    first = publish.publish_partitions(gold, f"{scratch}/out")
    assert {r["country"] for r in first.collect()} == {None, "", "01", "BR"}
    again = publish.publish_partitions(gold.where("country = 'BR'"), f"{scratch}/out")
    assert again.count() == 1
    back = publish.read_published(spark, f"{scratch}/out")
    assert back.exceptAll(gold).count() == 0 and back.count() == 4
