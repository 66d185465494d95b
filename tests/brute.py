"""Brute-force, row-by-row Python versions of the layer rules, for tests.

They restate the bronze, silver and gold rules with plain Python over
collected rows, independently of the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "wind_speed_10m_max",
]
NUMERIC = MEASURES + ["latitude", "longitude"]
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
INSTANT = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)")


def _instant(text: str):
    if not INSTANT.fullmatch(text):
        return None
    s = text.replace("Z", "+00:00")
    m = re.match(r"(.*?)(\.\d+)?([+-]\d{2}):?(\d{2})?$", s)
    base, frac, hh, mm = m.group(1), m.group(2) or "", m.group(3), m.group(4) or "00"
    frac = (frac + "000000")[:7] if frac else ""
    try:
        local = dt.datetime.fromisoformat(base + frac)
    except ValueError:
        return None
    sign = -1 if hh.startswith("-") else 1
    offset = dt.timedelta(hours=int(hh[1:]), minutes=int(mm)) * sign
    return local - offset


def parse_line(line: str):
    """(reason, record) for one raw line; record is a dict of bronze values."""
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    t = obj.get("time")
    day = None
    if t is not None:
        if not (isinstance(t, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", t)):
            return "bad_date", None
        try:
            day = dt.date.fromisoformat(t)
        except ValueError:
            return "bad_date", None
    nums = {}
    for k in NUMERIC:
        v = obj.get(k)
        if v is None:
            nums[k] = None
        elif isinstance(v, bool) or isinstance(v, (dict, list)):
            return "bad_number", None
        elif isinstance(v, str):
            if not DECIMAL.fullmatch(v):
                return "bad_number", None
            nums[k] = float(v)
        else:
            nums[k] = float(v)
    ia = obj.get("_ingested_at")
    ts = None
    if ia is not None:
        ts = _instant(ia) if isinstance(ia, str) else None
        if ts is None:
            return "bad_timestamp", None
    rec = {
        "weather_date": day,
        "location_id": _text(obj.get("location_id")),
        "city": _text(obj.get("city")),
        "state": _text(obj.get("state")),
        "country": _text(obj.get("country")),
        **nums,
        "source": _text(obj.get("source")),
        "source_url": _text(obj.get("source_url")),
        "ingested_at": ts,
        "batch_id": _text(obj.get("_batch_id")),
    }
    return None, rec


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def bronze(lines):
    rows, rejected = [], []
    for fp, ln, line in lines:
        reason, rec = parse_line(line)
        if reason:
            rejected.append((fp, ln, reason))
        else:
            rows.append(rec)
    return rows, rejected


def _rank_key(r):
    return (
        (r["ingested_at"] is not None, r["ingested_at"] or dt.datetime.min),
        (r["batch_id"] is not None, r["batch_id"] or ""),
        (r["city"] is not None, r["city"] or ""),
    )


def classify(p):
    if p is None or (isinstance(p, float) and math.isnan(p)):
        return "heavy_rain"
    if p == 0:
        return "dry"
    if p < 5:
        return "light_rain"
    if p < 20:
        return "moderate_rain"
    return "heavy_rain"


def silver(bronze_rows):
    groups = defaultdict(list)
    for r in bronze_rows:
        if r["weather_date"] is None or r["location_id"] is None:
            continue
        groups[(r["weather_date"], r["location_id"])].append(r)
    out = {}
    for key, rs in groups.items():
        best = max(rs, key=_rank_key)
        row = dict(best)
        row["precipitation_class"] = classify(best["precipitation_sum"])
        out[key] = row
    return out


def _agg(values, how):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        if how == "min":
            finite = [v for v in vals if not math.isnan(v)]
            return min(finite) if finite else float("nan")
        return float("nan")
    if how == "avg":
        return sum(vals) / len(vals)
    if how == "sum":
        return sum(vals)
    return max(vals) if how == "max" else min(vals)


def round2(x):
    """x*100 in double, its exact binary value rounded half away from zero, /100."""
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    y = Decimal(x * 100.0).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(y) / 100.0


def gold_by_city(silver_rows):
    groups = defaultdict(list)
    for r in silver_rows:
        groups[(r["location_id"], r["city"], r["state"], r["country"])].append(r)
    out = {}
    for k, rs in groups.items():
        out[k] = {
            "first_weather_date": min(r["weather_date"] for r in rs),
            "last_weather_date": max(r["weather_date"] for r in rs),
            "total_days": len(rs),
            "avg_temperature_celsius": round2(_agg([r["temperature_2m_mean"] for r in rs], "avg")),
            "max_temperature_celsius": round2(_agg([r["temperature_2m_max"] for r in rs], "max")),
            "min_temperature_celsius": round2(_agg([r["temperature_2m_min"] for r in rs], "min")),
            "total_precipitation_mm": round2(_agg([r["precipitation_sum"] for r in rs], "sum")),
            "avg_max_wind_speed_kmh": round2(_agg([r["wind_speed_10m_max"] for r in rs], "avg")),
            "dry_days": sum(r["precipitation_class"] == "dry" for r in rs),
            "heavy_rain_days": sum(r["precipitation_class"] == "heavy_rain" for r in rs),
        }
    return out


def gold_daily_state(silver_rows):
    groups = defaultdict(list)
    for r in silver_rows:
        groups[(r["weather_date"], r["state"], r["country"])].append(r)
    out = {}
    for k, rs in groups.items():
        out[k] = {
            "monitored_locations": len({r["location_id"] for r in rs}),
            "avg_temperature_celsius": round2(_agg([r["temperature_2m_mean"] for r in rs], "avg")),
            "total_precipitation_mm": round2(_agg([r["precipitation_sum"] for r in rs], "sum")),
            "max_wind_speed_kmh": round2(_agg([r["wind_speed_10m_max"] for r in rs], "max")),
            "dry_locations": sum(r["precipitation_class"] == "dry" for r in rs),
            "rainy_locations": sum(r["precipitation_class"] in ("moderate_rain", "heavy_rain") for r in rs),
        }
    return out


def same(a, b, tol=0.0):
    """Equality with NaN equal to NaN and an optional absolute tolerance."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol
    return a == b
