"""Column names and schemas of the raw record and of every built table."""

from __future__ import annotations

from pyspark.sql import types as T

# The six daily measures, in the order a raw record carries them.
MEASURES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "wind_speed_10m_max",
]

LOCATION_FIELDS = ["location_id", "city", "state", "country", "latitude", "longitude"]

# The 17 keys of a landed raw record, in landing order.
RAW_KEYS = (
    ["time"]
    + MEASURES
    + LOCATION_FIELDS
    + ["source", "source_url", "_ingested_at", "_batch_id"]
)

# Keys whose value must be a number (or a quoted decimal) in a raw record.
NUMERIC_KEYS = MEASURES + ["latitude", "longitude"]

# Tag identifying records fetched from the archive API.
ARCHIVE_SOURCE = "weather-archive-api"

# Precipitation intensity labels, driest first.
PRECIPITATION_CLASSES = ["dry", "light_rain", "moderate_rain", "heavy_rain"]

RAW_LINE_SCHEMA = "file_path string, line_number bigint, line string"

RAW_RECORD_DDL = (
    "time string, temperature_2m_max double, temperature_2m_min double, "
    "temperature_2m_mean double, precipitation_sum double, rain_sum double, "
    "wind_speed_10m_max double, location_id string, city string, state string, "
    "country string, latitude double, longitude double, source string, "
    "source_url string, _ingested_at string, _batch_id string"
)

BRONZE_COLUMNS = (
    ["weather_date", "location_id", "city", "state", "country", "latitude", "longitude"]
    + MEASURES
    + ["source", "source_url", "ingested_at", "batch_id"]
)

BRONZE_DDL = (
    "weather_date date, location_id string, city string, state string, country string, "
    "latitude double, longitude double, temperature_2m_max double, temperature_2m_min double, "
    "temperature_2m_mean double, precipitation_sum double, rain_sum double, "
    "wind_speed_10m_max double, source string, source_url string, "
    "ingested_at timestamp_ntz, batch_id string"
)

SILVER_COLUMNS = (
    ["weather_date", "location_id", "city", "state", "country", "latitude", "longitude"]
    + MEASURES
    + ["precipitation_class", "ingested_at", "batch_id"]
)

SILVER_KEY = ["weather_date", "location_id"]

GOLD_CITY_KEY = ["location_id", "city", "state", "country"]
GOLD_CITY_COLUMNS = GOLD_CITY_KEY + [
    "first_weather_date",
    "last_weather_date",
    "total_days",
    "avg_temperature_celsius",
    "max_temperature_celsius",
    "min_temperature_celsius",
    "total_precipitation_mm",
    "avg_max_wind_speed_kmh",
    "dry_days",
    "heavy_rain_days",
]

GOLD_STATE_KEY = ["weather_date", "state", "country"]
GOLD_STATE_COLUMNS = GOLD_STATE_KEY + [
    "monitored_locations",
    "avg_temperature_celsius",
    "total_precipitation_mm",
    "max_wind_speed_kmh",
    "dry_locations",
    "rainy_locations",
]

QUARANTINE_COLUMNS = ["file_path", "line_number", "line", "reason"]

CHECK_REPORT_DDL = (
    "rule_id bigint, table_name string, column_name string, check_name string, "
    "severity string, failures bigint, passed boolean"
)

# Table names as the declared data checks refer to them.
BRONZE_TABLE = "bronze_daily_weather"
SILVER_TABLE = "silver_daily_weather"
GOLD_CITY_TABLE = "gold_weather_by_city"
GOLD_STATE_TABLE = "gold_weather_daily_state"


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a Spark DDL column list into a StructType."""
    return T._parse_datatype_string(ddl)
