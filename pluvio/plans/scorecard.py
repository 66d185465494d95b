"""A data-quality scorecard per monitored location.

It brings together what the other audits report separately: how many
versions a location's days received, how many days were revised, how many
kept days miss a measure or break a plausibility rule, and how often its
archive-API requests failed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio import schemas as S
from pluvio.functions.numeric import is_missing
from pluvio.plans.analytics import violation_list
from pluvio.plans.bronze import build_bronze
from pluvio.plans.ingest import FAILED_OUTCOMES, validate_responses
from pluvio.plans.lineage import _differs, version_order_struct
from pluvio.sources import tables

_METRICS = [
    "silver_days",
    "versions",
    "revised_days",
    "incomplete_days",
    "implausible_days",
    "responses",
    "failed_responses",
]


def scorecard(bronze: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per location_id found in the observations or the responses.

    Bronze is reduced per (weather_date, location_id) in one aggregation that
    counts versions, flags revisions and picks the version silver keeps with
    ``max_by`` over silver's order; a second aggregation sums per location.
    Response outcomes are counted per location, and the two sources are
    stacked as (location_id, metric, value) and folded by one aggregation, so
    no join is needed.  ``clean_share`` is the share of kept days with every
    measure known and no plausibility rule broken.
    """
    keyed = bronze.where(F.col("weather_date").isNotNull() & F.col("location_id").isNotNull())
    fields = [c for c in S.SILVER_COLUMNS if c != "precipitation_class"]
    per_key = keyed.groupBy(*S.SILVER_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        reduce(lambda a, b: a | b, [_differs(m) for m in S.MEASURES]).alias("revised"),
        F.max_by(F.struct(*[F.col(c) for c in fields]), version_order_struct()).alias("w"),
    )
    kept = per_key.select("versions", "revised", "w.*")
    incomplete = reduce(lambda a, b: a | b, [is_missing(m) for m in S.MEASURES])
    broken = F.size(violation_list()) > 0
    per_location = kept.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("silver_days"),
        F.sum("versions").alias("versions"),
        F.count_if("revised").alias("revised_days"),
        F.count_if(incomplete).alias("incomplete_days"),
        F.count_if(broken).alias("implausible_days"),
        F.count_if(incomplete | broken).alias("issue_days"),
    )
    obs = per_location.select(
        "location_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                    for m in ["silver_days", "versions", "revised_days", "incomplete_days", "implausible_days", "issue_days"]
                ]
            )
        ).alias("mv"),
    )
    outcomes = validate_responses(responses).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("outcome").isin(*FAILED_OUTCOMES)).alias("failed_responses"),
    )
    api = outcomes.select(
        "location_id",
        F.explode(
            F.array(
                F.struct(F.lit("responses").alias("metric"), F.col("responses").cast("bigint").alias("value")),
                F.struct(F.lit("failed_responses").alias("metric"), F.col("failed_responses").cast("bigint").alias("value")),
            )
        ).alias("mv"),
    )
    stacked = obs.unionByName(api).select("location_id", "mv.metric", "mv.value")
    folded = stacked.groupBy("location_id").agg(
        *[
            F.coalesce(F.max(F.when(F.col("metric") == m, F.col("value"))), F.lit(0).cast("bigint")).alias(m)
            for m in _METRICS + ["issue_days"]
        ]
    )
    clean = F.when(
        F.col("silver_days") > 0, (F.col("silver_days") - F.col("issue_days")) / F.col("silver_days")
    )
    failure = F.when(F.col("responses") > 0, F.col("failed_responses") / F.col("responses"))
    return folded.select(
        "location_id", *_METRICS, clean.alias("clean_share"), failure.alias("failure_rate")
    )


def location_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality scorecard of every monitored location."""
    return scorecard(build_bronze(tables.raw_lines(spark, data_dir)), tables.responses(spark, data_dir))


def _scorecard_sql() -> str:
    from pluvio.plans.analytics import MEASURE_PLAUSIBILITY_SQL
    from pluvio.plans.ingest import RESPONSE_OUTCOMES_CTE
    from pluvio.plans.lineage import VERSION_HISTORY_SQL
    from pluvio.plans.silver import SILVER_DAILY_WEATHER_SQL

    incomplete = " OR ".join(f"{m} IS NULL OR isnan({m})" for m in S.MEASURES)
    return f"""
WITH {RESPONSE_OUTCOMES_CTE},
s AS ({SILVER_DAILY_WEATHER_SQL}),
vh AS ({VERSION_HISTORY_SQL}),
bad AS ({MEASURE_PLAUSIBILITY_SQL}),
per_day AS (
  SELECT s.location_id, vh.versions, vh.revised, ({incomplete}) AS incomplete, bad.location_id IS NOT NULL AS implausible
  FROM s JOIN vh USING (weather_date, location_id) LEFT JOIN bad USING (weather_date, location_id)
),
obs AS (
  SELECT location_id, count(*) AS silver_days, sum(versions) AS versions, count(*) FILTER (WHERE revised) AS revised_days,
    count(*) FILTER (WHERE incomplete) AS incomplete_days, count(*) FILTER (WHERE implausible) AS implausible_days,
    count(*) FILTER (WHERE incomplete OR implausible) AS issue_days
  FROM per_day GROUP BY location_id
),
api AS (
  SELECT location_id, count(*) AS responses,
    count(*) FILTER (WHERE outcome IN ('http_error', 'not_json', 'ragged')) AS failed_responses
  FROM judged GROUP BY location_id
)
SELECT location_id,
  CAST(coalesce(silver_days, 0) AS BIGINT) AS silver_days, CAST(coalesce(versions, 0) AS BIGINT) AS versions,
  CAST(coalesce(revised_days, 0) AS BIGINT) AS revised_days, CAST(coalesce(incomplete_days, 0) AS BIGINT) AS incomplete_days,
  CAST(coalesce(implausible_days, 0) AS BIGINT) AS implausible_days, CAST(coalesce(responses, 0) AS BIGINT) AS responses,
  CAST(coalesce(failed_responses, 0) AS BIGINT) AS failed_responses,
  CASE WHEN silver_days > 0 THEN (silver_days - issue_days) / silver_days END AS clean_share,
  CASE WHEN responses > 0 THEN failed_responses / responses END AS failure_rate
FROM obs FULL OUTER JOIN api USING (location_id)
"""


LOCATION_QUALITY_SCORECARD_SQL = _scorecard_sql()
