"""The scorecard agrees with the separate audits it summarises."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from pluvio.plans import analytics, ingest, lineage, scorecard, silver
from tests.conftest import data_root


def test_scorecard_matches_audits(spark):
    d = os.path.join(data_root(), "sf0.1")
    card = {r.location_id: r for r in scorecard.location_quality_scorecard(spark, d).collect()}
    sil = silver.silver_daily_weather(spark, d)
    days = Counter(r.location_id for r in sil.select("location_id").collect())
    vh = lineage.version_history(spark, d).groupBy("location_id").agg(
        F.sum("versions").alias("v"), F.count_if("revised").alias("r")
    )
    bad = Counter(r.location_id for r in analytics.measure_plausibility(spark, d).collect())
    rates = {r.location_id: r for r in ingest.location_failure_rate(spark, d).collect()}
    for r in vh.collect():
        c = card[r.location_id]
        assert (c.silver_days, c.versions, c.revised_days) == (days[r.location_id], r.v, r.r)
        assert c.implausible_days == bad.get(r.location_id, 0)
    for loc, rate in rates.items():
        assert (card[loc].responses, card[loc].failed_responses) == (rate.responses, rate.failed)
