"""The full refresh lands, archives, builds and checks, and replays cleanly."""

from __future__ import annotations

import os

from pluvio import schemas as S
from pluvio.plans import refresh
from pluvio.sources import tables
from tests.conftest import data_root


def _rows(rows):
    """Rows as sortable tuples with NaN replaced by a marker (NaN != NaN in Python)."""
    return sorted(
        (tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr
    )


def test_refresh_twice_gives_the_same_tables(spark, scratch):
    data = os.path.join(data_root(), "sf0.1")
    kwargs = dict(
        warehouse=os.path.join(scratch, "warehouse"),
        landing_root=os.path.join(scratch, "landing"),
        archive_root=os.path.join(scratch, "archive"),
        archive_prefix="raw-archive",
        fail_on_error=False,
    )
    inputs = (tables.responses(spark, data), tables.raw_lines(spark, data), tables.quality_rules(spark, data))
    first = refresh.refresh(spark, *inputs, **kwargs)
    report1 = first.checks.collect()
    silver1 = tables.read_table(spark, first.layers.silver).collect()
    gold1 = tables.read_table(spark, first.layers.gold_city).collect()
    assert len(report1) == 13
    # Landed records are built into the tables together with the landed lines.
    raw_count = tables.raw_lines(spark, data).count()
    landed = first.ingestion.where("succeeded").agg({"records": "sum"}).first()[0]
    bronze_rows = tables.read_table(spark, first.layers.bronze).count()
    quarantined = tables.read_table(spark, first.layers.quarantine).count()
    assert bronze_rows + quarantined == raw_count + landed
    # Archived objects hold every raw line of every file, under the prefix.
    archived = first.archive.collect()
    assert all(r.archive_path == "raw-archive/" + r.file_path for r in archived)
    assert sum(r.lines for r in archived) == raw_count + landed
    second = refresh.refresh(spark, *inputs, register=True, **kwargs)
    assert spark.table("silver.silver_daily_weather").count() == len(silver1)
    assert spark.table("gold.gold_weather_by_city").columns == S.GOLD_CITY_COLUMNS
    assert _rows(second.checks.collect()) == _rows(report1)
    assert _rows(tables.read_table(spark, second.layers.silver).collect()) == _rows(silver1)
    assert _rows(tables.read_table(spark, second.layers.gold_city).collect()) == _rows(gold1)
    assert tables.read_table(spark, second.layers.gold_city).columns == S.GOLD_CITY_COLUMNS
