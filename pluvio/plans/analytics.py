"""Analyses of silver: monthly summaries, rollups, spells, rankings, anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.numeric import is_missing, is_nan, round_half_away
from pluvio.functions.timefmt import month_start
from pluvio.operators import series
from pluvio.plans.gold import gold_by_city_from_silver
from pluvio.plans.bronze import BRONZE_DAILY_WEATHER_SQL
from pluvio.plans.silver import SILVER_ROWS_CTE, build_silver
from pluvio.sources import tables


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver(tables.raw_lines(spark, data_dir))


def _known(col: str) -> Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


# ---------------------------------------------------------------- summaries


def monthly_by_city(silver: DataFrame) -> DataFrame:
    """Per location and calendar month: days, temperatures, precipitation, classes."""
    return silver.groupBy("location_id", month_start("weather_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        round_half_away(F.avg("temperature_2m_mean")).alias("avg_temperature_celsius"),
        round_half_away(F.max("temperature_2m_max")).alias("max_temperature_celsius"),
        round_half_away(F.min("temperature_2m_min")).alias("min_temperature_celsius"),
        round_half_away(F.sum("precipitation_sum")).alias("total_precipitation_mm"),
        F.count_if(F.col("precipitation_class") == "dry").alias("dry_days"),
        F.count_if(F.col("precipitation_class") == "heavy_rain").alias("heavy_rain_days"),
    )


def rollup_levels(silver: DataFrame) -> DataFrame:
    """Summaries per (country, state), per country and overall, told apart by level.

    One ``rollup`` aggregation; ``grouping_id`` names the level, so a NULL
    state at level 'state' is not confused with the country subtotal.
    """
    gid = F.grouping_id("country", "state")
    level = F.when(F.col("gid") == 0, "state").when(F.col("gid") == 1, "country").otherwise("all")
    out = silver.rollup("country", "state").agg(
        gid.alias("gid"),
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("location_id").alias("locations"),
        round_half_away(F.avg("temperature_2m_mean")).alias("avg_temperature_celsius"),
        round_half_away(F.sum("precipitation_sum")).alias("total_precipitation_mm"),
    )
    return out.select(
        level.alias("level"),
        "country",
        "state",
        "days",
        "locations",
        "avg_temperature_celsius",
        "total_precipitation_mm",
    )


def class_counts(silver: DataFrame) -> DataFrame:
    """Per location: days of each class, and heavy-rain days that are missing values."""
    cls = F.col("precipitation_class")
    return silver.groupBy("location_id").agg(
        F.count_if(cls == "dry").alias("dry_days"),
        F.count_if(cls == "light_rain").alias("light_rain_days"),
        F.count_if(cls == "moderate_rain").alias("moderate_rain_days"),
        F.count_if(cls == "heavy_rain").alias("heavy_rain_days"),
        F.count_if(is_missing("precipitation_sum")).alias("unknown_precipitation_days"),
    )


def yoy_monthly(silver: DataFrame, year: int = 2025, base_year: int = 2024) -> DataFrame:
    """Mean temperature per location and month number in ``year`` against ``base_year``."""
    y = F.year("weather_date")
    t = F.col("temperature_2m_mean")
    out = silver.groupBy("location_id", F.month("weather_date").alias("month")).agg(
        F.avg(F.when(y == base_year, t)).alias("avg_base"),
        F.avg(F.when(y == year, t)).alias("avg_year"),
    )
    out = out.where(F.col("avg_base").isNotNull() & F.col("avg_year").isNotNull())
    return out.select(
        "location_id",
        "month",
        F.col("avg_base").alias(f"avg_{base_year}"),
        F.col("avg_year").alias(f"avg_{year}"),
        (F.col("avg_year") - F.col("avg_base")).alias("difference"),
    )


# ---------------------------------------------------------------- series


def rolling_precipitation(silver: DataFrame, days: int = 7) -> DataFrame:
    """Each silver day with its location's precipitation over the last ``days`` days."""
    total, count = series.rolling_sum(silver, ["location_id"], "weather_date", "precipitation_sum", days)
    return silver.select(
        "location_id",
        "weather_date",
        "precipitation_sum",
        total.alias(f"precipitation_{days}d"),
        count.cast("bigint").alias("days_in_window"),
    )


def longest_spell(silver: DataFrame, label: str = "dry") -> DataFrame:
    """Per location: the longest run of consecutive days classed ``label``.

    Ties go to the earliest spell; a location without such a day gets 0 and
    NULL dates.  One pass: runs are numbered within (location, is_label) by a
    window that reuses the location partitioning, then aggregated per run and
    per location; ``max_by`` ignores the runs of other classes.
    """
    flagged = silver.select("location_id", "weather_date", (F.col("precipitation_class") == label).alias("hit"))
    runs = series.consecutive_runs(flagged, ["location_id", "hit"], "weather_date")
    best = runs.groupBy("location_id").agg(
        F.max_by(
            F.when(F.col("hit"), F.struct("run_days", "run_start", "run_end")),
            F.when(F.col("hit"), F.struct(F.col("run_days"), -series.day_number("run_start"))),
        ).alias("b")
    )
    return best.select(
        "location_id",
        F.coalesce(F.col("b.run_days"), F.lit(0)).cast("int").alias("longest_dry_days"),
        F.col("b.run_start").alias("spell_start"),
        F.col("b.run_end").alias("spell_end"),
    )


def class_transitions(silver: DataFrame) -> DataFrame:
    """Counts of class changes between consecutive calendar days per location."""
    keys = ["location_id"]
    nxt_day = series.next_in_series(keys, "weather_date", "weather_date")
    nxt_cls = series.next_in_series(keys, "weather_date", "precipitation_class")
    pairs = silver.select(
        "location_id",
        F.col("precipitation_class").alias("from_class"),
        nxt_cls.alias("to_class"),
        (F.datediff(nxt_day, F.col("weather_date")) == 1).alias("consecutive"),
    ).where(F.col("consecutive"))
    return pairs.groupBy("location_id", "from_class", "to_class").agg(F.count(F.lit(1)).alias("transitions"))


def coverage(silver: DataFrame) -> DataFrame:
    """Per location: span, days present and missing, and the longest gap."""
    prev = series.previous_in_series(["location_id"], "weather_date", "weather_date")
    gaps = silver.select("location_id", "weather_date", (F.datediff("weather_date", prev) - 1).alias("gap"))
    out = gaps.groupBy("location_id").agg(
        F.min("weather_date").alias("first_weather_date"),
        F.max("weather_date").alias("last_weather_date"),
        F.count(F.lit(1)).alias("days_present"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"),
    )
    span = F.datediff("last_weather_date", "first_weather_date") + 1
    return out.select(
        "location_id",
        "first_weather_date",
        "last_weather_date",
        span.alias("span_days"),
        "days_present",
        (span - F.col("days_present")).cast("bigint").alias("days_missing"),
        F.col("longest_gap_days").cast("int"),
    )


def heavy_episodes(silver: DataFrame, threshold_mm: float = 20.0) -> DataFrame:
    """Runs of consecutive days with at least ``threshold_mm`` of measured precipitation."""
    p = F.col("precipitation_sum")
    qualifying = silver.where(p.isNotNull() & ~F.isnan(p) & (p >= threshold_mm))
    runs = series.consecutive_runs(
        qualifying.select("location_id", "weather_date", "precipitation_sum"),
        ["location_id"],
        "weather_date",
        "precipitation_sum",
    )
    return runs.select(
        "location_id",
        F.col("run_start").alias("start_date"),
        F.col("run_end").alias("end_date"),
        F.col("run_days").alias("days"),
        F.col("run_total").alias("total_precipitation_mm"),
    )


def gap_fill(silver: DataFrame) -> DataFrame:
    """A complete daily mean-temperature series per location, linearly interpolated.

    Each silver row emits its own day and the missing days up to the next row
    of its location, so one pass produces the full calendar; days whose value
    is unknown (missing, NULL or NaN) are filled from the nearest known days
    on both sides.  Everything happens in windows partitioned by location, so
    no join is needed and silver is read once.
    """
    known = F.when(_known("temperature_2m_mean"), F.col("temperature_2m_mean"))
    nxt = series.next_in_series(["location_id"], "weather_date", "weather_date")
    rows = silver.select("location_id", "weather_date", known.alias("v"), nxt.alias("next_day"))
    last_day = F.coalesce(F.date_sub("next_day", 1), F.col("weather_date"))
    grid = rows.select(
        "location_id",
        F.col("weather_date").alias("own_day"),
        "v",
        F.explode(F.sequence(F.col("weather_date"), last_day)).alias("weather_date"),
    ).select(
        "location_id",
        "weather_date",
        F.when(F.col("weather_date") == F.col("own_day"), F.col("v")).alias("v"),
    )
    point = F.when(F.col("v").isNotNull(), F.struct(series.day_number("weather_date").alias("d"), F.col("v").alias("v")))
    # Both windows only look back, one from each end, so their cost grows with the series' length.
    so_far = Window.partitionBy("location_id").rowsBetween(Window.unboundedPreceding, 0)
    before = F.last(point, ignorenulls=True).over(so_far.orderBy("weather_date"))
    after = F.last(point, ignorenulls=True).over(so_far.orderBy(F.desc("weather_date")))
    g = grid.select("location_id", "weather_date", "v", before.alias("p"), after.alias("n"))
    d = series.day_number("weather_date")
    span = F.col("n.d") - F.col("p.d")
    interp = F.col("p.v") + (F.col("n.v") - F.col("p.v")) * (d - F.col("p.d")) / F.when(span != 0, span)
    return g.select(
        "location_id",
        "weather_date",
        F.coalesce(F.col("v"), interp).alias("temperature_2m_mean"),
        F.col("v").isNull().alias("filled"),
    )


# ---------------------------------------------------------------- rankings


def hottest_days(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hottest location-days per (country, state) by daily maximum."""
    valid = silver.where(_known("temperature_2m_max"))
    order = [F.col("temperature_2m_max").desc(), F.col("weather_date").asc(), F.col("location_id").asc()]
    ranked = series.top_k(valid, ["country", "state"], order, k)
    return ranked.select("country", "state", "rank", "weather_date", "location_id", "temperature_2m_max")


def wettest_locations(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` locations with most precipitation per (country, state, month)."""
    month = month_start("weather_date").alias("month")
    totals = silver.groupBy("country", "state", month, "location_id").agg(
        F.sum("precipitation_sum").alias("total_precipitation_mm")
    )
    totals = totals.where(_known("total_precipitation_mm"))
    order = [F.col("total_precipitation_mm").desc(), F.col("location_id").asc()]
    ranked = series.top_k(totals, ["country", "state", "month"], order, k)
    return ranked.select("country", "state", "month", "rank", "location_id", "total_precipitation_mm")


# ---------------------------------------------------------------- plausibility and anomalies


def violation_list() -> Column:
    """Sorted names of the plausibility rules a silver row breaks (possibly empty).

    Comparisons involving NULL or NaN never fire (Spark orders NaN above
    every number, so NaN operands are excluded explicitly); only nan_value
    looks at NaN.
    """

    def ok(*cols: str) -> Column:
        cond = F.lit(True)
        for c in cols:
            cond = cond & _known(c)
        return cond

    tmin, tmax, tmean = F.col("temperature_2m_min"), F.col("temperature_2m_max"), F.col("temperature_2m_mean")
    precip, rain = F.col("precipitation_sum"), F.col("rain_sum")
    measures = ["temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum", "rain_sum", "wind_speed_10m_max"]
    rules = [
        ("mean_outside_range", (ok("temperature_2m_mean", "temperature_2m_min") & (tmean < tmin))
         | (ok("temperature_2m_mean", "temperature_2m_max") & (tmean > tmax))),
        ("min_above_max", ok("temperature_2m_min", "temperature_2m_max") & (tmin > tmax)),
        ("nan_value", F.greatest(*[is_nan(m) for m in measures])),
        ("negative_precipitation", (ok("precipitation_sum") & (precip < 0)) | (ok("rain_sum") & (rain < 0))),
        ("rain_above_precipitation", ok("rain_sum", "precipitation_sum") & (rain > precip)),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules]))
    return F.array_sort(flags)


def plausibility(silver: DataFrame) -> DataFrame:
    """Silver days whose measures contradict each other, with the rules broken."""
    out = silver.select("weather_date", "location_id", violation_list().alias("violations"))
    return out.where(F.size("violations") > 0)


def temperature_z_scores(silver: DataFrame) -> DataFrame:
    """Each known mean temperature scored against its location-month climatology."""
    valid = silver.where(_known("temperature_2m_mean"))
    w = Window.partitionBy("location_id", F.month("weather_date"))
    t = F.col("temperature_2m_mean")
    scored = valid.select(
        "location_id",
        "weather_date",
        "temperature_2m_mean",
        F.avg(t).over(w).alias("clim_mean"),
        F.stddev_pop(t).over(w).alias("clim_sd"),
    )
    z = F.when(F.col("clim_sd") != 0, (t - F.col("clim_mean")) / F.col("clim_sd"))
    return scored.withColumn("z_score", z)


def robust_means(silver: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per (weather_date, state, country): mean after iterative sigma clipping.

    The values of a group (one per location reporting that day) are gathered
    into an array, and the clipping runs inside one native expression as a
    small state machine: phase 0 takes the mean m of the kept values, phase 1
    their population deviation s, phase 2 drops every value with
    |v - m| > sigmas*s, or stops when nothing would be dropped.  Each step is
    one pass over the array, so a round costs O(n) even for a state with very
    many locations.  No Python runs per group.
    """
    valid = silver.where(_known("temperature_2m_mean"))
    grouped = valid.groupBy("weather_date", "state", "country").agg(
        F.collect_list("temperature_2m_mean").alias("vals")
    )
    clipped = f"filter(s.kept, v -> abs(v - s.m) <= {sigmas} * s.sd)"
    state = "named_struct('kept', {kept}, 'm', {m}, 'sd', {sd}, 'phase', {phase}, 'rounds', {rounds}, 'done', {done})"
    mean_step = state.format(
        kept="s.kept", m="aggregate(s.kept, 0D, (a, x) -> a + x) / size(s.kept)", sd="s.sd",
        phase="1", rounds="s.rounds", done="false",
    )
    sd_step = state.format(
        kept="s.kept", m="s.m", sd="sqrt(aggregate(s.kept, 0D, (a, x) -> a + (x - s.m) * (x - s.m)) / size(s.kept))",
        phase="2", rounds="s.rounds", done="false",
    )
    clip_step = state.format(
        kept=clipped, m="s.m", sd="s.sd", phase="0",
        rounds=f"s.rounds + CASE WHEN size({clipped}) < size(s.kept) THEN 1 ELSE 0 END",
        done=f"size({clipped}) = size(s.kept)",
    )
    init = state.format(kept="vals", m="0D", sd="0D", phase="0", rounds="0", done="false")
    machine = (
        f"aggregate(sequence(1, 3 * size(vals) + 3), {init}, (s, i) -> CASE WHEN s.done THEN s "
        f"WHEN s.phase = 0 THEN {mean_step} WHEN s.phase = 1 THEN {sd_step} ELSE {clip_step} END)"
    )
    done = grouped.select("weather_date", "state", "country", F.size("vals").alias("n"), F.expr(machine).alias("s"))
    kept = F.col("s.kept")
    return done.select(
        "weather_date",
        "state",
        "country",
        F.col("s.m").alias("robust_mean"),
        F.size(kept).cast("bigint").alias("kept_values"),
        (F.col("n") - F.size(kept)).cast("bigint").alias("removed_values"),
        F.col("s.rounds").cast("int").alias("rounds"),
    )


def quantiles(silver: DataFrame, probs: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of daily maximum temperature per location.

    ``percentile_approx`` keeps a bounded quantile sketch per group with
    rank error at most n/accuracy, merged map-side; n is exact.
    """
    valid = silver.where(_known("temperature_2m_max"))
    out = valid.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature_2m_max", list(probs), accuracy).alias("q"),
    )
    return out.select(
        "location_id",
        "n",
        *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)],
    )


# ---------------------------------------------------------------- conflicts


def gold_key_conflicts(gold_city: DataFrame) -> DataFrame:
    """Location ids split over several gold-by-city rows."""
    per = gold_city.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.sum("total_days").alias("total_days"),
    )
    return per.where(F.col("gold_rows") > 1)


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Catalog ids carrying more than one (city, state, country, coordinates) version."""
    variant = F.struct("city", "state", "country", "latitude", "longitude")
    per = catalog.groupBy("location_id").agg(
        F.count_distinct(variant).alias("variants"),
        F.count(F.lit(1)).alias("catalog_rows"),
        F.array_sort(F.collect_set("city")).alias("cities"),
    )
    return per.where(F.col("variants") > 1)


# ---------------------------------------------------------------- jobs


def monthly_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver summarised per location and calendar month."""
    return monthly_by_city(_silver(spark, data_dir))


def state_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver history per country and state, per country, and overall."""
    return rollup_levels(_silver(spark, data_dir))


def precipitation_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver days per precipitation class and location."""
    return class_counts(_silver(spark, data_dir))


def rolling_7day_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day precipitation total for every silver day."""
    return rolling_precipitation(_silver(spark, data_dir), 7)


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive dry days per location."""
    return longest_spell(_silver(spark, data_dir), "dry")


def rain_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day precipitation class transitions per location."""
    return class_transitions(_silver(spark, data_dir))


def top_hottest_days_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k hottest location-days of each state and country."""
    return hottest_days(_silver(spark, data_dir), k)


def wettest_locations_per_state_month(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k wettest locations of each state, country and month."""
    return wettest_locations(_silver(spark, data_dir), k)


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperature of 2025 against the same month of 2024."""
    return yoy_monthly(_silver(spark, data_dir), 2025, 2024)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completely each location's daily series is covered."""
    return coverage(_silver(spark, data_dir))


def heavy_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days with at least 20 mm of precipitation."""
    return heavy_episodes(_silver(spark, data_dir), 20.0)


def daily_temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily mean-temperature series with interpolated gaps."""
    return gap_fill(_silver(spark, data_dir))


def measure_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver days with contradictory or impossible measures."""
    return plausibility(_silver(spark, data_dir))


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of each day's mean temperature against its location-month climatology."""
    return temperature_z_scores(_silver(spark, data_dir))


def robust_daily_state_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier-resistant mean temperature per day, state and country."""
    return robust_means(_silver(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily maximum per location."""
    return quantiles(_silver(spark, data_dir))


def gold_city_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids whose gold-by-city rows were split by renames."""
    return gold_key_conflicts(gold_by_city_from_silver(_silver(spark, data_dir)))


def catalog_rename_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog location ids with more than one name or coordinate version."""
    return catalog_conflicts(tables.locations(spark, data_dir))


def distinct_locations(bronze_keyed: DataFrame) -> DataFrame:
    """Per (country, month): distinct locations that delivered any version, and rows.

    The count is exact at no extra cost: the first aggregation collapses rows
    map-side to distinct (country, month, location_id) triples, whose number
    is bounded by locations times months, not by the number of versions.
    """
    month = month_start("weather_date").alias("month")
    triples = bronze_keyed.groupBy("country", month, "location_id").agg(F.count(F.lit(1)).alias("n"))
    return triples.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("locations"), F.sum("n").cast("bigint").alias("rows")
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct locations and bronze rows per country and month."""
    from pluvio.plans.bronze import build_bronze

    b = build_bronze(tables.raw_lines(spark, data_dir))
    keyed = b.where(F.col("weather_date").isNotNull() & F.col("location_id").isNotNull())
    return distinct_locations(keyed)


# DuckDB SQL for two analyses, as independent checks.
CATALOG_RENAME_CONFLICTS_SQL = """
SELECT location_id,
  CAST(count(DISTINCT (city, state, country, latitude, longitude)) AS BIGINT) AS variants,
  CAST(count(*) AS BIGINT) AS catalog_rows,
  list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))) AS cities
FROM weather_locations GROUP BY location_id
HAVING count(DISTINCT (city, state, country, latitude, longitude)) > 1
"""

PRECIPITATION_CLASS_COUNTS_SQL = f"""
WITH {SILVER_ROWS_CTE}
SELECT location_id,
  CAST(count(*) FILTER (WHERE precipitation_class = 'dry') AS BIGINT) AS dry_days,
  CAST(count(*) FILTER (WHERE precipitation_class = 'light_rain') AS BIGINT) AS light_rain_days,
  CAST(count(*) FILTER (WHERE precipitation_class = 'moderate_rain') AS BIGINT) AS moderate_rain_days,
  CAST(count(*) FILTER (WHERE precipitation_class = 'heavy_rain') AS BIGINT) AS heavy_rain_days,
  CAST(count(*) FILTER (WHERE precipitation_sum IS NULL OR isnan(precipitation_sum)) AS BIGINT)
    AS unknown_precipitation_days
FROM silver GROUP BY location_id
"""


def _round_sql(expr: str) -> str:
    return f"round(({expr}) * 100) / 100 + 0.0"


MONTHLY_WEATHER_BY_CITY_SQL = f"""
WITH {SILVER_ROWS_CTE}
SELECT location_id, CAST(date_trunc('month', weather_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS days,
  {_round_sql('avg(temperature_2m_mean)')} AS avg_temperature_celsius,
  {_round_sql('max(temperature_2m_max)')} AS max_temperature_celsius,
  {_round_sql('min(temperature_2m_min)')} AS min_temperature_celsius,
  {_round_sql('sum(precipitation_sum)')} AS total_precipitation_mm,
  CAST(count(*) FILTER (WHERE precipitation_class = 'dry') AS BIGINT) AS dry_days,
  CAST(count(*) FILTER (WHERE precipitation_class = 'heavy_rain') AS BIGINT) AS heavy_rain_days
FROM silver GROUP BY location_id, date_trunc('month', weather_date)
"""

ROLLING_7DAY_PRECIPITATION_SQL = f"""
WITH {SILVER_ROWS_CTE}
SELECT location_id, weather_date, precipitation_sum,
  sum(precipitation_sum) OVER w AS precipitation_7d,
  CAST(count(*) OVER w AS BIGINT) AS days_in_window
FROM silver
WINDOW w AS (PARTITION BY location_id ORDER BY weather_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

TOP_HOTTEST_DAYS_PER_STATE_SQL = f"""
WITH {SILVER_ROWS_CTE},
hottest AS (
  SELECT country, state, weather_date, location_id, temperature_2m_max,
    row_number() OVER (PARTITION BY country, state
                       ORDER BY temperature_2m_max DESC, weather_date, location_id) AS rank
  FROM silver WHERE temperature_2m_max IS NOT NULL AND NOT isnan(temperature_2m_max)
)
SELECT country, state, CAST(rank AS INTEGER) AS rank, weather_date, location_id, temperature_2m_max
FROM hottest WHERE rank <= 3
"""

RAIN_CLASS_TRANSITIONS_SQL = f"""
WITH {SILVER_ROWS_CTE},
pairs AS (
  SELECT location_id, precipitation_class AS from_class,
    lead(precipitation_class) OVER (PARTITION BY location_id ORDER BY weather_date) AS to_class,
    lead(weather_date) OVER (PARTITION BY location_id ORDER BY weather_date) AS next_day, weather_date
  FROM silver
)
SELECT location_id, from_class, to_class, CAST(count(*) AS BIGINT) AS transitions
FROM pairs WHERE next_day = weather_date + 1 GROUP BY location_id, from_class, to_class
"""

HEAVY_RAIN_EPISODES_SQL = f"""
WITH {SILVER_ROWS_CTE},
q AS (
  SELECT location_id, weather_date, precipitation_sum,
    weather_date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY weather_date) AS INTEGER) AS island
  FROM silver WHERE precipitation_sum >= 20 AND NOT isnan(precipitation_sum)
)
SELECT location_id, min(weather_date) AS start_date, max(weather_date) AS end_date,
  CAST(count(*) AS INTEGER) AS days, sum(precipitation_sum) AS total_precipitation_mm
FROM q GROUP BY location_id, island
"""

COVERAGE_GAPS_SQL = f"""
WITH {SILVER_ROWS_CTE},
g AS (
  SELECT location_id, weather_date,
    weather_date - lag(weather_date) OVER (PARTITION BY location_id ORDER BY weather_date) - 1 AS gap
  FROM silver
)
SELECT location_id, min(weather_date) AS first_weather_date, max(weather_date) AS last_weather_date,
  CAST(max(weather_date) - min(weather_date) + 1 AS INTEGER) AS span_days,
  CAST(count(*) AS BIGINT) AS days_present,
  CAST(max(weather_date) - min(weather_date) + 1 - count(*) AS BIGINT) AS days_missing,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY location_id
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH {SILVER_ROWS_CTE},
m AS (
  SELECT location_id, CAST(month(weather_date) AS INTEGER) AS month,
    avg(temperature_2m_mean) FILTER (WHERE year(weather_date) = 2024) AS avg_2024,
    avg(temperature_2m_mean) FILTER (WHERE year(weather_date) = 2025) AS avg_2025
  FROM silver GROUP BY location_id, month(weather_date)
)
SELECT location_id, month, avg_2024, avg_2025, avg_2025 - avg_2024 AS difference
FROM m WHERE avg_2024 IS NOT NULL AND avg_2025 IS NOT NULL
"""

TEMPERATURE_ANOMALY_SQL = f"""
WITH {SILVER_ROWS_CTE},
v AS (
  SELECT location_id, weather_date, temperature_2m_mean,
    avg(temperature_2m_mean) OVER (PARTITION BY location_id, month(weather_date)) AS clim_mean,
    stddev_pop(temperature_2m_mean) OVER (PARTITION BY location_id, month(weather_date)) AS clim_sd
  FROM silver WHERE temperature_2m_mean IS NOT NULL AND NOT isnan(temperature_2m_mean)
)
SELECT *, CASE WHEN clim_sd <> 0 THEN (temperature_2m_mean - clim_mean) / clim_sd END AS z_score FROM v
"""

STATE_COUNTRY_ROLLUP_SQL = f"""
WITH {SILVER_ROWS_CTE}
SELECT CASE grouping(country, state) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'all' END AS level,
  country, state, CAST(count(*) AS BIGINT) AS days, CAST(count(DISTINCT location_id) AS BIGINT) AS locations,
  {_round_sql('avg(temperature_2m_mean)')} AS avg_temperature_celsius,
  {_round_sql('sum(precipitation_sum)')} AS total_precipitation_mm
FROM silver GROUP BY GROUPING SETS ((country, state), (country), ())
"""

WETTEST_LOCATIONS_PER_STATE_MONTH_SQL = f"""
WITH {SILVER_ROWS_CTE},
totals AS (
  SELECT country, state, CAST(date_trunc('month', weather_date) AS DATE) AS month, location_id,
    sum(precipitation_sum) AS total_precipitation_mm
  FROM silver GROUP BY ALL
),
wet AS (
  SELECT *, row_number() OVER (PARTITION BY country, state, month
                               ORDER BY total_precipitation_mm DESC, location_id) AS rank
  FROM totals WHERE total_precipitation_mm IS NOT NULL AND NOT isnan(total_precipitation_mm)
)
SELECT country, state, month, CAST(rank AS INTEGER) AS rank, location_id, total_precipitation_mm
FROM wet WHERE rank <= 3
"""

LONGEST_DRY_SPELL_SQL = f"""
WITH {SILVER_ROWS_CTE},
d AS (
  SELECT location_id, weather_date,
    weather_date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY weather_date) AS INTEGER) AS island
  FROM silver WHERE precipitation_class = 'dry'
),
runs AS (SELECT location_id, min(weather_date) AS s, max(weather_date) AS e, count(*) AS n FROM d GROUP BY location_id, island),
best AS (SELECT location_id, arg_max((n, s, e), (n, -epoch(s))) AS b FROM runs GROUP BY location_id),
locs AS (SELECT DISTINCT location_id FROM silver)
SELECT locs.location_id, CAST(coalesce(b[1], 0) AS INTEGER) AS longest_dry_days, b[2] AS spell_start, b[3] AS spell_end
FROM locs LEFT JOIN best USING (location_id)
"""

APPROX_DISTINCT_LOCATIONS_SQL = f"""
WITH bronze AS ({BRONZE_DAILY_WEATHER_SQL})
SELECT country, CAST(date_trunc('month', weather_date) AS DATE) AS month,
  CAST(count(DISTINCT location_id) AS BIGINT) AS locations, CAST(count(*) AS BIGINT) AS rows
FROM bronze WHERE weather_date IS NOT NULL AND location_id IS NOT NULL GROUP BY 1, 2
"""

GOLD_CITY_KEY_CONFLICTS_SQL = f"""
WITH {SILVER_ROWS_CTE},
g AS (SELECT location_id, city, count(*) AS total_days FROM silver GROUP BY location_id, city, state, country)
SELECT location_id, CAST(count(*) AS BIGINT) AS gold_rows,
  list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))) AS cities,
  CAST(sum(total_days) AS BIGINT) AS total_days
FROM g WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
"""

MEASURE_PLAUSIBILITY_SQL = f"""
WITH {SILVER_ROWS_CTE},
v AS (
  SELECT weather_date, location_id, list_sort(list_filter([
    CASE WHEN (temperature_2m_mean < temperature_2m_min AND NOT isnan(temperature_2m_mean) AND NOT isnan(temperature_2m_min))
           OR (temperature_2m_mean > temperature_2m_max AND NOT isnan(temperature_2m_mean) AND NOT isnan(temperature_2m_max))
         THEN 'mean_outside_range' END,
    CASE WHEN temperature_2m_min > temperature_2m_max AND NOT isnan(temperature_2m_min) AND NOT isnan(temperature_2m_max)
         THEN 'min_above_max' END,
    CASE WHEN isnan(temperature_2m_max) OR isnan(temperature_2m_min) OR isnan(temperature_2m_mean)
           OR isnan(precipitation_sum) OR isnan(rain_sum) OR isnan(wind_speed_10m_max) THEN 'nan_value' END,
    CASE WHEN (precipitation_sum < 0 AND NOT isnan(precipitation_sum)) OR (rain_sum < 0 AND NOT isnan(rain_sum))
         THEN 'negative_precipitation' END,
    CASE WHEN rain_sum > precipitation_sum AND NOT isnan(rain_sum) AND NOT isnan(precipitation_sum)
         THEN 'rain_above_precipitation' END
  ], lambda x: x IS NOT NULL)) AS violations
  FROM silver
)
SELECT * FROM v WHERE len(violations) > 0
"""

DAILY_TEMPERATURE_GAP_FILL_SQL = f"""
WITH {SILVER_ROWS_CTE},
k AS (
  SELECT location_id, weather_date,
    CASE WHEN temperature_2m_mean IS NOT NULL AND NOT isnan(temperature_2m_mean) THEN temperature_2m_mean END AS v
  FROM silver
),
bounds AS (SELECT location_id, min(weather_date) AS lo, max(weather_date) AS hi FROM silver GROUP BY location_id),
grid AS (
  SELECT location_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS weather_date FROM bounds
),
g AS (SELECT grid.location_id, grid.weather_date, k.v FROM grid LEFT JOIN k USING (location_id, weather_date)),
w AS (
  SELECT *,
    last_value(CASE WHEN v IS NOT NULL THEN weather_date END IGNORE NULLS) OVER before AS pd,
    last_value(v IGNORE NULLS) OVER before AS pv,
    first_value(CASE WHEN v IS NOT NULL THEN weather_date END IGNORE NULLS) OVER after AS nd,
    first_value(v IGNORE NULLS) OVER after AS nv
  FROM g
  WINDOW before AS (PARTITION BY location_id ORDER BY weather_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY location_id ORDER BY weather_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT location_id, weather_date,
  coalesce(v, pv + (nv - pv) * CAST(weather_date - pd AS DOUBLE) / CAST(nd - pd AS DOUBLE)) AS temperature_2m_mean,
  v IS NULL AS filled
FROM w
"""


ROBUST_DAILY_STATE_MEAN_SQL = f"""
WITH RECURSIVE {SILVER_ROWS_CTE},
groups AS (
  SELECT weather_date, state, country, list(temperature_2m_mean) AS kept, count(*) AS n
  FROM silver WHERE temperature_2m_mean IS NOT NULL AND NOT isnan(temperature_2m_mean)
  GROUP BY weather_date, state, country
),
clip(weather_date, state, country, n, kept, rounds, done) AS (
  SELECT weather_date, state, country, n, kept, 0, false FROM groups
  UNION ALL
  SELECT weather_date, state, country, n, nk,
    rounds + CASE WHEN len(nk) < len(kept) THEN 1 ELSE 0 END, len(nk) = len(kept)
  FROM (
    SELECT *, list_filter(kept, lambda x: abs(x - m) <= 3 * sd) AS nk
    FROM (SELECT *, list_avg(kept) AS m,
            sqrt(list_sum(list_transform(kept, lambda x: (x - list_avg(kept)) * (x - list_avg(kept)))) / len(kept)) AS sd
          FROM clip WHERE NOT done)
  )
)
SELECT weather_date, state, country, list_avg(kept) AS robust_mean, CAST(len(kept) AS BIGINT) AS kept_values,
  CAST(n - len(kept) AS BIGINT) AS removed_values, CAST(rounds AS INTEGER) AS rounds
FROM clip WHERE done
"""
