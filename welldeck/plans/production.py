"""Production: allocation staging, daily and monthly facts, downtime events,
activity calendar, ratios, uptime and approximate monthly statistics.

The allocation feed is the largest daily feed. Staging shuffles it twice on its
keys (record id, then unit-day); every later job aggregates by unit or by month
with partial (map-side) aggregation, so no job moves raw rows more than needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welldeck.functions.dates import month_start, reporting_window_start
from welldeck.functions.identifiers import api_10, surrogate_key
from welldeck.functions.units import M3_PER_BBL, M3_PER_MCF, boe
from welldeck.operators.checks import detect_anomalies, report_warning
from welldeck.operators.dedup import best_record, is_true, latest_live
from welldeck.operators.joins import join_by_type, spread_null_key
from welldeck.operators.reshape import dense_calendar, unpivot_metrics
from welldeck.operators.storage import cut_lineage, publish, table
from welldeck.plans import wells
from welldeck.sources.feeds import Feeds

AS_OF = dt.date(2025, 1, 1)
DOWNTIME_START_AFTER = dt.date(2021, 12, 31)

STAGED_ALLOCATION_COLUMNS = [
    "unit_id", "allocation_date", "id_rec", "oil_bbl", "gas_mcf", "water_bbl",
    "ngl_bbl", "condensate_bbl", "downtime_hours", "boe", "synced_at",
]


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------
def current_allocation_records(raw: DataFrame) -> DataFrame:
    """Newest version of each allocation record; records whose newest version is
    deleted are dropped (the delete filter runs after the version pick)."""
    return latest_live(raw, ["id_rec"], "synced_at", deleted=F.col("is_deleted"))


def stage_allocations(raw: DataFrame) -> DataFrame:
    """Current unit-day volumes in field units (one row per unit and day)."""
    return unit_day_volumes(current_allocation_records(raw))


def unit_day_volumes(records: DataFrame) -> DataFrame:
    """The same from current records, one per record id: of several on a unit-day the last synced counts."""
    per_day = best_record(
        records.withColumn("allocation_day", F.to_date(F.col("allocation_date"))), ["id_rec_unit", "allocation_day"],
        [F.col("synced_at").desc(), F.col("id_rec").asc()],
    )
    oil = F.col("vol_oil_m3") / F.lit(M3_PER_BBL)
    gas = F.col("vol_gas_m3") / F.lit(M3_PER_MCF)
    return per_day.select(
        F.col("id_rec_unit").alias("unit_id"),
        F.col("allocation_day").alias("allocation_date"),
        "id_rec",
        oil.alias("oil_bbl"),
        gas.alias("gas_mcf"),
        (F.col("vol_water_m3") / F.lit(M3_PER_BBL)).alias("water_bbl"),
        (F.col("vol_ngl_m3") / F.lit(M3_PER_BBL)).alias("ngl_bbl"),
        (F.col("vol_cond_m3") / F.lit(M3_PER_BBL)).alias("condensate_bbl"),
        "downtime_hours",
        boe(oil, gas).alias("boe"),
        "synced_at",
    )


def staged_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_allocations(Feeds(spark, source_dir).unit_allocations)


# ---------------------------------------------------------------------------
# Well key resolution for production units
# ---------------------------------------------------------------------------
def unit_key_lookup(well_raw: DataFrame) -> DataFrame:
    """Per production unit: its unit type and the resolved EID.

    The unit's own production record gives the EID; else its API-10 finds the
    current records that hold that API-10 and an EID, preferring operated wells,
    then the lowest EID. Each lookup is reduced to one row per key before it is
    joined, so a shared API number can never multiply facts.
    """
    current = wells.current_records(well_raw).select(
        "source_system", "record_id", F.trim("eid").alias("eid"), "unit_type",
        api_10(F.col("api_10")).alias("api_10"), "is_operated",
    )
    units = current.where(F.col("source_system") == "production").select(
        F.col("record_id").alias("unit_id"),
        F.col("eid").alias("unit_eid"),
        F.col("api_10").alias("unit_api_10"),
        F.lower(F.trim("unit_type")).alias("unit_type"),
    )
    by_api = best_record(
        current.where(F.col("api_10").isNotNull() & F.col("eid").isNotNull() & (F.col("eid") != "")),
        ["api_10"],
        [is_true(F.col("is_operated")).desc(), F.col("eid").asc()],
    ).select(F.col("api_10").alias("unit_api_10"), F.col("eid").alias("api_eid"))
    return units.join(by_api, "unit_api_10", "left").select(
        "unit_id", "unit_type",
        F.coalesce(
            F.when(F.col("unit_eid") != "", F.col("unit_eid")), F.col("api_eid")
        ).alias("eid"),
    )


def daily_production(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Completion units' daily rows with their EID; unlisted units stay, units of
    another declared type are left out, unresolved rows keep a null EID."""
    joined = staged.join(lookup, "unit_id", "left")
    return joined.where(F.col("unit_type").isNull() | (F.col("unit_type") == "completion")).select(
        "unit_id", "allocation_date", "eid",
        F.col("eid").isNotNull().alias("eid_resolved"),
        "oil_bbl", "gas_mcf", "water_bbl", "ngl_bbl", "boe", "downtime_hours", "synced_at",
    )


DAILY_COLUMNS = [
    "unit_id", "allocation_date", "eid", "eid_resolved", "oil_bbl", "gas_mcf",
    "water_bbl", "ngl_bbl", "boe", "downtime_hours",
]


def monthly_production(daily: DataFrame, statement_monthly: DataFrame | None) -> DataFrame:
    """Per (well key, month): eid when resolved, else the unit id, so unresolved
    units stay apart instead of collapsing into one null-key group."""
    well_key = F.when(F.col("eid_resolved"), F.col("eid")).otherwise(F.col("unit_id"))

    def total(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c)

    monthly = daily.groupBy(
        well_key.alias("well_key"),
        month_start(F.col("allocation_date")).alias("month"),
        F.col("eid_resolved"),
    ).agg(
        total("oil_bbl"), total("gas_mcf"), total("water_bbl"), total("ngl_bbl"), total("boe"),
        F.count(F.lit(1)).alias("days_reported"),
        F.count_if((F.col("oil_bbl") > 0) | (F.col("gas_mcf") > 0)).alias("producing_days"),
    )
    if statement_monthly is None:
        return monthly
    los = statement_monthly.select(
        F.col("eid").alias("los_eid"), F.col("journal_month").alias("los_month"),
        "los_revenue", "los_loe", "los_taxes", "los_net_income",
    )
    joined = monthly.join(
        los,
        F.col("eid_resolved") & (monthly["well_key"] == los["los_eid"]) & (monthly["month"] == los["los_month"]),
        "left",
    )
    return joined.select(
        "well_key", "month", "eid_resolved", "oil_bbl", "gas_mcf", "water_bbl", "ngl_bbl",
        "boe", "days_reported", "producing_days",
        "los_revenue", "los_loe", "los_taxes", "los_net_income",
    )


# ---------------------------------------------------------------------------
# Downtime islands
# ---------------------------------------------------------------------------
def current_downtimes(raw: DataFrame) -> DataFrame:
    return latest_live(raw, ["id_rec"], "synced_at", deleted=F.col("is_deleted"))


def downtime_islands(entries: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Collapse per-day entries into events (gaps and islands).

    An entry continues the previous entry's run only when it is a single-day
    entry starting exactly one day after the previous one. Runs are numbered by
    a running sum of run starts inside each (unit, codes) partition.
    """
    keys = ["id_rec_parent", "code_1", "code_2", "code_3"]
    w = Window.partitionBy(*keys).orderBy("first_day", "id_rec")
    prev_day = F.lag("first_day").over(w)
    single = F.lower(F.trim(F.col("downtime_type"))) == "single day"
    continues = single & (F.datediff(F.col("first_day"), prev_day) == 1)
    marked = entries.withColumn(
        "starts_run", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)
    ).withColumn(
        "run_no", F.sum("starts_run").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    open_end = F.lit(as_of - dt.timedelta(days=1))
    events = marked.groupBy(*keys, "run_no").agg(
        F.min("id_rec").alias("event_id"),
        F.min("first_day").alias("start_day"),
        F.max("last_day").alias("max_last_day"),
        F.sum(F.coalesce("total_downtime_hours", "hours_down", F.lit(0.0))).alias("total_hours"),
        F.count(F.lit(1)).alias("entry_count"),
    )
    end_day = F.coalesce(F.col("max_last_day"), open_end)
    return events.select(
        "event_id",
        F.col("id_rec_parent").alias("unit_id"),
        "code_1", "code_2", "code_3", "start_day",
        end_day.alias("end_day"),
        F.datediff(end_day, F.col("start_day")).alias("days_down"),
        F.col("total_hours").cast("double").alias("total_hours"),
        "entry_count",
    )


def downtime_event_frame(raw: DataFrame) -> DataFrame:
    entries = current_downtimes(raw).where(F.col("first_day") > F.lit(DOWNTIME_START_AFTER))
    return downtime_islands(entries)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------
def stage_unit_allocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write current unit-day volumes; rerunning writes an identical table."""
    stored = publish(
        spark, source_dir, "stg_unit_allocations", staged_allocations(spark, source_dir),
        cluster_by=["unit_id", "allocation_date"],
    )
    return stored.select(*STAGED_ALLOCATION_COLUMNS)


def allocation_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_allocations(spark, source_dir)
    return staged.select(
        "unit_id", "allocation_date",
        surrogate_key(F.col("unit_id"), F.date_format("allocation_date", "yyyy-MM-dd")).alias("unit_day_key"),
    )


def production_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily fact, upserted by (unit, day) past the stored sync high-water mark.

    Unit-days touched by rows synced after the mark are recomputed from the
    current feed state and replace their stored rows (a unit-day whose records
    were all deleted is removed), so re-synced versions and deletes are applied.
    So are all days of a unit whose EID or type resolves differently than in the
    run before; the resolved keys are stored next to the fact to tell.
    Only the records on touched days are restaged and only the month partitions
    holding touched unit-days are rewritten; a rerun with no new rows changes
    nothing.
    """
    feeds = Feeds(spark, source_dir)
    store = table(spark, source_dir, "fct_well_production_daily")
    lookup = unit_key_lookup(feeds.well_sources)
    raw = feeds.unit_allocations
    mark = store.meta().get("high_water_mark")
    fresh = raw if mark is None else raw.where(F.unix_micros("synced_at") > F.lit(mark))
    new_mark = fresh.agg(F.max(F.unix_micros("synced_at")).alias("m")).first()["m"]
    key_store = table(spark, source_dir, "production_unit_keys")
    known = key_store.read()
    rekeyed = lookup if known is None else lookup.subtract(known).union(known.subtract(lookup))
    rekeyed = cut_lineage(rekeyed.select("unit_id").distinct())
    keys_changed = known is None or not rekeyed.isEmpty()
    if mark is not None and new_mark is None and not keys_changed:
        return store.read().select(*DAILY_COLUMNS)
    month = F.date_format("allocation_date", "yyyy-MM")
    if mark is None:
        daily = daily_production(stage_allocations(raw), lookup).drop("synced_at")
        stored = store.write_partitions(daily, month, meta={"high_water_mark": new_mark},
                                        cluster_by=["eid", "allocation_date"])
        key_store.write(lookup)
        return stored.select(*DAILY_COLUMNS)
    # Unit-days to refresh: every day any version of a re-synced record sits on
    # (a new version may move a record to another day, so the old day changes too),
    # and every day of a unit with a changed key.
    unit_day = [F.col("id_rec_unit").alias("unit_id"), F.to_date("allocation_date").alias("allocation_date")]
    new_ids = fresh.select("id_rec").distinct()
    touched = raw.join(new_ids, "id_rec", "left_semi").select(*unit_day).union(
        raw.select(*unit_day).join(rekeyed, "unit_id", "left_semi")).distinct()
    # Restage only the records present on those days, with all their versions,
    # so the newest-version pick and the unit-day choice stay exact.
    on_days = raw.select("id_rec", *unit_day).join(touched, ["unit_id", "allocation_date"], "left_semi")
    subset = raw.join(on_days.select("id_rec").distinct(), "id_rec", "left_semi")
    refreshed = daily_production(stage_allocations(subset), lookup).drop("synced_at").join(
        touched, ["unit_id", "allocation_date"], "left_semi")
    stored = store.upsert(refreshed, touched, ["unit_id", "allocation_date"], month,
                          meta={"high_water_mark": mark if new_mark is None else new_mark},
                          cluster_by=["eid", "allocation_date"])
    if keys_changed:  # after the fact, so that a run stopped in between refreshes these units again
        key_store.write(lookup)
    return stored.select(*DAILY_COLUMNS)


def _statement_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    from welldeck.plans import ledger

    return ledger.statement_monthly_frame(spark, source_dir)


def production_monthly(spark: SparkSession, source_dir: str, *, staged: DataFrame | None = None) -> DataFrame:
    """Monthly production per well joined to its monthly operating statement.

    ``staged`` lets a full build pass the stored staged allocations instead of
    restaging the raw feed."""
    feeds = Feeds(spark, source_dir)
    staged = staged if staged is not None else stage_allocations(feeds.unit_allocations)
    daily = daily_production(staged, unit_key_lookup(feeds.well_sources))
    monthly = monthly_production(daily, _statement_monthly(spark, source_dir))
    return publish(spark, source_dir, "fct_well_production_monthly", monthly, partition_by=["month"],
                   cluster_by=["well_key"]).select(
        "well_key", "month", "eid_resolved", "oil_bbl", "gas_mcf", "water_bbl", "ngl_bbl",
        "boe", "days_reported", "producing_days",
        "los_revenue", "los_loe", "los_taxes", "los_net_income",
    )


def first_production(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged_allocations(spark, source_dir)
    has_hc = (
        (F.col("oil_bbl") > 0) | (F.col("condensate_bbl") > 0) | (F.col("ngl_bbl") > 0) | (F.col("gas_mcf") > 0)
    )
    agg = s.groupBy("unit_id").agg(
        F.min("allocation_date").alias("first_record_date"),
        F.min(F.when(has_hc, F.col("allocation_date"))).alias("first_hydrocarbon_date"),
    )
    return agg.select(
        "unit_id", "first_record_date", "first_hydrocarbon_date",
        F.datediff("first_hydrocarbon_date", "first_record_date").alias("days_to_first_hydrocarbon"),
    )


def production_uptime_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged_allocations(spark, source_dir)
    clipped = F.least(F.greatest(F.col("downtime_hours"), F.lit(0.0)), F.lit(24.0))
    agg = s.groupBy("unit_id", month_start(F.col("allocation_date")).alias("month")).agg(
        F.sum(F.coalesce(clipped, F.lit(0.0))).alias("hours_down"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("oil_bbl") > 0).alias("producing_days"),
        F.sum("oil_bbl").alias("oil"),
        F.sum(boe(F.col("oil_bbl"), F.col("gas_mcf"), F.col("ngl_bbl"))).alias("boe"),
    )
    hours_on = F.col("n") * 24.0 - F.col("hours_down")
    denom = hours_on + F.col("hours_down")
    return agg.select(
        "unit_id", "month",
        hours_on.cast("double").alias("hours_on"),
        F.col("hours_down").cast("double").alias("hours_down"),
        F.when(denom != 0, F.round(hours_on / denom * 100, 2)).cast("double").alias("uptime_pct"),
        "producing_days",
        F.when(F.col("producing_days") > 0, F.col("oil") / F.col("producing_days")).alias("oil_per_producing_day"),
        "boe",
    )


def _unit_month_sums(staged: DataFrame) -> DataFrame:
    return staged.groupBy("unit_id", month_start(F.col("allocation_date")).alias("month")).agg(
        F.coalesce(F.sum("oil_bbl"), F.lit(0.0)).alias("oil"),
        F.coalesce(F.sum("gas_mcf"), F.lit(0.0)).alias("gas"),
        F.coalesce(F.sum("water_bbl"), F.lit(0.0)).alias("water"),
        F.count(F.lit(1)).alias("n"),
    )


def _ratios(sums: DataFrame) -> DataFrame:
    oil, gas, water = F.col("oil"), F.col("gas"), F.col("water")
    return sums.select(
        "unit_id", "month",
        F.when((gas > 0) & (oil > 0), gas / oil).alias("gas_oil_ratio"),
        F.when((water > 0) & (oil > 0), water / (oil + water)).alias("water_cut"),
        F.when(oil > 0, oil / F.col("n")).alias("daily_oil"),
        "oil",
    )


def production_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ratios(_unit_month_sums(staged_allocations(spark, source_dir))).drop("oil")


def weighted_water_cut_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _ratios(_unit_month_sums(staged_allocations(spark, source_dir)))
    agg = r.groupBy("month").agg(
        F.sum(F.coalesce(F.col("water_cut") * F.col("oil"), F.lit(0.0))).alias("num"),
        F.sum("oil").alias("den"),
        F.count(F.lit(1)).alias("unit_count"),
    )
    return agg.select(
        "month",
        F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("weighted_water_cut"),
        "unit_count",
    )


def unit_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense calendar per unit (first day to last day + 30) with trailing sums.

    The calendar is generated per unit with ``sequence`` + ``explode`` (no range
    join, no number table, no cap) and joined back to the facts on (unit, day).
    With one row per day, the 7- and 30-day frames are plain row frames.
    """
    s = staged_allocations(spark, source_dir).select(
        "unit_id", F.col("allocation_date").alias("day"), "oil_bbl")
    dense = dense_calendar(s, "unit_id", "day", pad_days=30)
    w = Window.partitionBy("unit_id").orderBy("day")
    prev7 = F.sum("oil_bbl").over(w.rowsBetween(-7, -1))
    prev30 = F.sum("oil_bbl").over(w.rowsBetween(-30, -1))
    out = dense.select(
        "unit_id", "day", "has_record", "oil_bbl",
        prev7.alias("oil_prev_7"),
        prev30.alias("oil_prev_30"),
    )
    return out.select(
        "*",
        F.coalesce(~(F.col("oil_prev_7") < 1), F.lit(True)).alias("is_active_7"),
        F.coalesce(~(F.col("oil_prev_30") < 1), F.lit(True)).alias("is_active_30"),
    )


ANOMALY_SENSITIVITY = 4.0


def allocation_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily row count against the mean and sample deviation of all earlier days.

    The raw rows are aggregated to one row per day first (distributed, partial
    aggregation); the running statistics then run over the small per-day series,
    whose size is bounded by the calendar span, not by the data volume.
    """
    s = staged_allocations(spark, source_dir)
    daily = s.groupBy(F.col("allocation_date").alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
    return detect_anomalies(daily, "day", "row_count", ANOMALY_SENSITIVITY)


def approx_oil_quantiles_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile per unit-month with a Greenwald-Khanna sketch.

    ``accuracy`` 10,000 bounds the rank error at 0.01% of the group size, well
    inside the 1% target, with memory per group independent of its size.
    """
    s = staged_allocations(spark, source_dir).where(F.col("oil_bbl").isNotNull())
    agg = s.groupBy("unit_id", month_start(F.col("allocation_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("oil_bbl", [0.5, 0.9], 10000).alias("q"),
    )
    return agg.select("unit_id", "month", "n", F.col("q")[0].alias("oil_p50"), F.col("q")[1].alias("oil_p90"))


def approx_active_units_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct producing units per month with HyperLogLog++ (1% relative SD)."""
    s = staged_allocations(spark, source_dir).where((F.col("oil_bbl") > 0) | (F.col("gas_mcf") > 0))
    return s.groupBy(month_start(F.col("allocation_date")).alias("month")).agg(
        F.approx_count_distinct("unit_id", 0.01).alias("active_units")
    )


def unit_day_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit-days with more than one live record before the unit-day choice (a
    warning: staging still resolves them)."""
    cur = current_allocation_records(Feeds(spark, source_dir).unit_allocations)
    g = cur.groupBy(
        F.col("id_rec_unit").alias("unit_id"), F.to_date("allocation_date").alias("allocation_date")
    ).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_set("id_rec")).alias("id_recs"),
    )
    return report_warning("unit_day_key_check", g.where(F.col("n_records") > 1))


def downtime_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return downtime_event_frame(Feeds(spark, source_dir).unit_downtimes)


def recent_downtime_events(spark: SparkSession, source_dir: str) -> DataFrame:
    start = reporting_window_start(AS_OF)
    ev = downtime_event_frame(Feeds(spark, source_dir).unit_downtimes)
    return ev.where(F.col("start_day") > F.lit(start)).select(
        "event_id", "unit_id", "start_day", "end_day", "days_down", "total_hours"
    )


def downtime_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours of each current downtime entry as reported, else from its day span.

    The span runs from the first day's midnight to the end of the last day
    (``as_of`` for open entries); hours are counted as hour boundaries crossed.
    The feed has no time of day, so the span only stands in where no hours are reported.
    """
    cur = current_downtimes(Feeds(spark, source_dir).unit_downtimes)
    start = F.col("first_day").cast("timestamp_ntz")
    end_day = F.coalesce(F.date_add("last_day", 1), F.lit(AS_OF))
    end = end_day.cast("timestamp_ntz")
    span_hours = F.timestamp_diff("HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end))
    reported = F.coalesce("total_downtime_hours", "hours_down")
    return cur.select(
        F.col("id_rec").alias("downtime_id"),
        F.col("id_rec_parent").alias("unit_id"),
        "first_day", "last_day",
        F.col("last_day").isNull().alias("is_open"),
        span_hours.cast("double").alias("span_hours"),
        reported.alias("reported_hours"),
        F.coalesce(reported, span_hours.cast("double")).alias("duration_hours"),
        F.when(reported.isNotNull(), F.lit("reported")).otherwise(F.lit("span")).alias("duration_source"),
    )



# Reference SQL (DuckDB dialect) for the staged allocations and the queries
# built on them; tests compare the Spark jobs with it.
STAGED_ALLOCATIONS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_rec ORDER BY synced_at DESC) AS rn
    FROM unit_allocations
  ) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
), per_day AS (
  SELECT *, row_number() OVER (
    PARTITION BY id_rec_unit, CAST(allocation_date AS DATE) ORDER BY synced_at DESC, id_rec) AS rn2
  FROM cur
), staged AS (
  SELECT id_rec_unit AS unit_id, CAST(allocation_date AS DATE) AS allocation_date, id_rec,
         vol_oil_m3 / 0.158987294928 AS oil_bbl, vol_gas_m3 / 28.316846592 AS gas_mcf,
         vol_water_m3 / 0.158987294928 AS water_bbl, vol_ngl_m3 / 0.158987294928 AS ngl_bbl,
         vol_cond_m3 / 0.158987294928 AS condensate_bbl, downtime_hours,
         coalesce(vol_oil_m3 / 0.158987294928, 0) + coalesce(vol_gas_m3 / 28.316846592, 0) / 6 AS boe,
         synced_at
  FROM per_day WHERE rn2 = 1
)
"""

FIRST_PRODUCTION_SQL = STAGED_ALLOCATIONS_SQL + """
SELECT unit_id, min(allocation_date) AS first_record_date,
       min(CASE WHEN oil_bbl > 0 OR condensate_bbl > 0 OR ngl_bbl > 0 OR gas_mcf > 0
                THEN allocation_date END) AS first_hydrocarbon_date,
       datediff('day', min(allocation_date),
                min(CASE WHEN oil_bbl > 0 OR condensate_bbl > 0 OR ngl_bbl > 0 OR gas_mcf > 0
                         THEN allocation_date END)) AS days_to_first_hydrocarbon
FROM staged GROUP BY unit_id
"""

PRODUCTION_RATIOS_SQL = STAGED_ALLOCATIONS_SQL + """
, sums AS (
  SELECT unit_id, date_trunc('month', allocation_date)::DATE AS month,
         coalesce(sum(oil_bbl), 0) AS oil, coalesce(sum(gas_mcf), 0) AS gas,
         coalesce(sum(water_bbl), 0) AS water, count(*) AS n
  FROM staged GROUP BY 1, 2
)
SELECT unit_id, month,
       CASE WHEN gas > 0 AND oil > 0 THEN gas / oil END AS gas_oil_ratio,
       CASE WHEN water > 0 AND oil > 0 THEN water / (oil + water) END AS water_cut,
       CASE WHEN oil > 0 THEN oil / n END AS daily_oil
FROM sums
"""

UNIT_DAY_KEY_CHECK_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_rec ORDER BY synced_at DESC) AS rn
    FROM unit_allocations
  ) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
)
SELECT id_rec_unit AS unit_id, CAST(allocation_date AS DATE) AS allocation_date,
       count(*) AS n_records, list_sort(list_distinct(list(id_rec))) AS id_recs
FROM cur GROUP BY 1, 2 HAVING count(*) > 1
"""


# ---------------------------------------------------------------------------
# Net and lost volumes, multi-feed unit event log
# ---------------------------------------------------------------------------
TARGET_WINDOW_DAYS = 30


def down_hours_by_day(entries: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Hours down per unit and day from current downtime entries.

    The reported hours of an entry are spread evenly over its days, open entries
    lasting until the day before ``as_of``. Without reported hours its days are
    fully down. Overlapping entries add up to 24 hours a day at most."""
    last = F.greatest("first_day", F.coalesce("last_day", F.date_sub(F.lit(as_of), 1)))
    per_day = F.coalesce("total_downtime_hours", "hours_down") / (F.datediff(last, "first_day") + 1)
    days = entries.where("first_day IS NOT NULL").select(
        F.col("id_rec_parent").alias("unit_id"), F.coalesce(per_day, F.lit(24.0)).alias("hours"),
        F.explode(F.sequence("first_day", last)).alias("allocation_date"))
    return days.groupBy("unit_id", "allocation_date").agg(F.least(F.sum("hours"), F.lit(24.0)).alias("entry_hours"))


def join_unit_days(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Joins two tables with a row per unit and day. Neither is broadcast: such rows pack so
    well that a small file can hold more of them than fit in one process."""
    return left.join(right.hint("merge"), ["unit_id", "allocation_date"], how)


def lost_volumes(daily: DataFrame, down_hours: DataFrame, targets: DataFrame) -> DataFrame:
    """``daily`` with ``down_hours``, ``has_target``, and per phase the daily target
    rate and the volume lost to downtime: target / 24 x hours down.

    The target is the rate in use on that day. Where none is recorded for a phase, it is
    the unit's average over its last 30 days without downtime, however long ago they
    lie. An allocation's own downtime hours count before those of downtime entries."""
    joined = join_unit_days(join_unit_days(daily, down_hours, "left"), targets.withColumn("has_target", F.lit(True)), "left")
    hours = F.least(F.greatest(F.coalesce("downtime_hours", "entry_hours", F.lit(0.0)), F.lit(0.0)), F.lit(24.0))
    out = joined.withColumn("down_hours", hours).withColumn("is_up", F.col("down_hours") == 0).withColumn(
        "has_target", F.coalesce("has_target", F.lit(False)))
    up_days = Window.partitionBy("unit_id", "is_up").orderBy("allocation_date").rowsBetween(1 - TARGET_WINDOW_DAYS, 0)
    before = Window.partitionBy("unit_id").orderBy("allocation_date").rowsBetween(Window.unboundedPreceding, -1)
    phases = (("forecast_oil", "oil_bbl"), ("forecast_gas", "gas_mcf"))
    for _, volume in phases:
        out = out.withColumn(f"__usual_{volume}", F.when(F.col("is_up"), F.avg(volume).over(up_days)))
    for rate, volume in phases:
        usual = F.last(f"__usual_{volume}", ignorenulls=True).over(before)
        out = out.withColumn(f"target_{volume}", F.coalesce(F.col(rate), usual))
    return out.select(*daily.columns, "down_hours", "has_target", *[f"target_{v}" for _, v in phases], *[
        (F.col(f"target_{v}") / 24 * F.col("down_hours")).alias(f"lost_{v}") for _, v in phases])


def net_and_lost_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per completion unit-day: net volumes at the well's operating NRI and
    volumes lost to downtime against the target rates, both also as BOE.

    ``lost_volumes`` states how targets and hours are found. Downtime BOE is reported
    negated, as a loss. Oil and gas are netted at their own interests of the company
    with the highest oil interest in the well (ties to the lowest company id).
    """
    from welldeck.plans.finance import net_revenue_by_well

    f = Feeds(spark, source_dir)
    daily = daily_production(stage_allocations(f.unit_allocations), unit_key_lookup(f.well_sources))
    per_eid = best_record(
        net_revenue_by_well(f), ["eid"], [F.col("oil_nri_pct").desc_nulls_last(), F.col("company_id").asc()],
    ).select("eid", F.col("company_id").alias("nri_company_id"), "oil_nri_pct", "gas_nri_pct")
    lost = lost_volumes(daily, down_hours_by_day(current_downtimes(f.unit_downtimes)), targets_in_use(f.production_targets))
    # Unresolved units carry a null EID; spread those keys so they do not meet in one partition.
    link = spread_null_key(F.col("eid"), F.col("unit_id"))
    j = lost.withColumn("__link", link).join(per_eid.withColumnRenamed("eid", "__link"), "__link", "left")
    net_oil = F.col("oil_bbl") * F.col("oil_nri_pct").cast("double") / 100
    net_gas = F.col("gas_mcf") * F.col("gas_nri_pct").cast("double") / 100
    return j.select(
        "unit_id", "allocation_date", "eid", "nri_company_id", "oil_nri_pct", "gas_nri_pct", "oil_bbl", "gas_mcf",
        net_oil.alias("net_oil_bbl"), net_gas.alias("net_gas_mcf"), boe(net_oil, net_gas).alias("net_boe"),
        "down_hours", "has_target", "target_oil_bbl", "target_gas_mcf", "lost_oil_bbl", "lost_gas_mcf",
        (-boe(F.col("lost_oil_bbl"), F.col("lost_gas_mcf"))).alias("downtime_boe"),
    )


def production_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily target rates per unit in BOE per day and hour: the target that actual
    volumes are measured against, and the budget alone. Of several records for a
    unit-day the newest counts; deleted ones don't."""
    cur = latest_live(Feeds(spark, source_dir).production_targets, ["id_rec"], "synced_at", deleted=F.col("is_deleted")).withColumn(
        "boe_per_day", F.when(F.coalesce("rate_oil_m3_per_day", "rate_gas_m3_per_day").isNotNull(), boe(
            F.col("rate_oil_m3_per_day") / M3_PER_BBL, F.col("rate_gas_m3_per_day") / M3_PER_MCF)))
    newest = F.struct("synced_at", "id_rec")
    g = cur.groupBy(F.col("id_rec_unit").alias("unit_id"), "target_date").agg(
        F.max_by("boe_per_day", F.when(F.coalesce("is_used_for_difference", F.lit(False)), newest)).alias("target_boe_per_day"),
        F.max_by("boe_per_day", F.when(F.lower(F.trim("target_type")) == "budget", newest)).alias("budget_boe_per_day"))
    return g.select("*", (F.col("target_boe_per_day") / 24).alias("target_boe_per_hour"),
                    (F.col("budget_boe_per_day") / 24).alias("budget_boe_per_hour"))


def targets_in_use(raw: DataFrame) -> DataFrame:
    """Per unit and day, the daily rates (bbl, mcf) of the target that actual volumes
    are measured against. Of several such records the last synced counts."""
    cur = latest_live(raw, ["id_rec"], "synced_at", deleted=F.col("is_deleted")).where(is_true(F.col("is_used_for_difference")))
    rates = F.struct((F.col("rate_oil_m3_per_day") / M3_PER_BBL).alias("forecast_oil"),
                     (F.col("rate_gas_m3_per_day") / M3_PER_MCF).alias("forecast_gas"))
    return cur.groupBy(F.col("id_rec_unit").alias("unit_id"), F.col("target_date").alias("allocation_date")).agg(
        F.max_by(rates, F.struct("synced_at", "id_rec")).alias("rates")).select("unit_id", "allocation_date", "rates.*")


def forecast_vs_actual_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual oil and gas of each well and month beside the target rates in use.

    Only unit-days that have both an allocation and a target count (``unit_days``).
    A day whose target lacks a phase's rate is left out of both sums of that phase;
    a missing actual volume counts as none. The variance is in percent of the
    forecast, null when that is zero."""
    f = Feeds(spark, source_dir)
    daily = daily_production(stage_allocations(f.unit_allocations), unit_key_lookup(f.well_sources)).where("eid IS NOT NULL")
    both = join_unit_days(daily, targets_in_use(f.production_targets), "inner")
    sums = [F.count(F.lit(1)).alias("unit_days")]
    columns = ["eid", "month", "unit_days"]
    for phase, volume in (("oil", "oil_bbl"), ("gas", "gas_mcf")):
        rate = F.col(f"forecast_{phase}")
        covered = F.when(rate.isNotNull(), F.coalesce(volume, F.lit(0.0)))
        sums += [F.coalesce(F.sum(covered), F.lit(0.0)).alias(f"actual_{volume}"),
                 F.coalesce(F.sum(rate), F.lit(0.0)).alias(f"forecast_{volume}")]
        actual, forecast = F.col(f"actual_{volume}"), F.col(f"forecast_{volume}")
        columns += [actual, forecast, F.when(forecast != 0, (actual - forecast) / forecast * 100).alias(f"{phase}_variance_pct")]
    monthly = both.groupBy("eid", month_start(F.col("allocation_date")).alias("month")).agg(*sums).select(*columns)
    return table(spark, source_dir, "fct_forecast_vs_actual_monthly").write_partitions(
        monthly, F.date_format("month", "yyyy-MM"), cluster_by=["eid"])


def production_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly production per well as (category, metric, value) rows, nulls dropped."""
    f = Feeds(spark, source_dir)
    monthly = monthly_production(daily_production(stage_allocations(f.unit_allocations), unit_key_lookup(f.well_sources)), None)
    return unpivot_metrics(monthly, ["well_key", "month"], {"liquids": ["oil_bbl", "water_bbl"], "gas": ["gas_mcf"]})


def incremental_merge_by_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit event log fed by two feed types, allocation records and downtime
    entries, each upserted past its own sync high-water mark so that a feed
    synced months late is never hidden behind the faster one. A record whose
    newest version is deleted leaves the log."""
    from welldeck.operators.merge import merge_by_feed

    f = Feeds(spark, source_dir)
    alloc = latest_live(f.unit_allocations, ["id_rec"], "synced_at").select(
        F.col("id_rec").alias("record_id"), F.col("id_rec_unit").alias("unit_id"),
        F.to_date("allocation_date").alias("event_date"), "synced_at", "is_deleted",
        (F.col("vol_oil_m3") / F.lit(M3_PER_BBL)).alias("oil_bbl"),
        F.col("downtime_hours").alias("hours"),
    )
    down = latest_live(f.unit_downtimes, ["id_rec"], "synced_at").select(
        F.col("id_rec").alias("record_id"), F.col("id_rec_parent").alias("unit_id"),
        F.col("first_day").alias("event_date"), "synced_at", "is_deleted",
        F.lit(None).cast("double").alias("oil_bbl"),
        F.coalesce("total_downtime_hours", "hours_down").alias("hours"),
    )
    store = table(spark, source_dir, "fct_unit_feed_events")
    merge_by_feed(store, {"allocation": alloc, "downtime": down}, ["record_id"], "synced_at",
                  F.date_format("event_date", "yyyy-MM"))
    return store.read().select("feed_type", "record_id", "unit_id", "event_date", "synced_at", "oil_bbl", "hours")


def unit_event_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit event log with the details of the record behind each event: volumes of
    an allocation, codes and last day of a downtime entry."""
    f = Feeds(spark, source_dir)
    volumes = current_allocation_records(f.unit_allocations).select(
        F.col("id_rec").alias("id"), (F.col("vol_gas_m3") / F.lit(M3_PER_MCF)).alias("gas_mcf"),
        (F.col("vol_water_m3") / F.lit(M3_PER_BBL)).alias("water_bbl"))
    outages = current_downtimes(f.unit_downtimes).select(
        F.col("id_rec").alias("id"), "downtime_type", "code_1", "code_2", "code_3", "last_day")
    return join_by_type(incremental_merge_by_feed(spark, source_dir), "feed_type", "record_id",
                        {"allocation": volumes, "downtime": outages})


PRODUCTION_DAILY_SQL = STAGED_ALLOCATIONS_SQL + """
, wcur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_system, record_id
      ORDER BY updated_at DESC, CASE WHEN is_deleted THEN 1 ELSE 0 END DESC, eid ASC NULLS LAST) AS rn
    FROM well_sources
  ) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
), wkeys AS (
  SELECT source_system, record_id, nullif(trim(eid), '') AS eid, is_operated,
         lower(trim(unit_type)) AS unit_type,
         CASE WHEN length(regexp_replace(api_10, '[^0-9]', '', 'g')) >= 10
              THEN left(regexp_replace(api_10, '[^0-9]', '', 'g'), 10) END AS api
  FROM wcur
), units AS (
  SELECT record_id AS unit_id, eid AS unit_eid, api AS unit_api, unit_type FROM wkeys
  WHERE source_system = 'production'
), by_api AS (
  SELECT api, eid FROM (
    SELECT api, eid, row_number() OVER (
      PARTITION BY api ORDER BY coalesce(is_operated, false) DESC, eid) AS rn
    FROM wkeys WHERE api IS NOT NULL AND eid IS NOT NULL
  ) WHERE rn = 1
), daily AS (
  SELECT s.*, coalesce(u.unit_eid, b.eid) AS eid
  FROM staged s LEFT JOIN units u USING (unit_id) LEFT JOIN by_api b ON b.api = u.unit_api
  WHERE u.unit_type IS NULL OR u.unit_type = 'completion'
)
"""

PRODUCTION_DAILY_RESULT_SQL = PRODUCTION_DAILY_SQL + """
SELECT unit_id, allocation_date, eid, eid IS NOT NULL AS eid_resolved, oil_bbl, gas_mcf, water_bbl,
       ngl_bbl, boe, downtime_hours
FROM daily
"""


FORECAST_VS_ACTUAL_MONTHLY_SQL = PRODUCTION_DAILY_SQL + """
, tcur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_rec ORDER BY synced_at DESC, coalesce(is_deleted, false) DESC) AS rn
    FROM production_targets
  ) WHERE rn = 1 AND NOT coalesce(is_deleted, false) AND is_used_for_difference
), targets AS (
  SELECT id_rec_unit AS unit_id, target_date AS allocation_date, rate_oil_m3_per_day / 0.158987294928 AS f_oil,
         rate_gas_m3_per_day / 28.316846592 AS f_gas
  FROM tcur QUALIFY row_number() OVER (PARTITION BY id_rec_unit, target_date ORDER BY synced_at DESC, id_rec DESC) = 1
), s AS (
  SELECT eid, CAST(date_trunc('month', allocation_date) AS DATE) AS month, count(*) AS unit_days,
         coalesce(sum(coalesce(oil_bbl, 0)) FILTER (WHERE f_oil IS NOT NULL), 0) AS a_oil, coalesce(sum(f_oil), 0) AS f_oil,
         coalesce(sum(coalesce(gas_mcf, 0)) FILTER (WHERE f_gas IS NOT NULL), 0) AS a_gas, coalesce(sum(f_gas), 0) AS f_gas
  FROM daily JOIN targets USING (unit_id, allocation_date) WHERE eid IS NOT NULL GROUP BY 1, 2
)
SELECT eid, month, unit_days, a_oil AS actual_oil_bbl, f_oil AS forecast_oil_bbl,
       CASE WHEN f_oil <> 0 THEN (a_oil - f_oil) / f_oil * 100 END AS oil_variance_pct,
       a_gas AS actual_gas_mcf, f_gas AS forecast_gas_mcf,
       CASE WHEN f_gas <> 0 THEN (a_gas - f_gas) / f_gas * 100 END AS gas_variance_pct
FROM s
"""


def _ledger_version_order_sql() -> str:
    from welldeck.plans.ledger import version_order_sql

    return version_order_sql()


PRODUCTION_MONTHLY_SQL = PRODUCTION_DAILY_SQL + """
, layout AS (
  SELECT _line, trim(account) AS acct, trim(logic) = 'SUBTRACT' AS is_subtract,
         last_value(report_header IGNORE NULLS) OVER (
           ORDER BY _line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header
  FROM los_sheet
), accounts AS (
  SELECT * FROM (
    SELECT TRY_CAST(trim(split_part(acct, '/', 1)) AS INTEGER) AS main_account,
           TRY_CAST(trim(split_part(acct, '/', 2)) AS INTEGER) AS sub_account,
           is_subtract,
           CASE WHEN upper(header) LIKE '%REVENUE%' THEN 'Revenue'
                WHEN upper(header) LIKE '%TAX%' THEN 'Production & Ad Valorem Taxes'
                WHEN upper(header) LIKE '%OPERATING EXPENSE%' THEN 'Lease Operating Expenses'
                ELSE 'Other' END AS cat,
           row_number() OVER (PARTITION BY
             TRY_CAST(trim(split_part(acct, '/', 1)) AS INTEGER),
             TRY_CAST(trim(split_part(acct, '/', 2)) AS INTEGER) ORDER BY _line) AS rn
    FROM layout WHERE acct LIKE '%/%'
  ) WHERE rn = 1 AND main_account IS NOT NULL AND sub_account IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY """ + _ledger_version_order_sql() + """) AS rnl
  FROM ledger_lines
), lines AS (
  SELECT * FROM ranked WHERE rnl = 1 AND coalesce(lower(_operation_type), '') <> 'd'
), stmt AS (
  SELECT l.well_id, date_trunc('month', l.journal_date)::DATE AS journal_month, a.cat,
         l.gross_value * CASE WHEN a.is_subtract THEN -1 ELSE 1 END AS amt
  FROM lines l JOIN accounts a USING (main_account, sub_account) WHERE l.is_posted
), acct_eid AS (
  SELECT record_id AS well_id, right(trim(cost_center), 6) AS eid FROM wcur
  WHERE source_system = 'accounting' AND length(trim(cost_center)) >= 6
), los AS (
  SELECT e.eid, s.journal_month,
         sum(CASE WHEN cat = 'Revenue' THEN amt ELSE 0 END) AS los_revenue,
         sum(CASE WHEN cat = 'Lease Operating Expenses' THEN amt ELSE 0 END) AS los_loe,
         sum(CASE WHEN cat = 'Production & Ad Valorem Taxes' THEN amt ELSE 0 END) AS los_taxes,
         sum(amt) AS los_net_income
  FROM stmt s JOIN acct_eid e USING (well_id) GROUP BY 1, 2
), monthly AS (
  SELECT coalesce(eid, unit_id) AS well_key, date_trunc('month', allocation_date)::DATE AS month,
         eid IS NOT NULL AS eid_resolved,
         sum(coalesce(oil_bbl, 0)) AS oil_bbl, sum(coalesce(gas_mcf, 0)) AS gas_mcf,
         sum(coalesce(water_bbl, 0)) AS water_bbl, sum(coalesce(ngl_bbl, 0)) AS ngl_bbl,
         sum(boe) AS boe, count(*) AS days_reported,
         count(*) FILTER (WHERE oil_bbl > 0 OR gas_mcf > 0) AS producing_days
  FROM daily GROUP BY 1, 2, 3
)
SELECT m.*, l.los_revenue, l.los_loe, l.los_taxes, l.los_net_income
FROM monthly m LEFT JOIN los l ON m.eid_resolved AND l.eid = m.well_key AND l.journal_month = m.month
"""

DOWNTIME_EVENTS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_rec ORDER BY synced_at DESC) AS rn FROM unit_downtimes
  ) WHERE rn = 1 AND NOT coalesce(is_deleted, false) AND first_day > DATE '2021-12-31'
), marked AS (
  SELECT *, CASE WHEN lower(trim(downtime_type)) = 'single day'
                  AND first_day - lag(first_day) OVER w = 1 THEN 0 ELSE 1 END AS starts
  FROM cur WINDOW w AS (PARTITION BY id_rec_parent, code_1, code_2, code_3 ORDER BY first_day, id_rec)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY id_rec_parent, code_1, code_2, code_3 ORDER BY first_day, id_rec
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM marked
)
SELECT min(id_rec) AS event_id, id_rec_parent AS unit_id, code_1, code_2, code_3, min(first_day) AS start_day,
       coalesce(max(last_day), DATE '2024-12-31') AS end_day,
       CAST(coalesce(max(last_day), DATE '2024-12-31') - min(first_day) AS INTEGER) AS days_down,
       sum(coalesce(total_downtime_hours, hours_down, 0)) AS total_hours, count(*) AS entry_count
FROM runs GROUP BY id_rec_parent, code_1, code_2, code_3, run_no
"""

PRODUCTION_UPTIME_MONTHLY_SQL = STAGED_ALLOCATIONS_SQL + """
, g AS (
  SELECT unit_id, date_trunc('month', allocation_date)::DATE AS month,
         sum(coalesce(least(greatest(downtime_hours, 0), 24), 0)) AS hours_down, count(*) AS n,
         count(*) FILTER (WHERE oil_bbl > 0) AS producing_days, sum(oil_bbl) AS oil,
         sum(coalesce(oil_bbl, 0) + coalesce(ngl_bbl, 0) + coalesce(gas_mcf, 0) / 6) AS boe
  FROM staged GROUP BY 1, 2
)
SELECT unit_id, month, 24.0 * n - hours_down AS hours_on, hours_down,
       CASE WHEN 24.0 * n <> 0 THEN round((24.0 * n - hours_down) / (24.0 * n) * 100, 2) END AS uptime_pct,
       producing_days,
       CASE WHEN producing_days > 0 THEN oil / producing_days END AS oil_per_producing_day, boe
FROM g
"""

ALLOCATION_VOLUME_ANOMALIES_SQL = STAGED_ALLOCATIONS_SQL + """
, d AS (SELECT allocation_date AS day, count(*) AS row_count FROM staged GROUP BY 1),
s AS (
  SELECT day, row_count,
         avg(row_count) OVER w AS m, stddev_samp(row_count) OVER w AS sd, count(row_count) OVER w AS k
  FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT day, row_count,
       CASE WHEN k >= 2 THEN m END AS mean_before,
       CASE WHEN k >= 2 THEN sd END AS sd_before,
       CASE WHEN k >= 2 AND sd <> 0 THEN (row_count - m) / sd END AS z_score,
       coalesce(k >= 2 AND sd <> 0 AND abs((row_count - m) / sd) > 4, false) AS is_anomaly
FROM s
"""

UNIT_ACTIVITY_DAILY_SQL = STAGED_ALLOCATIONS_SQL + """
, span AS (SELECT unit_id, min(allocation_date) AS lo, max(allocation_date) AS hi FROM staged GROUP BY 1),
cal AS (
  SELECT unit_id, CAST(unnest(generate_series(lo, hi + INTERVAL 30 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
), dense AS (
  SELECT c.unit_id, c.day, s.unit_id IS NOT NULL AS has_record, s.oil_bbl
  FROM cal c LEFT JOIN staged s ON s.unit_id = c.unit_id AND s.allocation_date = c.day
), w AS (
  SELECT *, sum(oil_bbl) OVER (PARTITION BY unit_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS p7,
         sum(oil_bbl) OVER (PARTITION BY unit_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS p30
  FROM dense
)
SELECT unit_id, day, has_record, oil_bbl, p7 AS oil_prev_7, p30 AS oil_prev_30,
       coalesce(NOT (p7 < 1), true) AS is_active_7, coalesce(NOT (p30 < 1), true) AS is_active_30
FROM w
"""

STAGE_UNIT_ALLOCATIONS_SQL = STAGED_ALLOCATIONS_SQL + """
SELECT unit_id, allocation_date, id_rec, oil_bbl, gas_mcf, water_bbl, ngl_bbl, condensate_bbl, downtime_hours, boe,
       synced_at
FROM staged
"""

ALLOCATION_SURROGATE_KEYS_SQL = STAGED_ALLOCATIONS_SQL + """
SELECT unit_id, allocation_date, md5(coalesce(unit_id, '') || '|' || coalesce(strftime(allocation_date, '%Y-%m-%d'), ''))
  AS unit_day_key
FROM staged
"""

WEIGHTED_WATER_CUT_MONTHLY_SQL = STAGED_ALLOCATIONS_SQL + """
, sums AS (
  SELECT unit_id, date_trunc('month', allocation_date)::DATE AS month,
         coalesce(sum(oil_bbl), 0) AS oil, coalesce(sum(water_bbl), 0) AS water
  FROM staged GROUP BY 1, 2
), r AS (
  SELECT month, oil, CASE WHEN water > 0 AND oil > 0 THEN water / (oil + water) END AS wc FROM sums
)
SELECT month, CASE WHEN sum(oil) <> 0 THEN sum(coalesce(wc * oil, 0)) / sum(oil) END AS weighted_water_cut,
       count(*) AS unit_count
FROM r GROUP BY month
"""

RECENT_DOWNTIME_EVENTS_SQL = "SELECT event_id, unit_id, start_day, end_day, days_down, total_hours FROM (" + \
    DOWNTIME_EVENTS_SQL + ") WHERE start_day > DATE '2022-12-31'"

STREAMING_ALLOCATIONS_LATEST_SQL = STAGED_ALLOCATIONS_SQL + """
SELECT unit_id, allocation_date, id_rec, oil_bbl, gas_mcf, water_bbl, boe, synced_at FROM staged
"""
