"""Per-well performance scorecard and the full build that produces it.

Six per-well aggregates (production, statement totals, drilling, completion
jobs, downtime, recent rates) are each reduced to one row per EID first and
then left-joined to the well spine, so every join is one-to-one and no fact
table is ever joined to another fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.operators.storage import publish, table
from welldeck.plans import drilling, ledger, production, wells
from welldeck.sources.feeds import Feeds

AS_OF = dt.date(2025, 1, 1)
RECENT_DAYS = 30
DOWNTIME_RECENT_DAYS = 365


def production_by_well(daily: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    resolved = daily.where(F.col("eid_resolved"))
    monthly = production.monthly_production(resolved, None)
    peaks = monthly.groupBy(F.col("well_key").alias("eid")).agg(
        F.max("boe").alias("peak_monthly_boe"),
        F.count_if(F.col("producing_days") > 0).alias("producing_months"),
    )
    totals = resolved.groupBy("eid").agg(
        F.sum(F.coalesce("oil_bbl", F.lit(0.0))).alias("cum_oil_bbl"),
        F.sum(F.coalesce("gas_mcf", F.lit(0.0))).alias("cum_gas_mcf"),
        F.sum(F.coalesce("water_bbl", F.lit(0.0))).alias("cum_water_bbl"),
        F.sum("boe").alias("cum_boe"),
        F.min(F.when((F.col("oil_bbl") > 0) | (F.col("gas_mcf") > 0), F.col("allocation_date"))).alias("first_production_day"),
        F.max("allocation_date").alias("last_record_day"),
    )
    recent = resolved.join(totals.select("eid", "last_record_day"), "eid").where(
        F.col("allocation_date") > F.date_sub("last_record_day", RECENT_DAYS)
    ).groupBy("eid").agg(
        F.avg(F.coalesce("oil_bbl", F.lit(0.0))).alias("avg_oil_last_30d"),
        F.avg("boe").alias("avg_boe_last_30d"),
    )
    return totals.join(peaks, "eid", "left").join(recent, "eid", "left").withColumn(
        "days_since_last_record", F.datediff(F.lit(as_of), F.col("last_record_day"))
    )


def statement_by_well(stmt_monthly: DataFrame) -> DataFrame:
    return stmt_monthly.groupBy("eid").agg(
        F.sum("los_revenue").alias("los_revenue_total"),
        F.sum("los_loe").alias("los_loe_total"),
        F.sum("los_taxes").alias("los_taxes_total"),
        F.sum("los_net_income").alias("los_net_income_total"),
        F.count(F.lit(1)).alias("los_months"),
    )


def drilling_by_well(staged: DataFrame, rep: DataFrame, costs: DataFrame, time_log: DataFrame) -> DataFrame:
    """Drilling-system wells mapped to EIDs through the drilling records."""
    keys = staged.where((F.col("source_system") == "drilling") & F.col("eid").isNotNull()).select(
        F.col("record_id").alias("well_id"), "eid")
    summary = drilling.summary_by_well(rep, costs, time_log)
    jobs = drilling.job_headers(rep).groupBy("well_id").agg(
        F.count_if(F.lower(F.col("job_type")).contains("completion")).alias("completion_jobs"))
    per = summary.join(jobs, "well_id", "left").join(keys, "well_id", "inner")
    return per.groupBy("eid").agg(
        F.sum("job_count").alias("drilling_jobs"),
        F.sum("completion_jobs").alias("completion_jobs"),
        F.sum("total_cost").alias("drilling_cost"),
        F.sum("drilling_hours").alias("drilling_hours"),
        F.sum("npt_hours").alias("npt_hours"),
    )


def downtime_by_well(downtimes: DataFrame, lookup: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    cur = production.current_downtimes(downtimes)
    hours = F.coalesce("total_downtime_hours", "hours_down", F.lit(0.0))
    j = cur.join(lookup.select(F.col("unit_id").alias("id_rec_parent"), "eid").where(F.col("eid").isNotNull()),
                 "id_rec_parent", "inner")
    return j.groupBy("eid").agg(
        F.sum(hours).alias("downtime_hours_lifetime"),
        F.sum(F.when(F.col("first_day") > F.lit(as_of - dt.timedelta(days=DOWNTIME_RECENT_DAYS)), hours)
              .otherwise(F.lit(0.0))).alias("downtime_hours_12m"),
        F.count(F.lit(1)).alias("downtime_entries"),
    )


def scorecard(spark: SparkSession, source_dir: str, *, staged_wells: DataFrame | None = None,
              staged_allocations: DataFrame | None = None) -> DataFrame:
    """Per-well scorecard; a full build passes its stored staged inputs so they
    are read once instead of being recomputed from the raw feeds."""
    f = Feeds(spark, source_dir)
    staged = staged_wells if staged_wells is not None else wells.staged_records(f.well_sources)
    wide = wells.well_wide(staged)
    golden = wells.golden_columns(wide)
    spine = wells.spine_columns(wide)
    lookup = production.unit_key_lookup(f.well_sources)
    allocs = staged_allocations if staged_allocations is not None else production.stage_allocations(f.unit_allocations)
    daily = production.daily_production(allocs, lookup)
    prod = production_by_well(daily)
    los = statement_by_well(ledger.statement_monthly_frame(spark, source_dir))
    rep = drilling.reports(f.drill_reports)
    drl = drilling_by_well(staged, rep, f.drill_costs, f.drill_time_log)
    dt_ = downtime_by_well(f.unit_downtimes, lookup)
    card = (
        spine.select("eid", "source_count", "source_list")
        .join(golden.select("eid", "well_name", "api_10", "state", "is_operated"), "eid", "left")
        .join(prod, "eid", "left").join(los, "eid", "left").join(drl, "eid", "left").join(dt_, "eid", "left")
    )
    return card.select(
        "*",
        F.col("cum_boe").isNotNull().alias("has_production"),
        F.col("los_months").isNotNull().alias("has_financials"),
        F.col("drilling_jobs").isNotNull().alias("has_drilling"),
        F.col("downtime_entries").isNotNull().alias("has_downtime"),
    )


def well_scorecard(spark: SparkSession, source_dir: str, **inputs: DataFrame) -> DataFrame:
    return publish(spark, source_dir, "plat_well_scorecard", scorecard(spark, source_dir, **inputs),
                   cluster_by=["eid"])


def well_performance_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build in dependency order: staged allocations and well records, the
    well master, the monthly production fact, then the scorecard. Later steps
    read the staged tables stored by earlier ones instead of restaging the raw
    feeds. Each stored table is a new version, so readers of the previous build
    are undisturbed."""
    allocs = production.stage_unit_allocations(spark, source_dir)
    wells.stage_well_sources(spark, source_dir)
    staged_wells = table(spark, source_dir, "stg_well_sources").read()
    wells.golden_well_record(spark, source_dir)
    production.production_monthly(spark, source_dir, staged=allocs)
    return well_scorecard(spark, source_dir, staged_wells=staged_wells, staged_allocations=allocs)
