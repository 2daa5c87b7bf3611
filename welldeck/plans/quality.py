"""Data checks over the raw feeds: freshness, load-rule quarantine, row quality
scores and the validation run that executes every declared check.

A check is a DataFrame of violations; an empty result is a pass. Only counts
travel back to the driver; failing rows are written to a review table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.functions.dates import ntz_as_utc
from welldeck.functions.identifiers import api_10
from welldeck.operators.storage import publish, table
from welldeck.sources.feeds import LOAD_STAMP, Feeds

AS_OF = dt.datetime(2025, 1, 1)
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48
LATE_SYNC_DAYS = 30
FRESHNESS_FEEDS = [
    "well_sources", "unit_allocations", "unit_downtimes", "ledger_lines", "los_sheet", "ar_invoices",
    "ar_details", "drill_reports", "drill_time_log", "drill_costs", "forecast_outputs",
]


def freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Age in hours of each feed's newest load against warn and error thresholds."""
    f = Feeds(spark, source_dir)
    parts = []
    for name in FRESHNESS_FEEDS:
        stamp = F.col(LOAD_STAMP[name])
        if name == "ledger_lines":
            stamp = ntz_as_utc(stamp)
        parts.append(getattr(f, name).agg(F.max(stamp).alias("newest_load")).select(
            F.lit(name).alias("table_name"), "newest_load"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    age = (F.lit(int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())) - F.unix_micros("newest_load") / 1e6) / 3600.0
    return union.select(
        "table_name", "newest_load", age.alias("age_hours"),
        F.when(age > FRESHNESS_ERROR_HOURS, F.lit("error")).when(age > FRESHNESS_WARN_HOURS, F.lit("warn"))
        .otherwise(F.lit("ok")).alias("status"),
    )


ALLOCATION_RULES = [
    "negative_volume", "null_oil_or_gas", "downtime_out_of_range", "future_date", "late_sync", "unknown_unit",
]


def allocation_violations(raw: DataFrame, well_raw: DataFrame, as_of: dt.date = AS_OF.date()) -> DataFrame:
    """Every raw allocation row with the load rules it breaks (reason codes)."""
    units = well_raw.where(F.col("source_system") == "production").select(
        F.col("record_id").alias("known_unit")).distinct()
    vols = ["vol_oil_m3", "vol_gas_m3", "vol_water_m3", "vol_ngl_m3", "vol_cond_m3"]
    j = raw.join(units, raw["id_rec_unit"] == units["known_unit"], "left")
    alloc_instant = ntz_as_utc(F.col("allocation_date"))
    tests: dict[str, Column] = {
        "negative_volume": F.greatest(*[F.coalesce(F.col(v) < 0, F.lit(False)) for v in vols]),
        "null_oil_or_gas": F.col("vol_oil_m3").isNull() | F.col("vol_gas_m3").isNull(),
        "downtime_out_of_range": F.coalesce((F.col("downtime_hours") < 0) | (F.col("downtime_hours") > 24), F.lit(False)),
        "future_date": F.to_date("allocation_date") > F.lit(as_of),
        "late_sync": F.unix_micros("synced_at") - F.unix_micros(alloc_instant) > F.lit(LATE_SYNC_DAYS * 86400 * 1_000_000),
        "unknown_unit": F.col("known_unit").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(tests[r], F.lit(r)) for r in ALLOCATION_RULES]))
    return j.select(*raw.columns, reasons.alias("reasons"))


def quarantine(violations: DataFrame) -> DataFrame:
    bad = violations.where(F.size("reasons") > 0)
    return bad.groupBy("id_rec", "synced_at").agg(
        F.first("id_rec_unit").alias("id_rec_unit"),
        F.first("reasons").alias("reasons"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def validate_allocations_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine failing raw allocation rows with their reasons and pass the
    clean rows on. Rows are checked once and stored in one table, whose ``clean``
    and ``quarantined`` partitions later jobs read by themselves."""
    f = Feeds(spark, source_dir)
    checked = allocation_violations(f.unit_allocations, f.well_sources)
    store = table(spark, source_dir, "checked_unit_allocations")
    store.write_partitions(checked, F.when(F.size("reasons") > 0, "quarantined").otherwise("clean"), cluster_by=["id_rec_unit"])
    q = quarantine(store.read_partitions(["quarantined"]))
    log = logging.getLogger("welldeck.checks")
    for r in reason_counts(q).collect():
        log.warning("validate_allocations_feed: %s failing rows for %s", r["failing_rows"], r["reason"])
    return q.select("id_rec", "synced_at", "id_rec_unit", "reasons", "n_copies")


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Failing row copies per reason code."""
    return quarantined.select(F.explode("reasons").alias("reason"), "n_copies").groupBy("reason").agg(
        F.sum("n_copies").alias("failing_rows"))


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return freshness(spark, source_dir)


# Row defects of a well source record and their penalty weights.
ROW_DEFECTS = {
    "missing_api": 20,
    "invalid_api": 10,
    "missing_name": 15,
    "name_too_long": 5,
    "name_untrimmed": 5,
    "sentinel_spud_date": 10,
    "missing_location": 15,
    "missing_state": 10,
    "missing_key": 10,
}
MAX_NAME_LENGTH = 100


def row_defects(raw: DataFrame) -> DataFrame:
    name = F.col("well_name")
    api_text = F.trim(F.col("api_10"))
    defects = {
        "missing_api": api_text.isNull() | (api_text == ""),
        "invalid_api": api_text.isNotNull() & (api_text != "") & api_10(api_text).isNull(),
        "missing_name": name.isNull() | (F.trim(name) == ""),
        "name_too_long": F.coalesce(F.length(name) > MAX_NAME_LENGTH, F.lit(False)),
        "name_untrimmed": F.coalesce(name != F.trim(name), F.lit(False)),
        "sentinel_spud_date": F.coalesce(F.col("spud_date") <= F.lit(dt.date(1900, 1, 1)), F.lit(False)),
        "missing_location": F.col("surface_latitude").isNull() | F.col("surface_longitude").isNull(),
        "missing_state": F.col("state").isNull() | (F.trim("state") == ""),
        "missing_key": (F.col("source_system").isin("production", "drilling", "forecast") & F.col("eid").isNull())
        | ((F.col("source_system") == "accounting") & F.col("cost_center").isNull()),
    }
    flags = [F.coalesce(test, F.lit(False)).alias(f"has_{k}") for k, test in defects.items()]
    out = raw.select("source_system", "record_id", "updated_at", *flags)
    penalty = sum(F.when(F.col(f"has_{k}"), F.lit(w)).otherwise(F.lit(0)) for k, w in ROW_DEFECTS.items())
    return out.select("*", F.greatest(F.lit(100) - penalty, F.lit(0)).cast("int").alias("quality_score"))


def row_quality_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flag per defect for each current well source record and a 0-100 score
    of 100 minus the weighted penalties."""
    from welldeck.plans.wells import current_records

    return row_defects(current_records(Feeds(spark, source_dir).well_sources))


def validation_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Execute every declared check, store each check's failing rows for review
    and report one row per check. Warnings never stop the run."""
    from welldeck.plans import drilling, finance, ledger, production

    checks: list[tuple[str, DataFrame, Column]] = []

    def stored(name: str, df: DataFrame) -> DataFrame:
        return publish(spark, source_dir, f"check_{name}", df)

    for name, fn in [
        ("ledger_daily_balance_check", ledger.ledger_daily_balance_check),
        ("ar_orphan_settlements", finance.ar_orphan_settlements),
        ("unit_day_key_check", production.unit_day_key_check),
        ("expense_deck_total_check", finance.expense_deck_total_check),
    ]:
        rows = stored(name, fn(spark, source_dir))
        checks.append((name, rows, F.count(F.lit(1))))
    q = validate_allocations_feed(spark, source_dir)
    checks.append(("validate_allocations_feed", q, F.coalesce(F.sum("n_copies"), F.lit(0))))
    results = []
    for name, rows, measure in checks:
        results.append(rows.agg(measure.cast("bigint").alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows"))
    rules = drilling.time_log_value_checks(spark, source_dir).select(
        F.col("rule").alias("check_name"), F.col("failing_rows").cast("bigint").alias("failing_rows"))
    fresh = stored("feed_freshness_errors", freshness(spark, source_dir).where(F.col("status") == "error"))
    results.append(rules)
    results.append(fresh.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit("feed_freshness_errors").alias("check_name"), "failing_rows"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("check_name", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


# Reference SQL (DuckDB dialect) for the allocation load rules.
VALIDATE_ALLOCATIONS_FEED_SQL = """
WITH units AS (SELECT DISTINCT record_id FROM well_sources WHERE source_system = 'production'),
t AS (
  SELECT a.*,
    list_filter([
      CASE WHEN vol_oil_m3 < 0 OR vol_gas_m3 < 0 OR vol_water_m3 < 0 OR vol_ngl_m3 < 0 OR vol_cond_m3 < 0
           THEN 'negative_volume' END,
      CASE WHEN vol_oil_m3 IS NULL OR vol_gas_m3 IS NULL THEN 'null_oil_or_gas' END,
      CASE WHEN downtime_hours < 0 OR downtime_hours > 24 THEN 'downtime_out_of_range' END,
      CASE WHEN CAST(allocation_date AS DATE) > DATE '2025-01-01' THEN 'future_date' END,
      CASE WHEN synced_at > (allocation_date + INTERVAL 30 DAY) AT TIME ZONE 'UTC' THEN 'late_sync' END,
      CASE WHEN u.record_id IS NULL THEN 'unknown_unit' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM unit_allocations a LEFT JOIN units u ON u.record_id = a.id_rec_unit
)
SELECT id_rec, synced_at, any_value(id_rec_unit) AS id_rec_unit, any_value(reasons) AS reasons,
       count(*) AS n_copies
FROM t WHERE len(reasons) > 0 GROUP BY id_rec, synced_at
"""

FEED_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'well_sources' AS table_name, max(updated_at) AS newest_load FROM well_sources
  UNION ALL SELECT 'unit_allocations', max(synced_at) FROM unit_allocations
  UNION ALL SELECT 'unit_downtimes', max(synced_at) FROM unit_downtimes
  UNION ALL SELECT 'ledger_lines', max(_flow_published_at) AT TIME ZONE 'UTC' FROM ledger_lines
  UNION ALL SELECT 'los_sheet', max(synced_at) FROM los_sheet
  UNION ALL SELECT 'ar_invoices', max(synced_at) FROM ar_invoices
  UNION ALL SELECT 'ar_details', max(synced_at) FROM ar_details
  UNION ALL SELECT 'drill_reports', max(synced_at) FROM drill_reports
  UNION ALL SELECT 'drill_time_log', max(synced_at) FROM drill_time_log
  UNION ALL SELECT 'drill_costs', max(synced_at) FROM drill_costs
  UNION ALL SELECT 'forecast_outputs', max(synced_at) FROM forecast_outputs
)
SELECT table_name, newest_load,
       (epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(newest_load)) / 3600.0 AS age_hours,
       CASE WHEN (epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(newest_load)) / 3600.0 > 48 THEN 'error'
            WHEN (epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(newest_load)) / 3600.0 > 24 THEN 'warn'
            ELSE 'ok' END AS status
FROM n
"""
