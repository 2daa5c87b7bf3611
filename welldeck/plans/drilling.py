"""Drilling: daily report facts with fallback link tiers, time and cost facts,
non-productive time, per-job and per-well rollups, checks and a metric layer.

Child rows (cost lines, time entries) are attached to their daily report by the
first link tier that resolves: the report id, else (job, report number), else
(job, day) to that day's highest-numbered report. Each tier's lookup is reduced
to one row per key before the join, so attaching never multiplies children;
children are then aggregated per report before joining the reports (aggregate
before join), which keeps the report side a one-to-one left join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.functions.dates import ntz_as_utc
from welldeck.operators.checks import check_values
from welldeck.operators.dedup import best_record, is_true
from welldeck.operators.joins import spread_null_key
from welldeck.operators.storage import publish, table
from welldeck.sources.feeds import Feeds

AS_OF = dt.date(2025, 1, 1)
MAX_ENTRY_HOURS = 24.0
KNOWN_ACTIVITIES = ["DRILL", "TRIP", "CIRC", "CASING", "CEMENT", "RIG UP", "NPT", "WAIT"]
FLOOR_STAMP = "1900-01-01 00:00:00"


def reports(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["report_id"])


def job_headers(rep: DataFrame) -> DataFrame:
    """Per job: the well and type of its lowest-numbered report."""
    first = best_record(rep, ["job_id"], [F.col("report_number").asc(), F.col("report_id").asc()])
    return first.select("job_id", "well_id", "job_type")


def time_fact(time_log: DataFrame, rep: DataFrame) -> DataFrame:
    t = time_log.dropDuplicates(["time_log_id"]).where(~is_true(F.col("is_inactive")))
    r = rep.select(F.col("report_id").alias("__link"), "report_date")
    link = spread_null_key(F.col("job_report_id"), F.col("time_log_id"))
    j = t.withColumn("__link", link).join(r, "__link", "left")
    return j.select(
        "time_log_id", "job_id",
        F.coalesce(F.col("report_date"), F.to_date("start_datetime")).alias("report_date"),
        F.col("report_date").isNull().alias("date_from_start"),
        F.upper(F.trim(F.col("activity_code"))).alias("activity_code"),
        "duration_hours", "problem_time_hours",
    )


def npt_frame(time_log: DataFrame) -> DataFrame:
    t = time_log.dropDuplicates(["time_log_id"])
    is_npt = (F.col("problem_time_hours") > 0) | (F.upper(F.trim(F.col("activity_code"))) == "NPT")
    hours = F.when(F.col("problem_time_hours") > 0, F.col("problem_time_hours")).otherwise(F.col("duration_hours"))
    return t.where(is_npt).select(
        "time_log_id", "job_id", "start_datetime",
        hours.alias("npt_hours"),
        (~is_true(F.col("is_inactive")) & (hours > 0) & (hours <= MAX_ENTRY_HOURS)).alias("is_countable"),
    )


def attach_to_reports(children: DataFrame, rep: DataFrame) -> DataFrame:
    """Resolve each child's report through three link tiers (see module doc)."""
    by_id = rep.select(F.col("report_id").alias("t1_report"))
    by_number = (
        rep.groupBy("job_id", "report_number").agg(F.min("report_id").alias("t2_report"))
    )
    by_day = best_record(
        rep, ["job_id", "report_date"], [F.col("report_number").desc(), F.col("report_id").asc()]
    ).select("job_id", F.col("report_date").alias("child_day"), F.col("report_id").alias("t3_report"))
    link = spread_null_key(F.col("job_report_id"), F.monotonically_increasing_id())
    j = (
        children.withColumn("__link", link).join(by_id, F.col("__link") == by_id["t1_report"], "left")
        .join(by_number, ["job_id", "report_number"], "left")
        .join(by_day, ["job_id", "child_day"], "left")
    )
    report_id = F.coalesce("t1_report", "t2_report", "t3_report")
    tier = F.when(F.col("t1_report").isNotNull(), 1).when(F.col("t2_report").isNotNull(), 2).when(
        F.col("t3_report").isNotNull(), 3)
    return j.select("*", report_id.alias("report_id"), tier.alias("tier")).drop("__link").where(
        F.col("report_id").isNotNull())


def daily_drilling(rep: DataFrame, costs: DataFrame, time_log: DataFrame) -> DataFrame:
    c = costs.dropDuplicates(["cost_line_id"]).select(
        "job_id", "job_report_id", "report_number", F.col("cost_date").alias("child_day"),
        F.lit("cost").alias("kind"), F.col("field_estimate_cost").alias("cost"),
        F.lit(None).cast("double").alias("hours"), F.lit(None).cast("double").alias("npt"),
    )
    t = time_log.dropDuplicates(["time_log_id"]).where(
        ~is_true(F.col("is_inactive")) & (F.abs(F.col("duration_hours")) <= MAX_ENTRY_HOURS)
    ).select(
        "job_id", "job_report_id", "report_number", F.to_date("start_datetime").alias("child_day"),
        F.lit("time").alias("kind"), F.lit(None).cast("double").alias("cost"),
        F.col("duration_hours").alias("hours"), F.col("problem_time_hours").alias("npt"),
    )
    attached = attach_to_reports(c.unionByName(t), rep)
    per_report = attached.groupBy("report_id").agg(
        F.sum("cost").alias("total_cost"),
        F.sum("hours").alias("total_hours"),
        F.sum(F.coalesce("npt", F.lit(0.0))).alias("npt_hours"),
        F.count_if(F.col("kind") == "cost").alias("cost_lines"),
        F.count_if(F.col("kind") == "time").alias("time_entries"),
        F.bool_or(F.col("tier") > 1).alias("used_fallback"),
    )
    j = rep.select("report_id", "job_id", "report_date", "report_number").join(per_report, "report_id", "left")
    zero = F.lit(0.0)
    return j.select(
        "report_id", "job_id", "report_date", "report_number",
        F.coalesce("total_cost", zero).alias("total_cost"),
        F.coalesce("total_hours", zero).alias("total_hours"),
        F.coalesce("npt_hours", zero).alias("npt_hours"),
        F.coalesce("cost_lines", F.lit(0).cast("bigint")).alias("cost_lines"),
        F.coalesce("time_entries", F.lit(0).cast("bigint")).alias("time_entries"),
        F.coalesce("used_fallback", F.lit(False)).alias("used_fallback"),
    )


def job_rollup(rep: DataFrame, costs: DataFrame) -> DataFrame:
    headers = job_headers(rep)
    span = rep.groupBy("job_id").agg(
        F.count_distinct("report_id").alias("report_count"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
        F.max("depth_end_ft").alias("max_depth_ft"),
        F.min("depth_end_ft").alias("min_depth_ft"),
    )
    cost = costs.dropDuplicates(["cost_line_id"]).groupBy("job_id").agg(
        F.sum("field_estimate_cost").alias("job_cost")
    )
    return headers.join(span, "job_id").join(cost, "job_id", "left")


def costs_enriched(costs: DataFrame, rep: DataFrame) -> DataFrame:
    c = costs.dropDuplicates(["cost_line_id"]).withColumn(
        "__link", spread_null_key(F.col("job_report_id"), F.col("cost_line_id")))
    r = rep.select(
        F.col("report_id").alias("__link"), F.col("report_id"), "report_date",
        F.col("well_id").alias("report_well_id"), F.col("synced_at").alias("report_synced_at"),
    )
    jobs = job_headers(rep).select("job_id", F.col("well_id").alias("job_well_id"))
    j = c.join(r, "__link", "left").join(jobs, "job_id", "left")
    floor = ntz_as_utc(F.lit(FLOOR_STAMP).cast("timestamp_ntz"))
    return j.select(
        "cost_line_id", "job_id", "report_id",
        F.coalesce("report_date", "cost_date").alias("report_date"),
        F.coalesce("report_well_id", "job_well_id").alias("well_id"),
        "cost_code",
        F.col("field_estimate_cost").alias("cost"),
        F.col("report_id").isNotNull().alias("has_report"),
        F.greatest(F.coalesce("synced_at", floor), F.coalesce("report_synced_at", floor)).alias("changed_at"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------
def drilling_time_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    out = time_fact(f.drill_time_log, reports(f.drill_reports))
    return publish(spark, source_dir, "fct_drilling_time", out, cluster_by=["job_id", "report_date"])


def npt_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return npt_frame(Feeds(spark, source_dir).drill_time_log)


def drilling_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    out = daily_drilling(reports(f.drill_reports), f.drill_costs, f.drill_time_log)
    return publish(spark, source_dir, "fct_daily_drilling", out, cluster_by=["job_id", "report_date"])


def drilling_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    j = job_rollup(reports(f.drill_reports), f.drill_costs)
    return j.select(
        "job_id", "well_id", "job_type", "report_count", "first_report_date", "last_report_date",
        (F.datediff("last_report_date", "first_report_date") + 1).alias("span_days"), "max_depth_ft",
    )


def budgets_by_job(budgets: DataFrame, rep: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per approved budget with its job, and the job's approved total and cost to
    date. The job's figures stand on each of its budgets, so they must not be summed over them."""
    one = budgets.dropDuplicates(["afe_id"])
    approved = one.groupBy("job_id").agg(F.sum("approved_amount").cast("decimal(28,2)").alias("job_approved_amount"))
    spent = costs.dropDuplicates(["cost_line_id"]).groupBy("job_id").agg(F.sum("field_estimate_cost").alias("job_cost"))
    jobs = approved.where(F.col("job_id").isNotNull()).join(spent, "job_id", "left").join(job_headers(rep), "job_id", "left")
    link = spread_null_key(F.col("job_id"), F.col("afe_id"))
    return one.withColumn("__job", link).join(jobs.withColumnRenamed("job_id", "__job"), "__job", "left").select(
        "afe_id", "job_id", "well_id", "job_type", "company_id", "afe_type_code", "approved_amount", "close_date",
        "job_approved_amount", "job_cost", (F.col("job_approved_amount").cast("double") - F.col("job_cost")).alias("job_variance"))


def job_budget_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    bridge = budgets_by_job(f.afe_budgets, reports(f.drill_reports), f.drill_costs)
    return publish(spark, source_dir, "bridge_job_budget", bridge, cluster_by=["job_id", "afe_id"])


JOB_BUDGET_BRIDGE_SQL = """
WITH b AS (SELECT DISTINCT ON (afe_id) * FROM afe_budgets),
r AS (SELECT DISTINCT ON (job_id) * FROM drill_reports ORDER BY job_id, report_number, report_id),
c AS (SELECT job_id, sum(field_estimate_cost) AS cost FROM (SELECT DISTINCT ON (cost_line_id) * FROM drill_costs) GROUP BY job_id),
a AS (SELECT job_id, sum(approved_amount) AS total FROM b WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT afe_id, b.job_id, r.well_id, r.job_type, b.company_id, afe_type_code, approved_amount, close_date,
       total AS job_approved_amount, CASE WHEN b.job_id IS NOT NULL THEN cost END AS job_cost, total - cost AS job_variance
FROM b LEFT JOIN r ON r.job_id = b.job_id LEFT JOIN c ON c.job_id = b.job_id LEFT JOIN a ON a.job_id = b.job_id
"""


def drilling_cost_per_foot(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    j = job_rollup(reports(f.drill_reports), f.drill_costs)
    footage = F.col("max_depth_ft") - F.col("min_depth_ft")
    cost = F.coalesce(F.col("job_cost"), F.lit(0.0))
    return j.select(
        "job_id", footage.alias("footage"), cost.alias("total_cost"),
        F.when(footage > 0, cost / footage).alias("cost_per_foot"),
    )


def summary_by_well(rep: DataFrame, costs: DataFrame, time_log: DataFrame) -> DataFrame:
    jobs = job_headers(rep).select("job_id", "well_id")
    cost = costs.dropDuplicates(["cost_line_id"]).groupBy("job_id").agg(F.sum("field_estimate_cost").alias("c"))
    hours = time_fact(time_log, rep).groupBy("job_id").agg(F.sum("duration_hours").alias("h"))
    npt = npt_frame(time_log).where(F.col("is_countable")).groupBy("job_id").agg(F.sum("npt_hours").alias("n"))
    per_job = jobs.join(cost, "job_id", "left").join(hours, "job_id", "left").join(npt, "job_id", "left")
    w = per_job.groupBy("well_id").agg(
        F.count_distinct("job_id").alias("job_count"),
        F.sum("c").alias("total_cost"),
        F.sum("h").alias("drilling_hours"),
        F.sum("n").alias("npt_hours"),
    )
    d, n = F.col("drilling_hours"), F.col("npt_hours")
    ratio = F.when(d.isNotNull() & n.isNotNull() & (d != 0), F.least(n / d, F.lit(1.0)))
    return w.select(
        "well_id", "job_count", "total_cost", "drilling_hours", "npt_hours",
        ratio.alias("npt_ratio"),
        F.coalesce(n > d, F.lit(False)).alias("npt_exceeds_drilling"),
    )


def drilling_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return summary_by_well(reports(f.drill_reports), f.drill_costs, f.drill_time_log)


def time_log_value_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared value rules over the time log, all counted in one pass."""
    t = Feeds(spark, source_dir).drill_time_log.dropDuplicates(["time_log_id"])
    rules = [
        ("duration_out_of_range", "error", (F.col("duration_hours") < 0) | (F.col("duration_hours") > 24)),
        ("npt_above_duration", "warn", F.col("problem_time_hours") > F.col("duration_hours")),
        ("unknown_activity", "warn", ~F.upper(F.trim(F.col("activity_code"))).isin(*KNOWN_ACTIVITIES)),
    ]
    return check_values(t, rules)


def drilling_costs_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost fact upserted by line id past the stored change mark.

    The change time of a row is the later of the line's and its report's sync
    stamp, so an edit of a report refreshes all its cost lines. Only lines whose
    own stamp or whose report's stamp passed the mark are recomputed.
    """
    f = Feeds(spark, source_dir)
    rep = reports(f.drill_reports)
    store = table(spark, source_dir, "fct_daily_drilling_cost")
    mark = store.meta().get("high_water_mark")
    cols = ["cost_line_id", "job_id", "report_id", "report_date", "well_id", "cost_code", "cost",
            "has_report", "changed_at"]
    costs = f.drill_costs
    if mark is None:
        delta = costs_enriched(costs, rep)
    else:
        # Only lines synced after the mark, or whose report was, can pass it; the
        # rest are never enriched again.
        changed_reports = rep.where(F.unix_micros("synced_at") > F.lit(mark)).select(
            F.col("report_id").alias("job_report_id"))
        candidates = costs.where(F.unix_micros("synced_at") > F.lit(mark)).select("cost_line_id").unionByName(
            costs.join(changed_reports, "job_report_id", "left_semi").select("cost_line_id")).distinct()
        subset = costs.join(candidates, "cost_line_id", "left_semi")
        delta = costs_enriched(subset, rep).where(F.unix_micros("changed_at") > F.lit(mark))
    new_mark = delta.agg(F.max(F.unix_micros("changed_at")).alias("m")).first()["m"]
    if new_mark is None:
        return store.read().select(*cols)
    stored = store.upsert(delta.select(*cols), None, ["cost_line_id"], F.date_format("report_date", "yyyy-MM"),
                          meta={"high_water_mark": new_mark}, cluster_by=["job_id", "report_date"])
    return stored.select(*cols)


ACTIVE_JOB_DAYS = 30


def drilling_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job dimension from the daily reports: well, type, report span, deepest
    depth, latest report and an active flag (a report within the last 30 days
    before ``as_of``), with a hashed job key."""
    f = Feeds(spark, source_dir)
    rep = reports(f.drill_reports)
    last = best_record(rep, ["job_id"], [F.col("report_number").desc(), F.col("report_id").asc()]).select(
        "job_id", F.col("report_id").alias("last_report_id"), F.col("report_date").alias("last_report_date"),
        F.col("depth_end_ft").alias("last_depth_ft"),
    )
    j = job_rollup(rep, f.drill_costs).drop("last_report_date").join(last, "job_id")
    return j.select(
        F.md5(F.col("job_id")).alias("job_key"), "job_id", "well_id", "job_type", "report_count",
        "first_report_date", "last_report_date", "last_report_id", "max_depth_ft", "last_depth_ft",
        (F.col("last_report_date") >= F.lit(AS_OF - dt.timedelta(days=ACTIVE_JOB_DAYS))).alias("is_active"),
    )


def metric_definitions() -> dict[str, Column]:
    """Named measures over the per-job drilling fact; each is an aggregate Column."""
    return {
        "job_count": F.count_distinct("job_id"),
        "total_cost": F.sum("total_cost"),
        "approved_amount": F.sum("approved"),
        "budget_variance": F.sum(F.col("approved") - F.col("total_cost")),
        "total_footage": F.sum("footage"),
        "cost_per_foot": F.try_divide(F.sum("total_cost"), F.sum(F.when(F.col("footage") > 0, F.col("footage")))),
        "drilling_hours": F.sum("drilling_hours"),
        "npt_hours": F.sum("npt_hours"),
        "npt_rate_pct": F.round(F.try_divide(F.sum("npt_hours"), F.sum("drilling_hours")) * 100, 2),
        "avg_days_per_job": F.avg("span_days"),
        "avg_cost_per_day": F.try_divide(F.sum("total_cost"), F.sum("span_days")),
    }


def job_metric_fact(rep: DataFrame, costs: DataFrame, time_log: DataFrame, budgets: DataFrame) -> DataFrame:
    """One row per job with the additive inputs of every named measure. Each feed is summed
    by job before it is joined, so a job with two budgets keeps its cost."""
    jobs = job_rollup(rep, costs)
    hours = time_fact(time_log, rep).groupBy("job_id").agg(F.sum("duration_hours").alias("drilling_hours"))
    npt = npt_frame(time_log).where(F.col("is_countable")).groupBy("job_id").agg(F.sum("npt_hours").alias("npt_hours"))
    approved = budgets.dropDuplicates(["afe_id"]).groupBy("job_id").agg(F.sum("approved_amount").cast("double").alias("approved"))
    j = jobs.join(hours, "job_id", "left").join(npt, "job_id", "left").join(approved, "job_id", "left")
    return j.select(
        "job_id", "well_id", "job_type", "approved",
        F.year("first_report_date").alias("start_year"),
        F.coalesce("job_cost", F.lit(0.0)).alias("total_cost"),
        (F.col("max_depth_ft") - F.col("min_depth_ft")).alias("footage"),
        "drilling_hours", "npt_hours",
        (F.datediff("last_report_date", "first_report_date") + 1).alias("span_days"),
    )


def metric_report(fact: DataFrame, by: list[str], metrics: list[str] | None = None,
                  where: Column | None = None) -> DataFrame:
    defs = metric_definitions()
    names = metrics or list(defs)
    rows = fact if where is None else fact.where(where)
    return rows.groupBy(*by).agg(*[defs[n].alias(n) for n in names])


def stimulation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stimulation work done per well: jobs, stages, proppant, fluid, treated length and
    proppant per treated foot. Treatments count as done unless they are marked otherwise;
    repeated ones count once, the newest."""
    done = best_record(Feeds(spark, source_dir).stimulation_treatments, ["treatment_id"], [F.col("synced_at").desc()]).where(
        F.coalesce(F.lower(F.trim("proposed_or_actual")), F.lit("")).isin("actual", ""))
    return done.groupBy("well_id").agg(
        F.count_distinct("job_id").alias("jobs"), F.sum("stages").alias("stages"), F.sum("proppant_lb").alias("proppant_lb"),
        F.sum("clean_fluid_bbl").alias("clean_fluid_bbl"), F.sum("treated_length_ft").alias("treated_length_ft"),
    ).withColumn("proppant_lb_per_ft", F.try_divide("proppant_lb", "treated_length_ft"))


def drilling_metric_report(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    fact = job_metric_fact(reports(f.drill_reports), f.drill_costs, f.drill_time_log, f.afe_budgets)
    return metric_report(fact, ["job_type", "start_year"])


# Reference SQL (DuckDB dialect) for checks and rollups of the drilling feeds.
TIME_LOG_VALUE_CHECKS_SQL = """
WITH t AS (SELECT DISTINCT ON (time_log_id) * FROM drill_time_log)
SELECT 'duration_out_of_range' AS rule, 'error' AS severity,
       count(*) FILTER (WHERE duration_hours < 0 OR duration_hours > 24) AS failing_rows FROM t
UNION ALL SELECT 'npt_above_duration', 'warn',
       count(*) FILTER (WHERE problem_time_hours > duration_hours) FROM t
UNION ALL SELECT 'unknown_activity', 'warn',
       count(*) FILTER (WHERE upper(trim(activity_code)) NOT IN
         ('DRILL', 'TRIP', 'CIRC', 'CASING', 'CEMENT', 'RIG UP', 'NPT', 'WAIT')) FROM t
"""

DRILLING_JOBS_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM drill_reports),
first AS (
  SELECT job_id, well_id, job_type FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY report_number, report_id) AS rn FROM r
  ) WHERE rn = 1
)
SELECT f.job_id, f.well_id, f.job_type, count(DISTINCT r.report_id) AS report_count,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date,
       datediff('day', min(report_date), max(report_date)) + 1 AS span_days,
       max(depth_end_ft) AS max_depth_ft
FROM r JOIN first f USING (job_id) GROUP BY f.job_id, f.well_id, f.job_type
"""

DRILLING_DAILY_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM drill_reports),
kids AS (
  SELECT job_id, job_report_id, report_number, cost_date AS child_day, 'cost' AS kind,
         field_estimate_cost AS cost, NULL::DOUBLE AS hours, NULL::DOUBLE AS npt
  FROM (SELECT DISTINCT ON (cost_line_id) * FROM drill_costs)
  UNION ALL
  SELECT job_id, job_report_id, report_number, CAST(start_datetime AS DATE), 'time', NULL, duration_hours,
         problem_time_hours
  FROM (SELECT DISTINCT ON (time_log_id) * FROM drill_time_log)
  WHERE NOT coalesce(is_inactive, false) AND abs(duration_hours) <= 24
), t2 AS (SELECT job_id, report_number, min(report_id) AS rid FROM r GROUP BY 1, 2),
t3 AS (
  SELECT job_id, report_date, report_id AS rid FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, report_date ORDER BY report_number DESC, report_id) AS rn
    FROM r) WHERE rn = 1
), att AS (
  SELECT k.*, coalesce(r1.report_id, t2.rid, t3.rid) AS report_id,
         CASE WHEN r1.report_id IS NOT NULL THEN 1 WHEN t2.rid IS NOT NULL THEN 2
              WHEN t3.rid IS NOT NULL THEN 3 END AS tier
  FROM kids k
  LEFT JOIN r r1 ON r1.report_id = k.job_report_id
  LEFT JOIN t2 ON t2.job_id = k.job_id AND t2.report_number = k.report_number
  LEFT JOIN t3 ON t3.job_id = k.job_id AND t3.report_date = k.child_day
), per AS (
  SELECT report_id, sum(cost) AS total_cost, sum(hours) AS total_hours, sum(coalesce(npt, 0)) AS npt_hours,
         count(*) FILTER (WHERE kind = 'cost') AS cost_lines, count(*) FILTER (WHERE kind = 'time') AS time_entries,
         bool_or(tier > 1) AS used_fallback
  FROM att WHERE report_id IS NOT NULL GROUP BY report_id
)
SELECT r.report_id, r.job_id, r.report_date, r.report_number,
       coalesce(total_cost, 0) AS total_cost, coalesce(total_hours, 0) AS total_hours,
       coalesce(npt_hours, 0) AS npt_hours, coalesce(cost_lines, 0) AS cost_lines,
       coalesce(time_entries, 0) AS time_entries, coalesce(used_fallback, false) AS used_fallback
FROM r LEFT JOIN per USING (report_id)
"""

DRILLING_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM drill_reports),
jobs AS (
  SELECT job_id, well_id FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY report_number, report_id) AS rn FROM r) WHERE rn = 1
), t AS (SELECT DISTINCT ON (time_log_id) * FROM drill_time_log),
c AS (SELECT job_id, sum(field_estimate_cost) AS c FROM (SELECT DISTINCT ON (cost_line_id) * FROM drill_costs)
      GROUP BY job_id),
h AS (SELECT job_id, sum(duration_hours) AS h FROM t WHERE NOT coalesce(is_inactive, false) GROUP BY job_id),
n AS (
  SELECT job_id, sum(npt) AS n FROM (
    SELECT job_id, CASE WHEN problem_time_hours > 0 THEN problem_time_hours ELSE duration_hours END AS npt, is_inactive
    FROM t WHERE problem_time_hours > 0 OR upper(trim(activity_code)) = 'NPT')
  WHERE NOT coalesce(is_inactive, false) AND npt > 0 AND npt <= 24 GROUP BY job_id
), w AS (
  SELECT well_id, count(DISTINCT jobs.job_id) AS job_count, sum(c) AS total_cost, sum(h) AS drilling_hours,
         sum(n) AS npt_hours
  FROM jobs LEFT JOIN c USING (job_id) LEFT JOIN h USING (job_id) LEFT JOIN n USING (job_id) GROUP BY well_id
)
SELECT *, CASE WHEN drilling_hours IS NOT NULL AND npt_hours IS NOT NULL AND drilling_hours <> 0
               THEN least(npt_hours / drilling_hours, 1.0) END AS npt_ratio,
       coalesce(npt_hours > drilling_hours, false) AS npt_exceeds_drilling
FROM w
"""

NPT_EVENTS_SQL = """
SELECT time_log_id, job_id, start_datetime,
       CASE WHEN problem_time_hours > 0 THEN problem_time_hours ELSE duration_hours END AS npt_hours,
       NOT coalesce(is_inactive, false)
         AND (CASE WHEN problem_time_hours > 0 THEN problem_time_hours ELSE duration_hours END) > 0
         AND (CASE WHEN problem_time_hours > 0 THEN problem_time_hours ELSE duration_hours END) <= 24 AS is_countable
FROM (SELECT DISTINCT ON (time_log_id) * FROM drill_time_log)
WHERE problem_time_hours > 0 OR upper(trim(activity_code)) = 'NPT'
"""

DRILLING_TIME_FACT_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) report_id, report_date FROM drill_reports)
SELECT t.time_log_id, t.job_id, coalesce(r.report_date, CAST(t.start_datetime AS DATE)) AS report_date,
       r.report_date IS NULL AS date_from_start, upper(trim(t.activity_code)) AS activity_code,
       t.duration_hours, t.problem_time_hours
FROM (SELECT DISTINCT ON (time_log_id) * FROM drill_time_log) t LEFT JOIN r ON r.report_id = t.job_report_id
WHERE NOT coalesce(t.is_inactive, false)
"""

DRILLING_COST_PER_FOOT_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM drill_reports),
f AS (SELECT job_id, max(depth_end_ft) - min(depth_end_ft) AS footage FROM r GROUP BY job_id),
c AS (SELECT job_id, sum(field_estimate_cost) AS cost FROM (SELECT DISTINCT ON (cost_line_id) * FROM drill_costs)
      GROUP BY job_id)
SELECT f.job_id, footage, coalesce(cost, 0) AS total_cost,
       CASE WHEN footage > 0 THEN coalesce(cost, 0) / footage END AS cost_per_foot
FROM f LEFT JOIN c USING (job_id)
"""

DRILLING_COSTS_INCREMENTAL_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM drill_reports),
jobs AS (
  SELECT job_id, well_id FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY report_number, report_id) AS rn FROM r) WHERE rn = 1
)
SELECT c.cost_line_id, c.job_id, r.report_id, coalesce(r.report_date, c.cost_date) AS report_date,
       coalesce(r.well_id, j.well_id) AS well_id, c.cost_code, c.field_estimate_cost AS cost,
       r.report_id IS NOT NULL AS has_report,
       greatest(coalesce(c.synced_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'),
                coalesce(r.synced_at, TIMESTAMPTZ '1900-01-01 00:00:00+00')) AS changed_at
FROM (SELECT DISTINCT ON (cost_line_id) * FROM drill_costs) c
LEFT JOIN r ON r.report_id = c.job_report_id LEFT JOIN jobs j ON j.job_id = c.job_id
"""
