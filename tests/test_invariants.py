"""Invariants of the jobs over the shared test tables."""

import math

import pytest
from pyspark.sql import functions as F

from welldeck.operators.storage import table
from welldeck.plans import drilling, finance, ledger, production, wells
from welldeck.sources.feeds import Feeds


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_batched_ledger_merge_equals_one_pass(spark, data_dir):
    for folder in ["sf0.01", "odd"]:
        source = f"{data_dir}/{folder}"
        merged = ledger.ledger_incremental_merge(spark, source)
        again = ledger.ledger_incremental_merge(spark, source)
        full = ledger.current_lines(Feeds(spark, source).ledger_lines).select(*ledger.LINE_COLUMNS)
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
        assert again.exceptAll(merged).count() == 0 and merged.count() == again.count()


def test_incremental_statement_equals_full_statement(spark, sf):
    inc = ledger.incremental_statement_refresh(spark, sf)
    full = ledger.statement_frame(spark, sf).select(*ledger.STATEMENT_COLUMNS)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_production_daily_rerun_changes_nothing_and_monthly_adds_up(spark, sf):
    first = production.production_daily(spark, sf)
    versions = table(spark, sf, "fct_well_production_daily").latest().number
    second = production.production_daily(spark, sf)
    assert table(spark, sf, "fct_well_production_daily").latest().number == versions
    assert first.exceptAll(second).count() == 0
    monthly = production.production_monthly(spark, sf)
    daily_oil = first.select(F.sum(F.coalesce("oil_bbl", F.lit(0.0)))).first()[0]
    assert math.isclose(monthly.select(F.sum("oil_bbl")).first()[0], daily_oil, rel_tol=1e-9)
    assert monthly.groupBy("well_key", "month").count().where("count > 1").count() == 0


def test_drilling_cost_upsert_matches_full_rebuild(spark, sf):
    a = drilling.drilling_costs_incremental(spark, sf)
    f = Feeds(spark, sf)
    full = drilling.costs_enriched(f.drill_costs, drilling.reports(f.drill_reports))
    assert a.exceptAll(full.select(*a.columns)).count() == 0 and a.count() == full.count()


def test_aging_buckets_sum_to_remaining(spark, sf):
    ag = finance.ar_aging(spark, sf)
    bad = ag.where(
        F.col("bucket_current") + F.col("bucket_1_30") + F.col("bucket_31_60") + F.col("bucket_61_90")
        + F.col("bucket_over_90") != F.col("remaining")
    )
    assert ag.count() > 0 and bad.count() == 0


def test_downtime_hours_are_conserved(spark, sf):
    raw = Feeds(spark, sf).unit_downtimes
    kept = production.current_downtimes(raw).where(F.col("first_day") > F.lit(production.DOWNTIME_START_AFTER))
    entry_hours = kept.select(F.sum(F.coalesce("total_downtime_hours", "hours_down", F.lit(0.0)))).first()[0]
    ev_hours = production.downtime_events(spark, sf).select(F.sum("total_hours")).first()[0]
    assert math.isclose(entry_hours, ev_hours, rel_tol=1e-9)


def test_approximate_aggregates_within_bounds(spark, sf):
    s = production.staged_allocations(spark, sf)
    exact = s.where((F.col("oil_bbl") > 0) | (F.col("gas_mcf") > 0)).groupBy(
        F.trunc("allocation_date", "month").alias("month")).agg(F.count_distinct("unit_id").alias("n"))
    approx = production.approx_active_units_monthly(spark, sf)
    j = exact.join(approx, "month").where(F.abs(F.col("active_units") - F.col("n")) > F.col("n") * 0.05)
    assert j.count() == 0
    q = production.approx_oil_quantiles_monthly(spark, sf)
    vals = s.where(F.col("oil_bbl").isNotNull()).groupBy("unit_id", F.trunc("allocation_date", "month").alias("month")).agg(
        F.array_sort(F.collect_list("oil_bbl")).alias("v"))
    for r in q.join(vals, ["unit_id", "month"]).collect():
        n, v = r["n"], r["v"]
        for p, val in [(0.5, r["oil_p50"]), (0.9, r["oil_p90"])]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_enrichment_keeps_one_row_per_key(spark, sf):
    for df, key in [
        (wells.golden_well_record(spark, sf), ["eid"]),
        (wells.well_id_crosswalk(spark, sf), ["eid"]),
        (finance.lease_nri(spark, sf), ["well_id", "company_id"]),
        (drilling.drilling_daily(spark, sf), ["report_id"]),
        (ledger.operating_statement(spark, sf), ["id"]),
    ]:
        assert df.groupBy(*key).count().where("count > 1").count() == 0


def test_identity_clusters_cover_every_current_record(spark, sf):
    cl = wells.well_identity_clusters(spark, sf)
    cur = wells.current_records(Feeds(spark, sf).well_sources)
    assert cl.count() == cur.count()
    sizes = cl.groupBy("cluster_id").agg(F.count("*").alias("n"), F.max("cluster_size").alias("s"))
    assert sizes.where("n != s").count() == 0


def test_daily_fact_upsert_after_feed_grows_equals_full_build(spark, data_dir, tmp_path):
    """Load the allocation feed in two deliveries into one source folder; the
    incrementally maintained fact must equal a full build of the final feed."""
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    src = f"{data_dir}/sf0.01"
    landing = tmp_path / "feeds"
    landing.mkdir()
    shutil.copy(f"{src}/well_sources.parquet", landing / "well_sources.parquet")
    feed = pq.read_table(f"{src}/unit_allocations.parquet")
    stamps = feed.column("synced_at")
    cut = pc.quantile(pc.cast(stamps, "int64"), q=0.7)[0].as_py()
    first = feed.filter(pc.less_equal(pc.cast(stamps, "int64"), cut))
    pq.write_table(first, landing / "unit_allocations.parquet")
    production.production_daily(spark, str(landing))
    pq.write_table(feed, landing / "unit_allocations.parquet")
    inc = production.production_daily(spark, str(landing))
    f = Feeds(spark, src)
    full = production.daily_production(
        production.stage_allocations(f.unit_allocations), production.unit_key_lookup(f.well_sources)
    ).select(*production.DAILY_COLUMNS)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_identity_clusters_match_union_find_over_real_records(spark, data_dir):
    """Brute force: link current records sharing an EID or API-10 with a plain
    union-find over the collected records, then compare cluster ids and sizes."""
    for folder in ["sf0.01", "odd"]:
        src = f"{data_dir}/{folder}"
        recs = wells.staged_records(Feeds(spark, src).well_sources).select(
            "source_system", "record_id", "eid", "api_10").collect()
        parent = {}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        owner = {}
        for r in recs:
            node = f"{r['source_system']}:{r['record_id']}"
            parent.setdefault(node, node)
            for key in ([f"e{r['eid']}"] if r["eid"] else []) + ([f"a{r['api_10']}"] if r["api_10"] else []):
                if key in owner:
                    a, b = find(owner[key]), find(node)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    owner[key] = node
        roots = {n: find(n) for n in parent}
        sizes = {}
        for root in roots.values():
            sizes[root] = sizes.get(root, 0) + 1
        got = {(r["source_system"], r["record_id"]): (r["cluster_id"], r["cluster_size"])
               for r in wells.well_identity_clusters(spark, src).collect()}
        want = {tuple(n.split(":", 1)): (roots[n], sizes[roots[n]]) for n in parent}
        assert got == want


def test_approx_wells_within_five_percent(spark, sf):
    lines = ledger.current_lines(Feeds(spark, sf).ledger_lines).where(F.col("well_id").isNotNull())
    exact = lines.groupBy("main_account", "sub_account", F.trunc("journal_date", "month").alias("journal_month")).agg(
        F.count_distinct("well_id").alias("n"), F.count(F.lit(1)).alias("lines"))
    approx = ledger.approx_wells_per_account_month(spark, sf)
    j = exact.join(approx, ["main_account", "sub_account", "journal_month"], "full")
    assert j.where(F.col("approx_wells").isNull() | F.col("n").isNull()).count() == 0
    assert j.where(F.abs(F.col("approx_wells") - F.col("n")) > F.col("n") * 0.05).count() == 0
    assert j.where(F.col("lines") != F.col("line_count")).count() == 0


def test_validation_run_reports_each_check(spark, sf):
    from welldeck.plans import quality

    run = {r["check_name"]: (r["failing_rows"], r["passed"]) for r in quality.validation_run(spark, sf).collect()}
    assert len(run) == 9
    assert run["ledger_daily_balance_check"][0] == ledger.ledger_daily_balance_check(spark, sf).count()
    assert run["unit_day_key_check"][0] == production.unit_day_key_check(spark, sf).count()
    q = quality.validate_allocations_feed(spark, sf).agg(F.sum("n_copies")).first()[0]
    assert run["validate_allocations_feed"][0] == q
    rules = {r["rule"]: r["failing_rows"] for r in drilling.time_log_value_checks(spark, sf).collect()}
    for rule, n in rules.items():
        assert run[rule] == (n, n == 0)
    errors = quality.feed_freshness(spark, sf).where(F.col("status") == "error").count()
    assert run["feed_freshness_errors"][0] == errors


def test_daily_fact_refreshes_the_day_a_record_moved_away_from(spark, tmp_path):
    """Made-up feed rows: record r1 is first on 1 March, a later version moves it
    to 2 March; r2 stays on 1 March; r3 is deleted by its newer version."""
    import datetime as dt

    from welldeck.sources.feeds import SCHEMAS

    utc = dt.timezone.utc
    wells_rows = [("u1", "production", "100001", None, "4201234567", "W 1H", "TX", None, None, None, None, True,
                   None, None, None, None, None, None, None, "completion", dt.datetime(2024, 1, 1, tzinfo=utc), None)]
    spark.createDataFrame(wells_rows, SCHEMAS["well_sources"]).write.parquet(str(tmp_path / "well_sources.parquet"))

    def alloc(rec, day, oil, synced, deleted=None):
        return (rec, "u1", dt.datetime(2024, 3, day), oil, 0.0, 0.0, 0.0, 0.0, 0.0,
                dt.datetime(2024, 3, synced, tzinfo=utc), deleted)

    first = [alloc("r1", 1, 10.0, 5), alloc("r3", 3, 5.0, 5)]
    later = first + [alloc("r1", 2, 20.0, 9), alloc("r2", 1, 7.0, 9), alloc("r3", 3, 5.0, 9, True)]
    path = str(tmp_path / "unit_allocations.parquet")
    spark.createDataFrame(first, SCHEMAS["unit_allocations"]).write.parquet(path)
    production.production_daily(spark, str(tmp_path))
    spark.createDataFrame(later, SCHEMAS["unit_allocations"]).write.mode("overwrite").parquet(path)
    got = {(r["allocation_date"].day, round(r["oil_bbl"] * production.M3_PER_BBL, 6))
           for r in production.production_daily(spark, str(tmp_path)).collect()}
    assert got == {(1, 7.0), (2, 20.0)}


def test_cost_fact_upsert_after_feeds_grow_equals_full_build(spark, data_dir, tmp_path):
    """Deliver cost lines and daily reports in two loads (by sync stamp) into one
    folder; the incrementally kept cost fact must equal a full build."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    src = f"{data_dir}/sf0.01"
    landing = tmp_path / "feeds"
    landing.mkdir()
    tables = {n: pq.read_table(f"{src}/{n}.parquet") for n in ["drill_costs", "drill_reports"]}
    stamps = pc.cast(tables["drill_costs"].column("synced_at"), "int64")
    cut = pc.quantile(stamps, q=0.6)[0].as_py()
    for name, t in tables.items():
        part = t.filter(pc.less_equal(pc.cast(t.column("synced_at"), "int64"), cut))
        pq.write_table(part, landing / f"{name}.parquet")
    drilling.drilling_costs_incremental(spark, str(landing))
    for name, t in tables.items():
        pq.write_table(t, landing / f"{name}.parquet")
    inc = drilling.drilling_costs_incremental(spark, str(landing))
    f = Feeds(spark, src)
    full = drilling.costs_enriched(f.drill_costs, drilling.reports(f.drill_reports)).select(*inc.columns)
    assert sorted(map(tuple, inc.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
