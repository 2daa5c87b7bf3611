"""Checks of jobs built by purpose (no fixed expected output): each result is
recomputed a second, simpler way or checked against an invariant."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from welldeck.functions.normalize import WELL_STATUS_SYNONYMS
from welldeck.operators.graph import chain_roots, linked_components
from welldeck.plans import drilling, finance, production, quality, reference_data, scorecard, wells
from welldeck.sources.feeds import SCHEMAS, Feeds


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_remap_values_matches_the_vocabulary(spark, sf):
    aliases = {raw: clean for clean, spellings in WELL_STATUS_SYNONYMS.items() for raw in spellings}
    for r in reference_data.remap_values(spark, sf).collect():
        raw = r["raw_status"]
        assert r["is_mapped"] == (raw in aliases)
        assert r["status"] == aliases.get(raw, raw)


def test_row_quality_score_is_100_minus_weighted_flags(spark, sf):
    for r in quality.row_quality_score(spark, sf).collect():
        penalty = sum(w for k, w in quality.ROW_DEFECTS.items() if r[f"has_{k}"])
        assert r["quality_score"] == max(100 - penalty, 0)


def test_classify_keywords_first_rule_wins(spark):
    df = spark.createDataFrame([("Horizontal, deviated",), ("SLANT",), (None,), ("pilot",)], "c string")
    got = [r[0] for r in df.select(wells.classify_by_keywords(F.col("c"), "wellbore_profile")).collect()]
    assert got == ["Horizontal", "Directional", "Unknown", "Unknown"]
    owners = spark.createDataFrame([("Smith Family Trust",), ("Acme Oil LLC",), ("Jane Doe",)], "n string")
    got = [r[0] for r in owners.select(wells.classify_by_keywords(F.col("n"), "owner_legal_form")).collect()]
    assert got == ["Trust", "LLC", "Individual"]


def test_lost_volumes_use_the_target_in_use_or_the_trailing_fully_up_average(spark, sf):
    out = production.net_and_lost_volumes(spark, sf)
    targets = {(r["unit_id"], r["allocation_date"]): r["forecast_oil"]
               for r in production.targets_in_use(Feeds(spark, sf).production_targets).collect()}
    unit = out.where("has_target").select("unit_id").first()["unit_id"]
    rows = sorted(out.where(F.col("unit_id") == unit).collect(), key=lambda r: r["allocation_date"])
    for i, r in enumerate(rows):
        window = [x for x in rows[:i] if x["down_hours"] == 0][-production.TARGET_WINDOW_DAYS:]
        vals = [x["oil_bbl"] for x in window if x["oil_bbl"] is not None]
        want = targets.get((unit, r["allocation_date"]))
        if want is None:
            want = sum(vals) / len(vals) if vals else None
        got = r["target_oil_bbl"]
        assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
        if got is not None:
            assert math.isclose(r["lost_oil_bbl"], got / 24 * r["down_hours"], rel_tol=1e-9, abs_tol=1e-12)


def test_lost_volumes_with_and_without_target_and_in_a_long_outage(spark):
    day = [dt.date(2024, 3, 1) + dt.timedelta(i) for i in range(7)]
    daily = spark.createDataFrame([("u", d, oil, 0.0, hours) for d, oil, hours in [
        (day[0], 80.0, None), (day[1], 40.0, None), (day[2], 10.0, 6.0), (day[3], 5.0, None), (day[4], 5.0, None), (day[5], 5.0, None),
        (day[6], 0.0, None)]], "unit_id string, allocation_date date, oil_bbl double, gas_mcf double, downtime_hours double")
    # One outage of 36 hours over three days, and one that is still open.
    entries = spark.createDataFrame([("u", day[3], day[5], 36.0, None), ("u", day[6], None, None, None)],
                                    "id_rec_parent string, first_day date, last_day date, total_downtime_hours double, hours_down double")
    targets = spark.createDataFrame([("u", day[3], 120.0, None)], "unit_id string, allocation_date date, forecast_oil double, forecast_gas double")
    rows = production.lost_volumes(daily, production.down_hours_by_day(entries, dt.date(2024, 3, 9)), targets).orderBy("allocation_date").collect()
    assert [r["down_hours"] for r in rows] == [0, 0, 6, 12, 12, 12, 24]
    assert [r["target_oil_bbl"] for r in rows] == [None, 80, 60, 120, 60, 60, 60]
    assert [r["lost_oil_bbl"] for r in rows] == [None, 0, 15, 60, 30, 30, 60]
    assert [r["has_target"] for r in rows] == [False] * 3 + [True] + [False] * 3


def test_feed_event_log_rerun_and_counts(spark, sf):
    first = production.incremental_merge_by_feed(spark, sf)
    again = production.incremental_merge_by_feed(spark, sf)
    f = Feeds(spark, sf)
    n_alloc = production.current_allocation_records(f.unit_allocations).count()
    n_down = production.current_downtimes(f.unit_downtimes).count()
    counts = {r["feed_type"]: r["count"] for r in again.groupBy("feed_type").count().collect()}
    assert counts == {"allocation": n_alloc, "downtime": n_down}
    assert first.count() == again.count()


def test_scorecard_cumulative_oil_equals_daily_sum(spark, sf):
    card = {r["eid"]: r["cum_oil_bbl"] for r in scorecard.well_scorecard(spark, sf).collect()}
    daily = production.production_daily(spark, sf).where("eid_resolved").groupBy("eid").agg(
        F.sum(F.coalesce("oil_bbl", F.lit(0.0))).alias("oil"))
    for r in daily.collect():
        if r["eid"] in card:
            assert math.isclose(card[r["eid"]], r["oil"], rel_tol=1e-9)


def test_reported_downtime_hours_win_over_the_span(spark, tmp_path):
    day = dt.date(2024, 3, 1)
    entries = [("two hours", day, 2.0), ("no hours", day + dt.timedelta(1), None)]
    schema = SCHEMAS["unit_downtimes"]
    rows = [tuple({"id_rec": name, "id_rec_parent": "u", "downtime_type": "Multi Day", "first_day": day, "last_day": last,
                   "total_downtime_hours": hours, "synced_at": dt.datetime(2024, 4, 1)}.get(c) for c in schema.names)
            for name, last, hours in entries]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "unit_downtimes.parquet"))
    found = {r["downtime_id"]: r["duration_hours"] for r in production.downtime_durations(spark, str(tmp_path)).collect()}
    assert found == {"two hours": 2.0, "no hours": 48.0}


def test_a_chain_of_records_of_any_length_is_one_component(spark):
    chain = spark.range(300).selectExpr("id * 7919 % 300 AS a", "(id + 1) * 7919 % 300 AS b").where("id < 299")
    found = linked_components(chain).collect()
    assert len(found) == 300 and {r["component"] for r in found} == {0}


def test_roots_of_long_chains_loops_and_odd_nodes(spark):
    # Made-up links: a chain of 300, a loop of three with a node hanging on it, a node that is its own parent, a
    # missing parent, a repeated node and a null one.
    links = [(f"c{i:03}", f"c{i - 1:03}" if i else None) for i in range(300)] + [
        ("x", "y"), ("y", "z"), ("z", "x"), ("w", "x"), ("self", "self"), ("lost", "nowhere"), ("c001", "c000"), (None, "c000")]
    rows = chain_roots(spark.createDataFrame(links, "node string, parent string")).collect()
    found = {r["node"]: (r["root"], r["depth"], r["in_loop"]) for r in rows}
    assert len(rows) == len(found) == 306
    assert all(found[f"c{i:03}"] == ("c000", i, False) for i in range(300))
    assert all(found[x] == (None, None, True) for x in ("x", "y", "z", "w", "self"))
    assert found["lost"] == ("lost", 0, False)
    assert chain_roots(spark.createDataFrame([], "node string, parent string")).isEmpty()


def test_basins_come_from_the_county(spark, sf):
    basins = {r["basin"] for r in Feeds(spark, sf).county_basins.collect()}
    found = {r["basin"] for r in wells.classify_wells(spark, sf).collect()}
    assert found <= basins | {"Other"} and len(found) > 1


def test_catalogue_depth_is_the_deepest_report_of_the_well(spark, sf):
    f = Feeds(spark, sf)
    deepest = {}
    for r in f.drill_reports.select("well_id", "depth_end_ft").collect():
        deepest[r[0]] = max(r[1], deepest.get(r[0], 0))
    want = {}
    for r in wells.staged_records(f.well_sources).where("source_system = 'drilling' AND eid IS NOT NULL").collect():
        if r["record_id"] in deepest:
            want[r["eid"]] = max(deepest[r["record_id"]], want.get(r["eid"], 0))
    rows = wells.well_catalog(spark, sf).collect()
    assert len(rows) == len({r["eid"] for r in rows})
    assert {r["eid"]: r["total_depth_ft"] for r in rows if r["total_depth_ft"] is not None} == want != {}


def test_stand_in_dates_are_resolved(spark, sf):
    rows = wells.standardize_dates(spark, sf)
    assert rows.count() == Feeds(spark, sf).well_sources.count()
    assert rows.where(F.year("spud_date").isin(1899, 1900, 2999)).isEmpty()
    from welldeck.functions.dates import standardize_date
    texts = [("2021-02-30", None), ("2021", None), (" ", None), ("2999-01-01", dt.date(9999, 12, 31)), ("2021-03-01", dt.date(2021, 3, 1))]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    assert [r[0] for r in df.select(standardize_date(F.col("t"))).collect()] == [d for _, d in texts]


def test_parties_targets_and_treatments(spark, sf):
    f = Feeds(spark, sf)
    parties = {r["party_id"]: r for r in finance.party_dimensions(spark, sf).collect()}
    vendors = {r[0] for r in f.ledger_lines.select("entity_vendor_id").distinct().collect() if r[0] and r[0].strip()}
    assert vendors == {k for k, r in parties.items() if r["is_vendor"]}
    targets = production.production_targets(spark, sf)
    assert targets.count() == targets.select("unit_id", "target_date").distinct().count() > 0
    done = {}
    for r in f.stimulation_treatments.dropDuplicates(["treatment_id"]).collect():
        if (r["proposed_or_actual"] or "").strip().lower() in ("actual", ""):
            done[r["well_id"]] = done.get(r["well_id"], 0) + (r["stages"] or 0)
    assert {r["well_id"]: r["stages"] or 0 for r in drilling.stimulation_summary(spark, sf).collect()} == done


def test_monthly_measures_are_one_row_each(spark, sf):
    rows = production.production_measures(spark, sf)
    assert rows.where("value IS NULL").isEmpty()
    assert rows.count() == rows.select("well_key", "month", "metric").distinct().count()


def test_masked_records_keep_shape(spark, sf):
    m = wells.mask_columns(spark, sf)
    raw = wells.staged_records(Feeds(spark, sf).well_sources)
    assert m.count() == raw.count()
    bad = m.where(F.col("well_name").isNotNull() & ~F.col("well_name").rlike(r"^.\**$"))
    assert bad.count() == 0


def test_budget_classes_come_from_the_parts_of_a_code(spark):
    codes = spark.createDataFrame([("cap_drl_CPL_fac ",), ("EXP_WO",), ("PA",), ("CAP_XX",), ("nonsense",), (None,)], "code string")
    assert [tuple(r) for r in codes.select(*finance.budget_classes(F.col("code"))).collect()] == [
        ("drilling, completion, facilities", "capital", "high"), ("workover", "expense", "low"), ("abandonment", "obligation", "low"),
        ("unclassified", "capital", "medium"), ("unclassified",) * 3, ("unclassified",) * 3]


def test_a_second_budget_does_not_double_a_jobs_cost(spark, sf):
    rows = drilling.drilling_metric_report(spark, sf).collect()
    costs = Feeds(spark, sf).drill_costs.dropDuplicates(["cost_line_id"]).join(Feeds(spark, sf).drill_reports.select("job_id").distinct(), "job_id")
    assert abs(sum(r["total_cost"] for r in rows) - costs.agg(F.sum("field_estimate_cost")).first()[0]) < 1e-3
    assert any(r["budget_variance"] is not None for r in rows)
