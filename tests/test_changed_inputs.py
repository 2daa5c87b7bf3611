"""Stored tables after their inputs change: deletes, new keys, a new layout and a
stream stopped between its two writes. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from welldeck.operators.storage import TableStore
from welldeck.plans import finance, ledger, production, wells
from welldeck.sources.feeds import SCHEMAS, Feeds
from welldeck.streaming import jobs

UTC = dt.timezone.utc


def allocation(rec, day, oil, synced, deleted=None):
    return (rec, "u1", dt.datetime(2024, 3, day), oil, 0.0, 0.0, 0.0, 0.0, 0.0,
            dt.datetime(2024, 3, synced, tzinfo=UTC), deleted)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def unit(eid, kind="completion"):
    return ("u1", "production", eid, None, None, "W 1H", "TX", None, None, None, None, True,
            None, None, None, None, None, None, None, kind, dt.datetime(2024, 1, 1, tzinfo=UTC), None)


def test_daily_fact_follows_a_changed_well_key(spark, tmp_path):
    land(spark, tmp_path, "unit_allocations", [allocation("r1", 1, 10.0, 5)])
    seen = []
    for row in [unit(None), unit("100001"), unit("100001", "facility"), unit("100001")]:
        land(spark, tmp_path, "well_sources", [row])
        seen.append([r["eid"] for r in production.production_daily(spark, str(tmp_path)).collect()])
    assert seen == [[None], ["100001"], [], ["100001"]]


def test_event_log_drops_a_record_deleted_later(spark, tmp_path):
    land(spark, tmp_path, "unit_downtimes", [])
    first = [allocation("r1", 1, 10.0, 5), allocation("r2", 2, 10.0, 5)]
    land(spark, tmp_path, "unit_allocations", first)
    assert production.incremental_merge_by_feed(spark, str(tmp_path)).count() == 2
    land(spark, tmp_path, "unit_allocations", first + [allocation("r1", 1, 10.0, 9, True)])
    assert [r["record_id"] for r in production.incremental_merge_by_feed(spark, str(tmp_path)).collect()] == ["r2"]


def test_replayed_stream_batch_clears_the_day_a_record_left(spark, tmp_path):
    records, result = (TableStore(spark, str(tmp_path / n)) for n in ["records", "result"])
    batches = [spark.createDataFrame([allocation("r1", *v)], SCHEMAS["unit_allocations"])
               for v in [(1, 10.0, 5), (2, 20.0, 9)]]
    jobs.allocation_batch(records, result)(batches[0], 0)
    jobs.merge_record_state(records, batches[1], "id_rec", [F.col("synced_at").desc()], 1)  # stopped before the result was written
    jobs.allocation_batch(records, result)(batches[1], 1)
    assert [r["allocation_date"].day for r in result.read().collect()] == [2]


def test_stream_batch_leaves_other_buckets_unread(spark, tmp_path):
    records = TableStore(spark, str(tmp_path / "records"))
    rows = [(f"r{i}", *allocation("", 1 + i % 28, 1.0, 5)[1:]) for i in range(500)]
    for number, batch in enumerate([rows, [(rows[7][0], *allocation("", 3, 2.0, 9)[1:])]]):
        previous, current = jobs.merge_record_state(
            records, spark.createDataFrame(batch, SCHEMAS["unit_allocations"]), "id_rec", [F.col("synced_at").desc()], number)
    assert len(previous.inputFiles()) == 1 < len(records.read().inputFiles())
    assert [(r["id_rec"], r["vol_oil_m3"]) for r in current.collect()] == [("r7", 2.0)] and records.read().count() == 500


def test_ledger_stream_totals_follow_changed_lines(spark, tmp_path):
    records, totals = (TableStore(spark, str(tmp_path / n)) for n in ["records", "totals"])

    def line(name, day, value, hour, operation="u"):
        row = {"id": name, "company_id": "c", "journal_date": dt.date(2024, 3, day), "net_value": Decimal(value), "is_posted": True,
               "_operation_type": operation, "_flow_published_at": dt.datetime(2024, 4, 1, hour)}
        return tuple(row.get(c) for c in SCHEMAS["ledger_lines"].names)

    batches = [[line("a", 1, 10, 1), line("b", 1, -10, 1), line("x", 2, 3, 1)], [line("a", 3, 12, 2), line("x", 2, 3, 2, "d")],
               [line("a", 1, 99, 1)]]  # moved to another day and deleted; then an old version that comes late
    for number, batch in enumerate(batches):
        rows = spark.createDataFrame(batch, SCHEMAS["ledger_lines"])
        if number == 1:  # stopped before the totals were written, then replayed twice
            jobs.merge_record_state(records, rows, "id", ledger.version_order(), number)
            jobs.ledger_batch(records, totals)(rows, number)
        jobs.ledger_batch(records, totals)(rows, number)
    found = {r["journal_date"].day: (r["entry_count"], r["total_debits"], r["total_credits"]) for r in totals.read().collect()}
    assert found == {1: (1, 0, 10), 3: (1, 12, 0)}


def test_statement_is_redone_when_the_layout_changes(spark, data_dir, tmp_path):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    feeds.ledger_lines.write.parquet(str(tmp_path / "ledger_lines.parquet"))
    for sheet in [feeds.los_sheet, feeds.los_sheet.withColumn("logic", F.lit("SUBTRACT"))]:
        sheet.write.mode("overwrite").parquet(str(tmp_path / "los_sheet.parquet"))
        kept = ledger.incremental_statement_refresh(spark, str(tmp_path))
        full = ledger.statement_frame(spark, str(tmp_path)).select(*ledger.STATEMENT_COLUMNS)
        assert kept.count() > 0 and kept.exceptAll(full).isEmpty() and full.exceptAll(kept).isEmpty()


def test_event_details_come_from_the_kind_of_record(spark, tmp_path):
    outage = ("r1", "u1", "Unplanned", "Pump", None, None, dt.date(2024, 3, 2), dt.date(2024, 3, 3), 5.0, None,
              dt.datetime(2024, 3, 5, tzinfo=UTC), None)
    land(spark, tmp_path, "unit_allocations", [allocation("r1", 1, 10.0, 5)])
    land(spark, tmp_path, "unit_downtimes", [outage])
    got = {(r["feed_type"], r["gas_mcf"], r["code_1"])
           for r in production.unit_event_details(spark, str(tmp_path)).collect()}
    assert got == {("allocation", 0.0, None), ("downtime", None, "Pump")}


def test_budget_classes_and_statuses_by_source(spark, tmp_path):
    def budget(afe, code, day, done=None, closed=None):
        return (afe, None, "101", code, None, done, closed, dt.datetime(2024, 3, day, tzinfo=UTC))

    day = dt.date(2024, 3, 1)
    land(spark, tmp_path, "afe_budgets", [budget("a", "PA", 1), budget("a", " cap_wo", 2, day, day), budget("b", None, 1, None, day)])
    got = {r["afe_id"]: (r["project_category"], r["financial_impact"], r["capital_intensity"], r["project_status"])
           for r in finance.project_budgets(spark, str(tmp_path)).collect()}
    assert got == {"a": ("workover", "capital", "medium", "closed"), "b": ("unclassified",) * 3 + ("closed",)}
    row = list(unit("100001"))
    row[8] = "Producing"
    land(spark, tmp_path, "well_sources", [tuple(row)])
    statuses = wells.statuses_by_source(spark, str(tmp_path)).first()
    assert statuses["production"] is not None and statuses["drilling"] is None


def forecast(output, well, phase, eur, synced):
    stamp = dt.datetime(2024, 3, synced)
    values = {"forecast_output_id": output, "well_id": well, "forecast_id": f"f-{output}", "forecast_type": "rate",
              "product_phase": phase, "forecasted_at": stamp, "best_forecast_params": f'{{"EUR": {eur}}}',
              "synced_at": stamp.replace(tzinfo=UTC)}
    return tuple(values.get(c) for c in SCHEMAS["forecast_outputs"].names)
