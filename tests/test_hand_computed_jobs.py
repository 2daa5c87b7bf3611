"""Jobs over a few rows made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from welldeck.plans import drilling, ledger, wells
from welldeck.sources.feeds import SCHEMAS

UTC = dt.timezone.utc


def land(spark, folder, name, rows):
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def land_ledger(spark, folder):
    value, volume = "NET VALUE AMT", "NET QTY AMT"
    sheet = [("1", None, None, "TITLE ONLY", "Oil Revenue", "OIL REVENUE"),
             (None, "501 / 1", value, "", "Oil sales", None), (None, "502 / 1", value, "SUBTRACT", "Oil transport", None),
             ("2", None, None, "TITLE ONLY", "Liquids", "NGL / LIQUIDS REVENUE"), (None, "531 / 2", volume, "", "Liquids volume", None),
             ("3", None, None, "TITLE ONLY", "Expenses", "LEASE OPERATING EXPENSES"),
             (None, "601 / 1", value, "", "Pump repair", None), (None, "602 / 1", value, "", "Chemicals", None),
             ("4", None, None, "TITLE ONLY", "Capital", "CAPITAL EXPENDITURES"),
             (None, "701 / 1", value, "", "Intangible drilling", None), (None, "702 / 1", value, "", "Tangible equipment", None)]
    land(spark, folder, "los_sheet", [
        dict(zip(("_line", "line", "account", "value_type", "logic", "name", "report_header"), (1000 + 10 * i, *row)))
        for i, row in enumerate(sheet)])
    lines = [("intangible", 701, 1, 2024, 100, None, True), ("tangible", 702, 1, 2024, 40, None, True), ("liquids", 531, 2, 2024, 0, -84, True),
             ("transport", 502, 1, 2024, 7, None, True), ("old", 701, 1, 2020, 100, None, True), ("draft", 701, 1, 2024, 100, None, False),
             ("unmapped", 999, 9, 2024, 5, None, True)]
    land(spark, folder, "ledger_lines", [
        {"id": name, "company_id": "c", "main_account": main, "sub_account": sub, "journal_date": dt.date(year, 5, 5),
         "gross_value": Decimal(gross), "net_value": Decimal(gross), "gross_volume": None if amount is None else Decimal(amount),
         "is_posted": posted, "_operation_type": "u", "_flow_published_at": dt.datetime(2024, 6, 1)}
        for name, main, sub, year, gross, amount, posted in lines])


def test_classes_of_accounts(spark, tmp_path):
    land_ledger(spark, tmp_path)
    found = {(r["main_account"], r["sub_account"]): (r["statement_type"], r["interest_type"], r["expense_class"], r["commodity"], r["measure"])
             for r in ledger.classify_accounts(spark, str(tmp_path)).collect()}
    assert found == {
        (501, 1): ("REVENUE", "NRI", "REVENUE", "OIL", "VALUE"), (502, 1): ("REVENUE", "NRI", "REVENUE_DEDUCTION", "OIL", "VALUE"),
        (531, 2): ("REVENUE", "NRI", "REVENUE", "NGL", "VOLUME"), (601, 1): ("EXPENSE", "WI", "NON_RECURRING_LOE", None, "VALUE"),
        (602, 1): ("EXPENSE", "WI", "RECURRING_LOE", None, "VALUE"), (701, 1): ("CAPITAL", "WI", "INTANGIBLE_CAPITAL", None, "VALUE"),
        (702, 1): ("CAPITAL", "WI", "TANGIBLE_CAPITAL", None, "VALUE"), (999, 9): ("OTHER", "WI", "OTHER", None, None)}


def test_engineering_lines_split_capital_and_turn_volumes(spark, tmp_path):
    land_ledger(spark, tmp_path)
    found = {r["id"]: (r["los_gross_amount"], r["intangible_capital"], r["tangible_capital"], r["volume"], r["ngl_bbl"])
             for r in ledger.engineering_ledger(spark, str(tmp_path)).collect()}
    assert found == {"intangible": (100, 100, None, None, None), "tangible": (40, None, 40, None, None),
                     "liquids": (0, None, None, 84, 2.0), "transport": (-7, None, None, None, None)}


def test_job_dimension_follows_the_last_report(spark, tmp_path):
    land(spark, tmp_path, "drill_reports", [
        {"report_id": f"{job}-{number}", "job_id": job, "well_id": f"well {job}", "job_type": "Drilling", "report_number": number,
         "report_date": day, "depth_end_ft": depth, "synced_at": dt.datetime(2025, 1, 1, tzinfo=UTC)}
        for job, number, day, depth in [("new", 1, dt.date(2024, 12, 1), 900.0), ("new", 2, dt.date(2024, 12, 20), 700.0),
                                        ("old", 1, dt.date(2024, 1, 1), 50.0)]])
    land(spark, tmp_path, "drill_costs", [])
    found = {r["job_id"]: (r["well_id"], r["report_count"], r["last_report_id"], r["max_depth_ft"], r["last_depth_ft"], r["is_active"])
             for r in drilling.drilling_dimensions(spark, str(tmp_path)).collect()}
    assert found == {"new": ("well new", 2, "new-2", 900, 700, True), "old": ("well old", 1, "old-1", 50, 50, False)}


def test_header_joins_systems_by_cost_centre(spark, tmp_path):
    def record(name, system, month, **more):
        return {"record_id": name, "source_system": system, "updated_at": dt.datetime(2024, month, 1, tzinfo=UTC), **more}

    land(spark, tmp_path, "well_sources", [
        record("p-old", "production", 1, eid="100001", well_name="Old name"), record("p", "production", 2, eid="100001", well_name=" Elm 1H "),
        record("a", "accounting", 1, cost_center="420100001", well_name="ELM", is_operated=True),
        record("w", "drilling", 1, eid="100002", well_name="Oak 2H"), record("nameless", "drilling", 1)])
    rows = wells.well_header(spark, str(tmp_path)).collect()
    assert {r["eid"]: (r["production_id"], r["drilling_id"], r["accounting_id"], r["well_name"], r["company_well_key"], r["is_operated"],
                       r["in_accounting"]) for r in rows} == {
        "100001": ("p", None, "a", "Elm 1H", "420-100001", True, True), "100002": (None, "w", None, "Oak 2H", None, None, False)}
    profiles = {r["record_id"]: (r["wellbore_profile"], r["profile_source"]) for r in wells.classify_keywords(spark, str(tmp_path)).collect()}
    assert profiles["p"] == ("Horizontal", "name") and profiles["a"] == ("Unknown", None)
