import datetime as dt
import random

from pyspark.sql import functions as F

from welldeck.operators.dedup import best_record, latest_live, latest_with_ties
from welldeck.operators.graph import record_components
from welldeck.plans.drilling import attach_to_reports
from welldeck.plans.ledger import layout_frame
from welldeck.plans.production import downtime_islands


def test_latest_live_drops_records_whose_newest_version_is_deleted(spark):
    df = spark.createDataFrame(
        [("a", 1, False), ("a", 2, True), ("b", 1, None), ("b", 1, None), ("c", 2, None), ("c", 1, True)],
        "k string, t int, is_deleted boolean",
    )
    got = sorted(r["k"] for r in latest_live(df, ["k"], "t", deleted=F.col("is_deleted")).collect())
    assert got == ["b", "c"]


def test_ties_kept_and_tie_break_order(spark):
    df = spark.createDataFrame([("w", 1, "x"), ("w", 3, "y"), ("w", 3, "z"), ("v", None, "q")], "k string, d int, v string")
    assert sorted(r["v"] for r in latest_with_ties(df, ["k"], "d").collect()) == ["y", "z"]
    assert best_record(df, ["k"], [F.col("d").desc(), F.col("v").desc()]).where("k = 'w'").first()["v"] == "z"


def test_downtime_islands_join_adjacent_single_days_and_conserve_hours(spark):
    rows = [
        ("e1", "u", "Single Day", "A", None, None, dt.date(2023, 1, 1), None, 5.0, None),
        ("e2", "u", "single day ", "A", None, None, dt.date(2023, 1, 2), None, None, 7.0),
        ("e3", "u", "SINGLE DAY", "A", None, None, dt.date(2023, 1, 4), dt.date(2023, 1, 4), None, None),
        ("e4", "u", "Multi Day", "A", None, None, dt.date(2023, 1, 5), dt.date(2023, 1, 9), 30.0, 40.0),
        ("e5", "u", "Single Day", "B", None, None, dt.date(2023, 1, 3), dt.date(2023, 1, 3), 1.0, None),
    ]
    df = spark.createDataFrame(
        rows,
        "id_rec string, id_rec_parent string, downtime_type string, code_1 string, code_2 string, code_3 string,"
        " first_day date, last_day date, hours_down double, total_downtime_hours double",
    )
    ev = {r["event_id"]: r for r in downtime_islands(df, dt.date(2025, 1, 1)).collect()}
    assert set(ev) == {"e1", "e3", "e4", "e5"}
    assert ev["e1"]["entry_count"] == 2 and ev["e1"]["end_day"] == dt.date(2024, 12, 31)
    assert ev["e1"]["total_hours"] == 12.0
    assert ev["e4"]["days_down"] == 4 and ev["e4"]["total_hours"] == 40.0
    assert sum(e["total_hours"] for e in ev.values()) == 53.0


def test_layout_fill_down_and_flags(spark):
    sheet = spark.createDataFrame(
        [
            (1, None, None, None, "TITLE ONLY - STATEMENT", "Statement", None),
            (2, "1", None, None, "TITLE ONLY", "Oil", "OIL REVENUE"),
            (3, None, " 501 / 1", "NET VALUE AMT", "", "Oil sales", None),
            (4, " ", "501 / 2 ", "NET QTY AMT", "SUBTRACT", "Oil volume", None),
            (5, None, None, None, "SUM 1", "Total", None),
            (6, "2", None, None, "TITLE ONLY", "Liquids", "NGL / LIQUIDS REVENUE"),
            (7, None, "521 / 2", "NET QTY AMT", "HIDDEN ROW", "NGL gal", None),
            (8, None, "badacct", "NET VALUE AMT", "CALC 1+2", "Calc", None),
        ],
        "_line long, line string, account string, value_type string, logic string, name string, report_header string",
    )
    got = {r["_line"]: r for r in layout_frame(sheet).collect()}
    assert set(got) == {3, 4, 5, 7, 8}
    assert got[3]["section_line"] == 1 and got[3]["main_account"] == 501 and got[3]["unit_of_measure"] == "DOLLARS"
    assert got[4]["is_subtract"] and got[4]["unit_of_measure"] == "BARRELS" and got[4]["account_code"] == "501 / 2"
    assert got[5]["is_calculated"] and got[5]["main_account"] is None
    assert got[7]["product"] == "NGL" and got[7]["unit_of_measure"] == "GALLONS" and got[7]["is_hidden"]
    assert got[8]["main_account"] is None and got[8]["section_line"] == 2


def test_child_rows_attach_by_first_matching_tier(spark):
    reps = spark.createDataFrame(
        [("r1", "j", 1, dt.date(2024, 1, 1)), ("r2", "j", 2, dt.date(2024, 1, 2)), ("r3", "j", 3, dt.date(2024, 1, 2)),
         ("r0", "j", 2, dt.date(2024, 1, 9))],
        "report_id string, job_id string, report_number int, report_date date",
    )
    kids = spark.createDataFrame(
        [("c1", "j", "r1", 9, dt.date(2024, 1, 5)), ("c2", "j", None, 2, dt.date(2024, 1, 5)),
         ("c3", "j", "gone", None, dt.date(2024, 1, 2)), ("c4", "j", None, None, dt.date(2024, 3, 1))],
        "child string, job_id string, job_report_id string, report_number int, child_day date",
    )
    got = {r["child"]: (r["report_id"], r["tier"]) for r in attach_to_reports(kids, reps).collect()}
    assert got == {"c1": ("r1", 1), "c2": ("r0", 2), "c3": ("r3", 3)}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(n, f"k{rnd.randrange(90)}") for n in nodes for _ in range(rnd.randrange(0, 3))]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = record_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges or [("n000", "k0")], "node string, key string"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == expected
