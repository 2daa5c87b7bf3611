import datetime as dt

from pyspark.sql import functions as F

from welldeck.functions.masking import mask_columns
from welldeck.operators.checks import check_keys, check_relationship
from welldeck.operators.merge import SchemaChangeError, align_schema, merge_update_columns
from welldeck.operators.reshape import date_dimension, pivot_attributes, union_latest, unpivot_metrics, weighted_average


def test_pivot_keeps_newest_value_per_entity_and_name(spark):
    eav = spark.createDataFrame(
        [("w1", "field", "A", 1), ("w1", "field", "B", 2), ("w1", "area", "X", 1), ("w2", "other", "Z", 1)],
        "entity string, name string, value string, stamp int",
    )
    got = {r["entity"]: r.asDict() for r in pivot_attributes(eav, "entity", "name", "value", "stamp",
                                                               ["field", "area"]).collect()}
    assert got == {"w1": {"entity": "w1", "field": "B", "area": "X"}}


def test_unpivot_drops_nulls(spark):
    df = spark.createDataFrame([("r1", 1.0, None, 3.0)], "run string, npv double, irr double, capex double")
    got = sorted(tuple(r) for r in unpivot_metrics(df, ["run"], {"value": ["npv", "irr"], "cost": ["capex"]}).collect())
    assert got == [("r1", "cost", "capex", 3.0), ("r1", "value", "npv", 1.0)]


def test_union_latest_and_weighted_average(spark):
    a = spark.createDataFrame([("k", 1, "old")], "key string, t int, v string")
    b = spark.createDataFrame([("k", 2, "new", 9)], "key string, t int, v string, extra int")
    got = union_latest({"a": a, "b": b}, "key", "t").first()
    assert got["v"] == "new" and got["extra"] == 9
    w = spark.createDataFrame([(0.5, 10.0), (None, 10.0), (1.0, 0.0)], "cut double, oil double")
    assert w.agg(weighted_average(F.col("cut"), F.col("oil"))).first()[0] == 0.25


def test_date_dimension_weekend_and_exclusive_end(spark):
    d = date_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 8), fiscal_start_month=10).collect()
    assert len(d) == 7 and d[-1]["date_day"] == dt.date(2024, 1, 7)
    assert [r["is_weekend"] for r in d] == [False, False, False, False, False, True, True]
    assert d[0]["fiscal_quarter"] == 2 and d[0]["fiscal_year"] == 2024


def test_schema_alignment_policies_and_column_updates(spark):
    t = spark.createDataFrame([("a", 1, "x")], "k string, v int, old string")
    d = spark.createDataFrame([("a", 2, 1.5), ("b", 3, 2.5)], "k string, v int, new double")
    try:
        align_schema(t, d, "fail")
        raise AssertionError("expected a schema change error")
    except SchemaChangeError:
        pass
    t2, d2 = align_schema(t, d, "append_new_columns")
    assert t2.columns == d2.columns == ["k", "v", "old", "new"]
    t3, _ = align_schema(t, d, "sync_all_columns")
    assert t3.columns == ["k", "v", "new"]
    target = spark.createDataFrame([("a", 1, "keep"), ("c", 5, "c")], "k string, v int, note string")
    delta = spark.createDataFrame([("a", 9, "drop"), ("b", 2, "b")], "k string, v int, note string")
    got = {r["k"]: (r["v"], r["note"]) for r in merge_update_columns(target, delta, ["k"], ["v"]).collect()}
    assert got == {"a": (9, "keep"), "b": (2, "b"), "c": (5, "c")}


def test_checks_and_masks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "k string, v int")
    got = sorted((r["violation"], r["n"]) for r in check_keys(df, ["k"]).collect())
    assert got == [("duplicate_key", 2), ("null_key", 1)]
    parent = spark.createDataFrame([("a",)], "id string")
    child = spark.createDataFrame([("a",), ("z",), (None,)], "pid string")
    assert [r["pid"] for r in check_relationship(child, parent, "pid", "id").collect()] == ["z"]
    # Made-up contact values for the test.
    people = spark.createDataFrame([("Jane Roe", "jane@example.com", "4201337514", dt.date(2020, 5, 6))],
                                   "name string, email string, api string, born date")
    r = mask_columns(people, {"name": "name", "email": "email", "api": "number", "born": "date"}).first()
    assert (r["name"], r["email"], r["api"], r["born"]) == ("J*******", "j***@example.com", "######7514",
                                                             dt.date(2020, 1, 1))


def test_date_profile(spark):
    from welldeck.operators.checks import profile_dates

    df = spark.createDataFrame([(dt.date(2024, 1, 5), None), (dt.date(2023, 2, 1), dt.date(2020, 1, 1))],
                               "a date, b date")
    got = {r["column_name"]: tuple(r)[1:] for r in profile_dates(df, ["a", "b"]).collect()}
    assert got == {"a": (dt.date(2023, 2, 1), dt.date(2024, 1, 5), 0), "b": (dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1)}


def test_join_by_type_and_code_decoding(spark):
    from welldeck.functions.codes import decode_code
    from welldeck.operators.joins import join_by_type

    tickets = spark.createDataFrame([("t1", "tank", "A"), ("t2", "meter", "A"), ("t3", "meter", "Z")],
                                    "ticket string, kind string, obj string")
    tanks = spark.createDataFrame([("A", "Tank A", 500.0)], "id string, name string, capacity double")
    meters = spark.createDataFrame([("A", "Meter A")], "id string, name string")
    got = {r["ticket"]: (r["name"], r["capacity"])
           for r in join_by_type(tickets, "kind", "obj", {"tank": tanks, "meter": meters}).collect()}
    assert got == {"t1": ("Tank A", 500.0), "t2": ("Meter A", None), "t3": (None, None)}
    codes = spark.createDataFrame([(1,), (9,), (None,)], "c int")
    assert [r[0] for r in codes.select(decode_code(F.col("c"), {1: "WORKING_INTEREST"})).collect()] == [
        "WORKING_INTEREST", "UNKNOWN_9", None]
