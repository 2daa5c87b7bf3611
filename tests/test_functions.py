import datetime as dt

from pyspark.sql import functions as F

from welldeck.functions.dates import combine_date_time, serial_to_date, utc_date
from welldeck.functions.identifiers import api_10, eid_from_cost_center, strip_state_suffix, surrogate_key
from welldeck.functions.normalize import (
    normalize_producing_method,
    normalize_state,
    normalize_well_config,
    normalize_well_status,
)
from welldeck.functions.units import density_to_api_gravity, to_field_units


def test_state_names_and_codes(spark):
    df = spark.createDataFrame([(" texas ",), ("N. Mexico",), ("tx",), (None,), ("new mexico",)], "s string")
    got = [r[0] for r in df.select(normalize_state(F.col("s"))).collect()]
    assert got == ["TX", "N. MEXICO", "TX", None, "NM"]


def test_status_config_and_lift_vocabularies(spark):
    df = spark.createDataFrame(
        [("  producing ", "Pilot & Lateral", "Shut In"), ("T&A", None, "rod pump"),
         ("On Hold", "Slant", "Beam Pump"), ("", "dr", None)],
        "s string, c string, m string",
    )
    got = df.select(
        normalize_well_status(F.col("s")), normalize_well_config(F.col("c")), normalize_producing_method(F.col("m"))
    ).collect()
    assert [tuple(r) for r in got] == [
        ("PRODUCING", "HORIZONTAL", None),
        ("TEMP_ABANDONED", "UNKNOWN", "ROD_PUMP"),
        ("ON_HOLD", "SLANT", "BEAM PUMP"),
        ("", "DIRECTIONAL", None),
    ]


def test_identifier_parsing(spark):
    df = spark.createDataFrame(
        [("42-013-37514", "BRZ-100009", "Lucero (NM)"), ("30012979190100", " MSQ-100010 ", "Mesa Roja"),
         ("123", None, None), ("", "X", "A (TX) ")],
        "a string, cc string, county string",
    )
    got = df.select(api_10(F.col("a")), eid_from_cost_center(F.col("cc")), strip_state_suffix(F.col("county"))).collect()
    assert [tuple(r) for r in got] == [
        ("4201337514", "100009", "Lucero"),
        ("3001297919", "100010", "Mesa Roja"),
        (None, None, None),
        (None, None, "A"),
    ]


def test_surrogate_key_is_plain_md5(spark):
    import hashlib

    df = spark.createDataFrame([("u1", dt.date(2024, 1, 2)), (None, dt.date(2024, 1, 3))], "u string, d date")
    got = [r[0] for r in df.select(surrogate_key(F.col("u"), F.date_format("d", "yyyy-MM-dd"))).collect()]
    assert got == [hashlib.md5(b"u1|2024-01-02").hexdigest(), hashlib.md5(b"|2024-01-03").hexdigest()]


def test_serial_dates_and_time_combination(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (59.0,), (61.0,), (45292.0,), (None,)], "n double")
    got = [r[0] for r in df.select(serial_to_date(F.col("n"))).collect()]
    assert got == [None, dt.date(1900, 1, 1), dt.date(1900, 2, 28), dt.date(1900, 3, 1), dt.date(2024, 1, 1), None]
    tdf = spark.createDataFrame(
        [(dt.date(2024, 5, 1), "13:45"), (dt.date(2024, 5, 1), None), (dt.date(2024, 5, 1), "bad")],
        "d date, t string",
    )
    got = [r[0] for r in tdf.select(combine_date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 5, 1, 13, 45), dt.datetime(2024, 5, 1), None]


def test_units_and_utc_date(spark):
    df = spark.createDataFrame([(0.158987294928, 0.0)], "v double, rho double")
    r = df.select(to_field_units(F.col("v"), "bbl"), density_to_api_gravity(F.col("rho"))).first()
    assert abs(r[0] - 1.0) < 1e-12 and r[1] is None
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert ts.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 1)
