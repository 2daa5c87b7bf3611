"""Date helpers that behave the same whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def ntz_as_utc(ts_ntz: Column) -> Column:
    """Read a zone-less business timestamp as a UTC instant."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts_ntz)
    return F.timestamp_micros(micros)


def utc_instant(value: dt.datetime | str) -> Column:
    """Literal UTC instant (``as_of`` style parameters)."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    return ntz_as_utc(F.lit(text).cast("timestamp_ntz"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def reporting_window_start(as_of: dt.date, years: int = 3) -> dt.date:
    """Rows after 31 December of ``as_of.year - years`` are inside the window."""
    return dt.date(as_of.year - years, 12, 31)


def standardize_date(d: Column) -> Column:
    """Stand-in dates to what they mean: 1900-01-01 and 1899-12-31 (unknown) to null,
    2999-01-01 (open-ended) to 9999-12-31. Text that is no date of the form
    YYYY-MM-DD, or names a day that no calendar has, becomes null."""
    text = F.trim(d.cast("string"))
    dd = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text))
    return (
        F.when(dd.isin(F.lit(dt.date(1900, 1, 1)), F.lit(dt.date(1899, 12, 31))), F.lit(None).cast("date"))
        .when(dd == F.lit(dt.date(2999, 1, 1)), F.lit(dt.date(9999, 12, 31)))
        .otherwise(dd)
    )


def serial_to_date(n: Column) -> Column:
    """Spreadsheet serial day number to a date.

    0 is null; serials below 60 count from 1899-12-31; from 60 on, one day is
    taken off for the fictitious 29 February 1900 of the spreadsheet calendar.
    """
    base = F.lit(dt.date(1899, 12, 31))
    whole = F.floor(n).cast("int")
    return (
        F.when(n.isNull() | (n == 0), F.lit(None).cast("date"))
        .when(n < 60, F.date_add(base, whole))
        .otherwise(F.date_add(base, whole - 1))
    )


def combine_date_time(d: Column, time_text: Column) -> Column:
    """Date plus a time-of-day string; missing time is midnight, bad input null."""
    t = F.trim(time_text)
    t = F.when(t.isNull() | (t == ""), F.lit("00:00:00")).otherwise(t)
    return F.try_to_timestamp(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" "), t)).cast("timestamp_ntz")
