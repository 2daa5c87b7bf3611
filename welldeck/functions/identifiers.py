"""Parsing of well identifiers and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """Trim text; an empty result becomes null."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def api_10(c: Column) -> Column:
    """First ten digits of an API number after dropping non-digits; null if fewer."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, 1, 10))


def eid_from_cost_center(c: Column) -> Column:
    """Well key: the last six characters of a trimmed cost centre ``AAA-EEEEEE``."""
    t = F.trim(c)
    return F.when(F.length(t) >= 6, F.substring(t, -6, 6))


def company_from_cost_center(c: Column) -> Column:
    t = F.trim(c)
    return F.when(F.length(t) >= 3, F.substring(t, 1, 3))


def strip_state_suffix(c: Column) -> Column:
    """County name without a trailing state tag such as `` (TX)``."""
    return F.regexp_replace(c, r"\s*\([A-Za-z]{2}\)\s*$", "")


def account_code(main: Column, sub: Column) -> Column:
    return F.concat_ws(" / ", main.cast("string"), sub.cast("string"))


def surrogate_key(*cols: Column) -> Column:
    """Hex MD5 of the parts joined by ``|``; a null part counts as ''."""
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))
