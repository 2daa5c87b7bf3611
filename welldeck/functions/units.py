"""Unit conversion from the metric values production systems store to field units.

Linear conversions divide by one constant, so they are plain column arithmetic
that Catalyst folds and code-generates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cubic metres per barrel, cubic metres per thousand cubic feet, metres per foot,
# kilopascals per psi: the divisors that turn metric storage into field units.
M3_PER_BBL = 0.158987294928
M3_PER_MCF = 28.316846592
M_PER_FT = 0.3048
KPA_PER_PSI = 6.894757

DIVISORS = {
    "bbl": M3_PER_BBL,
    "mcf": M3_PER_MCF,
    "ft": M_PER_FT,
    "psi": KPA_PER_PSI,
}


def to_field_units(c: Column, unit: str) -> Column:
    """Metric value to the named field unit; null stays null."""
    return c / F.lit(DIVISORS[unit])


def boe(oil: Column, gas: Column, *liquids: Column) -> Column:
    """Barrels of oil equivalent: oil (+ other liquids) + gas mcf / 6, nulls as 0."""
    total = F.coalesce(oil, F.lit(0.0)) + F.coalesce(gas, F.lit(0.0)) / F.lit(6.0)
    for liquid in liquids:
        total = total + F.coalesce(liquid, F.lit(0.0))
    return total


def celsius_to_fahrenheit(c: Column) -> Column:
    return c / F.lit(0.555555555555556) + F.lit(32.0)


def density_to_api_gravity(c: Column) -> Column:
    """Density (kg/m3) to API gravity; zero density gives null."""
    return F.try_divide(F.lit(1.0), c) / F.lit(7.07409872233005e-06) - F.lit(131.5)


def rate_to_minutes_per_foot(c: Column) -> Column:
    """Penetration rate (m/s) to minutes per foot; zero rate gives null."""
    return F.try_divide(F.lit(1.0), c) / F.lit(0.00227836103820356)
