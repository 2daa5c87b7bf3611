"""Vocabulary normalisation of free-text well attributes.

All lookups are keyed on ``upper(trim(value))`` and run as literal map lookups
inside the JVM (no Python UDF), so they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _key(c: Column) -> Column:
    return F.upper(F.trim(c))


def _map_lookup(mapping: dict[str, str | None], key: Column) -> Column:
    flat = []
    for k, v in mapping.items():
        flat += [F.lit(k), F.lit(v).cast("string")]
    return F.try_element_at(F.create_map(*flat), key)


# Full names of the 50 US states and their postal codes.
US_STATES = {
    "ALABAMA": "AL", "ALASKA": "AK", "ARIZONA": "AZ", "ARKANSAS": "AR",
    "CALIFORNIA": "CA", "COLORADO": "CO", "CONNECTICUT": "CT", "DELAWARE": "DE",
    "FLORIDA": "FL", "GEORGIA": "GA", "HAWAII": "HI", "IDAHO": "ID",
    "ILLINOIS": "IL", "INDIANA": "IN", "IOWA": "IA", "KANSAS": "KS",
    "KENTUCKY": "KY", "LOUISIANA": "LA", "MAINE": "ME", "MARYLAND": "MD",
    "MASSACHUSETTS": "MA", "MICHIGAN": "MI", "MINNESOTA": "MN",
    "MISSISSIPPI": "MS", "MISSOURI": "MO", "MONTANA": "MT", "NEBRASKA": "NE",
    "NEVADA": "NV", "NEW HAMPSHIRE": "NH", "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM", "NEW YORK": "NY", "NORTH CAROLINA": "NC",
    "NORTH DAKOTA": "ND", "OHIO": "OH", "OKLAHOMA": "OK", "OREGON": "OR",
    "PENNSYLVANIA": "PA", "RHODE ISLAND": "RI", "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD", "TENNESSEE": "TN", "TEXAS": "TX", "UTAH": "UT",
    "VERMONT": "VT", "VIRGINIA": "VA", "WASHINGTON": "WA",
    "WEST VIRGINIA": "WV", "WISCONSIN": "WI", "WYOMING": "WY",
}

# Well status synonyms and the standard status each maps to.
WELL_STATUS_SYNONYMS = {
    "PRODUCING": [
        "PRODUCING", "PRODUCER", "ACTIVE", "ACT", "COMPLETING", "ESP",
        "ESP - OWNED", "FLOWING", "FLOWING - CASING", "FLOWING - TUBING", "GAS LIFT",
    ],
    "SHUT_IN": [
        "SHUT IN", "SHUT-IN", "SI", "INA", "INACTIVE", "INACTIVE COMPLETED",
        "INACTIVE INJECTOR", "INACTIVE PRODUCER", "SUSPENDED",
    ],
    "INJECTING": ["INJECTING", "INJECTOR", "INJ"],
    "TEMP_ABANDONED": ["TEMP ABANDONED", "TA", "T&A"],
    "PLUGGED_ABANDONED": ["PLUGGED & ABANDONED", "PLUGGED AND ABANDONED", "P & A", "ABANDONED"],
    "PLANNED": ["PLANNED"],
    "PERMITTED": ["PERMITTED"],
    "DUC": ["DUC"],
    "DRILLED": ["DRILLED"],
    "COMPLETED": ["COMPLETED"],
    "SOLD": ["SOLD"],
    "PUD": ["PUD"],
}

# Wellbore configuration synonyms.
WELL_CONFIG_SYNONYMS = {
    "HORIZONTAL": [
        "HORIZONTAL", "HORIZONTAL RE-ENTRY", "MULTI-LATERAL", "MULTIPLE LATERALS",
        "PILOT & LATERAL", "PILOT & HORIZONTAL", "PILOT HOLE AND LATERAL",
    ],
    "VERTICAL": ["VERTICAL"],
    "DIRECTIONAL": ["DIRECTIONAL", "DEVIATED", "DR"],
    "UNKNOWN": ["UNDETERMINED", "SOUTH", "UNKNOWN"],
}

# Artificial lift method synonyms; None marks values that are not a method.
LIFT_METHOD_SYNONYMS = {
    "ROD_PUMP": ["ROD PUMP", "PUMPING"],
    "GAS_LIFT": ["GAS LIFT"],
    "PLUNGER_GAS_LIFT": ["PLUNGER ASSISTED GAS LIFT"],
    "PLUNGER_LIFT": ["PLUNGER LIFT - CONV"],
    "ESP": ["ESP"],
    "PCP": ["PCP"],
    "BMEG": ["BMEG"],
    "INTERMITTENT": ["INTERMITTENT"],
    "FLOWING": ["FLOWING"],
    "INJECTION": ["INJECTION"],
    "SWD": ["SWD"],
    "JET_PUMP": ["JET PUMP"],
    "NON_OPERATED": ["NON-OP"],
    None: ["PLUGGED & ABANDONED", "TEMP ABANDONED", "SHUT IN", "UNKNOWN"],
}


def _invert(groups: dict) -> dict[str, str | None]:
    return {alias: target for target, aliases in groups.items() for alias in aliases}


def normalize_state(c: Column) -> Column:
    """Full US state name (any case) to its postal code; other text upper-cased."""
    u = _key(c)
    return F.coalesce(_map_lookup(US_STATES, u), u)


def normalize_well_status(c: Column) -> Column:
    """Status synonyms to the standard vocabulary; other text upper snake case."""
    u = _key(c)
    return F.coalesce(
        _map_lookup(_invert(WELL_STATUS_SYNONYMS), u), F.replace(u, F.lit(" "), F.lit("_"))
    )


def normalize_well_config(c: Column) -> Column:
    """To HORIZONTAL, VERTICAL, DIRECTIONAL or UNKNOWN (also for null), else cleaned text."""
    u = _key(c)
    return F.when(u.isNull(), F.lit("UNKNOWN")).otherwise(
        F.coalesce(_map_lookup(_invert(WELL_CONFIG_SYNONYMS), u), u)
    )


def normalize_producing_method(c: Column) -> Column:
    """Lift method synonyms to codes; non-methods map to null on purpose.

    A ``coalesce`` with the cleaned text would undo the deliberate nulls, so the
    map membership is tested first.
    """
    u = _key(c)
    mapping = _invert(LIFT_METHOD_SYNONYMS)
    flat = []
    for k, v in mapping.items():
        flat += [F.lit(k), F.lit(v).cast("string")]
    m = F.create_map(*flat)
    return F.when(F.map_contains_key(m, u), F.try_element_at(m, u)).otherwise(u)
