"""Well master: staging of five source systems, the key spine, golden record,
lineage, conflicts, classification, completeness and identity clustering.

Source systems: ``accounting``, ``production``, ``drilling``, ``forecast`` and
``third_party``. The well key (EID) is a 6-character string; accounting carries
it inside its cost centre, third-party data only through the API number.

Design: after the per-record version pick (one shuffle on the record key) all
per-well work is a *single* aggregation on the EID. The chosen record of each
system is taken with ``min_by`` over an ordering struct, so the spine, presence
flags and the per-system records come out of one ``groupBy`` instead of one
join per system. Third-party data joins once on the spine's API number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welldeck.functions.dates import standardize_date, utc_date

from welldeck.functions.identifiers import (
    api_10,
    blank_to_null,
    company_from_cost_center,
    eid_from_cost_center,
    strip_state_suffix,
)
from welldeck.functions.normalize import (
    US_STATES,
    normalize_producing_method,
    normalize_state,
    normalize_well_config,
    normalize_well_status,
)
from welldeck.operators.dedup import best_record, is_true, latest_live
from welldeck.operators.reshape import pivot_attributes
from welldeck.operators.storage import publish
from welldeck.sources.feeds import Feeds

SYSTEMS = ["accounting", "production", "drilling", "forecast", "third_party"]
KEYED_SYSTEMS = ["accounting", "production", "drilling", "forecast"]
SHORT = {"accounting": "oda", "production": "pv", "drilling": "wv", "forecast": "cc", "third_party": "env"}
MIN_THIRD_PARTY_QUALITY = 50

# Source order of each golden-record field (first non-null wins).
FIELD_PRIORITY = {
    "api_10": ["forecast", "accounting", "drilling", "production", "third_party"],
    "well_name": ["production", "drilling", "accounting", "forecast", "third_party"],
    "surface_latitude": ["drilling", "production", "forecast", "third_party"],
    "surface_longitude": ["drilling", "production", "forecast", "third_party"],
    "is_operated": ["production", "drilling", "forecast", "accounting"],
    "state": ["accounting", "forecast", "drilling", "production", "third_party"],
    "county": ["accounting", "forecast", "drilling", "production", "third_party"],
    "well_status": ["production", "accounting", "third_party", "forecast"],
}
FIRST_PRODUCTION_SOURCES = ["production", "drilling", "third_party"]

_SENTINEL_DATES = [dt.date(1900, 1, 1), dt.date(1899, 12, 31)]


def _clean_date(c: Column) -> Column:
    return F.when(~c.isin(*[F.lit(d) for d in _SENTINEL_DATES]), c)


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------
# Columns that order otherwise tied versions of a record, only for determinism.
_RECORD_TIE_BREAKS = [
    "cost_center", "api_10", "well_name", "state", "county", "well_status", "well_config", "lift_method",
    "is_operated", "surface_latitude", "surface_longitude", "lateral_length_ft", "stage_count", "spud_date",
    "first_production_date", "quality_score", "unit_type",
]


def current_records(raw: DataFrame) -> DataFrame:
    """Newest version per (system, record); ties to a deleted version, then lowest
    EID. Records whose newest version is deleted are dropped."""
    return latest_live(
        raw,
        ["source_system", "record_id"],
        "updated_at",
        [is_true(F.col("is_deleted")).desc(), F.col("eid").asc_nulls_last(),
         *[F.col(c).asc_nulls_last() for c in _RECORD_TIE_BREAKS]],
        deleted=F.col("is_deleted"),
    )


def clean_records(current: DataFrame) -> DataFrame:
    """Trim text (blank to null), normalise state, strip county suffixes, null the
    sentinel dates and derive EID, company code and API-10."""
    strings = [f.name for f in current.schema.fields if f.dataType.typeName() == "string"]
    out = current.select(
        *[
            blank_to_null(F.col(c)).alias(c) if c in strings else F.col(c)
            for c in current.columns
        ],
        F.trim(F.col("well_name")).alias("well_name_trimmed"),
    )
    return out.select(
        "source_system",
        "record_id",
        F.coalesce(
            F.col("eid"),
            F.when(F.col("source_system") == "accounting", eid_from_cost_center(F.col("cost_center"))),
        ).alias("eid"),
        "cost_center",
        company_from_cost_center(F.col("cost_center")).alias("company_code"),
        api_10(F.col("api_10")).alias("api_10"),
        F.col("api_10").alias("api_raw"),
        "well_name",
        "well_name_trimmed",
        normalize_state(F.col("state")).alias("state"),
        strip_state_suffix(F.col("county")).alias("county"),
        "well_status",
        "well_config",
        "lift_method",
        "is_operated",
        "surface_latitude",
        "surface_longitude",
        "lateral_length_ft",
        "stage_count",
        _clean_date(F.col("spud_date")).alias("spud_date"),
        _clean_date(F.col("first_production_date")).alias("first_production_date"),
        "quality_score",
        "unit_type",
        "updated_at",
    )


def staged_records(raw: DataFrame) -> DataFrame:
    return clean_records(current_records(raw))


STAGED_COLUMNS = [
    "source_system", "record_id", "eid", "company_code", "api_10", "well_name",
    "state", "county", "is_operated", "spud_date", "first_production_date", "updated_at",
]


# ---------------------------------------------------------------------------
# Per-well wide frame: spine + chosen record per system
# ---------------------------------------------------------------------------
_RECORD_FIELDS = [
    "record_id", "api_10", "well_name", "well_name_trimmed", "state", "county",
    "cost_center", "company_code", "well_status", "well_config", "lift_method",
    "is_operated", "surface_latitude", "surface_longitude", "lateral_length_ft",
    "stage_count", "spud_date", "first_production_date", "updated_at",
]


def _record_struct() -> Column:
    return F.struct(*[F.col(c) for c in _RECORD_FIELDS])


def third_party_by_api(staged: DataFrame) -> DataFrame:
    """Best third-party record per API-10 (highest quality, then lowest record id),
    only at or above the minimum quality score."""
    env = staged.where(
        (F.col("source_system") == "third_party")
        & F.col("api_10").isNotNull()
        & (F.col("quality_score") >= MIN_THIRD_PARTY_QUALITY)
    )
    env = best_record(env, ["api_10"], [F.col("quality_score").desc(), F.col("record_id").asc()])
    return env.select(F.col("api_10").alias("env_api_10"), _record_struct().alias("env"))


def well_wide(staged: DataFrame) -> DataFrame:
    """One row per EID of the spine with presence flags, source list, the spine
    API-10 and one struct per system holding that system's chosen record (newest
    update, ties to the lowest record id)."""
    keyed = staged.where(F.col("source_system").isin(*KEYED_SYSTEMS) & F.col("eid").isNotNull())
    order = F.struct((-F.unix_micros(F.col("updated_at"))).alias("t"), F.col("record_id").alias("r"))
    aggs = [
        F.bool_or(F.col("source_system") == s).alias(f"in_{s}") for s in KEYED_SYSTEMS
    ] + [
        F.array_join(F.array_sort(F.collect_set("source_system")), ", ").alias("source_list"),
        F.max("api_10").alias("api_10"),
    ] + [
        F.min_by(_record_struct(), F.when(F.col("source_system") == s, order)).alias(SHORT[s])
        for s in KEYED_SYSTEMS
    ]
    wide = keyed.groupBy("eid").agg(*aggs)
    wide = wide.withColumn(
        "source_count",
        sum(F.col(f"in_{s}").cast("int") for s in KEYED_SYSTEMS).cast("int"),
    )
    env = third_party_by_api(staged)
    return wide.join(env, wide["api_10"] == env["env_api_10"], "left").drop("env_api_10")


def _first_source(field: str, systems: list[str]) -> Column:
    out = F.lit(None).cast("string")
    for s in reversed(systems):
        out = F.when(F.col(SHORT[s])[field].isNotNull(), F.lit(s)).otherwise(out)
    return out


def _first_value(field: str, systems: list[str]) -> Column:
    return F.coalesce(*[F.col(SHORT[s])[field] for s in systems])


def _first_production_date() -> Column:
    return F.least(*[F.col(SHORT[s])["first_production_date"] for s in FIRST_PRODUCTION_SOURCES])


def _first_production_source() -> Column:
    earliest = _first_production_date()
    out = F.lit(None).cast("string")
    for s in reversed(FIRST_PRODUCTION_SOURCES):
        out = F.when(F.col(SHORT[s])["first_production_date"] == earliest, F.lit(s)).otherwise(out)
    return out


def spine_columns(wide: DataFrame) -> DataFrame:
    return wide.select(
        "eid",
        *[F.coalesce(F.col(f"in_{s}"), F.lit(False)).alias(f"in_{s}") for s in KEYED_SYSTEMS],
        "source_count",
        "source_list",
        "api_10",
    )


def _golden_fields() -> dict[str, Column]:
    p = FIELD_PRIORITY
    return {
        "api_10": _first_value("api_10", p["api_10"]),
        "well_name": _first_value("well_name_trimmed", p["well_name"]),
        "surface_latitude": _first_value("surface_latitude", p["surface_latitude"]),
        "surface_longitude": _first_value("surface_longitude", p["surface_longitude"]),
        "first_production_date": _first_production_date(),
        "is_operated": _first_value("is_operated", p["is_operated"]),
        "state": _first_value("state", p["state"]),
    }


def golden_columns(wide: DataFrame) -> DataFrame:
    return wide.select("eid", *[value.alias(name) for name, value in _golden_fields().items()])


def lineage_columns(wide: DataFrame) -> DataFrame:
    p = FIELD_PRIORITY
    return wide.select(
        "eid",
        _first_source("api_10", p["api_10"]).alias("api_10_source"),
        _first_source("well_name_trimmed", p["well_name"]).alias("well_name_source"),
        _first_source("surface_latitude", p["surface_latitude"]).alias("latitude_source"),
        _first_source("is_operated", p["is_operated"]).alias("is_operated_source"),
        _first_production_source().alias("first_production_source"),
    )


def _conflicts() -> list[Column]:
    """Forecast vs accounting, compared only where both have a value."""
    cc, oda = F.col("cc"), F.col("oda")

    def differs(a: Column, b: Column) -> Column:
        return F.coalesce(a.isNotNull() & b.isNotNull() & (a != b), F.lit(False))

    name = differs(F.upper(F.trim(cc["well_name"])), F.upper(F.trim(oda["well_name"])))
    api = differs(cc["api_10"], oda["api_10"])
    operated = differs(cc["is_operated"], oda["is_operated"])
    return [name.alias("name_conflict"), api.alias("api_conflict"), operated.alias("operated_conflict")]


def source_conflict_queue(wide: DataFrame) -> DataFrame:
    flags = wide.select("eid", *_conflicts())
    labels = F.concat_ws(
        "; ",
        F.when(F.col("api_conflict"), F.lit("API mismatch")),
        F.when(F.col("operated_conflict"), F.lit("Operated flag mismatch")),
        F.when(F.col("name_conflict"), F.lit("Name mismatch")),
    )
    return flags.where(
        F.col("name_conflict") | F.col("api_conflict") | F.col("operated_conflict")
    ).select(
        "eid",
        "name_conflict",
        "api_conflict",
        "operated_conflict",
        F.when(F.col("api_conflict") | F.col("operated_conflict"), F.lit("HIGH"))
        .otherwise(F.lit("MEDIUM"))
        .alias("priority"),
        labels.alias("description"),
    )


# Points of each completeness test: (field, systems or None for any, points).
COMPLETENESS_TESTS = [
    ("api_10", None, 10),
    ("well_name", None, 10),
    ("state", None, 5),
    ("county", None, 5),
    ("cost_center", ["accounting"], 15),
    ("company_code", ["accounting"], 10),
    ("is_operated", ["production", "drilling", "forecast", "accounting"], 10),
    ("surface_latitude", ["drilling", "production", "forecast", "third_party"], 10),
    ("well_config", ["drilling", "third_party"], 5),
    ("well_status", ["accounting", "production"], 10),
    ("spud_date", None, 10),
]


def completeness(wide: DataFrame) -> DataFrame:
    tests = []
    for field, systems, points in COMPLETENESS_TESTS:
        systems = systems or SYSTEMS
        filled = F.lit(False)
        for s in systems:
            filled = filled | F.coalesce(F.col(SHORT[s])[field].isNotNull(), F.lit(False))
        tests.append((filled, points))
    score = sum(F.when(t, F.lit(p)).otherwise(F.lit(0)) for t, p in tests)
    count = sum(F.when(t, F.lit(1)).otherwise(F.lit(0)) for t, _ in tests)
    return wide.select(
        "eid",
        score.cast("int").alias("completeness_score"),
        count.cast("int").alias("filled_fields"),
    )


def quality_summary(wide: DataFrame) -> DataFrame:
    """One row of source coverage, conflict counts and fill rates; a single
    aggregation over the per-well frame, no cross joins."""
    golden = [value.alias(name) for name, value in _golden_fields().items()]
    per_well = wide.select(*[f"in_{s}" for s in KEYED_SYSTEMS], *_conflicts(), *golden)
    any_conflict = F.col("name_conflict") | F.col("api_conflict") | F.col("operated_conflict")
    total = F.count(F.lit(1))

    def pct(filled: Column, scale: int) -> Column:
        return F.round(F.count_if(filled) / total * 100, scale).cast("double")

    return per_well.agg(
        total.alias("total_wells"),
        *[F.count_if(F.col(f"in_{s}")).alias(f"wells_in_{s}") for s in KEYED_SYSTEMS],
        F.count_if(F.col("name_conflict")).alias("name_conflicts"),
        F.count_if(F.col("api_conflict")).alias("api_conflicts"),
        F.count_if(F.col("operated_conflict")).alias("operated_conflicts"),
        F.count_if(any_conflict).alias("wells_with_any_conflict"),
        pct(any_conflict, 2).alias("pct_with_conflicts"),
        pct(F.col("api_10").isNotNull(), 1).alias("api_10_pct"),
        pct(F.col("well_name").isNotNull(), 1).alias("well_name_pct"),
        pct(F.col("surface_latitude").isNotNull(), 1).alias("coordinates_pct"),
        pct(F.col("is_operated").isNotNull(), 1).alias("is_operated_pct"),
    ).select(
        "total_wells", "wells_in_accounting", "wells_in_production", "wells_in_drilling",
        "wells_in_forecast", "name_conflicts", "api_conflicts", "operated_conflicts",
        "wells_with_any_conflict", "pct_with_conflicts", "api_10_pct", "well_name_pct",
        "coordinates_pct", "is_operated_pct",
    )


HORIZONTAL_MIN_LATERAL_FT = 3000
HORIZONTAL_MIN_STAGES = 10


def _county_key(c: Column) -> Column:
    """County name without case, padding or a trailing state in brackets."""
    return F.upper(F.trim(F.regexp_replace(c, r"\s*\([A-Za-z]{2}\)\s*$", "")))


def classify(wide: DataFrame, basins: DataFrame) -> DataFrame:
    """Basin, well type, effective operatorship, activity status, revenue flag.
    ``basins(state, county, basin)`` names the basin of each county; a well in any
    other county, or in none, is in basin ``Other``."""
    golden = _golden_fields()
    frame = wide.select("*", golden["state"].alias("g_state"), golden["well_name"].alias("g_name"),
                        golden["is_operated"].alias("g_operated"))
    county = _first_value("county", FIELD_PRIORITY["county"])
    lookup = basins.groupBy(F.upper(F.trim("state")).alias("b_state"), _county_key(F.col("county")).alias("b_county")).agg(
        F.min("basin").alias("b_basin"))
    frame = frame.join(lookup, (F.col("g_state") == F.col("b_state")) & (_county_key(county) == F.col("b_county")), "left")
    basin = F.coalesce("b_basin", F.lit("Other"))
    status = normalize_well_status(_first_value("well_status", FIELD_PRIORITY["well_status"]))
    lift = normalize_producing_method(_first_value("lift_method", ["production", "drilling", "accounting", "forecast", "third_party"]))
    lateral = _first_value("lateral_length_ft", ["drilling", "production", "forecast", "third_party", "accounting"])
    stages = _first_value("stage_count", ["drilling", "production", "forecast", "third_party", "accounting"])
    name = F.upper(F.col("g_name"))
    well_type = (
        F.when((lift == "SWD") | name.rlike(r"(^|\W)SWD(\W|$)"), F.lit("Disposal"))
        .when(status == "INJECTING", F.lit("Injector"))
        .when((lateral >= HORIZONTAL_MIN_LATERAL_FT) | (stages >= HORIZONTAL_MIN_STAGES), F.lit("Horizontal"))
        .when(name.rlike(r"(^|\W)UNIT(\W|$)"), F.lit("Unit"))
        .when(name.rlike(r"^.*\d+H$"), F.lit("Horizontal"))
        .otherwise(F.lit("Vertical"))
    )
    activity = (
        F.when(status == "PRODUCING", F.lit("Active"))
        .when(status.isin("SHUT_IN", "TEMP_ABANDONED"), F.lit("Inactive"))
        .when(status == "PLUGGED_ABANDONED", F.lit("Plugged"))
        .when(status.isin("PLANNED", "PERMITTED", "DUC", "DRILLED", "COMPLETED", "PUD"), F.lit("Development"))
        .otherwise(F.lit("Unknown"))
    )
    operatorship = (
        F.when(F.col("g_operated"), F.lit("Operated"))
        .when(~F.col("g_operated"), F.lit("Non-Operated"))
        .otherwise(F.lit("Unknown"))
    )
    return frame.select(
        "eid",
        basin.alias("basin"),
        well_type.alias("well_type"),
        operatorship.alias("effective_operatorship"),
        status.alias("well_status"),
        activity.alias("activity_status"),
        (F.coalesce(F.col("in_accounting"), F.lit(False)) & (activity == "Active")).alias("is_revenue_generating"),
    )


def crosswalk(staged: DataFrame, wide: DataFrame) -> DataFrame:
    keyed = staged.where(F.col("eid").isNotNull() & F.col("source_system").isin(*KEYED_SYSTEMS))
    ids = keyed.groupBy("eid").agg(
        F.min(F.when(F.col("source_system") == "accounting", F.col("record_id"))).alias("accounting_id"),
        F.min(F.when(F.col("source_system") == "drilling", F.col("record_id"))).alias("drilling_id"),
        F.min(F.when(F.col("source_system") == "forecast", F.col("record_id"))).alias("forecast_id"),
        F.array_sort(
            F.collect_set(F.when(F.col("source_system") == "production", F.col("record_id")))
        ).alias("production_unit_ids"),
    )
    env = (
        staged.where((F.col("source_system") == "third_party") & F.col("api_10").isNotNull())
        .groupBy("api_10")
        .agg(F.min("record_id").alias("third_party_id"))
    )
    spine = wide.select("eid", "api_10")
    return (
        spine.join(ids, "eid", "left")
        .join(env, "api_10", "left")
        .select("eid", "accounting_id", "drilling_id", "forecast_id", "production_unit_ids", "third_party_id")
    )


def status_intervals(raw: DataFrame) -> DataFrame:
    """Production-system status log to validity ranges (ascending order; each
    status ends the day before the next one starts)."""
    log = (
        raw.where(
            (F.col("source_system") == "production")
            & F.col("eid").isNotNull()
            & F.col("well_status").isNotNull()
            & ~is_true(F.col("is_deleted"))
        )
        .select(
            "eid",
            "updated_at",
            normalize_well_status(F.col("well_status")).alias("status"),
            utc_date(F.col("updated_at")).alias("status_date"),
        )
    )
    per_day = best_record(log, ["eid", "status_date"], [F.col("updated_at").desc(), F.col("status").asc()])
    w = Window.partitionBy("eid").orderBy("status_date")
    w_desc = Window.partitionBy("eid").orderBy(F.col("status_date").desc())
    return per_day.select(
        "eid",
        F.col("status_date").alias("valid_from"),
        F.date_sub(F.lead("status_date").over(w), 1).alias("valid_to"),
        "status",
        F.row_number().over(w_desc).cast("int").alias("status_rank"),
    ).withColumn("is_current", F.col("status_rank") == 1)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------
def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_records(Feeds(spark, source_dir).well_sources)


def stage_well_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current cleaned record per (system, record), written as the staged table."""
    stored = publish(
        spark, source_dir, "stg_well_sources", _staged(spark, source_dir),
        cluster_by=["source_system", "record_id"],
    )
    return stored.select(*STAGED_COLUMNS)


def well_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    spine = spine_columns(well_wide(_staged(spark, source_dir)))
    return publish(spark, source_dir, "well_spine", spine, cluster_by=["eid"])


def golden_well_record(spark: SparkSession, source_dir: str) -> DataFrame:
    golden = golden_columns(well_wide(_staged(spark, source_dir)))
    stored = publish(spark, source_dir, "well_master", golden, cluster_by=["state", "eid"])
    return stored.select(
        "eid", "api_10", "well_name", "state", "surface_latitude", "surface_longitude",
        "first_production_date", "is_operated",
    )


def field_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage_columns(well_wide(_staged(spark, source_dir)))


def source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_conflict_queue(well_wide(_staged(spark, source_dir)))


def completeness_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return completeness(well_wide(_staged(spark, source_dir)))


def master_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_summary(well_wide(_staged(spark, source_dir)))


def classify_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify(well_wide(_staged(spark, source_dir)), Feeds(spark, source_dir).county_basins)


def well_id_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = _staged(spark, source_dir)
    return crosswalk(staged, well_wide(staged))


def wells_by_source_count(spark: SparkSession, source_dir: str) -> DataFrame:
    spine = spine_columns(well_wide(_staged(spark, source_dir)))
    counts = spine.groupBy("source_count").agg(F.count(F.lit(1)).alias("well_count"))
    # The grouped result has at most four rows, so a global window over it is free.
    total = F.sum("well_count").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        "source_count",
        "well_count",
        F.round(F.col("well_count") / total * 100, 2).cast("double").alias("pct_of_wells"),
    )


def well_status_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_intervals(Feeds(spark, source_dir).well_sources)


def well_current_and_prior_status(spark: SparkSession, source_dir: str) -> DataFrame:
    iv = status_intervals(Feeds(spark, source_dir).well_sources)
    return iv.where(F.col("status_rank") <= 2).groupBy("eid").agg(
        F.max(F.when(F.col("status_rank") == 1, F.col("status"))).alias("current_status"),
        F.max(F.when(F.col("status_rank") == 1, F.col("valid_from"))).alias("current_since"),
        F.max(F.when(F.col("status_rank") == 2, F.col("status"))).alias("prior_status"),
        F.max(F.when(F.col("status_rank") == 2, F.col("valid_from"))).alias("prior_since"),
    )


def well_catalog_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = _staged(spark, source_dir).where(
        F.col("source_system").isin("drilling", "production") & F.col("eid").isNotNull()
    )
    best = best_record(
        staged,
        ["eid"],
        [F.col("updated_at").desc(), (F.col("source_system") == "drilling").desc(), F.col("record_id").asc()],
    )
    return best.select("eid", "source_system", "record_id",
                       F.col("well_name_trimmed").alias("well_name"), "api_10", "updated_at")


def _distinct_mapping(spark, source_dir, column, fn, raw_name, out_name) -> DataFrame:
    raw = Feeds(spark, source_dir).well_sources.select(F.col(column).alias(raw_name)).distinct()
    return raw.select(raw_name, fn(F.col(raw_name)).alias(out_name))


def normalize_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_mapping(spark, source_dir, "state", normalize_state, "raw_state", "state_code")


def normalize_well_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_mapping(spark, source_dir, "well_status", normalize_well_status, "raw_status", "status")


def normalize_well_configs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_mapping(spark, source_dir, "well_config", normalize_well_config, "raw_config", "config")


def normalize_producing_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_mapping(spark, source_dir, "lift_method", normalize_producing_method, "raw_method", "method")


def lateral_band(c: Column) -> Column:
    """Contiguous lateral length classes (each upper bound inclusive)."""
    return (
        F.when(c.isNull(), F.lit("Unknown"))
        .when(c < 0, F.lit("Other"))
        .when(c == 0, F.lit("Vertical"))
        .when(c <= 3000, F.lit("Short Lateral"))
        .when(c <= 7500, F.lit("Medium Lateral"))
        .when(c <= 12000, F.lit("Long Lateral"))
        .otherwise(F.lit("Extended Lateral"))
    )


def lateral_length_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_records(Feeds(spark, source_dir).well_sources)
    return cur.select("source_system", "record_id", "lateral_length_ft",
                      lateral_band(F.col("lateral_length_ft")).alias("lateral_band"))


def standardize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spud and first production dates of every well record, stand-in dates resolved."""
    dates = [standardize_date(F.col(c)).alias(c) for c in ("spud_date", "first_production_date")]
    return Feeds(spark, source_dir).well_sources.select("source_system", "record_id", "updated_at", *dates)


def identity_clusters(staged: DataFrame) -> DataFrame:
    """Records linked by a shared EID or API-10, transitively; the cluster id is
    the smallest ``system:record`` of the component."""
    from welldeck.operators.graph import record_components

    nodes = staged.select(
        F.concat_ws(":", "source_system", "record_id").alias("node"), "source_system", "record_id", "eid", "api_10"
    )
    edges = nodes.select("node", F.concat(F.lit("eid:"), F.col("eid")).alias("key")).where(F.col("eid").isNotNull()).unionByName(
        nodes.select("node", F.concat(F.lit("api:"), F.col("api_10")).alias("key")).where(F.col("api_10").isNotNull())
    )
    comp = record_components(nodes.select("node"), edges)
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return nodes.join(comp, "node").join(sized, "component").select(
        "source_system", "record_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def well_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity_clusters(_staged(spark, source_dir))


# ---------------------------------------------------------------------------
# Masking, keyword classification, catalogue and the older well header
# ---------------------------------------------------------------------------
WELL_MASK_POLICY = {"well_name": "name", "eid": "number", "api_10": "number", "cost_center": "number", "spud_date": "date"}


def mask_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current staged well records with names, identifiers and spud dates masked
    for publishing outside the operations team."""
    from welldeck.functions.masking import mask_columns as mask

    staged = _staged(spark, source_dir).select(
        "source_system", "record_id", "eid", "cost_center", "api_10", "well_name", "state", "county", "spud_date",
    )
    return mask(staged, WELL_MASK_POLICY)


# First matching keyword rule wins; patterns are case-insensitive ``ilike`` patterns.
KEYWORD_RULES = {
    "wellbore_profile": [
        ("%horizontal%", "Horizontal"), ("%lateral%", "Horizontal"), ("%deviat%", "Directional"),
        ("%directional%", "Directional"), ("%slant%", "Directional"), ("%vertical%", "Vertical"),
    ],
    "casing_type": [
        ("%conductor%", "Conductor"), ("%surface%", "Surface"), ("%intermediate%", "Intermediate"),
        ("%liner%", "Liner"), ("%production%", "Production"),
    ],
    "chemical_purpose": [
        ("%scale%", "Scale Inhibitor"), ("%corros%", "Corrosion Inhibitor"), ("%paraffin%", "Paraffin Control"),
        ("%biocide%", "Biocide"), ("%friction%", "Friction Reducer"), ("%surfactant%", "Surfactant"),
    ],
    "owner_legal_form": [
        ("%llc%", "LLC"), ("%trust%", "Trust"), ("%estate%", "Estate"), ("% lp%", "LP"),
        ("%l.p.%", "LP"), ("%inc%", "Corporation"), ("%corp%", "Corporation"), ("%company%", "Corporation"),
    ],
}
KEYWORD_FALLBACK = {"wellbore_profile": "Unknown", "casing_type": "Other", "chemical_purpose": "Other",
                    "owner_legal_form": "Individual"}


def classify_by_keywords(c: Column, rule_set: str) -> Column:
    out = F.lit(KEYWORD_FALLBACK[rule_set])
    for pattern, label in reversed(KEYWORD_RULES[rule_set]):
        out = F.when(c.ilike(pattern), F.lit(label)).otherwise(out)
    return F.when(c.isNull(), F.lit(KEYWORD_FALLBACK[rule_set])).otherwise(out)


def classify_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wellbore profile of each current well record from its configuration text,
    falling back to the well name (a trailing ``H`` marks a horizontal name)."""
    cur = current_records(Feeds(spark, source_dir).well_sources)
    by_config = classify_by_keywords(F.col("well_config"), "wellbore_profile")
    by_name = F.when(F.trim(F.col("well_name")).rlike(r"(?i)\d+H$"), F.lit("Horizontal"))
    profile = F.when(by_config != "Unknown", by_config).otherwise(F.coalesce(by_name, by_config))
    return cur.select(
        "source_system", "record_id", "well_config", F.trim("well_name").alias("well_name"),
        profile.alias("wellbore_profile"),
        F.when(by_config != "Unknown", F.lit("config")).when(by_name.isNotNull(), F.lit("name")).alias("profile_source"),
    )


LATERAL_CLASS_LIMITS = (5000.0, 10000.0)


SOURCE_SYSTEMS = ["production", "drilling", "accounting", "forecast", "third_party"]


def statuses_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per EID with the newest well status that each source system reports,
    side by side; null where a system reports none."""
    reported = staged_records(Feeds(spark, source_dir).well_sources).where(
        F.col("eid").isNotNull() & F.col("well_status").isNotNull())
    return pivot_attributes(reported, "eid", "source_system", "well_status", "updated_at", SOURCE_SYSTEMS)


def well_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue row per master well: total depth (the deepest that its drilling
    reports reach), lateral length and class (short below 5,000 ft, standard to
    10,000 ft, extended above), product group from the
    forecast phases on record, and a ``County, ST`` location label."""
    f = Feeds(spark, source_dir)
    staged = staged_records(f.well_sources)
    wide = well_wide(staged)
    lateral = _first_value("lateral_length_ft", ["drilling", "production", "forecast", "third_party", "accounting"])
    county = _first_value("county", FIELD_PRIORITY["county"])
    golden = _golden_fields()
    base = wide.select("eid", *[golden[c].alias(c) for c in ("well_name", "api_10", "state")], lateral.alias("lateral_length_ft"),
                       county.alias("county"), F.col("cc")["record_id"].alias("forecast_well_id"))
    phases = f.forecast_outputs.groupBy("well_id").agg(
        F.collect_set(F.lower(F.trim("product_phase"))).alias("phases"))
    drilled = staged.where((F.col("source_system") == "drilling") & F.col("eid").isNotNull()).select("eid", F.col("record_id").alias("well_id"))
    depths = f.drill_reports.groupBy("well_id").agg(F.max("depth_end_ft").alias("depth")).join(drilled, "well_id").groupBy("eid").agg(
        F.max("depth").alias("total_depth_ft"))
    lo, hi = LATERAL_CLASS_LIMITS
    j = base.join(phases, base["forecast_well_id"] == phases["well_id"], "left").join(depths, "eid", "left")
    group = (
        F.when(F.array_contains("phases", "oil") & F.array_contains("phases", "gas"), F.lit("OIL_AND_GAS"))
        .when(F.array_contains("phases", "oil"), F.lit("OIL"))
        .when(F.array_contains("phases", "gas"), F.lit("GAS"))
        .otherwise(F.lit("UNKNOWN"))
    )
    return j.select(
        "eid", "well_name", "api_10", "state", "county", "total_depth_ft", "lateral_length_ft",
        F.when(F.col("lateral_length_ft").isNull(), F.lit("Unknown"))
        .when(F.col("lateral_length_ft") < lo, F.lit("Short"))
        .when(F.col("lateral_length_ft") <= hi, F.lit("Standard"))
        .otherwise(F.lit("Extended")).alias("lateral_class"),
        group.alias("product_group"),
        F.concat_ws(", ", F.col("county"), F.col("state")).alias("location_label"),
    )


def well_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older well master: production and drilling records fully joined to the
    accounting record of the same cost-centre EID, the company code falling back
    from accounting to the cost centre's prefix of any system, and a
    ``company-well`` key. One row per EID (newest production record first)."""
    staged = staged_records(Feeds(spark, source_dir).well_sources).where(F.col("eid").isNotNull())

    def pick(system: str, prefix: str) -> DataFrame:
        rows = best_record(staged.where(F.col("source_system") == system), ["eid"],
                           [F.col("updated_at").desc(), F.col("record_id").asc()])
        return rows.select("eid", *[F.col(c).alias(f"{prefix}_{c}") for c in
                                    ["record_id", "well_name_trimmed", "company_code", "is_operated", "well_status"]])

    pv, wv, oda = pick("production", "pv"), pick("drilling", "wv"), pick("accounting", "oda")
    ops = pv.join(wv, "eid", "full")
    j = ops.join(oda, "eid", "full")
    company = F.coalesce("oda_company_code", "pv_company_code", "wv_company_code")
    return j.select(
        "eid",
        F.col("pv_record_id").alias("production_id"), F.col("wv_record_id").alias("drilling_id"),
        F.col("oda_record_id").alias("accounting_id"),
        F.coalesce("pv_well_name_trimmed", "wv_well_name_trimmed", "oda_well_name_trimmed").alias("well_name"),
        company.alias("company_code"),
        F.when(company.isNotNull(), F.concat_ws("-", company, F.col("eid"))).alias("company_well_key"),
        F.coalesce("pv_is_operated", "wv_is_operated", "oda_is_operated").alias("is_operated"),
        normalize_well_status(F.coalesce("pv_well_status", "oda_well_status")).alias("well_status"),
        F.col("oda_record_id").isNotNull().alias("in_accounting"),
    )


# Reference SQL (DuckDB dialect) for the well master; tests compare the jobs with it.
CURRENT_WELL_RECORDS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_system, record_id
      ORDER BY updated_at DESC, CASE WHEN is_deleted THEN 1 ELSE 0 END DESC, eid ASC NULLS LAST) AS rn
    FROM well_sources
  ) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
), st AS (
  SELECT source_system, record_id,
         coalesce(nullif(trim(eid), ''),
                  CASE WHEN source_system = 'accounting' AND length(trim(cost_center)) >= 6
                       THEN right(trim(cost_center), 6) END) AS eid,
         CASE WHEN length(regexp_replace(api_10, '[^0-9]', '', 'g')) >= 10
              THEN left(regexp_replace(api_10, '[^0-9]', '', 'g'), 10) END AS api_10,
         trim(well_name) AS well_name, surface_latitude, surface_longitude, is_operated,
         CASE WHEN first_production_date IN (DATE '1900-01-01', DATE '1899-12-31') THEN NULL
              ELSE first_production_date END AS fpd,
         quality_score, updated_at
  FROM cur
), spine AS (
  SELECT eid, max(api_10) AS api_10,
         bool_or(source_system = 'accounting') AS in_accounting,
         bool_or(source_system = 'production') AS in_production,
         bool_or(source_system = 'drilling') AS in_drilling,
         bool_or(source_system = 'forecast') AS in_forecast,
         CAST(count(DISTINCT source_system) AS INTEGER) AS source_count,
         array_to_string(list_sort(list_distinct(list(source_system))), ', ') AS source_list
  FROM st WHERE source_system IN ('accounting', 'production', 'drilling', 'forecast') AND eid IS NOT NULL
  GROUP BY eid
), chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_system, eid ORDER BY updated_at DESC, record_id) AS rn
    FROM st WHERE eid IS NOT NULL AND source_system <> 'third_party'
  ) WHERE rn = 1
), env AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY api_10 ORDER BY quality_score DESC, record_id) AS rn
    FROM st WHERE source_system = 'third_party' AND api_10 IS NOT NULL AND quality_score >= 50
  ) WHERE rn = 1
), wide AS (
  SELECT s.*, 
         oda.api_10 AS oda_api, pv.api_10 AS pv_api, wv.api_10 AS wv_api, cc.api_10 AS cc_api, env.api_10 AS env_api,
         oda.well_name AS oda_name, pv.well_name AS pv_name, wv.well_name AS wv_name, cc.well_name AS cc_name,
         env.well_name AS env_name,
         pv.surface_latitude AS pv_lat, wv.surface_latitude AS wv_lat, cc.surface_latitude AS cc_lat,
         env.surface_latitude AS env_lat,
         pv.surface_longitude AS pv_lon, wv.surface_longitude AS wv_lon, cc.surface_longitude AS cc_lon,
         env.surface_longitude AS env_lon,
         pv.fpd AS pv_fpd, wv.fpd AS wv_fpd, env.fpd AS env_fpd,
         oda.is_operated AS oda_op, pv.is_operated AS pv_op, wv.is_operated AS wv_op, cc.is_operated AS cc_op
  FROM spine s
  LEFT JOIN chosen oda ON oda.eid = s.eid AND oda.source_system = 'accounting'
  LEFT JOIN chosen pv ON pv.eid = s.eid AND pv.source_system = 'production'
  LEFT JOIN chosen wv ON wv.eid = s.eid AND wv.source_system = 'drilling'
  LEFT JOIN chosen cc ON cc.eid = s.eid AND cc.source_system = 'forecast'
  LEFT JOIN env ON env.api_10 = s.api_10
)
"""

WELL_SPINE_SQL = CURRENT_WELL_RECORDS_SQL + """
SELECT eid, in_accounting, in_production, in_drilling, in_forecast, source_count, source_list, api_10 FROM spine
"""

GOLDEN_WELL_RECORD_SQL = CURRENT_WELL_RECORDS_SQL.replace(
    "trim(well_name) AS well_name,",
    "trim(well_name) AS well_name, CASE upper(nullif(trim(state), '')) "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in US_STATES.items()) + " ELSE upper(nullif(trim(state), '')) END AS state,",
) + """
, states AS (
  SELECT eid, max(state) FILTER (source_system = 'accounting') AS oda_state,
         max(state) FILTER (source_system = 'forecast') AS cc_state,
         max(state) FILTER (source_system = 'drilling') AS wv_state,
         max(state) FILTER (source_system = 'production') AS pv_state
  FROM chosen GROUP BY eid
)
SELECT eid, coalesce(oda_state, cc_state, wv_state, pv_state, env.state) AS state,
       coalesce(cc_api, oda_api, wv_api, pv_api, env_api) AS api_10,
       coalesce(pv_name, wv_name, oda_name, cc_name, env_name) AS well_name,
       coalesce(wv_lat, pv_lat, cc_lat, env_lat) AS surface_latitude,
       coalesce(wv_lon, pv_lon, cc_lon, env_lon) AS surface_longitude,
       least(pv_fpd, wv_fpd, env_fpd) AS first_production_date,
       coalesce(pv_op, wv_op, cc_op, oda_op) AS is_operated
FROM wide LEFT JOIN states USING (eid) LEFT JOIN env ON env.api_10 = wide.api_10
"""

SOURCE_CONFLICTS_SQL = CURRENT_WELL_RECORDS_SQL + """
, flags AS (
  SELECT eid,
         coalesce(upper(trim(cc_name)) <> upper(trim(oda_name)), false) AS name_conflict,
         coalesce(cc_api <> oda_api, false) AS api_conflict,
         coalesce(cc_op <> oda_op, false) AS operated_conflict
  FROM wide
)
SELECT eid, name_conflict, api_conflict, operated_conflict,
       CASE WHEN api_conflict OR operated_conflict THEN 'HIGH' ELSE 'MEDIUM' END AS priority,
       concat_ws('; ', CASE WHEN api_conflict THEN 'API mismatch' END,
                 CASE WHEN operated_conflict THEN 'Operated flag mismatch' END,
                 CASE WHEN name_conflict THEN 'Name mismatch' END) AS description
FROM flags WHERE name_conflict OR api_conflict OR operated_conflict
"""

WELL_STATUS_INTERVALS_SQL = """
WITH log AS (
  SELECT DISTINCT eid, updated_at, well_status FROM well_sources
  WHERE source_system = 'production' AND eid IS NOT NULL AND well_status IS NOT NULL
    AND NOT coalesce(is_deleted, false)
), norm AS (
  SELECT eid, updated_at, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS status_date,
         CASE upper(trim(well_status))
           WHEN 'PRODUCING' THEN 'PRODUCING' WHEN 'PRODUCER' THEN 'PRODUCING' WHEN 'ACTIVE' THEN 'PRODUCING'
           WHEN 'ACT' THEN 'PRODUCING' WHEN 'COMPLETING' THEN 'PRODUCING' WHEN 'ESP' THEN 'PRODUCING'
           WHEN 'ESP - OWNED' THEN 'PRODUCING' WHEN 'FLOWING' THEN 'PRODUCING'
           WHEN 'FLOWING - CASING' THEN 'PRODUCING' WHEN 'FLOWING - TUBING' THEN 'PRODUCING'
           WHEN 'GAS LIFT' THEN 'PRODUCING'
           WHEN 'SHUT IN' THEN 'SHUT_IN' WHEN 'SHUT-IN' THEN 'SHUT_IN' WHEN 'SI' THEN 'SHUT_IN'
           WHEN 'INA' THEN 'SHUT_IN' WHEN 'INACTIVE' THEN 'SHUT_IN' WHEN 'INACTIVE COMPLETED' THEN 'SHUT_IN'
           WHEN 'INACTIVE INJECTOR' THEN 'SHUT_IN' WHEN 'INACTIVE PRODUCER' THEN 'SHUT_IN'
           WHEN 'SUSPENDED' THEN 'SHUT_IN'
           WHEN 'INJECTING' THEN 'INJECTING' WHEN 'INJECTOR' THEN 'INJECTING' WHEN 'INJ' THEN 'INJECTING'
           WHEN 'TEMP ABANDONED' THEN 'TEMP_ABANDONED' WHEN 'TA' THEN 'TEMP_ABANDONED'
           WHEN 'T&A' THEN 'TEMP_ABANDONED'
           WHEN 'PLUGGED & ABANDONED' THEN 'PLUGGED_ABANDONED' WHEN 'PLUGGED AND ABANDONED' THEN 'PLUGGED_ABANDONED'
           WHEN 'P & A' THEN 'PLUGGED_ABANDONED' WHEN 'ABANDONED' THEN 'PLUGGED_ABANDONED'
           ELSE replace(upper(trim(well_status)), ' ', '_') END AS status
  FROM log
), day AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY eid, status_date ORDER BY updated_at DESC, status) AS rn FROM norm
  ) WHERE rn = 1
)
SELECT eid, status_date AS valid_from,
       CAST(lead(status_date) OVER (PARTITION BY eid ORDER BY status_date) - INTERVAL 1 DAY AS DATE) AS valid_to,
       status,
       CAST(row_number() OVER (PARTITION BY eid ORDER BY status_date DESC) AS INTEGER) AS status_rank,
       row_number() OVER (PARTITION BY eid ORDER BY status_date DESC) = 1 AS is_current
FROM day
"""

FIELD_LINEAGE_SQL = CURRENT_WELL_RECORDS_SQL + """
SELECT eid,
       CASE WHEN cc_api IS NOT NULL THEN 'forecast' WHEN oda_api IS NOT NULL THEN 'accounting'
            WHEN wv_api IS NOT NULL THEN 'drilling' WHEN pv_api IS NOT NULL THEN 'production'
            WHEN env_api IS NOT NULL THEN 'third_party' END AS api_10_source,
       CASE WHEN pv_name IS NOT NULL THEN 'production' WHEN wv_name IS NOT NULL THEN 'drilling'
            WHEN oda_name IS NOT NULL THEN 'accounting' WHEN cc_name IS NOT NULL THEN 'forecast'
            WHEN env_name IS NOT NULL THEN 'third_party' END AS well_name_source,
       CASE WHEN wv_lat IS NOT NULL THEN 'drilling' WHEN pv_lat IS NOT NULL THEN 'production'
            WHEN cc_lat IS NOT NULL THEN 'forecast' WHEN env_lat IS NOT NULL THEN 'third_party' END
         AS latitude_source,
       CASE WHEN pv_op IS NOT NULL THEN 'production' WHEN wv_op IS NOT NULL THEN 'drilling'
            WHEN cc_op IS NOT NULL THEN 'forecast' WHEN oda_op IS NOT NULL THEN 'accounting' END
         AS is_operated_source,
       CASE WHEN least(pv_fpd, wv_fpd, env_fpd) IS NULL THEN NULL
            WHEN pv_fpd = least(pv_fpd, wv_fpd, env_fpd) THEN 'production'
            WHEN wv_fpd = least(pv_fpd, wv_fpd, env_fpd) THEN 'drilling'
            ELSE 'third_party' END AS first_production_source
FROM wide
"""

WELL_ID_CROSSWALK_SQL = CURRENT_WELL_RECORDS_SQL + """
SELECT s.eid,
       (SELECT min(record_id) FROM st WHERE st.eid = s.eid AND source_system = 'accounting') AS accounting_id,
       (SELECT min(record_id) FROM st WHERE st.eid = s.eid AND source_system = 'drilling') AS drilling_id,
       (SELECT min(record_id) FROM st WHERE st.eid = s.eid AND source_system = 'forecast') AS forecast_id,
       coalesce((SELECT list_sort(list_distinct(list(record_id))) FROM st
                 WHERE st.eid = s.eid AND source_system = 'production'), []) AS production_unit_ids,
       (SELECT min(record_id) FROM st WHERE st.api_10 = s.api_10 AND source_system = 'third_party')
         AS third_party_id
FROM spine s
"""

WELLS_BY_SOURCE_COUNT_SQL = CURRENT_WELL_RECORDS_SQL + """
SELECT source_count, count(*) AS well_count,
       round(count(*) * 100.0 / sum(count(*)) OVER (), 2)::DOUBLE AS pct_of_wells
FROM spine GROUP BY source_count
"""

WELL_CATALOG_LATEST_SQL = CURRENT_WELL_RECORDS_SQL + """
SELECT eid, source_system, record_id, well_name, api_10, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY eid ORDER BY updated_at DESC,
                               CASE WHEN source_system = 'drilling' THEN 0 ELSE 1 END, record_id) AS rn
  FROM st WHERE source_system IN ('drilling', 'production') AND eid IS NOT NULL
) WHERE rn = 1
"""

LATERAL_LENGTH_BANDS_SQL = """
SELECT source_system, record_id, lateral_length_ft,
       CASE WHEN lateral_length_ft IS NULL THEN 'Unknown' WHEN lateral_length_ft < 0 THEN 'Other'
            WHEN lateral_length_ft = 0 THEN 'Vertical' WHEN lateral_length_ft <= 3000 THEN 'Short Lateral'
            WHEN lateral_length_ft <= 7500 THEN 'Medium Lateral' WHEN lateral_length_ft <= 12000 THEN 'Long Lateral'
            ELSE 'Extended Lateral' END AS lateral_band
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_system, record_id
    ORDER BY updated_at DESC, CASE WHEN is_deleted THEN 1 ELSE 0 END DESC, eid ASC NULLS LAST) AS rn
  FROM well_sources
) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
"""

WELL_CURRENT_AND_PRIOR_STATUS_SQL = "WITH iv AS (" + WELL_STATUS_INTERVALS_SQL + """)
SELECT eid,
       max(status) FILTER (WHERE status_rank = 1) AS current_status,
       max(valid_from) FILTER (WHERE status_rank = 1) AS current_since,
       max(status) FILTER (WHERE status_rank = 2) AS prior_status,
       max(valid_from) FILTER (WHERE status_rank = 2) AS prior_since
FROM iv GROUP BY eid
"""

STAGE_WELL_SOURCES_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_system, record_id
      ORDER BY updated_at DESC, CASE WHEN is_deleted THEN 1 ELSE 0 END DESC, eid ASC NULLS LAST) AS rn
    FROM well_sources
  ) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
), t AS (
  SELECT source_system, record_id, nullif(trim(eid), '') AS eid, nullif(trim(cost_center), '') AS cc,
         api_10, nullif(trim(well_name), '') AS well_name, nullif(trim(state), '') AS state,
         nullif(trim(county), '') AS county, is_operated, spud_date, first_production_date, updated_at
  FROM cur
)
SELECT source_system, record_id,
       coalesce(eid, CASE WHEN source_system = 'accounting' AND length(cc) >= 6 THEN right(cc, 6) END) AS eid,
       CASE WHEN length(cc) >= 3 THEN left(cc, 3) END AS company_code,
       CASE WHEN length(regexp_replace(api_10, '[^0-9]', '', 'g')) >= 10
            THEN left(regexp_replace(api_10, '[^0-9]', '', 'g'), 10) END AS api_10,
       well_name,
       CASE upper(state) """ + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in US_STATES.items()) + """
            ELSE upper(state) END AS state,
       regexp_replace(county, '\\s*\\([A-Za-z]{2}\\)\\s*$', '') AS county,
       is_operated,
       CASE WHEN spud_date IN (DATE '1900-01-01', DATE '1899-12-31') THEN NULL ELSE spud_date END AS spud_date,
       CASE WHEN first_production_date IN (DATE '1900-01-01', DATE '1899-12-31') THEN NULL
            ELSE first_production_date END AS first_production_date,
       updated_at
FROM t
"""

COMPLETENESS_SCORE_SQL = CURRENT_WELL_RECORDS_SQL.replace(
    "trim(well_name) AS well_name,",
    "nullif(trim(well_name), '') AS well_name, nullif(trim(county), '') AS county,"
    " nullif(trim(state), '') AS state, nullif(trim(cost_center), '') AS cost_center,"
    " nullif(trim(well_config), '') AS well_config, nullif(trim(well_status), '') AS well_status,"
    " CASE WHEN spud_date IN (DATE '1900-01-01', DATE '1899-12-31') THEN NULL ELSE spud_date END AS spud,",
) + """
, rec AS (
  SELECT s.eid, c.source_system, c.api_10, c.well_name, c.state, c.county, c.cost_center, c.is_operated,
         c.surface_latitude, c.well_config, c.well_status, c.spud
  FROM spine s JOIN chosen c ON c.eid = s.eid
  UNION ALL
  SELECT s.eid, 'third_party', e.api_10, e.well_name, e.state, e.county, e.cost_center, e.is_operated,
         e.surface_latitude, e.well_config, e.well_status, e.spud
  FROM spine s JOIN env e ON e.api_10 = s.api_10
), f AS (
  SELECT eid,
         bool_or(api_10 IS NOT NULL) AS t1, bool_or(well_name IS NOT NULL) AS t2, bool_or(state IS NOT NULL) AS t3,
         bool_or(county IS NOT NULL) AS t4,
         bool_or(source_system = 'accounting' AND cost_center IS NOT NULL) AS t5,
         bool_or(source_system = 'accounting' AND length(cost_center) >= 3) AS t6,
         bool_or(source_system IN ('production', 'drilling', 'forecast', 'accounting') AND is_operated IS NOT NULL) AS t7,
         bool_or(source_system IN ('drilling', 'production', 'forecast', 'third_party')
                 AND surface_latitude IS NOT NULL) AS t8,
         bool_or(source_system IN ('drilling', 'third_party') AND well_config IS NOT NULL) AS t9,
         bool_or(source_system IN ('accounting', 'production') AND well_status IS NOT NULL) AS t10,
         bool_or(spud IS NOT NULL) AS t11
  FROM rec GROUP BY eid
)
SELECT s.eid,
       CAST(10 * coalesce(t1, false)::INT + 10 * coalesce(t2, false)::INT + 5 * coalesce(t3, false)::INT
            + 5 * coalesce(t4, false)::INT + 15 * coalesce(t5, false)::INT + 10 * coalesce(t6, false)::INT
            + 10 * coalesce(t7, false)::INT + 10 * coalesce(t8, false)::INT + 5 * coalesce(t9, false)::INT
            + 10 * coalesce(t10, false)::INT + 10 * coalesce(t11, false)::INT AS INTEGER) AS completeness_score,
       CAST(coalesce(t1, false)::INT + coalesce(t2, false)::INT + coalesce(t3, false)::INT + coalesce(t4, false)::INT
            + coalesce(t5, false)::INT + coalesce(t6, false)::INT + coalesce(t7, false)::INT + coalesce(t8, false)::INT
            + coalesce(t9, false)::INT + coalesce(t10, false)::INT + coalesce(t11, false)::INT AS INTEGER)
         AS filled_fields
FROM spine s LEFT JOIN f USING (eid)
"""

MASTER_QUALITY_SUMMARY_SQL = CURRENT_WELL_RECORDS_SQL + """
, g AS (
  SELECT eid, in_accounting, in_production, in_drilling, in_forecast,
         coalesce(upper(trim(cc_name)) <> upper(trim(oda_name)), false) AS nc,
         coalesce(cc_api <> oda_api, false) AS ac, coalesce(cc_op <> oda_op, false) AS oc,
         coalesce(cc_api, oda_api, wv_api, pv_api, env_api) AS api,
         coalesce(pv_name, wv_name, oda_name, cc_name, env_name) AS name,
         coalesce(wv_lat, pv_lat, cc_lat, env_lat) AS lat,
         coalesce(pv_op, wv_op, cc_op, oda_op) AS op
  FROM wide
)
SELECT count(*) AS total_wells, count(*) FILTER (WHERE in_accounting) AS wells_in_accounting,
       count(*) FILTER (WHERE in_production) AS wells_in_production,
       count(*) FILTER (WHERE in_drilling) AS wells_in_drilling,
       count(*) FILTER (WHERE in_forecast) AS wells_in_forecast,
       count(*) FILTER (WHERE nc) AS name_conflicts, count(*) FILTER (WHERE ac) AS api_conflicts,
       count(*) FILTER (WHERE oc) AS operated_conflicts,
       count(*) FILTER (WHERE nc OR ac OR oc) AS wells_with_any_conflict,
       round(count(*) FILTER (WHERE nc OR ac OR oc) * 100.0 / count(*), 2)::DOUBLE AS pct_with_conflicts,
       round(count(api) * 100.0 / count(*), 1)::DOUBLE AS api_10_pct,
       round(count(name) * 100.0 / count(*), 1)::DOUBLE AS well_name_pct,
       round(count(lat) * 100.0 / count(*), 1)::DOUBLE AS coordinates_pct,
       round(count(op) * 100.0 / count(*), 1)::DOUBLE AS is_operated_pct
FROM g
"""


def _mapping_sql(column: str, raw_name: str, out_name: str, mapping: dict, fallback: str) -> str:
    cases = " ".join(
        f"WHEN '{k}' THEN " + ("NULL" if v is None else f"'{v}'") for k, v in mapping.items()
    )
    return (f"SELECT DISTINCT {column} AS {raw_name}, CASE upper(trim({column})) {cases} ELSE {fallback} END"
            f" AS {out_name} FROM well_sources")


def normalization_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) for the four vocabulary maps."""
    from welldeck.functions.normalize import (
        LIFT_METHOD_SYNONYMS,
        WELL_CONFIG_SYNONYMS,
        WELL_STATUS_SYNONYMS,
        _invert,
    )

    return {
        "normalize_states": _mapping_sql("state", "raw_state", "state_code", US_STATES, "upper(trim(state))"),
        "normalize_well_statuses": _mapping_sql(
            "well_status", "raw_status", "status", _invert(WELL_STATUS_SYNONYMS),
            "replace(upper(trim(well_status)), ' ', '_')"),
        "normalize_well_configs": _mapping_sql(
            "well_config", "raw_config", "config", _invert(WELL_CONFIG_SYNONYMS),
            "coalesce(upper(trim(well_config)), 'UNKNOWN')"),
        "normalize_producing_methods": _mapping_sql(
            "lift_method", "raw_method", "method", _invert(LIFT_METHOD_SYNONYMS), "upper(trim(lift_method))"),
    }
