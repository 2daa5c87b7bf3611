"""Raw feed schemas and readers.

Every feed is read with an explicit schema, so a file that drifts from the
contract fails at read time instead of silently changing types downstream.
Timestamps that carry an instant (sync stamps) are ``TimestampType``; business
timestamps without a zone are ``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, NTZ, B, DBL, INT = (
    StringType(),
    DateType(),
    TimestampType(),
    TimestampNTZType(),
    BooleanType(),
    DoubleType(),
    IntegerType(),
)

SCHEMAS: dict[str, StructType] = {
    "well_sources": _schema(
        ("record_id", S), ("source_system", S), ("eid", S), ("cost_center", S),
        ("api_10", S), ("well_name", S), ("state", S), ("county", S),
        ("well_status", S), ("well_config", S), ("lift_method", S),
        ("is_operated", B), ("surface_latitude", DBL), ("surface_longitude", DBL),
        ("lateral_length_ft", DBL), ("stage_count", INT), ("spud_date", D),
        ("first_production_date", D), ("quality_score", INT), ("unit_type", S),
        ("updated_at", TS), ("is_deleted", B),
    ),
    "unit_allocations": _schema(
        ("id_rec", S), ("id_rec_unit", S), ("allocation_date", NTZ),
        ("vol_oil_m3", DBL), ("vol_gas_m3", DBL), ("vol_water_m3", DBL),
        ("vol_ngl_m3", DBL), ("vol_cond_m3", DBL), ("downtime_hours", DBL),
        ("synced_at", TS), ("is_deleted", B),
    ),
    "unit_downtimes": _schema(
        ("id_rec", S), ("id_rec_parent", S), ("downtime_type", S),
        ("code_1", S), ("code_2", S), ("code_3", S), ("first_day", D),
        ("last_day", D), ("hours_down", DBL), ("total_downtime_hours", DBL),
        ("synced_at", TS), ("is_deleted", B),
    ),
    "ledger_lines": _schema(
        ("id", S), ("company_id", S), ("main_account", INT), ("sub_account", INT),
        ("voucher_id", S), ("well_id", S), ("location_well_id", S),
        ("entity_company_id", S), ("entity_owner_id", S),
        ("entity_purchaser_id", S), ("entity_vendor_id", S),
        ("journal_date", D), ("accrual_date", D), ("cash_date", D),
        ("description", S), ("gross_value", DecimalType(19, 4)),
        ("net_value", DecimalType(19, 4)), ("gross_volume", DecimalType(19, 4)),
        ("net_volume", DecimalType(19, 4)), ("is_posted", B),
        ("source_module", S), ("_operation_type", S), ("_flow_published_at", NTZ),
    ),
    "los_sheet": _schema(
        ("_line", LongType()), ("line", S), ("account", S), ("key_sort", S),
        ("value_type", S), ("logic", S), ("name", S), ("report_header", S),
        ("synced_at", TS),
    ),
    "ar_invoices": _schema(
        ("id", S), ("owner_id", S), ("company_id", S), ("well_id", S),
        ("voucher_id", S), ("invoice_type_id", INT), ("invoice_date", D),
        ("invoice_amount", DecimalType(18, 2)), ("is_posted", B),
        ("advance_invoice_id", S), ("description", S), ("synced_at", TS),
    ),
    "ar_details": _schema(
        ("id", S), ("invoice_id", S), ("detail_kind", S),
        ("amount", DecimalType(18, 2)), ("detail_date", D), ("voucher_id", S),
        ("synced_at", TS),
    ),
    "deck_interests": _schema(
        ("participant_id", S), ("deck_type", S), ("deck_set_id", S),
        ("is_main_set", B), ("deck_id", S), ("revision_id", S),
        ("revision_number", INT), ("effective_date", D), ("close_date", D),
        ("well_id", S), ("product_id", S), ("company_id", S), ("owner_id", S),
        ("interest_type_id", INT), ("decimal_interest", DBL), ("is_memo", B),
    ),
    "drill_reports": _schema(
        ("report_id", S), ("job_id", S), ("well_id", S), ("job_type", S),
        ("report_number", INT), ("report_date", D), ("depth_end_ft", DBL),
        ("summary", S), ("synced_at", TS),
    ),
    "drill_time_log": _schema(
        ("time_log_id", S), ("job_id", S), ("job_report_id", S),
        ("report_number", INT), ("start_datetime", NTZ), ("duration_hours", DBL),
        ("problem_time_hours", DBL), ("is_inactive", B), ("activity_code", S),
        ("synced_at", TS),
    ),
    "drill_costs": _schema(
        ("cost_line_id", S), ("job_id", S), ("job_report_id", S),
        ("report_number", INT), ("cost_date", D), ("cost_code", S),
        ("vendor_id", S), ("field_estimate_cost", DBL), ("synced_at", TS),
    ),
    "forecast_outputs": _schema(
        ("forecast_output_id", S), ("well_id", S), ("forecast_id", S),
        ("forecast_type", S), ("product_phase", S), ("forecast_status", S),
        ("forecasted_at", NTZ), ("best_forecast_params", S), ("ratio_params", S),
        ("synced_at", TS),
    ),
    "production_targets": _schema(
        ("id_rec", StringType()), ("id_rec_unit", StringType()), ("target_date", DateType()), ("target_type", StringType()),
        ("is_used_for_difference", BooleanType()), ("rate_oil_m3_per_day", DoubleType()), ("rate_gas_m3_per_day", DoubleType()),
        ("synced_at", TimestampType()), ("is_deleted", BooleanType()),
    ),
    "stimulation_treatments": _schema(
        ("treatment_id", StringType()), ("job_id", StringType()), ("well_id", StringType()), ("proposed_or_actual", StringType()),
        ("treated_on", DateType()), ("stages", IntegerType()), ("proppant_lb", DoubleType()), ("clean_fluid_bbl", DoubleType()),
        ("treated_length_ft", DoubleType()), ("synced_at", TimestampType()),
    ),
    "afe_budgets": _schema(
        ("afe_id", S), ("job_id", S), ("company_id", S), ("afe_type_code", S), ("approved_amount", DecimalType(18, 2)),
        ("completion_date", D), ("close_date", D), ("synced_at", TS),
    ),
    "county_basins": _schema(
        ("county_id", StringType()), ("state", StringType()), ("county", StringType()), ("basin", StringType()),
    ),
}

# Load stamp of each feed, used by freshness checks and incremental jobs.
LOAD_STAMP: dict[str, str] = {
    "well_sources": "updated_at",
    "unit_allocations": "synced_at",
    "unit_downtimes": "synced_at",
    "ledger_lines": "_flow_published_at",
    "los_sheet": "synced_at",
    "ar_invoices": "synced_at",
    "ar_details": "synced_at",
    "deck_interests": None,
    "drill_reports": "synced_at",
    "drill_time_log": "synced_at",
    "drill_costs": "synced_at",
    "forecast_outputs": "synced_at",
}


# Columns only one well source system fills; the other systems' rows read them as null.
SYSTEM_ONLY_COLUMNS = {
    "quality_score": "third_party",
    "unit_type": "production",
}


def read_well_systems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well source records with each system's own column set: a column that only
    one system fills is null on the other systems' rows."""
    raw = read_feed(spark, source_dir, "well_sources")
    cols = []
    for f in SCHEMAS["well_sources"].fields:
        owner = SYSTEM_ONLY_COLUMNS.get(f.name)
        if owner is None:
            cols.append(F.col(f.name))
        else:
            cols.append(F.when(F.col("source_system") == owner, F.col(f.name)).alias(f.name))
    return raw.select(*cols)


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(source_dir, name))


class Feeds:
    """Lazy accessors for all raw feeds under one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name == "well_sources":
            return read_well_systems(self.spark, self.source_dir)
        if name in SCHEMAS:
            return read_feed(self.spark, self.source_dir, name)
        raise AttributeError(name)
