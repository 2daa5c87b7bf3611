"""Small header-row lookup files (aliases, allow-lists) supplied by the caller, and
alias tables built from the library's vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from welldeck.functions.normalize import WELL_STATUS_SYNONYMS


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV lookup with a header row and a declared schema (no inference)."""
    return spark.read.option("header", True).option("mode", "FAILFAST").schema(schema).csv(path)


def status_aliases(spark: SparkSession) -> DataFrame:
    """Every known spelling of a well status with the standard one."""
    rows = [(raw, clean) for clean, spellings in WELL_STATUS_SYNONYMS.items() for raw in spellings]
    return spark.createDataFrame(rows, "status_raw string, status_clean string")
