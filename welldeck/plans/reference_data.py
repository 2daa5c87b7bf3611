"""Exact-match alias tables applied to raw attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.sources.feeds import Feeds
from welldeck.sources.seeds import status_aliases


def remap(df: DataFrame, column: str, aliases: DataFrame, raw_col: str, clean_col: str) -> DataFrame:
    """Map ``column`` through an alias table by exact match; unmapped values pass
    through unchanged."""
    lookup = (aliases.dropDuplicates([raw_col]).select(
        F.col(raw_col).alias("__raw"), F.col(clean_col).alias("__clean")))
    j = df.join(lookup, df[column] == F.col("__raw"), "left")
    return j.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("__clean"), F.col(column)).alias(f"{column}_mapped"),
        F.col("__raw").isNotNull().alias(f"{column}_is_mapped"),
    )


def remap_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct well status of the source systems mapped through the status
    aliases; unmapped text passes through with ``is_mapped`` false."""
    statuses = Feeds(spark, source_dir).well_sources.select(F.col("well_status").alias("raw_status")).distinct()
    out = remap(statuses, "raw_status", status_aliases(spark), "status_raw", "status_clean")
    return out.select(
        "raw_status",
        F.col("raw_status_mapped").alias("status"),
        F.col("raw_status_is_mapped").alias("is_mapped"),
    )

