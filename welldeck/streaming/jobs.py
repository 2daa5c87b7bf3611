"""Streaming jobs over the allocation and ledger change feeds.

``start_allocations_latest`` maintains current unit-day volumes and
``start_ledger_balance`` maintains the daily ledger balance check while the
feeds arrive. Both read a folder of Parquet files as an unbounded file stream
with the feed's declared schema, keep their state in versioned tables under a
state folder, and use the stream checkpoint for exactly-once batch ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from welldeck.operators.dedup import is_true
from welldeck.operators.storage import TableStore
from welldeck.plans.ledger import BALANCE_TOLERANCE, _is_delete, version_order
from welldeck.plans.production import unit_day_volumes
from welldeck.sources.feeds import SCHEMAS
from welldeck.streaming.upsert import merge_buckets, merge_record_state, replace_rows

ALLOCATION_RESULT_COLUMNS = ["unit_id", "allocation_date", "id_rec", "oil_bbl", "gas_mcf", "water_bbl", "boe", "synced_at"]
BALANCE_COLUMNS = ["company_id", "journal_date", "entry_count", "total_debits", "total_credits", "imbalance"]


def _stream(spark: SparkSession, feed: str, folder: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS[feed])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


# ---------------------------------------------------------------------------
# Allocations
# ---------------------------------------------------------------------------
def allocation_batch(records: TableStore, result: TableStore):
    """``result`` holds the live records of every unit-day, in buckets by unit."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        previous, current = merge_record_state(records, batch, "id_rec", [F.col("synced_at").desc()], batch_id)
        live = current.where(~is_true(F.col("is_deleted")))
        replace_rows(result, previous, live, ["id_rec_unit", "id_rec"], "id_rec_unit", batch_id)

    return apply


def start_allocations_latest(
    spark: SparkSession, feed_folder: str, state_folder: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    records = TableStore(spark, f"{state_folder}/allocation_records")
    result = TableStore(spark, f"{state_folder}/allocations_latest")
    writer = _stream(spark, "unit_allocations", feed_folder, files_per_batch).writeStream.foreachBatch(
        allocation_batch(records, result)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def allocations_latest_table(spark: SparkSession, state_folder: str) -> DataFrame | None:
    """One row per unit and day: of several live records the last synced."""
    live = TableStore(spark, f"{state_folder}/allocations_latest").read()
    return None if live is None else unit_day_volumes(live).select(*ALLOCATION_RESULT_COLUMNS)


# ---------------------------------------------------------------------------
# Ledger balance
# ---------------------------------------------------------------------------
def group_totals(lines: DataFrame) -> DataFrame:
    """Per company-day totals of live posted lines (all groups, balanced or not)."""
    live = lines.where(~_is_delete(F.col("_operation_type")) & is_true(F.col("is_posted")))
    zero = F.lit(0).cast("decimal(19,4)")
    return live.groupBy("company_id", "journal_date").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sum(F.when(F.col("net_value") > 0, F.col("net_value")).otherwise(zero)).cast("decimal(29,4)").alias("total_debits"),
        F.sum(F.when(F.col("net_value") < 0, F.abs("net_value")).otherwise(zero)).cast("decimal(29,4)").alias("total_credits"),
    )


def ledger_batch(records: TableStore, totals: TableStore):
    """``totals`` has one small row per company and day. A batch adds to these what the
    lines in its buckets come to after it, and takes away what they came to before."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        previous, current = merge_buckets(records, batch, "id", version_order(), batch_id)
        if totals.meta().get("batch_id", -1) >= batch_id:
            return
        groups, sums = ["company_id", "journal_date"], ["entry_count", "total_debits", "total_credits"]
        taken = group_totals(previous)
        parts = group_totals(current).unionByName(taken.select(*groups, *[(-F.col(c)).cast(taken.schema[c].dataType).alias(c) for c in sums]))
        stored = totals.read()
        if stored is not None:
            parts = parts.unionByName(stored)
        merged = parts.groupBy(*groups).agg(*[F.sum(c).cast(taken.schema[c].dataType).alias(c) for c in sums])
        totals.write(merged.where("entry_count > 0"), meta={"batch_id": batch_id})

    return apply


def start_ledger_balance(
    spark: SparkSession, feed_folder: str, state_folder: str, checkpoint: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    records = TableStore(spark, f"{state_folder}/ledger_records")
    totals = TableStore(spark, f"{state_folder}/ledger_day_totals")
    writer = _stream(spark, "ledger_lines", feed_folder, files_per_batch).writeStream.foreachBatch(
        ledger_batch(records, totals)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger_balance_table(spark: SparkSession, state_folder: str) -> DataFrame | None:
    totals = TableStore(spark, f"{state_folder}/ledger_day_totals").read()
    if totals is None:
        return None
    imbalance = F.abs(F.col("total_debits") - F.col("total_credits")).cast("decimal(29,4)")
    return totals.withColumn("imbalance", imbalance).where(F.col("imbalance") > BALANCE_TOLERANCE).select(*BALANCE_COLUMNS)
