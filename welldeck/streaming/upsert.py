"""Keyed state for change-feed streams, kept in versioned tables.

Structured Streaming delivers each micro-batch to ``foreachBatch``. The batch is
merged into a *record state* table (newest version per record id, tombstones
included so that a late, older version can never resurrect a deleted record).
From the versions before and after, the job then changes its result table by
what the batch changed. State lies in buckets by a hash of its key, and a
micro-batch reads and rewrites only the buckets of its own keys.

Tables record the last applied batch id in their commit metadata. Replaying
a batch after a restart (the stream's checkpoint guarantees at-least-once
delivery of the same batch id) is therefore skipped or, if it stopped between
the two writes, finished from the state as it was before the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.operators.dedup import best_record
from welldeck.operators.storage import TableStore

BUCKETS = 64


def bucket_number(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def bucket(key: str) -> Column:
    return F.lpad(bucket_number(key).cast("string"), 4, "0")


def buckets_of(rows: DataFrame, key: str) -> list[str]:
    """The buckets that hold a ``key`` of ``rows``."""
    return [r[0] for r in rows.select(bucket(key)).distinct().collect()]


def others(store: TableStore, touched: list[str]) -> dict[str, str]:
    """The stored buckets that are not ``touched``, with their folders."""
    return {v: p for v, p in store.partitions().items() if v not in touched}


def merge_buckets(
    state: TableStore,
    batch: DataFrame,
    key: str,
    order: Sequence[Column],
    batch_id: int,
) -> tuple[DataFrame, DataFrame]:
    """Merge a micro-batch into the newest-version-per-key state.

    Returns the stored rows in the buckets of the batch's keys before and after it; keys
    that the batch lacks have the same row in both. Those before come from the state as
    it was before this batch, also when the batch is replayed after its state was written.
    """
    touched = buckets_of(batch, key)
    before = state.before_batch(batch_id)
    old = batch.limit(0) if before is None else state.read_partitions(touched, before).select(*batch.columns)
    if state.meta().get("batch_id", -1) < batch_id:
        # The rows of a bucket meet in one task, which picks the versions and writes them: they move once.
        met = old.unionByName(batch).withColumn("__bucket", bucket_number(key)).repartitionById(BUCKETS, F.col("__bucket"))
        state.write_partitions(best_record(met, ["__bucket", key], order).drop("__bucket"), bucket(key), {"batch_id": batch_id},
                               keep=others(state, touched), cluster_by=[key], placed=True)
    return old, state.read_partitions(touched, state.before_batch(batch_id + 1)).select(*batch.columns)


def merge_record_state(
    state: TableStore,
    batch: DataFrame,
    key: str,
    order: Sequence[Column],
    batch_id: int,
) -> tuple[DataFrame, DataFrame]:
    """``merge_buckets``, but returns the versions of the batch's keys alone."""
    keys = batch.select(key).distinct()
    before, after = merge_buckets(state, batch, key, order, batch_id)
    return before.join(keys, key, "left_semi"), after.join(keys, key, "left_semi")


def replace_rows(
    result: TableStore,
    previous: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    bucket_key: str,
    batch_id: int,
) -> None:
    """Take the rows of ``previous`` out of a bucketed result table and put those of
    ``current`` in, once per batch."""
    if result.meta().get("batch_id", -1) >= batch_id:
        return
    gone = previous.select(*keys)
    touched = buckets_of(gone.union(current.select(*keys)), bucket_key)
    rows = current
    if result.latest() is not None:
        rows = result.read_partitions(touched).join(gone, list(keys), "left_anti").unionByName(current)
    result.write_partitions(rows, bucket(bucket_key), {"batch_id": batch_id}, keep=others(result, touched), cluster_by=list(keys))
