"""Picking versions of records: newest sync, best record per key, ties kept.

All of these are a window partitioned by the business key, so they shuffle on
the key once and scale with the number of keys. Spark plans a ``row_number ==
1`` filter as a ``WindowGroupLimit`` that discards losers before the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def best_record(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    flag: str | None = None,
) -> DataFrame:
    """One row per key by ordered preferences (``order`` must end in a unique tie-break
    where rows can differ). With ``flag`` the winner is marked instead of filtered."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(_RN, F.row_number().over(w))
    if flag:
        return ranked.withColumn(flag, F.col(_RN) == 1).drop(_RN)
    return ranked.where(F.col(_RN) == 1).drop(_RN)


def latest_with_ties(df: DataFrame, keys: Sequence[str | Column], col: str) -> DataFrame:
    """All rows that carry the greatest ``col`` of their key."""
    w = Window.partitionBy(*keys)
    marked = df.withColumn("__max", F.max(col).over(w))
    return marked.where(F.col(col) == F.col("__max")).drop("__max")


def is_true(c: Column) -> Column:
    """Null-safe truth test (null counts as false)."""
    return F.coalesce(c, F.lit(False))


def drop_deleted_flag(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Deleted-flag convention: null means live."""
    return df.where(~is_true(F.col(flag)))


def latest_live(
    df: DataFrame,
    keys: Sequence[str],
    stamp: str,
    tie_breaks: Sequence[Column] = (),
    deleted: Column | None = None,
) -> DataFrame:
    """Newest version per key, taken *before* the delete filter, so a newest
    tombstone removes the key."""
    picked = best_record(df, keys, [F.col(stamp).desc(), *tie_breaks])
    if deleted is not None:
        picked = picked.where(~is_true(deleted))
    return picked
