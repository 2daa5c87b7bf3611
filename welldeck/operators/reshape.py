"""Reshaping operators: attribute pivots, metric unpivots, tagged unions,
dense calendars and a date dimension.

Pivots take the list of output names from the caller, so Spark never runs a
separate pass to discover pivot values, and each is a single conditional
aggregation. Unpivots are one ``explode`` over an array of structs (one scan).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.operators.dedup import best_record


def pivot_attributes(eav: DataFrame, entity: str, name: str, value: str, stamp: str,
                     names: Sequence[str]) -> DataFrame:
    """Name/value rows to one column per listed name, keeping the newest value
    of each (entity, name); the lowest of several equally new ones."""
    latest = best_record(eav.where(F.col(name).isin(*names)), [entity, name], [F.col(stamp).desc(), F.col(value).asc()])
    return latest.groupBy(entity).agg(*[
        F.max(F.when(F.col(name) == n, F.col(value))).alias(n) for n in names
    ])


def unpivot_metrics(df: DataFrame, ids: Sequence[str], groups: dict[str, Sequence[str]]) -> DataFrame:
    """Wide metric columns to (category, metric, value) rows, nulls dropped."""
    cells = [
        F.struct(F.lit(cat).alias("category"), F.lit(col).alias("metric"),
                 F.col(col).cast("double").alias("value"))
        for cat, cols in groups.items() for col in cols
    ]
    out = df.select(*ids, F.explode(F.array(*cells)).alias("cell")).select(*ids, "cell.*")
    return out.where(F.col("value").isNotNull())


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union of unlike feeds by column name; missing columns become typed nulls."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def union_latest(frames: dict[str, DataFrame], key: str, updated_at: str, tag: str = "source") -> DataFrame:
    """Union catalogues; per key the most recently updated row wins."""
    return best_record(union_tagged(frames, tag), [key], [F.col(updated_at).desc(), F.col(tag).asc()])


def dense_calendar(df: DataFrame, key: str, day: str, pad_days: int = 0) -> DataFrame:
    """One row per key and calendar day from the key's first day through its
    last day plus ``pad_days``, facts joined back (null on gap days)."""
    spans = df.groupBy(key).agg(F.min(day).alias("__lo"), F.max(day).alias("__hi"))
    days = spans.select(key, F.explode(F.sequence("__lo", F.date_add("__hi", pad_days))).alias(day))
    return days.join(df.withColumn("has_record", F.lit(True)), [key, day], "left").withColumn(
        "has_record", F.coalesce("has_record", F.lit(False)))


def weighted_average(value: Column, weight: Column) -> Column:
    """sum(v * w) / sum(w); rows with a null value still count in the weight."""
    return F.try_divide(F.sum(F.coalesce(value * weight, F.lit(0.0))), F.sum(weight))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date, fiscal_start_month: int = 1) -> DataFrame:
    """One row per day in ``[start, end)`` with calendar and fiscal parts, period
    starts and a weekend flag (Saturday and Sunday)."""
    n = (end - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(n).select(d.alias("date_day"))
    shift = (F.month("date_day") - fiscal_start_month + 12) % 12
    return base.select(
        "date_day",
        F.year("date_day").alias("year"), F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"), F.dayofmonth("date_day").alias("day_of_month"),
        F.dayofweek("date_day").alias("day_of_week"), F.dayofyear("date_day").alias("day_of_year"),
        F.trunc("date_day", "month").alias("month_start"), F.trunc("date_day", "quarter").alias("quarter_start"),
        F.trunc("date_day", "year").alias("year_start"),
        (F.year("date_day") + F.when((F.lit(fiscal_start_month) != 1) & (F.month("date_day") >= fiscal_start_month),
                                     1).otherwise(0)).alias("fiscal_year"),
        (F.floor(shift / 3) + 1).cast("int").alias("fiscal_quarter"),
        F.dayofweek("date_day").isin(1, 7).alias("is_weekend"),
    )
