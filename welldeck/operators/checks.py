"""Declared data checks; each returns the offending rows (empty = pass)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.operators.storage import cut_lineage


def check_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null key part, and keys that occur more than once."""
    nulls = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull())
    nulls = nulls.select(*cols, F.lit("null_key").alias("violation"), F.lit(1).cast("bigint").alias("n"))
    dups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return nulls.unionByName(dups.select(*cols, F.lit("duplicate_key").alias("violation"), "n"))


def check_relationship(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-null foreign key has no parent."""
    return child.where(F.col(fk).isNotNull()).join(
        parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti")


def check_values(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count rows failing each ``(name, severity, failing_predicate)`` in one pass.
    A null predicate (a null compared value) does not fail."""
    counts = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, _, p in rules])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.lit(s).alias("severity"), F.col(n).alias("failing_rows"))
        for n, s, _ in rules
    ]))
    return counts.select(stacked.alias("r")).select("r.*")


def report_warning(name: str, violations: DataFrame) -> DataFrame:
    """Log a warning with the number of violating rows; the check never fails
    the run. The violations are found once and stored; only their count travels
    to the driver."""
    import logging

    violations = cut_lineage(violations)
    n = violations.count()
    if n:
        logging.getLogger("welldeck.checks").warning("check %s: %d failing rows", name, n)
    return violations


def detect_anomalies(series: DataFrame, ts: str, metric: str, sensitivity: float) -> DataFrame:
    """Flag points of a daily metric series that lie more than ``sensitivity``
    sample deviations from the mean of all earlier points.

    ``series`` must already be aggregated to one row per ``ts`` (its size is
    bounded by the calendar, not the data), so the running statistics can use
    one ordered window. Mean and deviation are null with fewer than two earlier
    points; the z-score is null when the deviation is null or zero.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(F.lit(0)).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    stats = series.select(
        ts, metric,
        F.avg(metric).over(w).alias("__mean"), F.stddev_samp(metric).over(w).alias("__sd"),
        F.count(metric).over(w).alias("__n"),
    )
    mean = F.when(F.col("__n") >= 2, F.col("__mean"))
    sd = F.when(F.col("__n") >= 2, F.col("__sd"))
    z = F.when(sd.isNotNull() & (sd != 0), (F.col(metric) - mean) / sd)
    return stats.select(
        ts, metric,
        mean.cast("double").alias("mean_before"), sd.cast("double").alias("sd_before"),
        z.cast("double").alias("z_score"),
        F.coalesce(F.abs(z) > F.lit(sensitivity), F.lit(False)).alias("is_anomaly"),
    )


def profile_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Earliest and latest value and null count of each date column, one scan."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").cast("date").alias("min_date"),
                 F.col(f"{c}__max").cast("date").alias("max_date"), F.col(f"{c}__nulls").alias("null_rows"))
        for c in columns
    ]))
    return wide.select(stacked.alias("p")).select("p.*")
