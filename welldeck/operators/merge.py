"""Upserts into versioned tables: schema-changing merges, column-limited
updates and merges fed by several feeds with their own high-water marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.operators.dedup import is_true
from welldeck.operators.storage import TableStore

SCHEMA_POLICIES = ("fail", "append_new_columns", "sync_all_columns")


class SchemaChangeError(ValueError):
    """The delta's columns differ from the stored table under the ``fail`` policy."""


def align_schema(target: DataFrame, delta: DataFrame, policy: str) -> tuple[DataFrame, DataFrame]:
    """Reconcile column sets before a merge.

    ``fail`` rejects any difference; ``append_new_columns`` adds the delta's new
    columns to the target (null in old rows) and keeps target columns the delta
    lacks; ``sync_all_columns`` makes the target's columns exactly the delta's.
    Columns present in both must keep their types.
    """
    if policy not in SCHEMA_POLICIES:
        raise ValueError(f"unknown schema policy {policy!r}")
    t_types = {f.name: f.dataType for f in target.schema.fields}
    d_types = {f.name: f.dataType for f in delta.schema.fields}
    changed = [c for c in set(t_types) & set(d_types) if t_types[c] != d_types[c]]
    added = [c for c in delta.columns if c not in t_types]
    dropped = [c for c in target.columns if c not in d_types]
    if changed:
        raise SchemaChangeError(f"column types changed: {sorted(changed)}")
    if policy == "fail" and (added or dropped):
        raise SchemaChangeError(f"columns added {added} or dropped {dropped}")
    if policy == "append_new_columns":
        cols = list(target.columns) + added
    else:
        cols = list(delta.columns)
    types = {**t_types, **d_types}

    def shaped(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in cols])

    return shaped(target), shaped(delta)


def merge_with_schema_change(store: TableStore, delta: DataFrame, keys: Sequence[str], policy: str) -> DataFrame:
    """Upsert ``delta`` by ``keys`` into the stored table after aligning schemas."""
    target = store.read()
    if target is None:
        return store.write(delta, meta={"columns": delta.columns})
    t, d = align_schema(target, delta, policy)
    merged = t.join(d.select(*keys), list(keys), "left_anti").unionByName(d)
    return store.write(merged, meta={"columns": merged.columns, "policy": policy})


def merge_update_columns(target: DataFrame, delta: DataFrame, keys: Sequence[str],
                         update_cols: Sequence[str]) -> DataFrame:
    """Matched keys take only ``update_cols`` from the delta (other columns keep
    their stored values); unmatched delta rows are inserted whole."""
    d = delta.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in delta.columns if c not in keys],
                     F.lit(True).alias("__in_delta"))
    t = target.select(*target.columns, F.lit(True).alias("__in_target"))
    j = t.join(d, list(keys), "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("__in_delta"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            new = F.col(f"__new_{c}") if c in delta.columns else F.lit(None).cast(target.schema[c].dataType)
            out.append(F.when(F.col("__in_target"), F.col(c)).otherwise(new).alias(c))
    return j.select(*out)


def merge_by_feed(store: TableStore, feeds: dict[str, DataFrame], keys: Sequence[str], stamp: str,
                  part: Column, deleted: str = "is_deleted", feed_col: str = "feed_type") -> DataFrame:
    """Upsert rows of several feed types, each past its own high-water mark.

    A single mark over all feeds would let a fast feed hide late rows of a slow
    one; the marks are therefore stored per feed in the commit metadata. Each feed
    gives the newest version per key; one with a true ``deleted`` flag removes the
    stored row. Only the partitions (``part``) that a change touches are rewritten.
    """
    marks = dict(store.meta().get("marks", {}))
    deltas = []
    for name, df in feeds.items():
        rows = df.withColumn(feed_col, F.lit(name))
        if name in marks:
            rows = rows.where(F.unix_micros(F.col(stamp)) > F.lit(marks[name]))
        new_mark = rows.agg(F.max(F.unix_micros(F.col(stamp)))).first()[0]
        if new_mark is not None:
            marks[name] = new_mark
            deltas.append(rows)
    if not deltas:
        return store.read()
    delta = deltas[0]
    for d in deltas[1:]:
        delta = delta.unionByName(d, allowMissingColumns=True)
    key_cols = [*keys, feed_col]
    gone = is_true(F.col(deleted))
    return store.upsert(delta.where(~gone).drop(deleted), delta.where(gone), key_cols, part,
                        meta={"marks": marks}, cluster_by=key_cols)
