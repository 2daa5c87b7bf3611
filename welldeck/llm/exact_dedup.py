"""Finds documents with identical texts and keeps one of each group.

Texts are grouped by a 128-bit hash and compared byte by byte within it: the
text itself is the second grouping key, so two texts that share a hash stay
apart. Map-side aggregation leaves one row per text and task before the shuffle,
however many copies a text has. Built-in functions do all of the work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.operators.storage import cut_lineage


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def mark_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                content_hash: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the smallest or largest
    id with the same text), ``group_size``, ``kept`` and ``text_sha256``.

    A null text equals the empty text. A null id loses to any other; where a
    group has no other, ``keep_id`` is null and its rows are kept. Rows that
    repeat both id and text are one document read twice and share its verdict.
    Other columns of ``docs`` are not read.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashed = rows.withColumn("hash", content_hash(F.col("text")))
    texts = hashed.groupBy("hash", "text").agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # The texts stay behind here; a hash that several texts share is resolved below.
    groups = cut_lineage(texts.groupBy("hash").agg(
        F.count(F.lit(1)).alias("n_texts"), F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size")))
    keyed = hashed.withColumn("text_sha256", F.sha2("text", 256))
    single = groups.where("n_texts = 1").drop("n_texts")
    marked = keyed.join(single, "hash")
    shared = groups.where("n_texts > 1").select("hash")
    if not shared.isEmpty():
        marked = marked.select("id", "keep_id", "group_size", "text_sha256").unionByName(
            keyed.join(texts.join(shared, "hash", "left_semi"), ["hash", "text"]).select(
                "id", "keep_id", "group_size", "text_sha256"))
    return marked.select(F.col("id").alias(id_col), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                content_hash: Callable[[Column], Column] = content_hash) -> DataFrame:
    """``docs`` with one whole row for each distinct text: that of the smallest or
    largest id. Among rows that tie on the id, one stays. Null text equals the
    empty text; the kept row's columns are as they were."""
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = F.struct(F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull(), F.col(id_col))
    others = [F.col(c) for c in docs.columns if c != text_col]
    rest = F.struct(*others, F.col(text_col).isNull().alias("__text_is_null"))
    kept = docs.groupBy(content_hash(text).alias("__hash"), text.alias("__text")).agg(pick(rest, order).alias("__row"))
    return kept.select(*[
        F.when(~F.col("__row.__text_is_null"), F.col("__text")).alias(c) if c == text_col else F.col("__row")[c].alias(c)
        for c in docs.columns
    ])


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies among ``documents``: of equal texts, the row with the largest id stays."""
    return mark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep="largest")
