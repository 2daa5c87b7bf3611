"""Prepares ``documents`` for language-model training in five stages.

Toxic documents go first, then all but one of each group of exact copies and of near
copies, then documents that hold passages of the benchmark; what is left is encoded.
Each stage is written before the next one reads it, so a lost executor costs one stage
at most. Rows are told apart by their place in that stored table, so repeated and
missing ids do no harm; extra columns pass through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.llm.decontamination import judge_documents
from welldeck.llm.exact_dedup import drop_copies
from welldeck.llm.merge_encoding import encode_texts, encoding_digests, model_path
from welldeck.llm.simhash import near_copy_groups
from welldeck.llm.toxicity import document_toxicity_model, toxic_passages
from welldeck.operators.storage import checkpoint_dir, numbered_rows

ROW = "__stored_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = document_toxicity_model(docs, spark, sf_dir)
    scored = toxic_passages(docs, model, score="__toxicity", passages="__toxic_passages")
    return scored.where(F.col("__toxicity") < 0.5).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text: the one with the largest id."""
    return drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in the table."""
    rows = numbered_rows(docs, ROW)
    first = near_copy_groups(rows, id_col=ROW).where(F.col(ROW) == F.col("component_id")).select(ROW)
    return rows.join(first, ROW, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    rows = numbered_rows(docs, ROW)
    judged = judge_documents(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    return rows.join(judged.where("contaminated").select(ROW), ROW, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with digests to check them by."""
    encoded = encode_texts(docs, model_path(), keep=["doc_id"])
    return encoded.select("doc_id", "piece_ids", *encoding_digests())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded corpus."""
    folder = f"{checkpoint_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
