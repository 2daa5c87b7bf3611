import pytest

import corpus_pipeline

#: Made-up texts: no two share a run of words.
TEXTS = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(80)]


@pytest.fixture
def stored(spark, tmp_path):
    """Eight files of documents, and a benchmark that holds every fourth text."""
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(8).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(TEXTS[::4])), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize("stage, left", [
    (corpus_pipeline.drop_near_copies, range(80)), (corpus_pipeline.drop_contaminated, [i for i in range(80) if i % 4])])
def test_filters_keep_the_same_rows_when_files_are_split_anew(spark, stored, stage, left):
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    kept = stage(spark, spark.read.parquet(f"{stored}/documents.parquet"), stored)
    spark.conf.set("spark.sql.files.minPartitionNum", "8")
    assert sorted(r.doc_id for r in kept.collect()) == list(left)
