"""Steps that must not move, keep or repeat more data than their job needs."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from welldeck.llm import decontamination
from welldeck.operators.storage import TableStore
from welldeck.plans import distributions, production
from welldeck.sources.feeds import SCHEMAS
from welldeck.streaming import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unit_days_are_never_broadcast(spark):
    keys = spark.range(1).selectExpr("cast(id AS string) AS unit_id", "date_add(DATE'2024-01-01', cast(id AS int)) AS allocation_date")
    daily = keys.selectExpr("*", "1.0D AS oil_bbl", "1.0D AS gas_mcf", "0.0D AS downtime_hours")
    down = keys.selectExpr("*", "2.0D AS entry_hours")
    targets = keys.selectExpr("*", "1.0D AS forecast_oil", "1.0D AS forecast_gas")
    for joined in (production.lost_volumes(daily, down, targets), production.join_unit_days(daily, targets, "inner")):
        assert "Broadcast" not in physical(joined)
        assert joined.count() == 1


def test_parts_of_a_line_are_worked_out_once(spark):
    lines = spark.sql("SELECT 'a' AS id, 'w' AS well_id, 'OIL' AS product_id, 10.00BD AS gross_value, DATE'2024-01-01' AS accrual_date")
    revisions = distributions.deck_revisions(spark.createDataFrame([], SCHEMAS["deck_interests"]), "revenue")
    split = distributions.split_lines(lines.withColumn("gross_value", F.col("gross_value").cast("decimal(19,4)")), revisions)
    assert "Filter (size(" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_tables_are_written_without_a_kept_copy(spark, tmp_path, monkeypatch):
    rows = spark.range(100).select("id", F.format_string("2024-%02d", F.col("id") % 3 + 1).alias("month"))

    def persist(*_):
        raise AssertionError("the input was kept")

    monkeypatch.setattr(type(rows), "persist", persist)
    store = TableStore(spark, str(tmp_path / "by_month"))
    assert store.write_partitions(rows, F.col("month"), cluster_by=["id"]).count() == 100
    assert sorted(store.partitions()) == ["2024-01", "2024-02", "2024-03"]
    assert store.upsert(rows.limit(0), rows.where("month = '2024-01'"), ["id"], F.col("month")).count() == 66
    assert sorted(store.partitions()) == ["2024-02", "2024-03"]
    assert TableStore(spark, str(tmp_path / "sorted")).write(rows, cluster_by=["id"]).count() == 100


def test_index_segments_lie_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_GROUP_BYTES", 1 << 20)
    docs = spark.range(4, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.expr("array_join(transform(sequence(1, 600000), x -> cast(x + id AS string)), ' ')").alias("text"))
    groups = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in decontamination.build_index(docs).inputFiles()]
    assert sum(m.num_rows for m in groups) == 4
    assert max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) < 4


def test_a_stream_batch_moves_rows_once(spark, tmp_path, monkeypatch):
    written, write = [], TableStore.write_partitions

    def watched(store, rows, *args, **kwargs):
        written.append(physical(rows))
        return write(store, rows, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write_partitions", watched)
    records = TableStore(spark, str(tmp_path / "records"))
    for number in range(2):
        rows = spark.range(50).selectExpr("cast(id AS string) AS id", f"{number} AS version")
        _, current = jobs.merge_record_state(records, rows, "id", [F.col("version").desc()], number)
    assert current.where("version = 1").count() == records.read().count() == 50
    assert [plan.count("Exchange") for plan in written] == [1, 1]
