"""Versioned Parquet tables and high-water marks.

Without a transactional table format, a table that is being read must never be
overwritten. Each write therefore lands in a new version folder
``<table>/v<000001>``; a tiny commit file written *after* the data makes the
version visible. Readers pick the newest committed version, so a job that dies
mid-write leaves the previous version intact, and a restart simply writes the
same version number again (into a fresh attempt folder).

The commit file is a one-row JSON dataset written by Spark itself, so the same
code works on any Hadoop-compatible file system.

Locations come from the session, never from a hard-coded machine path:
``welldeck.warehouse.dir`` if set, else ``<spark.checkpoint.dir>/welldeck``.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_COMMIT_SCHEMA = StructType(
    [
        StructField("version", StringType()),
        StructField("data_path", StringType()),
        StructField("meta", StringType()),
    ]
)


PART_COL = "_part"
NULL_PART = "__none__"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a folder of this application under the session's SQL
    warehouse takes its place; every executor can reach that too.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints/{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get("welldeck.warehouse.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/welldeck"


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the tables derived from one source folder.

    Tables built from different inputs must never share state, so the folder
    name carries a short digest of the source location.
    """
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", source_dir.rstrip("/").split("/")[-1])
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{warehouse_root(spark)}/{tail}-{digest}"


@dataclass
class Version:
    number: int
    data_path: str
    meta: dict


class TableStore:
    """A versioned table: immutable data folders plus commit records."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: list[Version] | None = None

    # -- reading -----------------------------------------------------------
    def _commits(self) -> list[Version]:
        """Committed versions, read once per store object and then kept current
        by this object's own writes (one writer per table and job run)."""
        if self._known is None:
            self._known = self._read_commits()
        return self._known

    def _read_commits(self) -> list[Version]:
        commit_glob = f"{self.path}/_commits/*"
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(commit_glob).collect()
        except Exception as exc:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        versions = [
            Version(int(r["version"]), r["data_path"], json.loads(r["meta"] or "{}"))
            for r in rows
            if r["version"] is not None
        ]
        return sorted(versions, key=lambda v: v.number)

    def latest(self) -> Version | None:
        commits = self._commits()
        return commits[-1] if commits else None

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        head = self.latest()
        if head is None:
            return None
        if "partitions" in head.meta:
            return self.read_partitions(None)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(head.data_path)

    def partitions(self) -> dict[str, str]:
        """Partition value -> data folder of the newest version (partitioned tables)."""
        return dict(self.meta().get("partitions", {}))

    def before_batch(self, batch_id: int) -> Version | None:
        """Newest version that holds no rows of stream batch ``batch_id`` or later."""
        older = [v for v in self._commits() if v.meta.get("batch_id", -1) < batch_id]
        return older[-1] if older else None

    def read_partitions(self, values: list[str] | None, version: Version | None = None) -> DataFrame:
        """Rows of the listed partitions only (all partitions for ``None``) of the
        newest or the given version; the other partitions' files are never opened."""
        head = version or self.latest()
        schema = StructType.fromJson(json.loads(head.meta["schema"]))
        parts = head.meta["partitions"]
        paths = [p for v, p in sorted(parts.items()) if values is None or v in values]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def meta(self) -> dict:
        head = self.latest()
        return head.meta if head else {}

    # -- writing -----------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        meta: dict | None = None,
        partition_by: list[str] | None = None,
        cluster_by: list[str] | None = None,
        num_files: int | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version and return it read back.

        ``cluster_by`` range-partitions and sorts rows so files carry tight
        min/max statistics on the usual filter columns (scan skipping).
        ``partition_by`` adds directory partitions for partition pruning.
        """
        head = self.latest()
        number = head.number + 1 if head else 1
        data_path = f"{self.path}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        out = df
        layout = [*(partition_by or []), *(cluster_by or [])]
        if layout:
            # Range partitioning samples the data, so a hot value (a month or a
            # deck kind holding much of the table) is split over several tasks
            # instead of landing in one, while each task still writes few folders.
            # Sampling reads the shuffled input once more, which costs less than to keep a copy of it.
            # Without an explicit count, adaptive execution coalesces the range
            # partitions to its advisory size: few files for small tables,
            # right-sized files for large ones.
            ranged = df.repartitionByRange(num_files, *layout) if num_files else df.repartitionByRange(*layout)
            out = ranged.sortWithinPartitions(*layout)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data_path)
        self._commit(number, data_path, meta or {})
        self._commits().append(Version(number, data_path, meta or {}))
        return self.spark.read.parquet(data_path)

    def write_partitions(
        self,
        df: DataFrame,
        part: Column,
        meta: dict | None = None,
        keep: dict[str, str] | None = None,
        cluster_by: list[str] | None = None,
        placed: bool = False,
    ) -> DataFrame:
        """Write ``df`` as the partitions named by ``part`` (a string expression of
        the row) and commit a version whose partition map is ``keep`` (unchanged
        partitions of the previous version, by reference) plus the new ones.
        ``placed`` rows already lie together by partition and are written where they are."""
        head = self.latest()
        number = head.number + 1 if head else 1
        data_path = f"{self.path}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        out = df.withColumn(PART_COL, F.coalesce(part, F.lit(NULL_PART)))
        layout = [PART_COL, *(cluster_by or [])]
        # Rebalancing moves the rows once and splits large partitions by their size, so
        # the input is neither sampled nor kept. The folders tell which partitions have
        # rows: a change can leave none at all in those it touches.
        together = out if placed else out.hint("rebalance", F.col(PART_COL))
        together.sortWithinPartitions(*layout).write.mode(
            "errorifexists").partitionBy(PART_COL).parquet(data_path)
        written = [r[0] for r in self.spark.read.schema(f"{PART_COL} string").parquet(data_path).distinct().collect()]
        partitions = dict(keep or {})
        partitions.update({v: f"{data_path}/{PART_COL}={v}" for v in written})
        full_meta = {**(meta or {}), "partitions": partitions, "schema": df.schema.json()}
        self._commit(number, data_path, full_meta)
        self._commits().append(Version(number, data_path, full_meta))
        return self.read_partitions(None)

    def upsert(
        self,
        upserts: DataFrame,
        removes: DataFrame | None,
        keys: list[str],
        part: Column,
        meta: dict | None = None,
        cluster_by: list[str] | None = None,
        target: DataFrame | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Rows of ``upserts`` replace stored rows with the same keys and keys in
        ``removes`` are deleted. Only partitions that hold a changed key now, or
        will hold one, are rewritten; the others are carried over by reference.
        ``target`` may pass the newest version already read by the caller.
        ``source`` may pass rows that hold every changed key and every partition of
        ``upserts``, where these are costly to work out more than once."""
        if self.latest() is None:
            return self.write_partitions(upserts, part, meta, cluster_by=cluster_by)
        target = target if target is not None else self.read()
        changed = (upserts if source is None else source).select(*keys)
        if source is None and removes is not None:
            changed = changed.unionByName(removes.select(*keys))
        changed = changed.distinct()
        old_parts = target.join(changed, keys, "left_semi").select(F.coalesce(part, F.lit(NULL_PART)).alias("p"))
        new_parts = (upserts if source is None else source).select(F.coalesce(part, F.lit(NULL_PART)).alias("p"))
        touched = [r[0] for r in old_parts.union(new_parts).distinct().collect()]
        rows = self.read_partitions(touched).join(changed, keys, "left_anti").unionByName(upserts)
        keep = {v: p for v, p in self.partitions().items() if v not in touched}
        return self.write_partitions(rows, part, meta, keep=keep, cluster_by=cluster_by)

    def _commit(self, number: int, data_path: str, meta: dict) -> None:
        record = [(str(number), data_path, json.dumps(meta, default=str))]
        (
            self.spark.createDataFrame(record, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.path}/_commits/v{number:06d}-{uuid.uuid4().hex[:8]}")
        )


def table(spark: SparkSession, source_dir: str, name: str) -> TableStore:
    return TableStore(spark, f"{dataset_root(spark, source_dir)}/{name}")


def publish(
    spark: SparkSession,
    source_dir: str,
    name: str,
    df: DataFrame,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> DataFrame:
    """Full rebuild of a published table as a new version; returns the stored rows."""
    return table(spark, source_dir, name).write(
        df, partition_by=partition_by, cluster_by=cluster_by
    )


def numbered_rows(stored: DataFrame, name: str) -> DataFrame:
    """``stored``, a table just read from files, with the number ``name`` of each row.

    It comes from the place of the file among the sorted paths and of the row in the
    file. So it is the same in every scan, however the files are split into partitions.
    """
    spark = stored.sparkSession
    paths = sorted(r[0] for r in stored.select("_metadata.file_path").distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), "__file long, __path string")
    placed = stored.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.row_index").alias("__index"))
    return placed.join(F.broadcast(files), "__path").select(
        *(placed[c] for c in stored.columns), (F.shiftleft("__file", 40) + F.col("__index")).alias(name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
