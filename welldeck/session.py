"""Session settings the jobs are tuned for.

``build_session`` is a convenience for local runs and tests. On a cluster the
same settings belong in the cluster configuration; the jobs only *read* the
session (checkpoint folder, warehouse folder) and never set cluster paths.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan joins and partition counts from runtime statistics; split skewed
    # join partitions (one field-office well carries a tenth of the ledger).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "welldeck", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
