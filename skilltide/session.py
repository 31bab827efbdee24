"""SparkSession setup for running the jobs directly. Library calls use the caller's session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text matching is CPU-bound, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Key lookups are pushed down to Parquet as 100 IN lists of this length.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    # The jobs run many short, expression-heavy plans; these two settings reduce plan building and codegen time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session on the configured cluster, or in local mode with ``local_cores`` threads."""
    builder = SparkSession.builder.appName("skilltide").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
