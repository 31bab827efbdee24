"""Helpers for materializing intermediate results and numbering rows without a single-task bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.scratch import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ZSTD_LEVEL = "parquet.compression.codec.zstd.level"
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def stored(df: DataFrame, zstd_level: int | None = None) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and read it back, so the result survives executor loss.

    Upstream shuffle files are no longer needed after the write, so Spark is asked to clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        options = {} if zstd_level is None else {_ZSTD_LEVEL: zstd_level}
        df.write.options(**options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)


def with_global_position(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add ``position``, a zero-based global row number ordered by ``order_by``. Ties get consecutive positions.

    Each task numbers one range partition. Only the partition counts, one row per task, are gathered
    in a single partition to compute the offsets, which are then broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = stored(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    numbered_df = numbered_df.withColumn("_range", F.shiftright("position", _ROW_BITS))
    rows_before = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("_range")
    ) - F.col("count")
    offset = rows_before - F.shiftleft("_range", _ROW_BITS)
    partition_offsets = (
        numbered_df.groupBy("_range").count().select("_range", offset.alias("_shift"))
    )
    joined_df = numbered_df.join(F.broadcast(partition_offsets), "_range")
    return joined_df.withColumn("position", F.col("position") + F.col("_shift")).drop(
        "_range", "_shift"
    )
