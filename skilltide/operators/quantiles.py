"""Exact quantiles without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.scratch import checkpoint

# Values are ranked within log-scale buckets, each about 0.4% wide.
_BUCKETS_PER_LOG_UNIT = 256


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Group by ``keys`` and return the value count ``n`` and one linearly interpolated column per named quantile.

    Spark's ``percentile`` keeps all of a group's distinct values in one buffer. This instead counts
    equal values, ranks them within narrow buckets, and offsets the ranks by the sizes of lower buckets.
    Rows with a null value or grouping key are excluded.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    non_null = df.dropna(subset=[*keys, value_col])
    counts = checkpoint(
        non_null.groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("band", bucket)
    )

    def count_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("copies").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("copies")

    bucket_counts = counts.groupBy(*keys, "band").agg(F.sum("copies").alias("copies"))
    offsets = bucket_counts.select(
        *keys,
        "band",
        count_preceding(keys, "band").alias("offset"),
        F.sum("copies").over(Window.partitionBy(*keys)).alias("n"),
    )
    ranked = counts.join(offsets, [*keys, "band"]).withColumn(
        "first", F.col("offset") + count_preceding([*keys, "band"], value_col)
    )

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("first") <= position, value))

    def interpolate(quantile: float) -> Column:
        position = (F.col("n") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked.groupBy(*keys, "n").agg(
        *(interpolate(q).alias(name) for name, q in quantiles.items())
    )
