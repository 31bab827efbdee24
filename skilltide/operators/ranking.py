"""Top-k selection without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each input partition before the shuffle (for ``k`` up to 1,000), so
    even a skewed group shuffles only ``k`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_overall(df: DataFrame, order_by: Sequence[str | Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank``. Only those rows enter the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Nulls are treated as oldest."""
    return top_k_per_group(
        df, keys, [F.col(name).desc_nulls_last() for name in version_cols], 1
    ).drop("rank")
