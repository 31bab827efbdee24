"""Skill co-occurrence counts and frequent itemset mining.

Postings with the same skills are aggregated into one weighted basket before combinations are generated.
Basket size is bounded by the vocabulary, so the work per basket does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.scratch import save_and_reload


def build_weighted_baskets(df: DataFrame, items_col: str) -> DataFrame:
    """Return ``(items, weight)``: each distinct value of a sorted array column and its row count."""
    return df.groupBy(F.col(items_col).alias("items")).agg(F.count("*").alias("weight"))


def count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Return ``(a, b, weight)`` for items ``a <= b`` that share a basket. Rows with ``a = b`` hold item totals."""
    exploded = baskets.select("*", F.posexplode("items").alias("place", "a"))
    pairs = exploded.select(
        "a", F.explode(_slice_items_from(F.col("place"))).alias("b"), "weight"
    )
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def with_item_totals(counts: DataFrame) -> DataFrame:
    """Return the ``a < b`` pairs of materialised :func:`count_cooccurrences` output, with ``total_a`` and ``total_b``."""
    totals = counts.filter(F.col("a") == F.col("b")).select("a", "weight")
    pairs = counts.filter(F.col("a") != F.col("b"))
    return pairs.join(totals.toDF("a", "total_a"), "a").join(
        totals.toDF("b", "total_b"), "b"
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield ``(itemset, weight)`` for itemsets of size 1, 2, ... ``max_size`` with at least ``min_weight``.

    Only frequent itemsets are extended (Apriori). Unlike FP-growth, this stops at ``max_size``,
    so it does not enumerate every subset of a large, frequent basket.
    """
    prefixes, item_cols = baskets, []
    for size in range(1, max_size + 1):
        item_cols = [*item_cols, f"item_{size}"]
        candidates = prefixes.select(
            "*", F.posexplode("items").alias("place", item_cols[-1])
        )
        totals = candidates.groupBy(*item_cols).agg(F.sum("weight").alias("weight"))
        frequent = save_and_reload(totals.filter(F.col("weight") >= min_weight))
        yield frequent.select(F.array(*item_cols).alias("itemset"), "weight")
        prefixes = candidates.join(
            frequent.select(*item_cols), item_cols, "left_semi"
        ).select(
            *item_cols, _slice_items_from(F.col("place") + 1).alias("items"), "weight"
        )


def _slice_items_from(start_index: Column) -> Column:
    return F.slice("items", start_index + 1, F.size("items"))
