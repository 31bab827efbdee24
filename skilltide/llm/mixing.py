"""Mix sources to target weights by systematic sampling.

All documents in a source have the same expected number of copies. One random offset is added to the
source's cumulative sum of those expectations, and a document is emitted once for each integer that
the sum crosses at that document. Documents are sorted by size, so long and short ones are sampled
evenly and a source deviates from its target by less than the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.steps import with_global_position, stored

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    df: DataFrame,
    weights: Weights,
    size: Column | str,
    source: Column | str = "source",
    key: Column | str = "doc_id",
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled, returning ``(row, size, source_size, target, copies)``.

    ``row`` holds the input row as a struct to avoid column name collisions. ``weights`` maps sources
    to weights (0 for unlisted sources), or is a list that is assigned round-robin to the sources in
    code-point order. A budget of ``share`` times the total size is allocated by weight; each target is
    capped at ``max_repeats`` times the source's size, and the excess is redistributed to the others.

    Null is treated as a separate source and sorts last. A null size counts as 0, and a source of size 0
    gets no copies. Duplicate rows are sampled normally. ``key`` breaks ties between rows of equal size,
    so the mix is deterministic regardless of input partitioning. An empty table gives an empty plan.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("Give at least one weight, and none below 0.")
    entries = df.select(
        F.struct("*").alias("row"),
        F.coalesce(source).cast("string").alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(key, F.lit(seed)).alias("draw"),
    )
    ranked = with_global_position(entries, [F.asc_nulls_last("source"), "size", "draw"])
    sources = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first")
    )
    targets = _with_targets(_with_weights(stored(sources), weights), share, max_repeats)
    joined = ranked.join(
        targets.withColumnRenamed("source", "own"),
        F.col("source").eqNullSafe(F.col("own")),
    )

    # Split off the integer part first, so that rounding can never push a row past max_repeats.
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = expected - F.floor(expected)
    rank_in_source = F.col("position") - F.col("first")
    offset = F.shiftrightunsigned(F.xxhash64("source", F.lit(seed)), 32) / 2**32
    extra_copies = F.floor(fraction * (rank_in_source + 1) + offset) - F.floor(
        fraction * rank_in_source + offset
    )
    return joined.select(
        "row",
        "size",
        "source_size",
        "target",
        (F.floor(expected) + extra_copies).alias("copies"),
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a :func:`plan_mix` result into its input rows, each repeated ``copies`` times."""
    return plan.select(
        F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")
    ).select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    cyclic_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("position") % len(weights)).cast("int"),
    )
    return stored(
        with_global_position(sources, ["first"])
        .withColumn("weight", cyclic_weight)
        .drop("position")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by water-filling the size per unit of weight. Each pass caps at least one more source."""
    weight = F.col("weight")
    max_size = F.col("source_size") * float(max_repeats)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_size <= weight * size_per_weight
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(max_size, weight * size_per_weight)
            )
        size_per_weight = (share * total_size - (capped_size or 0.0)) / uncapped_weight
        prev_n_capped = n_capped
