"""Skills that are asked for together."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.text import string_array
from skilltide.operators.itemsets import (
    build_weighted_baskets,
    count_cooccurrences,
    find_frequent_itemsets,
    with_item_totals,
)
from skilltide.scratch import checkpoint, save_and_reload

# With m likely skills among n, a pass of the study plan fetches at most n * 2^m sets. This limit sets m.
MAX_COLLECTED_ITEMSETS = 1 << 18


def compute_skill_pair_lift(tagged: DataFrame) -> DataFrame:
    """Each two skills that share a posting, and their ``lift``: how much more often than by chance."""
    weighted = checkpoint(build_weighted_baskets(tagged, "skills"))
    n_postings = weighted.agg(F.sum("weight").cast("double")).scalar()
    return with_item_totals(save_and_reload(count_cooccurrences(weighted))).select(
        F.col("a").alias("skill_a"),
        F.col("b").alias("skill_b"),
        F.col("weight").alias("n_both"),
        F.col("total_a").alias("n_a"),
        F.col("total_b").alias("n_b"),
        (F.col("weight") * n_postings / F.col("total_a") / F.col("total_b")).alias(
            "lift"
        ),
    )


def find_frequent_skill_sets(
    tagged: DataFrame, min_support: float = 0.01, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """The sets of ``min_size`` to ``max_size`` skills that ``min_support`` of all postings have, and at least two."""
    weighted = save_and_reload(build_weighted_baskets(tagged, "skills"))
    n_postings = weighted.agg(F.sum("weight")).first()[0] or 0
    min_postings = max(2, math.ceil(n_postings * Fraction(str(min_support))))

    levels = find_frequent_itemsets(
        weighted.filter(F.size("items") >= min_size), min_postings, max_size
    )
    return reduce(DataFrame.union, islice(levels, min_size - 1, None)).select(
        F.array_join("itemset", " + ").alias("bundle"),
        F.size("itemset").alias("n_skills"),
        F.col("weight").alias("n_postings"),
        (F.col("weight") / n_postings).alias("support"),
    )


def build_study_plan(tagged: DataFrame) -> DataFrame:
    """A greedy order in which to learn the skills. A posting is within reach once all of its skills are learned.

    Each step takes the skill that brings the most further postings within reach, then the one that more
    postings have, then the first by code point.

    One pass serves many steps. It picks some likely skills and fetches the sets that lack at most one skill
    beside those. For as long as only likely skills are learned, no other set can come within one
    step of being reached. Then the unreached sets are carried forward, merged as they shrink.
    """
    missing = save_and_reload(build_weighted_baskets(tagged, "skills")).filter(
        F.size("items") > 0
    )
    n_postings = dict(
        missing.select(F.explode("items").alias("skill"), "weight")
        .groupBy("skill")
        .sum()
        .collect()
    )
    unlearned = sorted(n_postings)
    gains = Counter()
    steps = []
    n_reached = 0

    def merit(skill: str) -> tuple[int, int]:
        return gains[skill], n_postings[skill]

    while unlearned:
        n_likely = max(int(math.log2(MAX_COLLECTED_ITEMSETS / len(unlearned))), 0)
        likely = sorted(unlearned, key=merit, reverse=True)[:n_likely]
        near = (
            missing.filter(F.size(F.array_except("items", string_array(likely))) <= 1)
            .toArrow()
            .to_pydict()
        )
        near = list(zip(map(set, near["items"]), near["weight"]))
        learned = set()
        while unlearned and learned.issubset(likely):
            gains.clear()
            for skills, weight in near:
                if len(lacking := skills - learned) == 1:
                    gains[lacking.pop()] += weight
            skill = max(unlearned, key=merit)
            unlearned.remove(skill)
            learned.add(skill)
            n_reached += gains[skill]
            steps.append(
                (len(steps) + 1, skill, n_postings[skill], gains[skill], n_reached)
            )
        if unlearned:
            shrunk = missing.withColumn(
                "items", F.array_except("items", string_array(learned))
            )
            merged = shrunk.groupBy("items").agg(F.sum("weight").alias("weight"))
            missing = save_and_reload(merged.filter(F.size("items") > 0))
    plan = tagged.sparkSession.createDataFrame(
        steps, "step int, skill string, n_postings long, n_gained long, n_reached long"
    )
    return plan.withColumn("share", F.col("n_reached") / n_reached)
