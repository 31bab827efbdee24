"""Graph algorithms as iterative joins. No step needs a whole component or all of a node's edges in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.operators.linear import solve
from skilltide.scratch import checkpoint, save_and_reload

# Approximate number of edges a task buffers in memory.
_CHUNK_ROWS = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(a, b)`` edge in both directions, preserving its other columns."""
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(
        F.inline(directions),
        *(name for name in edges.columns if name not in ("a", "b")),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for each node in the ``(a, b)`` edges. A component's ID is its minimum node.

    Each round merges every node into the highest-priority node among itself and its neighbours, until
    no edges remain. Hash-based priorities shrink even a long path by a constant factor per round
    (randomised contraction; Bögeholz, Brand and Todor, 2020). Priorities are reused for two rounds,
    which collapses a star of any size. Before each round, tasks rewrite their local edges as stars,
    which eliminates most rounds.
    """
    merges: list[DataFrame] = []
    remaining = save_and_reload(_build_local_star_edges(edges))
    while not merges or not remaining.isEmpty():
        merges.append(
            save_and_reload(_select_merge_targets(remaining, seed=len(merges) // 2))
        )
        merged = _relabel_endpoint(
            _relabel_endpoint(remaining, "a", merges[-1]), "b", merges[-1]
        )
        remaining = save_and_reload(
            _build_local_star_edges(merged.filter(F.col("a") != F.col("b")))
        )

    # A fully contracted component keeps its label; later rounds only use labels that still have edges.
    labels = merges.pop()
    while merges:
        joined = merges.pop().join(labels.toDF("target", "final"), "target", "left")
        labels = save_and_reload(
            joined.select("node", F.coalesce("final", "target").alias("target"))
        )
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return labels.join(save_and_reload(components), "target").select(
        "node", "component", "size"
    )


def with_components(nodes: DataFrame, edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``component`` and ``size`` to ``nodes``. An isolated node forms its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return nodes.join(components, node_col, "left").withColumns(
        {
            "component": F.coalesce("component", node_col),
            "size": F.coalesce("size", F.lit(1)),
        }
    )


def find_ancestors(tree: DataFrame) -> DataFrame:
    """Return the transitive closure of ``(node, parent)`` rows as ``(node, ancestor)``, including self-pairs.

    The path length covered doubles in each iteration. A parent that is not a node ends the path. Cycles are safe.
    """
    valid_edges = tree.join(
        tree.select(F.col("node").alias("parent")), "parent", "left_semi"
    )
    parent_pairs = valid_edges.select("node", F.col("parent").alias("ancestor"))
    closure = save_and_reload(
        tree.select("node", F.col("node").alias("ancestor"))
        .union(parent_pairs)
        .distinct()
    )
    n_pairs, prev_n_pairs = closure.count(), 0
    while n_pairs > prev_n_pairs:
        extended = closure.toDF("node", "via").join(
            closure.toDF("via", "ancestor"), "via"
        )
        closure = save_and_reload(extended.select("node", "ancestor").distinct())
        n_pairs, prev_n_pairs = closure.count(), n_pairs
    return closure


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank over undirected ``(a, b, weight)`` edges, returning ``(node, degree, score)``.

    With weight matrix W and weighted degree matrix D, the scores are proportional to ``D x`` where
    ``(D - damping W) x = 1``. That system is symmetric, so conjugate gradient solves it in about half
    as many steps as power iteration. Each score's relative error is within twice ``tolerance``.
    An isolated node distributes its score uniformly to all nodes, which only changes the scale.
    """
    adjacency = symmetrize_edges(edges)
    totals = adjacency.groupBy("a").agg(
        F.sum("weight").cast("double").alias("total"), F.count("*").alias("degree")
    )
    totals = save_and_reload(totals)
    matrix = adjacency.select("a", "b", -damping * F.col("weight")).union(
        totals.select("a", "a", "total")
    )
    solution = solve(
        matrix.toDF("a", "b", "value"),
        totals.select("a", F.lit(1.0).alias("target")),
        tolerance,
    )

    scores = solution.join(totals, "a").select(
        F.col("a").alias("node"), "degree", (F.col("x") * F.col("total")).alias("score")
    )
    all_scores = checkpoint(
        nodes.select("node")
        .join(scores, "node", "left")
        .fillna({"degree": 0, "score": 1.0})
    )
    return all_scores.withColumn(
        "score", F.col("score") / all_scores.agg(F.sum("score")).scalar()
    )


def _build_local_star_edges(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable within its chunk of edges, preserving connected components."""
    chunk_rows = _CHUNK_ROWS

    def build_stars(chunk: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
        ).sort()
        a, b = (pc.index_in(chunk[end], nodes).to_numpy() for end in ("a", "b"))
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch({"a": nodes, "b": nodes.take(root)})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_rows:
                yield build_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield build_stars(pa.Table.from_batches(buffer))

    distinct_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return distinct_edges.mapInArrow(process_partition, distinct_edges.schema)


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's merge ``target``. Seed 0 orders nodes by ID, so a star's centre comes first."""

    def priority(name: str) -> Column:
        return F.struct(
            (F.xxhash64(name, F.lit(seed)) if seed else F.lit(0)).alias("place"),
            F.col(name).alias("node"),
        )

    target = F.min(F.least(priority("a"), priority("b"))).node
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(target.alias("target"))
    )


def _relabel_endpoint(edges: DataFrame, end: str, merges: DataFrame) -> DataFrame:
    return (
        edges.join(merges.toDF(end, "target"), end)
        .drop(end)
        .withColumnRenamed("target", end)
    )
