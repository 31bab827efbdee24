"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of 64-bit hashes, with one bit per random hyperplane. A search finds the
query's longest matching prefix, then shortens it one bit at a time across all trees until there are
enough candidates. The candidates are shortlisted using the Hamming distance between hashes and then
reranked by exact distance.

The leading hash bits assign vectors and queries to buckets (see :mod:`skilltide.llm.prefix_routing`).
Each bucket is hash-partitioned by id into shards of bounded size, so duplicate vectors cannot cause
task skew. Each shard builds its index once and streams its queries through it. The candidate count is
calibrated per task: it is increased until recall on a sample of queries, measured against brute-force
search, meets the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.prefix_routing import LshRouter, choose_routing, to_matrix
from skilltide.llm.steps import stored
from skilltide.llm.texts import concat_ranges
from skilltide.operators.ranking import top_k_per_group

HASH_BITS = 64
_NUM_RECALL_PROBES = 64
# Number of trees whose hashes are used to estimate distances, and candidate entries per shortlisted row.
_SKETCH_TREES, _SHORTLIST_RATIO = 8, 24
_BUCKET_KEY = ["length", "grove", "prefix"]
_SHARD_KEY = [*_BUCKET_KEY, "shard"]
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, distance double"


class PrefixForest:
    """An LSH forest index over the rows of ``vectors``, with hyperplanes through their median.

    ``ids`` must be in ascending order.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.centre = np.median(vectors, axis=0)
        self.planes = np.random.default_rng(seed).standard_normal(
            (n_trees, vectors.shape[1], HASH_BITS)
        )
        hashes = self._hashes(vectors)
        self.sketches, self.radii = hashes[:_SKETCH_TREES].T.copy(), np.linalg.norm(
            vectors - self.centre, axis=1
        )
        self.cosines = np.cos(
            np.linspace(0, np.pi, self.sketches.shape[1] * HASH_BITS + 1)
        )
        self.rows = np.argsort(hashes, axis=1).astype(np.int32)
        self.trees = np.take_along_axis(hashes, self.rows, axis=1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, n_candidates: int
    ) -> list[tuple]:
        """Return each query's nearest ``(ids, distances)`` among at least ``n_candidates`` tree entries."""
        hashes = self._hashes(queries)
        starts, ends = self._ascend(hashes, n_candidates)
        tree_offsets = np.arange(len(self.trees)) * len(self.ids)
        neighbours = []
        for query_id, query, sketch, start, end in zip(
            query_ids, queries, hashes[:_SKETCH_TREES].T, starts.T, ends.T
        ):
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[
                self.rows.ravel()[concat_ranges(tree_offsets + start, end - start)]
            ] = True
            rows = self._shortlist(
                query,
                sketch,
                np.flatnonzero(is_candidate),
                k + n_candidates // _SHORTLIST_RATIO,
            )
            neighbours.append(self._nearest(query_id, query, rows, k))
        return neighbours

    def candidates_needed(
        self, probe_ids: np.ndarray, probes: np.ndarray, k: int, recall: float
    ) -> int:
        """Return the candidate count needed to reach the target ``recall`` on the probe queries."""
        all_rows = np.arange(len(self.ids))
        ground_truth = [
            self._nearest(probe_id, probe, all_rows, k)[0]
            for probe_id, probe in zip(probe_ids, probes)
        ]
        # Start with enough entries that at least one tree contributes k rows other than the query itself.
        n_candidates = len(self.trees) * (k + 1)
        while True:
            neighbours = self.search(probe_ids, probes, k, n_candidates)
            if sum(
                np.isin(true_ids, neighbour_ids).sum()
                for true_ids, (neighbour_ids, _) in zip(ground_truth, neighbours)
            ) >= recall * sum(map(len, ground_truth)):
                return n_candidates
            n_candidates += n_candidates // 2

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.centre
        hashes = [
            np.packbits(centred @ planes > 0, axis=1).view(">u8").ravel()
            for planes in self.planes
        ]
        return np.array(hashes, np.uint64)

    def _ascend(
        self, hashes: np.ndarray, n_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return entry ranges by tree and query, for the longest prefix that yields ``n_candidates`` in total."""
        positions = np.array(
            [
                np.searchsorted(tree, query_hashes)
                for tree, query_hashes in zip(self.trees, hashes)
            ]
        )
        adjacent = [
            np.take_along_axis(
                self.trees, (positions + offset).clip(0, len(self.ids) - 1), 1
            )
            for offset in (-1, 0)
        ]
        # The longest prefix match is adjacent to the insertion point. Start by masking the bits after that prefix.
        min_xor = np.minimum(adjacent[0] ^ hashes, adjacent[1] ^ hashes)
        suffix_masks = np.array(
            [(1 << int(bit_diff).bit_length()) - 1 for bit_diff in min_xor.min(axis=0)],
            np.uint64,
        )

        starts = positions.copy()
        ends = positions.copy()
        pending = np.arange(hashes.shape[1])
        while len(pending):
            for tree_idx, tree in enumerate(self.trees):
                # A tree only contributes once the prefix is no longer than its longest match.
                active = pending[min_xor[tree_idx, pending] <= suffix_masks[pending]]
                starts[tree_idx, active] = np.searchsorted(
                    tree, hashes[tree_idx, active] & ~suffix_masks[active]
                )
                ends[tree_idx, active] = np.searchsorted(
                    tree, hashes[tree_idx, active] | suffix_masks[active], "right"
                )
            pending = pending[
                ((ends - starts)[:, pending].sum(axis=0) < n_candidates)
                & (~suffix_masks[pending] != 0)
            ]
            suffix_masks[pending] = suffix_masks[pending] << 1 | 1
        return starts, ends

    def _shortlist(
        self, query: np.ndarray, sketch: np.ndarray, rows: np.ndarray, size: int
    ) -> np.ndarray:
        """Keep up to ``size + 1`` rows with the smallest estimated distance, plus any ties.

        The Hamming distance between sketches estimates the angle between the centred vectors.
        """
        if len(rows) <= size:
            return rows
        hamming_distances = np.einsum(
            "ij->i",
            np.bitwise_count(self.sketches.take(rows, axis=0) ^ sketch),
            dtype=np.intp,
        )
        radii = self.radii[rows]
        estimates = radii * (
            radii
            - 2 * np.linalg.norm(query - self.centre) * self.cosines[hamming_distances]
        )
        return rows[estimates <= np.partition(estimates, size)[size]]

    def _nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple:
        rows = rows[self.ids[rows] != query_id]
        diffs = self.vectors[rows]
        diffs -= query
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        candidates = (
            np.flatnonzero(distances <= np.partition(distances, k)[k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = candidates[np.argsort(distances[candidates], kind="stable")[:k]]
        return self.ids[rows[top_k]], distances[top_k]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    n_trees: int = 64,
    shard_rows: int = 16_384,
    block_rows: int = 512,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``(query_id, rank, vec_id, distance)``.

    A query never matches its own id. Distances are Euclidean, in double precision, and ties go to the
    smaller id. A query with fewer than ``k`` candidates returns all of them. Only vectors of the same
    dimension are compared. Rows are dropped if the id is null, or if the vector is null, all zeros or
    contains a null or non-finite value. Rows are deduplicated by id, keeping the vector that sorts
    first. Other columns are ignored, and empty inputs produce an empty result.

    ``recall`` is the target for both bucket routing and the search within each shard. Each task indexes
    about ``shard_rows`` vectors and processes ``block_rows`` queries at a time.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1.")
    vectors, queries = (
        stored(_get_valid_vectors(df, id_col, vector_col)) for df in (vectors, queries)
    )
    max_bits = (4 * vectors.count() // shard_rows).bit_length() - 1
    router = choose_routing(vectors, queries, k, recall, max_bits, seed)
    results = []

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (n_dims, *_), chunks in groupby(
            _split_batches_by_shard(batches), lambda chunk: chunk[0]
        ):
            index_chunks, forest = [], None
            for _, is_query, batch in chunks:
                ids, points = batch["id"].to_numpy(), to_matrix(batch["vector"], n_dims)
                if not is_query:
                    index_chunks.append((ids, points))
                elif index_chunks:
                    if forest is None:
                        forest = PrefixForest(
                            *map(np.concatenate, zip(*index_chunks)), n_trees, seed
                        )
                        n_probed = n_candidates = 0
                    if n_probed < _NUM_RECALL_PROBES:
                        probes = slice(_NUM_RECALL_PROBES)
                        n_candidates = max(
                            n_candidates,
                            forest.candidates_needed(
                                ids[probes], points[probes], k, recall
                            ),
                        )
                        n_probed += len(ids)
                    for block in (
                        slice(start, start + block_rows)
                        for start in range(0, len(ids), block_rows)
                    ):
                        yield _neighbours_to_batch(
                            ids[block],
                            forest.search(ids[block], points[block], k, n_candidates),
                        )

    while True:
        candidates = _partition_by_shard(
            vectors, queries, router, shard_rows
        ).mapInArrow(search_shards, _NEIGHBOUR_SCHEMA)
        if len(router.planes) > 1:
            candidates = candidates.groupBy("query_id", "vec_id").agg(
                F.min("distance").alias("distance")
            )
        neighbours = top_k_per_group(
            candidates, ["query_id"], ["distance", "vec_id"], k
        )
        if not router.n_bits:
            return reduce(DataFrame.unionByName, results, neighbours).select(
                "query_id", "rank", "vec_id", "distance"
            )
        # Retry queries that found fewer than k neighbours using shorter prefixes.
        neighbours = stored(neighbours)
        completed_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        queries, router = (
            stored(queries.join(completed_ids.toDF("id"), "id", "left_anti")),
            router.ascended(),
        )
        if queries.isEmpty():
            return reduce(DataFrame.unionByName, results).select(
                "query_id", "rank", "vec_id", "distance"
            )


def _partition_by_shard(
    vectors: DataFrame, queries: DataFrame, router: LshRouter, shard_rows: int
) -> DataFrame:
    """Partition vectors by shard and replicate each query to every shard of its buckets.

    Within a shard, vectors come first, sorted by id, followed by queries in pseudorandom order.
    """
    bucket_cols = F.size("vector").alias("length"), F.posexplode(
        router.cells("vector")
    ).alias("grove", "prefix")
    routed_vectors = vectors.select("*", *bucket_cols)
    routed_queries = queries.select("*", *bucket_cols)
    shard_counts = stored(
        routed_vectors.groupBy(*_BUCKET_KEY).agg(
            F.ceil(F.count("*") / shard_rows).alias("n_shards")
        )
    )
    vector_shard = F.pmod(F.xxhash64("id"), "n_shards")
    query_shards = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    routed_vectors = routed_vectors.join(shard_counts, _BUCKET_KEY).withColumns(
        {"shard": vector_shard, "is_query": F.lit(False)}
    )
    routed_queries = routed_queries.join(shard_counts, _BUCKET_KEY).withColumns(
        {"shard": query_shards, "is_query": F.lit(True)}
    )
    # Set the partition count explicitly, because the search costs far more than the data size suggests.
    n_partitions = shard_counts.agg(F.sum("n_shards")).first()[0] or 1
    partition_id = F.pmod(
        F.hash(*_BUCKET_KEY) + F.col("shard"), F.lit(n_partitions)
    ).cast("int")
    sort_key = F.when(F.col("is_query"), F.xxhash64("id")).otherwise(F.col("id"))
    return (
        routed_vectors.unionByName(routed_queries)
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions(*_SHARD_KEY, "is_query", sort_key)
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], bool, pa.RecordBatch]]:
    """Split batches wherever the shard key or ``is_query`` changes."""
    for batch in batches:
        keys = np.stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_SHARD_KEY, "is_query")
            ],
            axis=1,
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1), len(batch)]
        ):
            yield keys[start, :-1].tolist(), bool(keys[start, -1]), batch[start:end]


def _neighbours_to_batch(query_ids: np.ndarray, found: list[tuple]) -> pa.RecordBatch:
    neighbour_ids, distances = zip(*found)
    columns = [
        np.repeat(query_ids, [len(ids) for ids in neighbour_ids]),
        np.concatenate(neighbour_ids),
        np.concatenate(distances),
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "distance"])


def _get_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    rows = rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return top_k_per_group(rows, ["id"], ["vector"], 1).drop("rank")
