"""Route vectors and queries to tasks using the top levels of a distributed LSH forest.

Trees are grouped into hash tables, and the trees in a table share their leading bits. That prefix
identifies a bucket, and a query searches only its own bucket in each table. The number of tables and
bits is tuned to the target recall by running a brute-force search for a sample of queries and comparing
their prefixes with those of their true neighbours. If the vectors have no structure for a prefix to
exploit, routing falls back to a single bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.texts import to_list_array
from skilltide.operators.ranking import top_k_per_group

# Each hash table stores another copy of the vectors.
MAX_HASH_TABLES = 8
# Number of queries and vectors, respectively, collected to the driver to tune the prefixes.
N_PROBES, N_SAMPLED = 256, 4096

_PREFIX_BITS = 32


class LshRouter(NamedTuple):
    """Assigns vectors to buckets using hyperplanes through ``centre``.

    ``planes`` is indexed by hash table, dimension and bit. Vectors of a different dimension get prefix 0.
    """

    centre: np.ndarray = np.zeros(0)
    planes: np.ndarray = np.zeros((1, 0, 0))

    @property
    def n_bits(self) -> int:
        return self.planes.shape[2]

    def ascended(self) -> LshRouter:
        """Return a router with half the prefix length."""
        return (
            self._replace(planes=self.planes[:, :, : self.n_bits // 2])
            if self.n_bits > 1
            else LshRouter()
        )

    def prefixes(self, points: np.ndarray) -> np.ndarray:
        """Return hash prefixes indexed by point and hash table."""
        return (
            ((points - self.centre) @ self.planes > 0)
            @ (1 << np.arange(self.n_bits)[::-1])
        ).T

    def cells(self, vector_col: str) -> Column:
        """Return an array column with the bucket prefix of ``vector_col`` in each hash table."""

        def compute_prefixes(vectors: pa.Array) -> pa.Array:
            dims_match = pc.list_value_length(vectors).to_numpy() == len(self.centre)
            prefixes = np.zeros((len(vectors), len(self.planes)), np.int64)
            prefixes[dims_match] = self.prefixes(
                to_matrix(vectors.filter(dims_match), len(self.centre))
            )
            return to_list_array(
                prefixes.ravel(), np.arange(len(vectors) + 1) * len(self.planes)
            )

        return (
            F.arrow_udf(compute_prefixes, "array<long>")(vector_col)
            if self.n_bits
            else F.array(F.lit(0).cast("long"))
        )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), n_dims)
    )


def choose_routing(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    max_bits: int,
    seed: int,
) -> LshRouter:
    """Return the router that scans the fewest ``(id, vector)`` rows per query while meeting the target recall@k."""
    probes = _sample_by_id_hash(queries, N_PROBES) if max_bits > 0 else None
    if not probes:
        return LshRouter()
    probe_dims = pc.list_value_length(probes["vector"])
    n_dims = pc.mode(probe_dims)[0]["mode"].as_py()
    probes = probes.filter(pc.equal(probe_dims, n_dims))
    vectors = vectors.filter(F.size("vector") == n_dims)
    points = to_matrix(probes["vector"], n_dims)
    sample = to_matrix(_sample_by_id_hash(vectors, N_SAMPLED)["vector"], n_dims)
    if len(sample) <= k:
        return LshRouter()
    planes = np.random.default_rng([seed, 1]).standard_normal(
        (MAX_HASH_TABLES, n_dims, _PREFIX_BITS)
    )
    full_router = LshRouter(np.median(sample, axis=0), planes)

    def is_same_bucket(bit_diffs: np.ndarray, n_bits: int) -> np.ndarray:
        return bit_diffs >> (_PREFIX_BITS - n_bits) == 0

    neighbour_diffs = _compute_neighbour_bit_diffs(
        vectors, probes["id"].to_numpy(), points, k, full_router
    )
    sample_diffs = (
        full_router.prefixes(points)[:, None] ^ full_router.prefixes(sample)
    ).reshape(-1, MAX_HASH_TABLES)
    # Replicating vectors across hash tables is only worthwhile if it at least halves the rows scanned per query.
    configs = [(0.5, 0, 0)]
    for n_bits in range(1, min(max_bits, _PREFIX_BITS) + 1):
        recalls = np.logical_or.accumulate(
            is_same_bucket(neighbour_diffs, n_bits), axis=1
        ).mean(axis=0)
        scan_fractions = is_same_bucket(sample_diffs, n_bits).mean(axis=0).cumsum()
        configs += [
            (scan_fractions[i], i + 1, n_bits)
            for i in np.flatnonzero(recalls >= recall)
        ]
    _, n_tables, n_bits = min(configs)
    return (
        full_router._replace(planes=planes[:n_tables, :, :n_bits])
        if n_bits
        else LshRouter()
    )


def _sample_by_id_hash(df: DataFrame, sample_size: int) -> pa.Table:
    return df.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()


def _compute_neighbour_bit_diffs(
    vectors: DataFrame,
    probe_ids: np.ndarray,
    probes: np.ndarray,
    k: int,
    router: LshRouter,
) -> np.ndarray:
    """Return the XOR of each probe's prefix with those of its ``k`` exact nearest neighbours, per hash table."""
    probe_prefixes = router.prefixes(probes)
    centred_probes = probes - router.centre

    def find_nearest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"], probes.shape[1])
            centred_points = points - router.centre
            distance_scores = (centred_points**2).sum(
                axis=1
            ) - 2 * centred_probes @ centred_points.T
            distance_scores[probe_ids[:, None] == batch["id"].to_numpy()] = np.inf
            top_k = np.argpartition(distance_scores, min(k, len(points) - 1), axis=1)[
                :, :k
            ]
            probe_idx = np.repeat(np.arange(len(probes)), top_k.shape[1])
            row_idx = top_k.ravel()
            bit_diffs = list(
                probe_prefixes[probe_idx] ^ router.prefixes(points[row_idx])
            )
            yield pa.record_batch(
                {
                    "probe": probe_idx,
                    "remoteness": distance_scores[probe_idx, row_idx],
                    "unlike": bit_diffs,
                }
            )

    candidates = vectors.mapInArrow(
        find_nearest_per_batch, "probe long, remoteness double, unlike array<long>"
    )
    return np.array(
        top_k_per_group(candidates, ["probe"], ["remoteness"], k)
        .toArrow()["unlike"]
        .to_pylist()
    )
