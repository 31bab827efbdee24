"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each segment is therefore indexed both unchanged and with each bit as a
wildcard. An equi-join on these signatures finds all candidate pairs, which are verified by Hamming distance.

Only distinct fingerprints are indexed, so exact duplicates share one entry. Skewed signatures are
refined before the join: the bits outside the matching segment are split and indexed in the same
way until the buckets are small. This refinement never drops a matching pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.steps import stored
from skilltide.llm.texts import concat_ranges, split_words, text_udf
from skilltide.operators.graph import connected_components
from skilltide.operators.ranking import top_k_per_group

HASH_SEED = 42
# Maximum number of fingerprints compared pairwise within one signature bucket.
MAX_GROUP_SIZE = 64


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is hashed with XXH64; a
    shorter text forms a single shingle. A bit is 1 if it is set in more than half of the hashes, so
    ties produce 0. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = split_words(texts, lower=True)
        joined, offsets = words.spaced()
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
        first_word = concat_ranges(words.bounds[:-1], n_shingles)
        text_idx = np.repeat(np.arange(len(texts)), n_shingles)
        ends = (
            offsets[np.minimum(first_word + shingle_words, words.bounds[1:][text_idx])]
            - 1
        )
        shingles = map(
            joined.tobytes().__getitem__,
            map(slice, memoryview(offsets[first_word]), memoryview(ends)),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(first_word),
        )

        # Building a histogram of each hash byte per text is much cheaper than counting each bit.
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        bit_counts = [
            np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        return pa.array(majority.view("<i8").ravel())

    return text_udf(compute_fingerprints, "long")(text)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return all pairs ``(a, b)`` of ``fingerprint`` values with a Hamming distance of 1 to ``max_distance``."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31.")
    n_segments = max(2, max_distance // 2 + 1)
    width = 64
    pending = stored(fingerprints.select("fingerprint").distinct())
    pending = pending.select(
        "fingerprint", F.lit(0).alias("signature"), F.col("fingerprint").alias("bits")
    )
    pair_dfs = []
    while not pair_dfs or not pending.isEmpty():
        entries = _refine_signatures(pending, width, n_segments, max_distance)
        # A wildcard only adds pairs that differ in that bit; other pairs already match on the exact segment.
        buckets = entries.groupBy("signature").agg(
            F.count("*").alias("size"), F.bit_or("sides").alias("present")
        )
        buckets = stored(
            buckets.filter((F.col("size") > 1) & (F.col("present") == 3)).select(
                "signature", "size"
            )
        )
        candidates = stored(entries.join(buckets, "signature"))
        width -= width // n_segments
        is_small = (F.col("size") <= max_group_size) | F.lit(
            width < n_segments or 2**width <= max_group_size
        )
        pair_dfs.append(
            _verify_candidate_pairs(candidates.filter(is_small), max_distance)
        )
        pending = candidates.filter(~is_small)
    return reduce(DataFrame.union, pair_dfs).distinct()


def _refine_signatures(
    entries: DataFrame, width: int, n_segments: int, max_distance: int
) -> DataFrame:
    """Extend each ``signature`` with the segment variants of its ``width`` remaining bits, leaving the rest in ``bits``.

    ``sides`` is 1 if the wildcard bit is unset, 2 if it is set, and 3 for a segment without a wildcard.
    """
    # A mismatch implies at least one differing bit in an exact segment, or two in a segment with wildcards.
    n_wildcard_segments = max(0, max_distance + 1 - n_segments)
    bounds = [width * i // n_segments for i in range(n_segments + 1)]
    variants = [
        f"named_struct('low', {low}, 'high', {high}, 'wildcard', {wildcard})"
        for i, (low, high) in enumerate(zip(bounds, bounds[1:]))
        for wildcard in [-1, *(range(low, high) if i < n_wildcard_segments else [])]
    ]
    wildcard_mask = "if(wildcard < 0, 0L, shiftleft(1L, wildcard))"
    segment = f"shiftrightunsigned(bits & ~{wildcard_mask}, low) & (shiftleft(1L, high - low) - 1)"
    upper_bits = "if(high = 64, 0L, shiftleft(shiftrightunsigned(bits, high), low))"
    return entries.selectExpr(
        "fingerprint", "signature", "bits", f"inline(array({', '.join(variants)}))"
    ).selectExpr(
        "fingerprint",
        f"xxhash64(signature, low, wildcard, {segment}) AS signature",
        f"(bits & ~shiftleft(-1L, low)) | {upper_bits} AS bits",
        f"CASE WHEN wildcard < 0 THEN 3 WHEN (bits & {wildcard_mask}) = 0 THEN 1 ELSE 2 END AS sides",
    )


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    left = entries.filter(F.col("sides") != 2).select(
        "signature", F.col("fingerprint").alias("a")
    )
    right = entries.filter(F.col("sides") != 1).select(
        "signature", F.col("fingerprint").alias("b")
    )
    matches = left.join(right, "signature").filter(
        F.bit_count(a.bitwiseXOR(b)).between(1, max_distance)
    )
    return matches.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Null texts and texts without words have fingerprint 0 and are matched normally. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input produces an empty result.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("doc_id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    members = _with_groups(stored(fingerprints), max_distance)
    component_ids = stored(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) in each group from :func:`find_near_duplicate_groups`.

    Rows with the same id are distinguished by their text, and only one copy of a duplicate row is kept.
    """
    key = F.concat_ws(
        ":", F.col(id_col).cast("string"), F.xxhash64(text_col).cast("string")
    ).alias("key")
    fingerprints = docs.select(
        F.col(id_col).alias("doc_id"),
        key,
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    members = _with_groups(stored(fingerprints), max_distance)
    retained_keys = stored(
        top_k_per_group(
            members, ["group"], [F.asc_nulls_last("doc_id"), "key"], 1
        ).select("key")
    )
    unique_rows = top_k_per_group(
        docs.select(key, F.struct("*").alias("row")), ["key"], [F.hash("row")], 1
    )
    return unique_rows.join(retained_keys, "key", "left_semi").select("row.*")


def _with_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``group`` column holding the smallest fingerprint in each row's connected component."""
    components = connected_components(find_similar_pairs(fingerprints, max_distance))
    components = stored(
        components.select(
            F.col("node").alias("fingerprint"), F.col("component").alias("group")
        )
    )
    return stored(
        fingerprints.join(components, "fingerprint", "left").withColumn(
            "group", F.coalesce("group", "fingerprint")
        )
    )
