from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from skilltide.llm import queries
from skilltide.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    sorted_rows,
    generate_text,
    tokenize_words,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = tokenize_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    ("max_distance", "max_group"), [(2, 64), (2, 3), (3, 8), (5, 64), (0, 64)]
)
def test_similar_pairs_match_brute_force_including_oversized_groups(
    spark, max_distance, max_group
):
    rng, fingerprints = random.Random(max_distance), {0, 2**64 - 1, 2**63}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        flippable_bits = rng.sample(range(64), 12) + [0, 31, 32, 63]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in set(rng.sample(flippable_bits, rng.randrange(5))))
            for _ in range(150)
        }
    expected = [
        sorted(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints] * 2, "fingerprint long"
    )
    assert sorted_rows(
        find_similar_pairs(fingerprints_df, max_distance, max_group).collect()
    ) == sorted_rows(expected)


def test_groups_match_brute_force(spark):
    long_text = generate_text(0, 3_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        "A  b\nC d",
        *(f"{long_text} {generate_text(n, n)}" for n in range(25)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "two WORDS"), (None, "alone here")]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    assert any(len({fingerprints[n] for n in group}) > 2 for group in groups)
    expected = zip((doc_id for doc_id, _ in rows), map(signed, fingerprints), group_ids)
    assert sorted_rows(
        find_near_duplicate_groups(documents(spark, rows)).collect()
    ) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (9, "A B C"),
        (5, "other text here"),
        (None, "a b c"),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text", "key").collect()
    ) == sorted_rows(
        [(5, "a b c", "extra"), (5, "other text here", "extra"), (2, None, "extra")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    expected = [
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert sorted_rows(
        queries.simhash_groups(spark, data_dir).collect()
    ) == sorted_rows(expected)
