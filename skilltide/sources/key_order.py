"""Key-sorted Parquet writers and pushdown filters that enable page skipping for key lookups.

Parquet stores min/max statistics for every row group and page. In sorted files with small pages, a
key lookup therefore reads one page per column, regardless of table size. Spark pushes down an IN list
as individual values only up to ``IN_FILTER_THRESHOLD_SETTING`` (10 by default) and as a single range
beyond that, so the keys are split into multiple IN lists of that length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

PAGE_ROWS = 128
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
# A filter with more IN and range predicates than this would exceed the JVM method size limit.
MAX_PREDICATES = 101
# Limits on the number of keys collected to build a filter, and on the size of each key in bytes.
MAX_KEYS, MAX_KEY_BYTES = 100_000, 256

_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.page.size.row.check.min": PAGE_ROWS,
}


def sorted_writer(rows: DataFrame, key: Sequence[str]) -> DataFrameWriter:
    """Return a Parquet writer that sorts each file by ``key`` and uses small pages."""
    return small_page_writer(rows.sortWithinPartitions(*key))


def small_page_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses small pages, for rows that are already sorted."""
    return rows.write.options(**_SMALL_PAGE_OPTIONS)


def build_pushdown_filter(lookup_df: DataFrame, name: str) -> Column:
    """Build a filter on column ``name`` that matches all its values in ``lookup_df``, minimizing false positives.

    Keys are enumerated in IN lists if they all fit. Otherwise, the sparsest keys are enumerated and the
    rest are covered by range predicates. Above ``MAX_KEYS``, only the lowest and highest keys are collected,
    and a single range covers those in between. Only string and integer columns are filtered.
    """
    key = F.col(name)
    key_str = F.col(name).cast("string")
    if not isinstance(lookup_df.schema[name].dataType, (StringType, IntegralType)):
        return F.lit(True)

    def collect_keys(rows: DataFrame) -> list:
        valid_key = F.when(
            F.is_valid_utf8(key_str) & (F.octet_length(key_str) <= MAX_KEY_BYTES), key
        )
        return rows.select(valid_key).toArrow()[0].to_pylist()

    keys = lookup_df.select(key).filter(key.isNotNull()).distinct()
    # The lowest and highest keys share one scan. Up to MAX_KEYS, the two sets overlap and cover every key.
    half = MAX_KEYS // 2
    collected = set(
        collect_keys(
            keys.orderBy(key)
            .limit(MAX_KEYS + 1 - half)
            .union(keys.orderBy(key.desc()).limit(half))
        )
    )
    if not collected or None in collected:
        return F.lit(bool(collected))
    sorted_keys = sorted(collected)
    key_groups = (
        [sorted_keys[:half], sorted_keys[-half:]]
        if len(sorted_keys) > MAX_KEYS
        else [sorted_keys]
    )
    in_list_size = max(
        int(lookup_df.sparkSession.conf.get(IN_FILTER_THRESHOLD_SETTING)), 1
    )
    terms, *upper_terms = (
        _build_predicates(values, in_list_size, MAX_PREDICATES // len(key_groups))
        for values in key_groups
    )
    if upper_terms:
        terms += [_range(max(key_groups[0]), min(key_groups[1])), *upper_terms[0]]
    return F.expr(_build_search_tree(f"`{name}`", terms))


def _build_predicates(
    values: list, in_list_size: int, max_terms: int
) -> list[tuple[str, str]]:
    """Return the lower bound and SQL predicate of each IN list or range, in key order."""
    chunks = [
        values[start : start + in_list_size]
        for start in range(0, len(values), in_list_size)
    ]
    bounds = [*values[::in_list_size], values[-1]]
    in_list_indices = (
        range(len(chunks))
        if len(chunks) <= max_terms
        else _find_widest_gaps(bounds, (max_terms - 1) // 2)
    )
    terms = []
    for use_in_list, indices in groupby(
        range(len(chunks)), in_list_indices.__contains__
    ):
        group = [chunks[index] for index in indices]
        if use_in_list:
            terms += [
                (_literal(chunk[0]), f"IN ({', '.join(map(_literal, chunk))})")
                for chunk in group
            ]
        else:
            terms.append(_range(group[0][0], group[-1][-1]))
    return terms


def _range(low: str | int, high: str | int) -> tuple[str, str]:
    return _literal(low), f"BETWEEN {_literal(low)} AND {_literal(high)}"


def _build_search_tree(column: str, terms: list[tuple[str, str]]) -> str:
    """Combine ``terms`` into a binary search expression, so each row is evaluated against only one of them."""
    if len(terms) == 1:
        return f"{column} {terms[0][1]}"
    middle = len(terms) // 2
    lower = _build_search_tree(column, terms[:middle])
    upper = _build_search_tree(column, terms[middle:])
    return f"({column} < {terms[middle][0]} AND {lower} OR {column} >= {terms[middle][0]} AND {upper})"


def _find_widest_gaps(bounds: list, count: int) -> set[int]:
    """Return the indices of the ``count`` widest gaps in ``bounds``, or none if they span at most half the range."""
    if isinstance(bounds[0], str):
        # Map each string to a number by treating it as a fraction whose digits are the characters in the keys.
        digits = {
            character: digit
            for digit, character in enumerate(sorted(set().union(*bounds)))
        }
        powers = [len(digits) ** power for power in range(max(map(len, bounds)), 0, -1)]
        bounds = [
            sum(digits[character] * power for character, power in zip(bound, powers))
            for bound in bounds
        ]
    widest = Counter(
        dict(enumerate(high - low for low, high in pairwise(bounds)))
    ).most_common(count)
    return (
        set(dict(widest))
        if 2 * sum(width for _, width in widest) > bounds[-1] - bounds[0]
        else set()
    )


def _literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w ./:-]*", value)
        else f"string(X'{value.encode().hex()}')"
    )
