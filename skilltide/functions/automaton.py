"""Single-pass multi-phrase matching with an Aho-Corasick automaton.

Cost scales with the text length and the number of matches, not the number of phrases. Each task
builds the automaton once, from the phrase list serialized in the UDF closure.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_ASCII_WORD_CHARS = frozenset(string.ascii_letters + string.digits + "_")
_ASCII_OR_NON_WORD_PATTERN = r"[\x00-\x7F]++|[^\p{L}\p{N}]"


class PhraseSearch(NamedTuple):
    """Arguments for a single :func:`match_phrases` search."""

    phrases: Sequence[str]
    values: Sequence[str]
    whole_tokens: bool


def match_phrases(
    text: Column, phrases: Sequence[str], values: Sequence[str], whole_tokens: bool
) -> Column:
    """Return the ``values`` of the ``phrases`` that occur in ``text``, in list order. The result is never null.

    For duplicate phrases, the first is used. ``whole_tokens`` rejects matches next to a letter, number or underscore.
    """
    return match_phrase_sets(
        text, {"found": PhraseSearch(phrases, values, whole_tokens)}
    )["found"]


def match_phrase_sets(text: Column, searches: Mapping[str, PhraseSearch]) -> Column:
    """Run all searches in one pass and return a struct of :func:`match_phrases` results, one field per search name."""
    # All searches share one value list. Each phrase maps to (substring value ids, whole-token value ids, length).
    names, values, spans, phrase_index = list(searches), [], [], {}
    for phrases, search_values, whole_tokens in searches.values():
        for phrase, value_id in {
            phrase: i for i, phrase in reversed(list(enumerate(phrases, len(values))))
        }.items():
            phrase_index.setdefault(phrase, ([], [], len(phrase)))[
                bool(whole_tokens)
            ].append(value_id)
        spans.append((len(values), len(values) + len(search_values)))
        values += search_values

    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        value_array = pa.array(values, pa.string())
        for phrase, entry in phrase_index.items():
            automaton.add_word(phrase, entry)
        automaton.make_automaton()

        def iter_matches(
            document: str,
        ) -> Iterator[tuple[int, tuple[list[int], list[int], int]]]:
            """Yield the inclusive end index of each match, with its phrase's value ids and length."""
            if len(automaton):
                yield from automaton.iter(document)
            if "" in phrase_index:
                yield from (
                    (end_index, phrase_index[""])
                    for end_index in range(-1, len(document))
                )

        def find_value_ids(document: str, extra_chars: str) -> set[int]:
            padded = f" {document} "
            word_chars = (
                _ASCII_WORD_CHARS.union(extra_chars)
                if extra_chars
                else _ASCII_WORD_CHARS
            )
            value_ids = set()
            for end_index, (substring_ids, token_ids, length) in iter_matches(document):
                value_ids.update(substring_ids)
                if (
                    token_ids
                    and padded[end_index + 2] not in word_chars
                    and padded[end_index + 1 - length] not in word_chars
                ):
                    value_ids.update(token_ids)
            return value_ids

        def take_values_in_span(
            matched_ids: pa.ListArray, start: int, end: int
        ) -> pa.ListArray:
            flat_ids = matched_ids.values.to_numpy()
            positions = np.flatnonzero((flat_ids >= start) & (flat_ids < end))
            offsets = pa.array(
                np.searchsorted(positions, matched_ids.offsets.to_numpy()), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, value_array.take(flat_ids[positions])
            )

        for text_batch, extra_chars_batch in batches:
            ids_per_text = map(
                sorted,
                map(
                    find_value_ids,
                    text_batch.to_pylist(),
                    extra_chars_batch.to_pylist(),
                ),
            )
            matched_ids = pa.array(ids_per_text, pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays(
                [take_values_in_span(matched_ids, *span) for span in spans], names
            )

    text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    non_ascii_word_chars = F.lit("")
    # Python and the JVM use different Unicode versions, so extract each text's non-ASCII word characters in the JVM.
    if any(search.whole_tokens for search in searches.values()):
        non_ascii_word_chars = F.regexp_replace(text, _ASCII_OR_NON_WORD_PATTERN, "")
    return_type = StructType(
        [StructField(name, ArrayType(StringType())) for name in names]
    )
    return F.arrow_udf(match_batches, return_type)(text, non_ascii_word_chars)
