"""Detect and redact PII: email and IP addresses, card and phone numbers, and secret keys.

Regex patterns detect the standard formats, and their spans are always kept. A semi-Markov tagger adds what
they miss: obfuscated addresses, national phone formats, keys, and adjacent numbers.
Both process full texts in a single map over the rows, with no shuffle. Rows are handled independently,
so duplicate rows get identical results, other columns are ignored, and an empty table stays empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skilltide.llm.pii_examples import generate_synthetic_examples
from skilltide.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from skilltide.llm.pii_tagger import SpanTagger, fit_tagger, tag_texts
from skilltide.llm.texts import text_udf

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


@cache
def default_tagger() -> SpanTagger:
    """Return a tagger trained on synthetic examples. Use :func:`fit_tagger` to train on your own data."""
    return fit_tagger(generate_synthetic_examples())


def find_spans(text: Column | str, tagger: SpanTagger | None = None) -> Column:
    """Return an array of ``(kind, start, end, by_pattern)`` PII spans, sorted by kind and then start.

    Offsets are in code points and ``end`` is exclusive. Spans from different patterns may overlap, but
    tagger spans never overlap pattern spans. A null or empty text has no spans.
    """
    tagger = tagger or default_tagger()

    def combine_spans(
        _: str, pattern_spans: list[Span], tagger_spans: list[Span]
    ) -> list[tuple]:
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in tagger_spans
        ]
        return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))

    return_type = (
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    return text_udf(
        _make_span_udf(tagger, combine_spans, [], pa.list_(_SPAN_TYPE)), return_type
    )(text)


def redact(text: Column | str, tagger: SpanTagger | None = None) -> Column:
    """Replace each :func:`find_spans` span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's placeholder. Null texts and texts without spans are unchanged.
    """
    tagger = tagger or default_tagger()

    def mask_spans(
        text: str, pattern_spans: list[Span], tagger_spans: list[Span]
    ) -> str | None:
        parts, cursor = [], 0
        for span in sorted(pattern_spans + tagger_spans, key=lambda span: span.start):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    return F.coalesce(
        text_udf(_make_span_udf(tagger, mask_spans, None, pa.string()), "string")(text),
        text,
    )


def _make_span_udf(
    tagger: SpanTagger, handler: Callable, default, return_type: pa.DataType
) -> Callable:
    """Build a batch function that calls ``handler(text, pattern_spans, tagger_spans)`` on texts that may contain PII.

    Tagger spans that overlap a pattern span are dropped. All other texts yield ``default``.
    """

    def process_text(text: str, tagged: list[Span]):
        matched = sorted(find_pattern_spans(text), key=lambda span: span.start)
        starts = [span.start for span in matched]
        max_ends = [0, *accumulate((span.end for span in matched), max)]
        return handler(
            text,
            matched,
            [
                span
                for span in tagged
                if max_ends[bisect_left(starts, span.end)] <= span.start
            ],
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        tagged = tag_texts(texts, tagger)
        may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        values = (
            (
                process_text(text.as_py(), tagged[index])
                if may_match[index] or index in tagged
                else default
            )
            for index, text in enumerate(texts)
        )
        return pa.array(values, return_type)

    return process_batch
