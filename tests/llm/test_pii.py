"""All addresses, numbers and keys in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skilltide.llm import pii, pii_tagger, queries
from skilltide.llm.pii_examples import generate_synthetic_examples
from skilltide.llm.pii_patterns import PII_KINDS, find_pattern_spans
from skilltide.llm.pii_segments import build_candidate_segments, iter_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "4111 1111",
    "11111111",
    "4111111111111111",
    "1.2.",
    "255.",
    "256",
    "007",
    "+1",
    "+",
    "a@b.c",
    "@",
    "x.",
    "é",
]
FRAGMENTS += [" ", "-", ".", "(", ")", "5", "555-", "\n", "_"]


def is_valid_match(kind: str, text: str) -> bool:
    digits = [int(character) for character in text if character in "0123456789"]
    if kind == "card":
        luhn_terms = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        ]
        return (
            16 <= len(digits) <= 19
            and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
        )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_tagger_has_high_precision_and_recall_on_held_out_spans():
    examples = generate_synthetic_examples(600, seed=1)
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    actual = {
        (n, span)
        for n, (text, _) in enumerate(examples)
        for span in pii_tagger.tag(text, pii.default_tagger())
    }
    assert len(expected & actual) > 0.95 * max(len(expected), len(actual))


def test_training_converges_to_gold_segmentation_with_near_zero_gradients():
    examples = generate_synthetic_examples(8, seed=2)
    tagger = pii_tagger.fit_tagger(examples, epochs=150, l2=0.0)
    assert [pii_tagger.tag(text, tagger) for text, _ in examples] == [
        spans for _, spans in examples
    ]
    batch = pii_tagger._collate_lattices(pii_tagger._build_lattices(examples)[1])
    assert all(
        np.abs(grad).max() < 0.05
        for grad in pii_tagger._compute_gradients(
            batch, tagger.weights, tagger.transitions
        )
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 mail jo.b@mail.example.org, or 10.0.0.1.", "😀 mail <EMAIL>, or <IP>."),
        ("write to jane at example dot com today", "write to <EMAIL> today"),
        ("or call (212) 555-0147 after six", "or call <PHONE> after six"),
        ("both 4111111111111111 5500005555555559 work", "both <CARD> <CARD> work"),
        (
            'set token = "0f3a9c1e5b7d2f4a6c8e0b1d3f5a7c9e1b3d5f7a" first',
            'set token = "<SECRET>" first',
        ),
        ("x 4111111111111111@example.com y", "x <EMAIL> y"),
        ("order 4111111111111112 left", "order 4111111111111112 left"),
        ("in 1999, at 10:30, version 4.0", "in 1999, at 10:30, version 4.0"),
        ("see 300.1.2.3 now", "see 300.1.2.3 now"),
    ],
)
def test_redaction(spark, text, expected):
    assert (
        documents(spark, [(1, text)]).select(pii.redact("text")).first()[0] == expected
    )


def test_edge_case_texts_have_no_spans_and_long_texts_are_fully_scanned(spark):
    long_text = (
        f"{generate_text(0, 50_000)} {'7' * 20_000} {'a' * 50_000}@ é a@example.com"
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    result_df = documents(spark, [*rows, (None, long_text)]).select(
        "doc_id", pii.find_spans("text"), pii.redact("text")
    )
    expected_long_row = (
        None,
        [("email", len(long_text) - 13, len(long_text), True)],
        long_text[:-13] + "<EMAIL>",
    )
    actual = [
        (doc_id, list(map(tuple, spans)), text)
        for doc_id, spans, text in result_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        [*((doc_id, [], text) for doc_id, text in rows), expected_long_row]
    )
    assert documents(spark, []).select(pii.find_spans("text")).collect() == []


# Hand-written examples. Each entity is annotated inline as {kind text}.
ANNOTATED_EXAMPLES = [
    "Questions? Ask {email jane [at] mail [dot] example [dot] com}, who knows.",
    "Please reach {email J.Doe AT example DOT org} before Friday 13.",
    "Our desk is {phone (415) 555-0132}; the fax is {phone 415-555-0199}.",
    "The gateway answered from {ip 2001:db8::8a2e:370:7334} and then from {ip fe80::1}.",
    "Charged to {card 3782 8224 6310 005} on 2024-03-05.",
    f'export AUTH_TOKEN="{{secret {"Zx9" * 37}}}"',
    'token = "{secret QwErTyUiOpAsDfGhJkLzXcVbNmQwErT}"',
    '"client_secret": "{secret sk-test-0aB1cD2eF3gH4iJ5kL6m}",',
    "Authorization: Bearer {secret dGhpcyBpcyBtYWRlIHVwIGZvciBhIHRlc3Q}",
    "The clip runs from 12:30:45:10 to 12:31:02:00.",
    "Call getElementsByTagName2Something() or std::vector::push_back instead.",
    "Your key responsibilities include internationalization.",
    "She worked at the dot com firm from 1998-2001 for $85,000.00.",
    "See ISBN 978-0-306-40615-7, pages 112 113 114, and commit 9fceb02d0ae598e95dc970b74767f19372d61af8.",
]


@pytest.mark.parametrize("marked", ANNOTATED_EXAMPLES)
def test_tagger_matches_manual_annotations(marked):
    annotation_re = re.compile(r"\{(\w+) (.*?)\}")
    text = annotation_re.sub(r"\2", marked)
    assert [
        (kind, text[start:end])
        for kind, start, end in pii_tagger.tag(text, pii.default_tagger())
    ] == annotation_re.findall(marked)


def build_random_tagger(
    text: str, seed: int
) -> tuple[pii_tagger.SpanTagger, list, dict]:
    """Return a random-weight tagger, all tokens of ``text``, and ``(end, label, score)`` segments by start token."""
    tokens = list(iter_tokens(text))
    rng = np.random.default_rng(seed)
    starts, ends, features = build_candidate_segments(tokens, 0, len(tokens))
    unique_features = np.unique(features)
    transitions = rng.normal(0, 2, (6, 6)) * (np.arange(36) > 0).reshape(6, 6)
    tagger = pii_tagger.SpanTagger(
        unique_features, rng.normal(-0.2, 1, (len(unique_features), 6)), transitions
    )
    segments_by_start = {start: [(start + 1, 0, 0.0)] for start in range(len(tokens))}
    for start, end, scores in zip(starts, ends, tagger.scores(features)):
        segments_by_start[start] += [
            (end, label, scores[label]) for label in range(1, 6)
        ]
    return tagger, tokens, segments_by_start


@pytest.mark.parametrize("seed", range(8))
def test_segmentation_matches_exhaustive_search(seed):
    text = " ".join(
        random.Random(seed).sample(["12", "345", "a@b.c", "word", "(", "dot", "7"], 5)
    )
    tagger, tokens, segments_by_start = build_random_tagger(text, seed)

    def iter_segmentations(start: int, prev_label: int):
        if start == len(tokens):
            yield 0.0, []
        for end, label, score in segments_by_start.get(start, ()):
            spans = (
                [(PII_KINDS[label - 1], tokens[start].start, tokens[end - 1].end)]
                if label
                else []
            )
            for suffix_score, suffix_spans in iter_segmentations(end, label):
                yield tagger.transitions[
                    prev_label, label
                ] + score + suffix_score, spans + suffix_spans

    assert pii_tagger.tag(text, tagger) == max(iter_segmentations(0, 0))[1]


@pytest.mark.parametrize("block_tokens", [3, 30])
def test_block_size_and_anchor_pruning_do_not_affect_spans(monkeypatch, block_tokens):
    rng = random.Random(0)
    anchors = ["7", "(DOT)", "x" * 200, "é@", "dead::beef", "k" * 16]
    words = [
        rng.choice(
            anchors if rng.random() < 0.04 else ["wörd", "=", "😀", "\u00a0", "a,b"]
        )
        for _ in range(2_000)
    ]
    tagger, tokens, _ = build_random_tagger(text := " ".join(words), 0)
    with monkeypatch.context() as patch:
        patch.setattr(pii_tagger, "anchored_tokens", lambda _: iter(tokens))
        expected = pii_tagger.tag(text, tagger)
    monkeypatch.setattr(pii_tagger, "BLOCK_TOKENS", block_tokens)
    assert (
        pii_tagger.tag_texts(pa.array([text, "", text]), tagger)
        == {0: expected, 2: expected}
        and expected
    )


def test_segmentation_ties_prefer_earliest_end_then_longest_entity():
    tagger, tokens, _ = build_random_tagger("a 1 b", 0)
    bias_mask = tagger.features == build_candidate_segments(tokens, 0, 3)[2][0, 0]
    tied_tagger = tagger._replace(
        weights=np.outer(bias_mask, np.ones(6)), transitions=np.zeros((6, 6))
    )
    assert pii_tagger.tag("a 1 b", tied_tagger) == [("email", 0, 3)]


def test_tagging_large_numeric_text_uses_bounded_memory():
    rng = random.Random(0)
    tagger = pii.default_tagger()
    text = (
        " ".join(str(rng.randrange(10**6, 10**6 + 500)) for _ in range(130_000))
        + " or call (212) 555-0147"
    )
    tracemalloc.start()
    try:
        spans = pii_tagger.tag(text, tagger)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert spans[-1] == ("phone", len(text) - 14, len(text)) and peak_bytes < 64 << 20


def test_query_counts_and_digests_match_reference_regexes(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    pii_df = queries.personal_data(spark, sample_dir)
    rows = docs_df.join(pii_df, "doc_id", "full").collect()
    for row in rows:
        matches = [
            (kind, match)
            for kind in REFERENCE_PATTERNS
            for match in re.finditer(REFERENCE_PATTERNS[kind], row.text)
        ]
        base_spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ]
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        assert row.spans.count("secret") == len(
            re.findall(r'(?i)token = "[0-9a-f]{40}"', row.text)
        )
