"""A semi-Markov conditional random field (CRF) for tagging PII.

The model splits a token sequence into segments and labels each one. Segments are scored on span-level
features: shape, digit count, Luhn validity and surrounding words (see
:mod:`skilltide.llm.pii_segments`). An entity has at most ``MAX_TOKENS`` tokens, so dynamic programming
decodes boundaries and labels jointly in linear time. Segments are scored one block of tokens at a time
and pruned if they cannot be on the best path, so memory use does not grow with text length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skilltide.llm.pii_examples import Example
from skilltide.llm.pii_patterns import PII_KINDS, Span
from skilltide.llm.pii_segments import (
    PREFIX_TOKENS,
    MAX_TOKENS,
    Token,
    anchored_tokens,
    build_candidate_segments,
    iter_tokens,
)

BLOCK_TOKENS = 4096
# Label 0 ("outside") marks a single non-entity token and scores 0. The other labels map to PII_KINDS.
_N_LABELS = 1 + len(PII_KINDS)


class SpanTagger(NamedTuple):
    """CRF parameters: sorted feature hashes, weights by feature and label, and label transition weights."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return scores indexed by segment and label. Features not seen in training contribute zero."""
        indices = np.searchsorted(self.features, features).clip(
            max=len(self.features) - 1
        )
        return np.einsum(
            "sf,sfl->sl", self.features[indices] == features, self.weights[indices]
        )


class _Path(NamedTuple):
    """The best segmentation up to the end of an entity, stored as a linked list of backpointers."""

    score: float
    label: int
    entity: tuple[int, Span] | None
    earlier: _Path | None


def tag_texts(texts: pa.Array, tagger: SpanTagger) -> dict[int, list[Span]]:
    """Return the ordered entity spans from the best segmentation of each full text, keyed by text index.

    Ties go to the segmentation whose last entity ends first, then to the longer entity.
    """
    spans_by_text = defaultdict(list)
    for text_idx, span in _viterbi_decode(
        _iter_candidate_entities(anchored_tokens(texts), tagger),
        tagger.transitions.tolist(),
    ):
        spans_by_text[text_idx].append(span)
    return spans_by_text


def tag(text: str, tagger: SpanTagger) -> list[Span]:
    return tag_texts(pa.array([text], pa.string()), tagger)[0]


def _iter_candidate_entities(
    tokens: Iterator[Token], tagger: SpanTagger
) -> Iterator[tuple[int, int, int, float, tuple[int, Span]]]:
    """Yield ``(start, end, label, score, entity)`` tuples ordered by start token.

    A segment is pruned if labelling its tokens as outside scores higher regardless of the adjacent labels.
    """
    transitions = tagger.transitions
    max_transition_gain = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[0]
    ).max(axis=1)
    block, offset, n_processed = [], 0, 0
    while n_processed < len(
        block := block + (new_tokens := list(islice(tokens, BLOCK_TOKENS)))
    ):
        # Defer the trailing tokens, since their segments may extend into the next block.
        n_ready = (
            len(block)
            if len(new_tokens) < BLOCK_TOKENS
            else max(len(block) - MAX_TOKENS, n_processed)
        )
        starts, ends, features = build_candidate_segments(block, n_processed, n_ready)
        scores = tagger.scores(features)
        for segment_idx, kind_idx in np.argwhere(
            (scores + max_transition_gain)[:, 1:] >= 0
        ).tolist():
            start = int(starts[segment_idx])
            end = int(ends[segment_idx])
            entity = block[start].owner, Span(
                PII_KINDS[kind_idx], block[start].start, block[end - 1].end
            )
            yield offset + start, offset + end, kind_idx + 1, float(
                scores[segment_idx, kind_idx + 1]
            ), entity
        n_dropped = max(n_ready - PREFIX_TOKENS, 0)
        block = block[n_dropped:]
        offset = offset + n_dropped
        n_processed = n_ready - n_dropped


def _viterbi_decode(
    candidates: Iterable[tuple], transitions: list[list[float]]
) -> list[tuple[int, Span]]:
    """Run Viterbi over entities only. A run of outside tokens scores only its entry and exit transitions."""
    outside_path, paths_by_end = _Path(0.0, 0, None, None), defaultdict(list)

    def find_best_predecessor(paths: list[_Path], label: int) -> tuple[float, _Path]:
        return max(
            ((path.score + transitions[path.label][label], path) for path in paths),
            key=lambda pair: pair[0],
        )

    def advance_outside_path(position: float) -> _Path:
        ended_paths = [
            path
            for end in sorted(paths_by_end)
            if end < position
            for path in paths_by_end.pop(end)
        ]
        score, path = find_best_predecessor([outside_path, *ended_paths], 0)
        return path._replace(score=score, label=0)

    for start, end, label, segment_score, entity in candidates:
        outside_path = advance_outside_path(start)
        score, predecessor = find_best_predecessor(
            [outside_path, *paths_by_end.get(start, ())], label
        )
        paths_by_end[end].append(
            _Path(score + segment_score, label, entity, predecessor)
        )
    path, entities = advance_outside_path(np.inf), []
    while path.entity:
        entities.append(path.entity)
        path = path.earlier
    return entities[::-1]


def fit_tagger(
    examples: Sequence[Example],
    epochs: int = 6,
    batch_size: int = 100,
    l2: float = 0.02,
) -> SpanTagger:
    """Train a tagger in memory on short labelled texts by maximising conditional likelihood with AdaGrad.

    Examples containing a span that is not a candidate segment are skipped.
    """
    features, lattices = _build_lattices(examples)
    lattices.sort(key=lambda lattice: len(lattice[2]))
    batches = [
        _collate_lattices(lattices[start : start + batch_size])
        for start in range(0, len(lattices), batch_size)
    ]
    parameters = np.zeros((len(features), _N_LABELS)), np.zeros((_N_LABELS, _N_LABELS))
    squared_grad_sums = [np.full_like(param, 1e-2) for param in parameters]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_idx in rng.permutation(len(batches)):
            for param, squared_grad_sum, gradient in zip(
                parameters,
                squared_grad_sums,
                _compute_gradients(batches[batch_idx], *parameters),
            ):
                gradient += l2 / len(batches) * param
                squared_grad_sum += gradient**2
                param -= gradient / np.sqrt(squared_grad_sum)
    return SpanTagger(features, *parameters)


def _build_lattices(
    examples: Sequence[Example],
) -> tuple[np.ndarray, list[tuple[list, np.ndarray, list]]]:
    """Return the distinct feature hashes and one lattice per usable example.

    A lattice holds the ``(start, end, gold label)`` segments, their feature ids and the gold label sequence.
    """
    tokens_by_text = [list(iter_tokens(text)) for text, _ in examples]
    tokens = [token for text_tokens in tokens_by_text for token in text_tokens]
    starts, ends, features = build_candidate_segments(tokens, 0, len(tokens))
    features, feature_ids = np.unique(features, return_inverse=True)
    lattices, offset = [], 0
    for text_tokens, (_, spans) in zip(tokens_by_text, examples):
        segment_slice = slice(
            *np.searchsorted(starts, [offset, offset + len(text_tokens)])
        )
        gold_spans = {
            (span.start, span.end): 1 + PII_KINDS.index(span.kind) for span in spans
        }
        segments, labels = [], [0] * len(text_tokens)
        for start, end in zip(
            (starts[segment_slice] - offset).tolist(),
            (ends[segment_slice] - offset).tolist(),
        ):
            segments.append(
                (
                    start,
                    end,
                    label := gold_spans.pop(
                        (text_tokens[start].start, text_tokens[end - 1].end), 0
                    ),
                )
            )
            if label:
                labels[start:end] = [label] + [None] * (end - start - 1)
        if segments and not gold_spans:
            lattices.append((segments, feature_ids[segment_slice], labels))
        offset += len(text_tokens)
    return features, lattices


def _collate_lattices(lattices: list) -> tuple:
    """Collate lattices into batch arrays, padding each to a common length with at least one outside token."""
    length = max(len(labels) for _, _, labels in lattices) + 1
    segments = np.array(
        [
            (row, *segment)
            for row, lattice in enumerate(lattices)
            for segment in lattice[0]
        ]
    )
    gold_transitions = np.zeros((_N_LABELS, _N_LABELS))
    for _, _, labels in lattices:
        path = [
            0,
            *(label for label in labels if label is not None),
            *[0] * (length - len(labels)),
        ]
        np.add.at(gold_transitions, (path[:-1], path[1:]), 1)
    feature_ids = np.concatenate([lattice[1] for lattice in lattices])
    return len(lattices), length, segments, feature_ids, gold_transitions


def _compute_gradients(
    batch: tuple, weights: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed feature and transition counts with the forward-backward algorithm."""
    n_rows, length, segments, feature_ids, gold_transitions = batch
    row, start, end, label = segments.T
    potential = np.zeros((length, MAX_TOKENS, n_rows, _N_LABELS))
    potential[start, end - start - 1, row, 1:] = np.exp(
        weights[feature_ids].sum(axis=1)[:, 1:]
    )
    potential[:, 0, :, 0] = 1
    exp_transitions = np.exp(transitions)

    # alpha[t] sums over segmentations of the first t tokens, by last label; beta[t] covers the remaining tokens.
    alpha, beta = np.zeros((2, length + MAX_TOKENS, n_rows, _N_LABELS))
    alpha[0, :, 0], beta[length] = 1, 1
    for t in range(length):
        alpha[t + 1 : t + 1 + MAX_TOKENS] += alpha[t] @ exp_transitions * potential[t]
    beta_start = np.zeros((length, n_rows, _N_LABELS))
    for t in reversed(range(length)):
        beta_start[t] = (potential[t] * beta[t + 1 : t + 1 + MAX_TOKENS]).sum(axis=0)
        beta[t] = beta_start[t] @ exp_transitions.T
    alpha /= beta[0, :, :1]

    error = (
        alpha[start, row]
        @ exp_transitions
        * potential[start, end - start - 1, row]
        * beta[end, row]
    )
    error[np.flatnonzero(label), label[label > 0]] -= 1
    error[:, 0] = 0
    feature_grads = [
        np.bincount(
            feature_ids.ravel(),
            np.repeat(label_error, feature_ids.shape[1]),
            len(weights),
        )
        for label_error in error.T
    ]
    transition_grads = (
        np.einsum("tri,trj->ij", alpha[:length], beta_start) * exp_transitions
        - gold_transitions
    )
    transition_grads[0, 0] = 0
    return np.stack(feature_grads, axis=1), transition_grads
