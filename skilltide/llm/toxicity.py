"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document labels.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores.
Training that score on document labels attributes toxicity to individual sentences, which can then
be flagged.

Spark computes each word's document frequency per class and selects all discriminative words as cues.
A sentence's log-odds are a fixed bias plus the weights of its distinct cues. A sentence without
a cue scores 0, so the score of a clean text does not grow with its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.steps import stored
from skilltide.llm.texts import (
    clean_text,
    to_list_array,
    offsets_to_parent_indices,
    iter_text_slices,
    split_words,
    text_udf,
    to_utf8_buffers,
)

THRESHOLD = 0.5
SENTENCE_BIAS = -7.0
SENTENCE_TERMINATORS = b".!?\n"
# Fraction of sentences dropped at each training step, so a rare cue cannot rely on a co-occurring common cue.
DROPOUT = 0.3

_SCORE_SCHEMA = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"
# UTF-8 lead bytes and sequence lengths of the non-ASCII ranges that are mostly punctuation, symbols or emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}


class ToxicityModel(NamedTuple):
    """A fitted noisy-OR model. ``leak`` is the probability that a document with no toxic sentence is labelled toxic."""

    cues: pa.Array
    weights: np.ndarray
    leak: float


class _Sentences(NamedTuple):
    """The lowercased words of a batch of texts, with each word's text index, sentence id and byte offsets."""

    words: pa.Array
    text: np.ndarray
    sentence: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_labelled_bytes: int = 512 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the texts of at most ``max_labelled`` labelled ids, sampled by id hash.

    The sample is repeatedly halved by hash until its texts fit in ``max_labelled_bytes``. These two limits
    bound the broadcast labels, the cues, and the distinct cue sets per text that are collected to the driver.
    Null labels and ids are ignored, an id with conflicting labels counts as toxic, and identical texts are
    deduplicated. If no word is discriminative, as with empty input, every text gets the same score.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("doc_id"), (F.col(label_col).cast("int") > 0).alias("toxic")
    ).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    texts = docs.select(
        F.col(id_col).alias("doc_id"), clean_text(text_col).alias("text")
    )
    labelled = texts.join(F.broadcast(sample.limit(max_labelled)), "doc_id")
    examples = stored(
        labelled.groupBy("text").agg(F.avg(F.col("toxic").cast("int")).alias("toxic"))
    )
    examples = examples.select("text", (F.col("toxic") >= 0.5).alias("toxic"))

    for seed in count():
        if (
            examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) <= max_labelled_bytes:
            break
        examples = examples.filter(F.xxhash64("text", F.lit(seed)) < 0)

    cues = _select_cue_words(examples)
    cue_sets = F.explode_outer(
        text_udf(lambda batch: _extract_cue_sets(batch, cues), "array<array<int>>")(
            "text"
        )
    )
    bags = examples.select(
        F.xxhash64("text").alias("bag"), "toxic", cue_sets.alias("cues")
    )
    weights, leak = _fit_noisy_or(
        bags.groupBy(*bags.columns).count().orderBy("bag", "cues").toArrow(), len(cues)
    )
    selected_indices = np.flatnonzero(weights > 1.0)
    return ToxicityModel(cues.take(selected_indices), weights[selected_indices], leak)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of the document ``score`` and the toxic ``sentences``, as code-point ranges with scores.

    A null or empty text has no sentences and scores the model's leak, which is below the threshold.
    Rows are scored independently, so duplicates get the same score and other columns have no effect.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        tokens = _split_sentences(texts)
        sentence_ids, text_indices, cue_indices, cue_offsets = (
            _find_sentences_with_cues(tokens, model.cues)
        )
        logits = SENTENCE_BIAS + np.bincount(
            offsets_to_parent_indices(cue_offsets),
            model.weights[cue_indices],
            len(sentence_ids),
        )
        log_prob_clean = np.log1p(-model.leak) - np.bincount(
            text_indices, np.logaddexp(0, logits), len(texts)
        )

        sentence_scores = -np.expm1(-np.logaddexp(0, logits))
        is_toxic = sentence_scores >= THRESHOLD
        data, offsets = to_utf8_buffers(texts)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            text_starts = offsets[text_indices[is_toxic]]
            n_skipped = np.searchsorted(
                continuation_offsets, byte_offsets
            ) - np.searchsorted(continuation_offsets, text_starts)
            return (byte_offsets - text_starts - n_skipped).astype(np.int32)

        start = to_code_point_offsets(
            tokens.starts[np.searchsorted(tokens.sentence, sentence_ids[is_toxic])]
        )
        end = to_code_point_offsets(
            tokens.ends[
                np.searchsorted(tokens.sentence, sentence_ids[is_toxic], "right") - 1
            ]
        )
        spans = pa.StructArray.from_arrays(
            [start, end, sentence_scores[is_toxic]], ["start", "end", "score"]
        )
        spans_per_text = to_list_array(
            spans, np.searchsorted(text_indices[is_toxic], np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays(
            [pa.array(-np.expm1(log_prob_clean)), spans_per_text],
            ["score", "sentences"],
        )

    return text_udf(score_texts, _SCORE_SCHEMA)(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose text scores below the threshold, unchanged. Null texts and duplicate rows are kept."""
    return docs.filter(toxicity(text_col, model)["score"] < THRESHOLD)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    mask = (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        mask[
            (np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)).ravel()
        ] = False
    return mask


def _split_sentences(texts: pa.Array) -> _Sentences:
    words = split_words(texts, letters=_is_word_byte)
    text_indices = offsets_to_parent_indices(words.bounds)
    terminator_offsets = np.flatnonzero(
        np.logical_or.reduce([words.data == byte for byte in SENTENCE_TERMINATORS])
    )
    terminators_before = np.cumsum(
        np.bincount(
            np.searchsorted(words.starts, terminator_offsets),
            minlength=len(text_indices) + 1,
        )
    )[:-1]
    return _Sentences(
        pc.utf8_lower(words.array()),
        text_indices,
        terminators_before + text_indices,
        words.starts,
        words.ends,
    )


def _find_sentences_with_cues(
    tokens: _Sentences, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, text indices, flattened distinct cue indices and cue list offsets of sentences with a cue."""
    cue_indices = pc.index_in(tokens.words, cues).fill_null(-1).to_numpy()
    pairs = np.unique(
        tokens.sentence[cue_indices >= 0] << 32 | cue_indices[cue_indices >= 0]
    )
    sentence_ids, first_indices = np.unique(pairs >> 32, return_index=True)
    text_indices = tokens.text[np.searchsorted(tokens.sentence, sentence_ids)]
    return (
        sentence_ids,
        text_indices,
        pairs.astype(np.int32),
        np.append(first_indices, len(pairs)),
    )


def _extract_cue_sets(texts: pa.Array, cues: pa.Array) -> pa.Array:
    _, text_indices, cue_indices, cue_offsets = _find_sentences_with_cues(
        _split_sentences(texts), cues
    )
    return to_list_array(
        to_list_array(cue_indices, cue_offsets),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], 8 << 20):
            tokens, is_toxic = _split_sentences(batch["text"][row_slice]), batch[
                "toxic"
            ][row_slice].to_numpy(zero_copy_only=False)
            words = pc.dictionary_encode(tokens.words)
            vocab_size = len(words.dictionary)
            pairs = np.sort(tokens.text * vocab_size + words.indices.to_numpy())
            text_indices, word_indices = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], max(vocab_size, 1)
            )
            counts = [
                np.bincount(
                    word_indices[is_toxic[text_indices] == label], minlength=vocab_size
                )
                for label in (True, False)
            ]
            yield pa.record_batch(
                [words.dictionary, *counts], ["word", "in_toxic", "in_clean"]
            )


def _select_cue_words(examples: DataFrame) -> pa.Array:
    """Select words at least 3x as likely in toxic documents, with a significance cutoff allowing for multiple testing."""
    n_toxic, n_total = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if n_toxic in (0, n_total):
        return pa.array([], pa.string())
    counts = examples.mapInArrow(
        _count_document_frequencies, "word string, in_toxic long, in_clean long"
    )
    counts = counts.groupBy("word").agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")
    )
    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    base_rate = n_toxic / n_total
    log_likelihood_ratio = toxic_count * F.log(
        toxic_count / (toxic_count + clean_count) / base_rate
    ) + F.coalesce(
        clean_count
        * F.log(clean_count / (toxic_count + clean_count) / (1 - base_rate)),
        F.lit(0.0),
    )
    cues = counts.filter(
        (toxic_count * (1 - base_rate) >= 3 * clean_count * base_rate)
        & (log_likelihood_ratio >= math.log(n_total) + 2)
    )
    return cues.select("word").toArrow()["word"].combine_chunks().sort()


def _fit_noisy_or(
    bags: pa.Table, n_cues: int, l2_penalty: float = 0.002, n_steps: int = 400
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and the leak probability by maximising the label likelihood with Adam.

    ``bags`` holds sentence counts per text and cue set.
    L2 regularisation spreads the weight across co-occurring cues, so none is dropped in favour of another.
    """
    _, first_indices, bag_indices = np.unique(
        bags["bag"].to_numpy(), return_index=True, return_inverse=True
    )
    is_toxic = bags["toxic"].to_numpy()[first_indices]
    counts = bags["count"].to_numpy()
    cue_sets = bags["cues"].combine_chunks()
    set_indices = pc.list_parent_indices(cue_sets).to_numpy()
    cue_indices = cue_sets.flatten().to_numpy()

    # The last parameter is the leak's log-odds, which acts as an extra sentence in every document.
    parameters = np.append(np.full(n_cues, 3.0), -3.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    rng = np.random.default_rng(0)
    for step in range(1, n_steps + 1):
        masked_counts = counts * (rng.random(len(counts)) >= DROPOUT)
        hazard = np.logaddexp(
            0,
            SENTENCE_BIAS
            + np.bincount(set_indices, parameters[cue_indices], len(bag_indices)),
        )
        leak_hazard = np.logaddexp(0, parameters[-1])
        total_hazard = leak_hazard + np.bincount(
            bag_indices, masked_counts * hazard, len(is_toxic)
        )
        hazard_grad = np.where(
            is_toxic, -1 / np.expm1(np.minimum(total_hazard, 50)), 1.0
        )
        cue_grad = np.bincount(
            cue_indices,
            (hazard_grad[bag_indices] * masked_counts * -np.expm1(-hazard))[
                set_indices
            ],
            n_cues,
        )
        gradient = np.append(
            cue_grad + l2_penalty * parameters[:-1],
            hazard_grad.sum() * -np.expm1(-leak_hazard),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = 0.2 * (1 - step / (n_steps + 1))
        parameters -= (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters[:-1], parameters[-1] = np.maximum(parameters[:-1], 0), np.clip(
            parameters[-1], -12, -1
        )
    return parameters[:-1], float(1 / (1 + np.exp(-parameters[-1])))
