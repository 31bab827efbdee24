from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skilltide.llm import attention, language_model, queries
from skilltide.llm.language_model import fit_language_model, score_texts
from skilltide.llm.texts import ShortWordIndex, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_text,
    tokenize_words,
)


@pytest.fixture
def network():
    initial_network = attention.init_network(9, np.full(5, 0.2), width=4)
    return initial_network.shaped(
        np.random.default_rng(1).normal(0, 0.7, len(initial_network.flat()))
    )


def reference_log_likelihood(network, inputs, targets) -> float:
    """Compute the log-likelihood one token at a time, using the context in each token's window."""
    padded = [attention.BEGIN] * (attention.OVERLAP + 1) + list(inputs)
    total = 0.0
    for position, target in enumerate(targets):
        keys = network.embeddings[
            padded[
                position
                - position % attention.STRIDE : position
                + attention.OVERLAP
                + 1
            ]
        ]
        weights = np.exp(
            keys @ (keys[-1] @ network.query) + network.distance_bias[: len(keys)][::-1]
        )
        context = weights @ keys / weights.sum()
        hidden, (group, member) = np.r_[keys[-1], context, 1], divmod(
            target, len(network.to_group)
        )
        for logits, label in (
            (network.to_group @ hidden, group),
            (network.to_member[group] @ hidden, member),
        ):
            total += logits[label] - np.log(np.exp(logits).sum())
    return total


def test_windows_score_each_token_once_with_causal_context(network):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 1, 24, 25, 3_000, 7])
    inputs = rng.integers(1, 9, offsets[-1])
    targets = rng.integers(0, 5, offsets[-1])
    input_windows, target_windows, window_offsets = attention.windows(
        inputs, targets, offsets
    )
    assert (
        target_windows[target_windows != attention.NO_TARGET].tolist()
        == targets.tolist()
    )
    actual = np.add.reduceat(
        attention.log_likelihoods(network, input_windows, target_windows),
        window_offsets[:-1],
    )
    expected = [
        reference_log_likelihood(network, inputs[start:end], targets[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == pytest.approx(expected)


def test_scores_stay_finite_with_extreme_weights(network):
    inputs, targets, _ = attention.windows(
        np.arange(60) % 8 + 1, np.arange(60) % 5, np.array([0, 60])
    )
    scaled_network = network._replace(embeddings=network.embeddings * 50)
    scaled_network = scaled_network.shaped(scaled_network.flat().astype(np.float32))
    assert np.isfinite(attention.log_likelihoods(scaled_network, inputs, targets)).all()


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(0)
    inputs, targets, _ = attention.windows(
        rng.integers(1, 9, 60), rng.integers(0, 5, 60), np.array([0, 50, 60])
    )

    def loss(params):
        return -attention.log_likelihoods(network.shaped(params), inputs, targets).sum()

    perturbations = np.eye(len(network.flat())) * 1e-6
    numerical_grad = [
        (loss(network.flat() + delta) - loss(network.flat() - delta)) / 2e-6
        for delta in perturbations
    ]
    assert attention.gradient(network, inputs, targets).flat() == pytest.approx(
        numerical_grad, abs=1e-5
    )


def test_training_gradient_approximates_exact_gradient_across_batches(network):
    rng = np.random.default_rng(0)
    float32_network = network.shaped(network.flat().astype(np.float32))
    training_pass = attention._TrainingPass(float32_network)
    for size in (600, 5_000, 30):
        inputs, targets, _ = attention.windows(
            rng.integers(1, 9, size), rng.integers(0, 5, size), np.array([0, 7, size])
        )
        training_pass.forward(inputs, targets)
        exact_grad = attention.gradient(network, inputs, targets).flat()
        assert np.linalg.norm(
            training_pass.gradient().flat() - exact_grad
        ) < 0.03 * np.linalg.norm(exact_grad)


def test_block_size_does_not_affect_scores_or_gradient(network, monkeypatch):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 5, 700, 1_000])
    inputs, targets, _ = attention.windows(
        rng.integers(1, 9, 1_000), rng.integers(0, 5, 1_000), offsets
    )
    scores = attention.log_likelihoods(network, inputs, targets)
    grad = attention.gradient(network, inputs, targets).flat()
    monkeypatch.setattr(attention, "BLOCK_WINDOWS", 5)
    assert attention.log_likelihoods(network, inputs, targets) == pytest.approx(
        scores, rel=1e-12
    )
    assert attention.gradient(network, inputs, targets).flat() == pytest.approx(
        grad, rel=1e-9
    )


def test_training_stays_finite_with_extreme_weights(network):
    inputs, targets, _ = attention.windows(
        np.arange(600) % 8 + 1, np.arange(600) % 5, np.array([0, 600])
    )
    trainer = attention.Trainer(
        network._replace(embeddings=network.embeddings * 50), 0.02
    )
    trainer.learn(inputs, targets)
    assert np.isfinite(trainer.values).all()


def test_short_word_index_finds_most_words_without_false_matches():
    # Synthetic words that differ only by a null byte, or near the 8-byte and 16-byte boundaries.
    similar_words = [
        stem + suffix
        for stem in ("a", "é" * 4, "b" * 15, "b" * 16)
        for suffix in ("", "\0", "!", "\0\0")
    ]
    indexed_words = [*similar_words[::2], *(f"w{n}" for n in range(3_000))]
    lookup_words = [
        *similar_words,
        *indexed_words,
        *(f"v{n}" for n in range(3_000)),
        "\0",
        "b" * 40,
    ]
    indices = ShortWordIndex(pa.array(indexed_words)).places(
        split_words(pa.array([" ".join(lookup_words)]))
    )
    matches = {
        word: indexed_words[index]
        for word, index in zip(lookup_words, indices)
        if index >= 0
    }
    assert all(word == matched_word for word, matched_word in matches.items())
    assert len(matches) > 0.85 * len(indexed_words)


def test_encode_batch_reuses_cached_common_words_and_matches_direct_tokenization(
    monkeypatch,
):
    tokenizer = language_model.SubwordTokenizer(
        [*(bytes([byte]) for byte in range(256)), b" w", b" w1", b"on", b"one"]
    )
    model = language_model._init_subword_model(
        tokenizer, np.arange(tokenizer.end + 1.0)
    )
    # Synthetic word list, including one word that is too long for the fast-path lookup.
    common_words = ["one", "long" * 9, *(f"w{n}" for n in range(500))]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ".join(common_words),
        "",
        "ONE rare w7 rare " + "x" * 200,
    ] * 500
    word_cache = language_model._CommonWords(
        pa.array(common_words), np.full(len(common_words), 3), model
    )
    tokenized_words = []
    original_of_words = tokenizer.of_words
    monkeypatch.setattr(
        tokenizer,
        "of_words",
        lambda words: tokenized_words.extend(words.to_pylist())
        or original_of_words(words),
    )

    actual = language_model._encode_batch(
        pa.array(texts), model, word_cache
    ).to_pylist()
    uncached_words = {
        word for text in texts for word in tokenize_words(ascii_lower(text))
    } - {*common_words}
    assert sorted(tokenized_words) == sorted(uncached_words)
    for text, row in zip(texts, actual, strict=True):
        words = tokenize_words(ascii_lower(text))
        ids = [*original_of_words(pa.array(words, pa.string()))[0], tokenizer.end]
        rare_words = [word for word in words if word in uncached_words]
        assert (row["inputs"], row["rare"]) == (model.inputs[ids].tobytes(), rare_words)
        assert (row["n_words"], row["n_common"]) == (
            len(words),
            len(words) - len(rare_words),
        )
        assert row["log_shares"] == pytest.approx(model.log_shares[ids].sum())
        assert row["log_counts"] == pytest.approx(row["n_common"] * math.log10(3.5))


@pytest.mark.parametrize(
    ("n_common", "expected"),
    [(1, "d"), (2, "db"), (3, "dbc"), (4, "dbca"), (9, "dbcae")],
)
def test_common_words_are_ranked_by_frequency_then_alphabetically(
    spark, monkeypatch, n_common, expected
):
    monkeypatch.setattr(language_model, "N_COMMON_WORDS", n_common)
    fitted_counts = language_model._fit_counts(
        documents(spark, [(0, "e d c b a"), (1, "d c b d")]), None
    )
    assert language_model._collect_common_words(
        fitted_counts
    ).words.to_pylist() == list(expected)


def test_attention_learns_dependencies_beyond_previous_token():
    rng, n_texts = np.random.default_rng(0), 20_000
    # Each text repeats one of four symbols, alternating with a fixed filler token.
    tokens = np.full((n_texts, 24), 4)
    tokens[:, ::2] = rng.integers(0, 4, (n_texts, 1))
    inputs, targets, _ = attention.windows(
        tokens.ravel() + 1, tokens.ravel(), np.arange(n_texts + 1) * 24
    )
    trainer = attention.Trainer(attention.init_network(6, np.full(5, 0.2)), 0.02)
    trainer.learn(inputs[100:], targets[100:])
    assert attention.log_likelihoods(
        trainer.network, inputs[:100], targets[:100]
    ).mean() > -2 * math.log(4)


def test_base_scores_match_brute_force_for_common_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "N_COMMON_WORDS", 20)
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 20_000, 300), "One ONE one"]),
        (7, "One ONE one"),
    ]
    rows = [
        *train_rows,
        (None, "unseen Words and one"),
        (8, generate_text(1, 200, 600)),
    ]
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*tokenize_words(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    fitted = fit_language_model(documents(spark, train_rows))
    assert (fitted.n_tokens, fitted.n_distinct) == (counts.total(), len(counts))

    actual = score_texts(documents(spark, rows), fitted).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        tokens = [*tokenize_words(ascii_lower(dict(rows)[row.doc_id])), None]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row.score < 0


def test_model_is_normalized_and_scores_held_out_text_above_shuffled_text(spark):
    def generate_document(seed):
        return " ".join(
            random.Random(seed).choices(
                ["the cat sat down", "a dog ran off", "one bird flew up"], k=100
            )
        )

    fitted = fit_language_model(
        documents(spark, [(seed, generate_document(seed)) for seed in range(1_500)])
    )
    assert np.bincount(
        fitted.model.classes, np.exp(fitted.model.log_shares)
    ) == pytest.approx(1)
    shuffled = " ".join(random.Random(0).sample(generate_document(-9_999).split(), 400))
    scores = dict(
        score_texts(
            documents(spark, [(0, generate_document(-9_999)), (1, shuffled)]), fitted
        )
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > scores[1] / 3


def test_empty_input_produces_uniform_model(spark):
    fitted = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), fitted).collect() == []
    (row,) = score_texts(documents(spark, [(1, "some words")]), fitted).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.score == pytest.approx(
        -row.n_ids * math.log10(len(fitted.model.classes)), rel=1e-5
    )


def test_query_fits_on_training_folds_and_scores_all_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: [*tokenize_words(ascii_lower(row.text)), None] for row in docs
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in tokens_by_doc
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out[doc_id]
        for token in tokens
    )
    n_tokens = counts.total()
    actual = queries.language_model_scores(spark, sample_dir).collect()
    smoothed_total = n_tokens + 0.5 * (len(counts) + 1)
    assert sorted(row.doc_id for row in actual) == sorted(tokens_by_doc)
    for row in actual:
        tokens = tokens_by_doc[row.doc_id]
        assert row[1:5] == (
            is_held_out[row.doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
    held_out = [row for row in actual if row.held_out]
    assert (
        -2.07
        < sum(row.score for row in held_out) / sum(row.n_ids for row in held_out)
        < 0
    )
