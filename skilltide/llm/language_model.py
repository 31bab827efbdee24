"""Score texts with a causal self-attention model trained on the corpus, alongside a unigram baseline.

Texts are lowercased (A-Z only), split into words and terminated with an end-of-text token. Each word is
encoded as subword ids from a public vocabulary. A softmax over all 50,000 ids would dominate the cost, so
the model uses a class-factored softmax: the network predicts one of a few token classes, and an id's
probability within its class is its relative corpus frequency. The product is normalized over the vocabulary.

Each text is encoded once and its ids are materialized. Training runs for one epoch, split into a few
rounds. In each round every task trains the current network on its own partition, and the parameters are
averaged. Only the fixed-size network and the counts of the most frequent words are collected to the
driver; all other word counts stay in a table. The most frequent words are encoded once for all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm import attention
from skilltide.llm.bpe import default_vocabulary_path, load_vocabulary
from skilltide.llm.steps import stored
from skilltide.llm.texts import (
    ShortWordIndex,
    clean_text,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_text_slices,
    split_words,
    from_utf8_buffers,
    text_udf,
    to_utf8_buffers,
)

# The most frequent ids get dedicated embeddings; the rest share one embedding per class.
N_OWN_EMBEDDINGS, N_CLASSES = 512, 81
# (share of the training texts in sixteenths, learning rate) for each round.
TRAINING_ROUNDS = ((1, 0.02), (3, 0.01), (12, 0.004))
# Limits on the number and byte length of the words whose counts and ids are sent to every task.
N_COMMON_WORDS, COMMON_WORD_BYTES = 1 << 18, 48

# Within a slice of this size, each distinct word is counted once and, unless it is common, encoded once.
_SLICE_BYTES = 32 << 20
_ENCODED_TEXT_SCHEMA = "struct<n_words: long, n_common: long, log_counts: double, rare: array<string>, log_shares: double, inputs: binary>"


class SubwordTokenizer:
    """Encodes words with a byte-level vocabulary. ``end`` is the end-of-text id, one past the last vocabulary id."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens, self.end = tokens, len(tokens)

    @cached_property
    def _encoder(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        encoding = tiktoken.Encoding(
            "subwords", pat_str=" ?[^ ]{1,64}", mergeable_ranks=ranks, special_tokens={}
        )
        return encoding, np.array([len(token) for token in self.tokens])

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each of ``words`` with a leading space and return the token ids and per-word offsets."""
        encoding, token_lengths = self._encoder
        data, offsets = to_utf8_buffers(pc.binary_join_element_wise("", words, " "))
        ids = encoding.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        ).astype(np.int32)
        return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)


class SubwordModel(NamedTuple):
    """Tokenizer and network, with each token id's network input, class and within-class log probability."""

    subwords: SubwordTokenizer
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    network: attention.Network

    def spellings(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the serialized inputs and summed ``log_shares`` of each id sequence. Sequences must be non-empty."""
        inputs = from_utf8_buffers(
            self.inputs.take(ids).view(np.uint8), offsets * self.inputs.itemsize
        ).view(pa.binary())
        return inputs, np.add.reduceat(self.log_shares.take(ids), offsets[:-1])

    def windows(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build context windows from each text's serialized inputs. Target classes are derived from the inputs."""
        data, offsets = to_utf8_buffers(encoded)
        inputs = data.view(self.inputs.dtype)
        input_to_class = np.zeros(len(self.network.embeddings), np.int8)
        input_to_class[self.inputs] = self.classes
        return attention.windows(
            inputs, input_to_class.take(inputs), offsets // inputs.itemsize
        )


class _CommonWords:
    """The most frequent words in descending count order, encoded once for all tasks."""

    def __init__(
        self, words: pa.Array, counts: np.ndarray, model: SubwordModel
    ) -> None:
        self.words = words
        self.log_counts = np.log10(counts + 0.5)
        # Encode with a copy of the tokenizer so that its cached encoder is not serialized to the tasks.
        self.inputs, self.log_shares = model.spellings(
            *SubwordTokenizer(model.subwords.tokens).of_words(words)
        )

    @cached_property
    def lookup(self) -> ShortWordIndex:
        return ShortWordIndex(self.words)


class LanguageModel(NamedTuple):
    """The trained model, the ``(word, count)`` table and its totals. Totals include end-of-text tokens."""

    model: SubwordModel
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, text_col: str = "text", vocabulary_path: str | None = None
) -> LanguageModel:
    """Train on the full text of every row in ``docs``. Null texts count as empty, and rows are not deduplicated.

    An empty table yields a uniform model. The trained network depends slightly on the input partitioning.
    """
    texts = docs.select(
        F.lit(0).alias("doc_id"),
        clean_text(text_col).alias("text"),
        F.lit(True).alias("is_training"),
    )
    untrained = _fit_counts(texts, vocabulary_path)
    return _train_network(untrained, _encode_texts(texts, untrained))


def score_texts(
    docs: DataFrame,
    fitted: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, n_ids, score)`` for each row; other columns are ignored.

    ``score`` is the model's log10 probability of the text's ``n_ids`` subword ids, including end-of-text.
    ``base_score`` is the unigram log10 probability, with add-0.5 smoothing, of its ``n_tokens`` tokens (words
    plus end-of-text), of which ``n_known`` were seen in training. A null or empty text has only the end-of-text
    token. Rows with null or duplicate ids are scored normally, and an empty table gives an empty result.

    Common words are looked up map-side. Only the remaining words are joined with the word count table.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), clean_text(text_col).alias("text")
    )
    return _compute_scores(
        _encode_texts(texts.withColumn("is_training", F.lit(False)), fitted), fitted
    )


def fit_and_score(
    docs: DataFrame, is_training: Column, vocabulary_path: str | None = None
) -> tuple[LanguageModel, DataFrame]:
    """Run :func:`fit_language_model` on the ``is_training`` rows and :func:`score_texts` on all, encoding only once."""
    texts = docs.select(
        "doc_id", clean_text("text").alias("text"), is_training.alias("is_training")
    )
    untrained = _fit_counts(texts.filter("is_training"), vocabulary_path)
    encoded = _encode_texts(texts, untrained)
    fitted = _train_network(untrained, encoded)
    return fitted, _compute_scores(encoded, fitted)


def _fit_counts(texts: DataFrame, vocabulary_path: str | None) -> LanguageModel:
    """Count the words and token ids in ``texts`` and return a model with an untrained network."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    counts = stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    n_texts = texts.count()
    n_words, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    subwords = SubwordTokenizer(
        load_vocabulary(vocabulary_path or default_vocabulary_path()).tokens
    )
    model = _init_subword_model(subwords, _count_token_ids(counts, subwords, n_texts))
    return LanguageModel(
        model, counts, n_texts, n_words + n_texts, n_distinct + (n_texts > 0)
    )


def _encode_texts(texts: DataFrame, language_model: LanguageModel) -> DataFrame:
    """Materialize each text's network inputs and the score terms that need neither the network nor rare word counts.

    ``part`` is a hash bucket that assigns each training text to a round.
    """
    model = language_model.model
    common = _collect_common_words(language_model)
    encoded = text_udf(
        lambda batch: _encode_batch(batch, model, common),
        _ENCODED_TEXT_SCHEMA,
        _SLICE_BYTES,
    )("text")
    bucket = F.when(
        F.col("is_training"),
        F.pmod(F.xxhash64("inputs"), F.lit(sum(share for share, _ in TRAINING_ROUNDS))),
    )
    df = texts.select("doc_id", "is_training", encoded.alias("spelled")).select(
        "doc_id", "is_training", "spelled.*"
    )
    # The table is read five times, and the lowest zstd level decompresses much faster.
    return stored(
        df.withColumns({"part": bucket, "row": F.monotonically_increasing_id()}),
        zstd_level=1,
    )


def _collect_common_words(language_model: LanguageModel) -> _CommonWords:
    """Collect the most frequent words. Filter by count first, since every task's top words go into a single sort."""
    short_words = language_model.word_counts.filter(
        F.octet_length("word") <= COMMON_WORD_BYTES
    )
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*").alias("n_words"))
        .orderBy(F.desc("count"))
    )
    counts, n_words = (
        column.to_numpy()
        for column in histogram.limit(N_COMMON_WORDS).toArrow().columns
    )
    cutoff = int(counts[np.cumsum(n_words) >= N_COMMON_WORDS].max(initial=0))
    common = (
        short_words.filter(F.col("count") >= cutoff)
        .orderBy(F.desc("count"), "word")
        .limit(N_COMMON_WORDS)
        .toArrow()
    )
    return _CommonWords(
        common["word"].combine_chunks(),
        common["count"].to_numpy(),
        language_model.model,
    )


def _compute_scores(encoded: DataFrame, fitted: LanguageModel) -> DataFrame:
    model = fitted.model._replace(subwords=None)

    def score_classes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = attention.Scorer(model.network)
        for texts in batches:
            for chunk in iter_text_slices(texts):
                contexts, targets, bounds = model.windows(texts[chunk])
                yield pa.array(
                    np.add.reduceat(
                        scorer.log_likelihoods(contexts, targets), bounds[:-1]
                    )
                )

    score = (
        F.arrow_udf(score_classes, "double")("inputs") + F.col("log_shares")
    ) / math.log(10)
    df = encoded.withColumns(
        {
            "n_ids": (F.length("inputs") / model.inputs.itemsize).cast("long"),
            "score": score,
        }
    )
    rare = encoded.select("row", F.explode("rare").alias("word")).join(
        fitted.word_counts, "word"
    )
    rare = rare.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 0.5)).alias("log_rare"),
    )
    df = df.drop("rare").join(rare, "row", "left").fillna(0, ["n_rare", "log_rare"])
    n_tokens = F.col("n_words") + 1
    n_known_words = F.col("n_common") + F.col("n_rare")
    log_counts = (
        F.col("log_counts")
        + F.col("log_rare")
        + (F.col("n_words") - n_known_words) * math.log10(0.5)
    )
    log_total = math.log10(fitted.n_tokens + 0.5 * (fitted.n_distinct + 1))
    return df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (n_known_words + int(fitted.n_texts > 0)).alias("n_known"),
        (log_counts + math.log10(fitted.n_texts + 0.5) - n_tokens * log_total).alias(
            "base_score"
        ),
        "n_ids",
        "score",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], _SLICE_BYTES):
            texts = batch["text"][chunk]
            words = pa.chunked_array(
                [
                    split_words(texts[subchunk], lower=True).array()
                    for subchunk in iter_text_slices(texts)
                ]
            )
            yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "count"])


def _count_token_ids(
    word_counts: DataFrame, subwords: SubwordTokenizer, n_texts: int
) -> np.ndarray:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(subwords.end)
        for batch in batches:
            ids, offsets = subwords.of_words(batch["word"])
            counts += np.bincount(
                ids,
                batch["count"].to_numpy()[offsets_to_parent_indices(offsets)],
                len(counts),
            )
        yield _to_sparse_batch(counts)

    return np.append(
        _sum_sparse_vectors(
            word_counts.mapInArrow(count_ids, "place long, value double"), subwords.end
        ),
        n_texts,
    )


def _init_subword_model(
    subwords: SubwordTokenizer, id_counts: np.ndarray
) -> SubwordModel:
    """Build an untrained model. Ids are binned by descending frequency, splitting the remaining token mass evenly."""
    counts = id_counts + 0.5
    order = np.argsort(-counts, kind="stable")
    classes, inputs = np.zeros((2, len(counts)), np.int16)
    remaining = order
    for class_id in range(1, N_CLASSES):
        cumulative = np.cumsum(counts[remaining])
        remaining = remaining[
            1
            + np.searchsorted(cumulative, cumulative[-1] / (N_CLASSES + 1 - class_id)) :
        ]
        classes[remaining] = class_id
    inputs[:] = attention.BEGIN + 1 + classes
    inputs[order[:N_OWN_EMBEDDINGS]] = (
        attention.BEGIN + 1 + N_CLASSES + np.arange(min(N_OWN_EMBEDDINGS, len(counts)))
    )
    class_counts = np.bincount(classes, counts)
    network = attention.init_network(int(inputs.max()) + 1, class_counts / counts.sum())
    return SubwordModel(
        subwords, inputs, classes, np.log(counts / class_counts[classes]), network
    )


def _train_network(untrained: LanguageModel, encoded: DataFrame) -> LanguageModel:
    model = untrained.model._replace(subwords=None)
    first_bucket = 0
    for n_buckets, rate in TRAINING_ROUNDS:
        texts = encoded.filter(
            F.col("part").between(first_bucket, first_bucket + n_buckets - 1)
        ).select("inputs")
        model = _train_round(model, texts, rate)
        first_bucket = first_bucket + n_buckets
    return untrained._replace(model=untrained.model._replace(network=model.network))


def _train_round(model: SubwordModel, texts: DataFrame, rate: float) -> SubwordModel:
    """Train one network per partition and average the parameters, weighted by the number of training windows."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = attention.Trainer(model.network, rate)
        n_windows = 0
        for batch in batches:
            for chunk in iter_text_slices(batch["inputs"]):
                contexts, targets, _ = model.windows(batch["inputs"][chunk])
                trainer.learn(contexts, targets)
                n_windows += len(contexts)
        yield _to_sparse_batch(
            np.append(trainer.values.astype(np.float64), 1) * n_windows
        )

    sums = _sum_sparse_vectors(
        texts.mapInArrow(train_partition, "place long, value double"),
        len(model.network.flat()) + 1,
    )
    if not sums[-1]:
        return model
    return model._replace(
        network=model.network.shaped((sums[:-1] / sums[-1]).astype(np.float32))
    )


def _index_words(
    texts: pa.Array, common: _CommonWords
) -> tuple[list[tuple[np.ndarray, np.ndarray]], pa.Array]:
    """Return ``(word ids, text bounds)`` for each small slice of ``texts``, along with the distinct rare words.

    Word ids index into the concatenation of the common words and the returned rare words.
    """
    chunks, misses = [], []
    for chunk in iter_text_slices(texts):
        words = split_words(texts[chunk], lower=True)
        word_ids = common.lookup.places(words)
        chunks.append((word_ids, words.bounds))
        misses.append(words.chosen(np.flatnonzero(word_ids < 0)))
    encoded = pc.dictionary_encode(pa.concat_arrays(misses))
    indices = pc.index_in(encoded.dictionary, common.words).fill_null(-1).to_numpy()
    is_rare = indices < 0
    indices = np.where(
        is_rare, len(common.words) + np.cumsum(is_rare) - 1, indices
    ).take(encoded.indices.to_numpy())
    for (word_ids, _), resolved in zip(
        chunks,
        np.split(indices, lengths_to_offsets([len(arr) for arr in misses])[1:-1]),
    ):
        word_ids[word_ids < 0] = resolved
    return chunks, encoded.dictionary.filter(is_rare)


def _encode_batch(
    texts: pa.Array, model: SubwordModel, common: _CommonWords
) -> pa.Array:
    chunks, rare_words = _index_words(texts, common)
    ids, offsets = model.subwords.of_words(rare_words)
    # Encode the end-of-text token as one extra word, with the last word id.
    inputs, log_shares = model.spellings(
        np.append(ids, model.subwords.end), np.append(offsets, len(ids) + 1)
    )
    inputs = pa.concat_arrays([common.inputs, inputs])
    log_shares = np.append(common.log_shares, log_shares)
    log_counts = np.pad(common.log_counts, (0, len(rare_words) + 1))
    results = []
    for word_ids, bounds in chunks:
        rare_positions = np.flatnonzero(word_ids >= len(common.words))
        rare_bounds = np.searchsorted(rare_positions, bounds)
        tokens = np.insert(word_ids, bounds[1:], len(inputs) - 1).astype(np.intp)
        token_bounds = bounds + np.arange(len(bounds))
        data, offsets = to_utf8_buffers(inputs.take(tokens))
        fields = {
            "n_words": np.diff(bounds),
            "n_common": np.diff(bounds - rare_bounds),
            "log_counts": np.add.reduceat(log_counts.take(tokens), token_bounds[:-1]),
            "rare": to_list_array(
                rare_words.take(word_ids[rare_positions] - len(common.words)),
                rare_bounds,
            ),
            "log_shares": np.add.reduceat(log_shares.take(tokens), token_bounds[:-1]),
            "inputs": from_utf8_buffers(data, offsets[token_bounds]).view(pa.binary()),
        }
        results.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(results)


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"place": indices, "value": vector[indices]})


def _sum_sparse_vectors(entries: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task vectors in Spark, so the driver collects one vector regardless of the number of tasks."""
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(length)
    vector[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return vector
