"""A small causal self-attention network in numpy: one layer and one head, with a learned bias per distance.

A text is read in windows of ``WINDOW`` inputs that advance by ``STRIDE``. The first inputs of a window
are context only, so every token is predicted exactly once and none from a cold start. The network
predicts the class of the next token from the current embedding and what it attends to. It does so in
two steps, first the class's group and then its place in that group, so that n * n classes cost 2n logits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skilltide.llm.texts import lengths_to_offsets, concat_ranges

WINDOW, STRIDE = 32, 24
OVERLAP = WINDOW - STRIDE
# The input that stands before the first token of a text, and the target beyond its last.
BEGIN, NO_TARGET = 0, -1
# Windows per batch. Training starts with smaller batches, which learn faster, and adds a window every few steps,
# which damps the noise as it converges.
BATCH_WINDOWS = 320
FIRST_BATCH_WINDOWS = 48
STEPS_PER_WINDOW = 3
# Attention goes through a batch in blocks of at most this many windows, whose arrays stay in the core's own cache.
BLOCK_WINDOWS = 64

# A softmax does not search each row for its maximum. Scores beyond this limit are clipped instead.
_LOGIT_LIMIT = 40
# By the token that attends and the input that is attended to.
_DISTANCE = OVERLAP + np.arange(STRIDE)[:, None] - np.arange(WINDOW)
_IS_EARLIER = _DISTANCE >= 0
_BIAS_PLACES = _DISTANCE.clip(0).ravel()
# The integer nearest to slope * x + offset has the bits of a float32 within 3% of exp(x) (Schraudolph, 1999).
_EXP_SLOPE = 2**23 / math.log(2)
_EXP_OFFSET = 2**23 * (127 - 0.0437)
_CACHE_LINE_BYTES = 64


class Network(NamedTuple):
    """The output weights apply to a token's embedding, its context and a constant 1, in that order."""

    embeddings: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    to_group: np.ndarray
    to_member: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self])

    def shaped(self, flat: np.ndarray) -> Network:
        """A network of this one's shape, as views of ``flat``."""
        parts = np.split(
            flat, lengths_to_offsets([values.size for values in self])[1:-1]
        )
        return Network(
            *(part.reshape(values.shape) for part, values in zip(parts, self))
        )


def init_network(
    n_inputs: int, class_shares: np.ndarray, width: int = 16, seed: int = 0
) -> Network:
    """An untrained network, which predicts each class by its share and attends mostly to near tokens."""
    rng = np.random.default_rng(seed)
    side = math.isqrt(len(class_shares) - 1) + 1
    shares = np.pad(
        class_shares, (0, side**2 - len(class_shares)), constant_values=1e-12
    ).reshape(side, side)
    to_group = np.zeros((side, 2 * width + 1))
    to_member = np.zeros((side, side, 2 * width + 1))
    to_group[:, -1] = np.log(shares.sum(axis=1))
    to_member[:, :, -1] = np.log(shares / shares.sum(axis=1, keepdims=True))
    parts = (
        rng.normal(0, 0.3, (n_inputs, width)),
        rng.normal(0, 0.05, (width, width)),
        -np.log1p(np.abs(np.arange(WINDOW) - 1)),
        to_group,
        to_member,
    )
    return Network(*(values.astype(np.float32) for values in parts))


def windows(
    inputs: np.ndarray, targets: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows of inputs and of the targets that follow them, and say which windows each text has.

    ``inputs`` and ``targets`` describe the same tokens; ``offsets`` lie between the texts.
    """
    sizes = np.diff(offsets)
    n_windows = -(-sizes // STRIDE)
    # One spare stride after each text holds the next one's opening context.
    slots = lengths_to_offsets(n_windows + 1)
    runs = np.stack([sizes, (n_windows + 1) * STRIDE - sizes], axis=1).ravel()
    is_token = np.tile([True, False], len(sizes)).repeat(runs)
    padded_inputs = np.full(slots[-1] * STRIDE + WINDOW, BEGIN, inputs.dtype)
    padded_targets = np.full(slots[-1] * STRIDE, NO_TARGET, targets.dtype)
    (
        padded_inputs[OVERLAP + 1 :][: len(is_token)][is_token],
        padded_targets[is_token],
    ) = (inputs, targets)
    used = concat_ranges(slots[:-1], n_windows)
    seen = sliding_window_view(padded_inputs, WINDOW)[::STRIDE][used]
    return seen, padded_targets.reshape(-1, STRIDE)[used], lengths_to_offsets(n_windows)


class _BlockBuffers(NamedTuple):
    """The work arrays of one block of windows. ``columns`` holds the keys transposed."""

    keys: np.ndarray
    columns: np.ndarray
    queries: np.ndarray
    scores: np.ndarray
    d_keys: np.ndarray
    d_context: np.ndarray
    term: np.ndarray


class _ForwardPass:
    """The activations of one batch of windows after another, in arrays that are allocated once.

    From ``hidden`` on, the tokens are in order of their targets' groups. Scores and logits are held
    times ``unit``, which a subclass with another exponential may choose.
    """

    unit = 1.0

    def __init__(self, network: Network) -> None:
        self.network = network
        self.side = len(network.to_group)
        self.width = len(network.query)
        self._arrays: dict[str, np.ndarray] = {}
        self._blocks: dict[int, _BlockBuffers] = {}
        self._ones = np.ones(max(WINDOW, self.width), network.query.dtype)
        self._pair = np.result_type(network.query, np.complex64)
        self._pair_places = np.arange(network.embeddings.size // 2).reshape(
            len(network.embeddings), -1
        )
        # For each class, the rows of its group and of its member among the logits.
        group, member = np.divmod(np.arange(self.side**2), self.side)
        self._logit_rows = np.stack([group, self.side + member])

    def forward(self, seen: np.ndarray, targets: np.ndarray) -> None:
        embeddings = self.network.embeddings
        width = self.width
        self.seen, self.current = seen.astype(np.intp), seen[:, OVERLAP:].astype(
            np.intp
        )
        self.queries, distance_weights = (
            embeddings @ self.network.query,
            _distance_weights(self.network),
        )
        self.scale = self._array("scale", len(seen), STRIDE, 1)

        # With the contexts right after the embeddings, one lookup both sorts the tokens and joins their two halves.
        halves = self._array("halves", len(embeddings) + self.current.size, width)
        halves[: len(embeddings)], self.context = embeddings, halves[
            len(embeddings) :
        ].reshape(-1, STRIDE, width)
        for part, block in self._in_blocks():
            scores = np.matmul(block.queries, block.columns, out=block.scores)
            if self.unit != 1:
                scores *= self.unit
            attention = self._exp(scores, self._attention(part, block))
            scale = self.scale[part]
            attention *= distance_weights
            np.divide(
                1,
                attention.reshape(-1, WINDOW) @ self._ones[:WINDOW],
                out=scale.ravel(),
            )
            context = np.matmul(attention, block.keys, out=self.context[part])
            context *= scale

        self._sort_by_group(targets.ravel())
        both = np.empty((len(self.order), 2), np.intp)
        both[:, 0] = self.current.take(self.order)
        np.add(self.order, len(embeddings), out=both[:, 1])
        self._predict(halves, both)

    def gradient(self) -> Network:
        """Of the last batch's negative log-likelihood. It uses the activations up."""
        network, width = self.network, self.width
        d_outputs, d_halves = self._through_outputs()
        # The last two rows of ``d_halves`` are 0, for the inputs without a target.
        own_rows, rows = (
            np.full(inputs.shape, 2 * len(self.order))
            for inputs in (self.current, self.seen)
        )
        own_rows.ravel()[self.order] = np.arange(0, 2 * len(self.order), 2)
        rows[:, OVERLAP:] = own_rows

        d_embeddings, d_queries = np.zeros(
            (2, *network.embeddings.shape), d_halves.dtype
        )
        for part, block in self._in_blocks():
            attention = self._attention(part, block)
            d_context = d_halves[1:].take(own_rows[part], 0, block.d_context, "wrap")
            d_keys = d_halves.take(rows[part], 0, block.d_keys, "wrap")
            d_context *= self.scale[part]
            products = np.multiply(
                self.context[part], d_context, out=self.context[part]
            )
            slopes = np.matmul(d_context, block.columns, out=block.scores)
            slopes -= (products.reshape(-1, width) @ self._ones[:width]).reshape(
                -1, STRIDE, 1
            )
            d_keys += np.matmul(attention.mT, d_context, out=block.term)
            d_scores = np.multiply(attention, slopes, out=attention)
            d_keys += np.matmul(d_scores.mT, block.queries, out=block.term)
            self._add_by_input(
                d_queries,
                np.matmul(d_scores, block.keys, out=d_context),
                self.current[part],
            )
            self._add_by_input(d_embeddings, d_keys, self.seen[part])

        d_scores = self._array("attention", len(self.seen), STRIDE * WINDOW)
        by_place = np.ones(len(d_scores), d_scores.dtype) @ d_scores
        return Network(
            d_embeddings + d_queries @ network.query.T,
            network.embeddings.T @ d_queries,
            np.bincount(_BIAS_PLACES, by_place, WINDOW).astype(by_place.dtype),
            d_outputs[:, : self.side].sum(axis=0),
            d_outputs[:, self.side :],
        )

    def _in_blocks(self) -> Iterator[tuple[slice, _BlockBuffers]]:
        """The batch in even parts, each with its keys and queries, which are quicker to look up again than to keep."""
        n_blocks = -(-len(self.seen) // BLOCK_WINDOWS)
        for first, end in pairwise(
            number * len(self.seen) // n_blocks for number in range(n_blocks + 1)
        ):
            part = slice(first, end)
            block = self._block(end - first)
            # In its default mode, take would fill a copy first.
            self.network.embeddings.take(self.seen[part], 0, block.keys, "wrap")
            self.queries.take(self.current[part], 0, block.queries, "wrap")
            # Small products are much faster when their right factor is not a transposed view.
            np.copyto(block.columns, block.keys.mT)
            yield part, block

    def _block(self, size: int) -> _BlockBuffers:
        if size not in self._blocks:
            seen = (WINDOW, self.width)
            own = (STRIDE, self.width)
            shapes = zip(
                _BlockBuffers._fields,
                (seen, seen[::-1], own, (STRIDE, WINDOW), seen, own, seen),
            )
            self._blocks[size] = _BlockBuffers(
                *(
                    self._array(name, BLOCK_WINDOWS, *shape)[:size]
                    for name, shape in shapes
                )
            )
        return self._blocks[size]

    def _attention(self, part: slice, block: _BlockBuffers) -> np.ndarray:
        """Where the weights of a block's attention are kept."""
        return self._array("attention", len(self.seen), STRIDE, WINDOW)[part]

    def _sort_by_group(self, wanted: np.ndarray) -> None:
        order = wanted.argsort(kind="stable")
        wanted = wanted.take(order)
        edges = wanted.searchsorted(np.arange(self.side**2 + 1, dtype=wanted.dtype))
        self.order = order[edges[0] :]
        self.groups = [
            slice(first, end)
            for first, end in pairwise((edges[:: self.side] - edges[0]).tolist())
        ]
        # Where each token's group and member lie in the flattened odds.
        self.places = (self._logit_rows * len(self.order)).repeat(
            edges[1:] - edges[:-1], axis=1
        )
        self.places += np.arange(len(self.order))

    def _predict(self, halves: np.ndarray, both: np.ndarray) -> None:
        network = self.network
        self.outputs = np.concatenate(
            [network.to_group[None].repeat(self.side, 0), network.to_member], axis=1
        )
        hidden = self._array("hidden", len(both) + 1, 2, self.width)
        self.hidden, logits = hidden.reshape(-1, 2 * self.width), self._array(
            "logits", 2 * self.side, len(both)
        )
        for weights, group in zip(self.outputs * self.unit, self.groups):
            halves.take(both[group], 0, hidden[group], "wrap")
            own = np.matmul(weights[:, :-1], self.hidden[group].T, out=logits[:, group])
            own += weights[:, -1:]
        self.odds = self._exp(logits, self._array("odds", *logits.shape)).reshape(
            2, self.side, -1
        )
        self.totals = self.odds.sum(axis=1)

    def _through_outputs(self) -> tuple[np.ndarray, np.ndarray]:
        self.odds *= (1 / self.totals)[:, None]
        d_logits = self.odds.reshape(2 * self.side, -1)
        d_outputs = np.empty_like(self.outputs)
        d_logits.ravel()[self.places] -= 1
        # Each group's slopes take the place of its hidden values, after which there is one spare row.
        d_hidden = self.hidden
        d_hidden[-1] = 0
        ones = np.ones(len(self.order), d_logits.dtype)
        for weights, d_weights, group in zip(self.outputs, d_outputs, self.groups):
            own = d_logits[:, group]
            np.matmul(own, self.hidden[group], out=d_weights[:, :-1])
            d_weights[:, -1] = own @ ones[group]
            np.matmul(own.T, weights[:, :-1], out=d_hidden[group])
        return d_outputs, d_hidden.reshape(-1, self.width)

    def _exp(self, scores: np.ndarray, out: np.ndarray) -> np.ndarray:
        return np.exp(self._clipped(scores), out=out)

    def _clipped(self, scores: np.ndarray) -> np.ndarray:
        limit = _LOGIT_LIMIT * self.unit
        return (
            scores
            if -limit < scores.min() and scores.max() < limit
            else scores.clip(-limit, limit, out=scores)
        )

    def _add_by_input(
        self, sums: np.ndarray, rows: np.ndarray, inputs: np.ndarray
    ) -> None:
        """The width is even, so two columns can be added at a time, as one complex number."""
        places = self._array("places", inputs.size, self.width // 2, dtype=np.intp)
        self._pair_places.take(inputs.ravel(), 0, places, "wrap")
        np.add.at(
            sums.ravel().view(self._pair), places.ravel(), rows.ravel().view(self._pair)
        )

    def _array(
        self, name: str, *shape: int, dtype: np.dtype | None = None
    ) -> np.ndarray:
        """An array of any content, in the same memory as the last one of that ``name``."""
        size = math.prod(shape)
        if name not in self._arrays or len(self._arrays[name]) < size:
            self._arrays[name] = _allocate_aligned(
                size, np.dtype(dtype or self._ones.dtype)
            )
        return self._arrays[name][:size].reshape(shape)


class _TrainingPass(_ForwardPass):
    """With exponentials that are right to 3%, which is far less than a gradient varies from batch to batch."""

    unit = _EXP_SLOPE

    def _exp(self, scores: np.ndarray, out: np.ndarray) -> np.ndarray:
        scores = self._clipped(scores)
        scores += _EXP_OFFSET
        np.copyto(out.view(np.int32), scores, casting="unsafe")
        return out


class _ScoringPass(_ForwardPass):
    """Exact. No gradient follows, so a block's attention is not kept."""

    def log_likelihoods(self) -> np.ndarray:
        chances = np.maximum(
            (self.odds.take(self.places) / self.totals).prod(axis=0),
            np.finfo(self.odds.dtype).tiny,
        )
        return np.bincount(self.order // STRIDE, np.log(chances), len(self.seen))

    def _attention(self, part: slice, block: _BlockBuffers) -> np.ndarray:
        return block.scores


def _allocate_aligned(size: int, dtype: np.dtype) -> np.ndarray:
    """An empty array that starts at a cache line, so that its vectors are not loaded from two."""
    memory = np.empty(size * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return memory[-memory.ctypes.data % _CACHE_LINE_BYTES :][
        : size * dtype.itemsize
    ].view(dtype)


def _distance_weights(network: Network) -> np.ndarray:
    """The causal mask and the bias per distance, as one factor."""
    return np.exp(network.distance_bias)[_DISTANCE] * _IS_EARLIER


def log_likelihoods(
    network: Network, seen: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """For each window, the natural log of the probability of its targets."""
    return Scorer(network).log_likelihoods(seen, targets)


def gradient(network: Network, seen: np.ndarray, targets: np.ndarray) -> Network:
    """The exact gradient of the negative log-likelihood of a batch of windows."""
    exact = _ForwardPass(network)
    exact.forward(seen, targets)
    return exact.gradient()


class Scorer:
    """:func:`log_likelihoods` of one ``network``, with its arrays kept from call to call."""

    def __init__(self, network: Network) -> None:
        self._pass = _ScoringPass(network)

    def log_likelihoods(self, seen: np.ndarray, targets: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(seen))
        for start in range(0, len(seen), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            self._pass.forward(seen[batch], targets[batch])
            sums[batch] = self._pass.log_likelihoods()
        return sums


class Trainer:
    """RMSProp on a copy of ``network`` in single precision."""

    def __init__(self, network: Network, rate: float) -> None:
        self.values = network.flat().astype(np.float32)
        self.network = network.shaped(self.values)
        self.rate = rate
        self.square = np.zeros_like(self.values)
        self.n_steps = 0
        self._pass = _TrainingPass(self.network)

    def learn(self, seen: np.ndarray, targets: np.ndarray) -> None:
        """One pass over the windows, in an order that mixes their texts."""
        waiting = np.random.default_rng(self.n_steps).permutation(len(seen))
        while len(waiting):
            size = min(
                FIRST_BATCH_WINDOWS + self.n_steps // STEPS_PER_WINDOW, BATCH_WINDOWS
            )
            batch, waiting = waiting[:size], waiting[size:]
            self._pass.forward(seen.take(batch, axis=0), targets.take(batch, axis=0))
            slope = self._pass.gradient().flat()
            self.n_steps += 1
            self.square += max(0.01, 1 / self.n_steps) * (slope * slope - self.square)
            self.values -= self.rate * slope / np.sqrt(self.square + 1e-2)
