"""FM-index over one shard's word ids, for computing matching statistics on batches of texts.

The index stores the Burrows-Wheeler transform (BWT) in a wavelet tree, at about log2(vocabulary) bits per
word. It stores neither the texts nor their suffix array. When a backward search step fails, the match falls
back to its parent interval, found from the longest common prefix (LCP) array (Ohlebusch, Gog and Kuegel, 2010).
"""

from __future__ import annotations

import numpy as np

from skilltide.llm.texts import lengths_to_offsets, offsets_to_parent_indices


class WaveletTree:
    """Wavelet tree for rank queries over a symbol sequence. All nodes of a level share one bit vector."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for bit in range(max(n_symbols - 1, 1).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            packed = np.zeros(len(symbols) // 64 + 1, "<u8")
            packed.view(np.uint8)[: (len(symbols) + 7) // 8] = np.packbits(
                is_set, bitorder="little"
            )
            block_ranks = lengths_to_offsets(np.bitwise_count(packed)).astype(np.int32)
            self.levels.append(
                (packed, block_ranks, len(symbols) - int(block_ranks[-1]))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping of each pair: the total count of smaller symbols plus the symbol's rank at the position.

        Levels split on the least significant bit first, so the leaves are in ascending order.
        """
        for bit, (packed, block_ranks, n_zeros) in enumerate(self.levels):
            block = positions >> 6
            lower_bits = packed.take(block) & ~(
                ~np.uint64(0) << (positions & 63).view(np.uint64)
            )
            rank1 = block_ranks.take(block) + np.bitwise_count(lower_bits)
            rank0 = positions - rank1
            positions = rank0 + (symbols >> bit & 1) * (n_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """Index for matches of up to ``depth`` symbols. Texts are given as 1-based ``symbols`` delimited by ``offsets``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, depth: int) -> None:
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        suffixes = _build_suffix_array(text, depth)
        self.depth, self.n_rows = depth, len(text)
        self.occurs = np.bincount(text, minlength=1) > 0
        self.transform = WaveletTree(text[suffixes - 1], len(self.occurs))
        self.shared = _build_lcp_array(text, suffixes, depth)
        self.parent_starts, self.parent_ends = _find_enclosing_intervals(
            self.shared, depth
        )
        # Rows with the same first `depth` symbols form an equivalence class. Store only its lowest text index.
        self.class_starts = np.flatnonzero(self.shared[:-1] < depth).astype(np.int32)
        text_indices = offsets_to_parent_indices(offsets + np.arange(len(offsets)))
        self.first_text = np.minimum.reduceat(
            text_indices[suffixes], self.class_starts
        ).astype(np.int32)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each position of the query texts, capped at ``depth``.

        Also returns the first indexed text containing each match of length ``depth``, or -1 for shorter matches.
        All texts are scanned backwards in lockstep, so each step takes only a few vectorized operations.
        """
        is_known = np.append(self.occurs, False)[np.minimum(symbols, len(self.occurs))]
        lengths = np.zeros(len(symbols), np.int16)
        rows = np.zeros(len(symbols), np.int32)
        sizes = np.diff(offsets)
        start = np.zeros_like(sizes)
        end = np.full_like(sizes, self.n_rows)
        length = np.zeros_like(sizes)

        def move_to_parent(queries: np.ndarray) -> None:
            boundary = np.where(
                self.shared[start[queries]] >= self.shared[end[queries]],
                start[queries],
                end[queries],
            )
            start[queries], end[queries] = (
                self.parent_starts[boundary],
                self.parent_ends[boundary],
            )
            length[queries] = self.shared[boundary]

        for step in range(1, sizes.max(initial=0) + 1):
            active = np.flatnonzero(sizes >= step)
            pos = offsets[1:] - step
            capped = active[length[active] == self.depth]
            move_to_parent(
                capped[
                    np.maximum(self.shared[start[capped]], self.shared[end[capped]])
                    == self.depth - 1
                ]
            )
            length[capped] = self.depth - 1
            unknown = active[~is_known[pos[active]]]
            pending = active[is_known[pos[active]]]
            start[unknown], end[unknown], length[unknown] = 0, self.n_rows, 0
            while len(pending):
                low, high = self.transform.descend(
                    symbols[pos[pending]], np.stack([start[pending], end[pending]])
                )
                is_match = low < high
                extended = pending[is_match]
                pending = pending[~is_match]
                start[extended], end[extended], length[extended] = (
                    low[is_match],
                    high[is_match],
                    length[extended] + 1,
                )
                move_to_parent(pending)
            lengths[pos[active]], rows[pos[active]] = length[active], start[active]

        first_texts = np.full(len(symbols), -1, np.int32)
        is_full_match = lengths == self.depth
        first_texts[is_full_match] = self.first_text[
            np.searchsorted(self.class_starts, rows[is_full_match])
        ]
        return lengths, first_texts


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, using generalized prefix doubling."""
    rank, prefix_len = text.astype(np.int64), 1
    while True:
        bits = max(int(rank.max()).bit_length(), 1)
        n_parts = min(63 // bits, -(-depth // prefix_len))
        key = np.zeros_like(rank)
        for part in range(n_parts):
            shifted_rank = rank[part * prefix_len :]
            key <<= bits
            key[: len(shifted_rank)] |= shifted_rank
        suffixes = np.argsort(key)
        prefix_len = prefix_len * n_parts
        if prefix_len >= depth:
            return suffixes
        sorted_keys = key[suffixes]
        rank[suffixes] = np.cumsum(np.diff(sorted_keys, prepend=0) != 0)


def _build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each row's LCP length with the previous row, capped at ``depth``, with -1 sentinels at both ends."""
    padded = np.append(text, np.zeros(depth, text.dtype))
    lcp = np.zeros(len(text) + 1, np.int16)
    rows = np.arange(1, len(text))
    previous = suffixes[:-1]
    current = suffixes[1:]
    for length in range(depth):
        matching = np.flatnonzero(
            padded[length:].take(previous) == padded[length:].take(current)
        )
        rows = rows.take(matching)
        previous = previous.take(matching)
        current = current.take(matching)
        lcp[rows] = length + 1
    lcp[[0, -1]] = -1
    return lcp


def _find_enclosing_intervals(
    lcp: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the previous and next smaller values (PSV/NSV) for each LCP entry below ``depth``."""
    starts, ends = np.zeros((2, len(lcp)), np.int32)
    for length in range(depth):
        positions = np.flatnonzero(lcp <= length)
        is_smaller = lcp[positions] < length
        equal = np.flatnonzero(~is_smaller)
        smaller = positions[is_smaller]
        n_smaller_before = equal - np.arange(len(equal))
        starts[positions[equal]], ends[positions[equal]] = (
            smaller[n_smaller_before - 1],
            smaller[n_smaller_before],
        )
    return starts, ends
