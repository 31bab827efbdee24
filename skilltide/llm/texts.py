"""Tokenization helpers, as Spark expressions and as NumPy operations on Arrow string buffers.

A word is a run of characters other than ASCII whitespace. Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Process texts in slices of about this size so a task's arrays stay in the CPU cache.
SLICE_BYTES = 1 << 20

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = b"abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)
# Short words are packed into two 64-bit integers. Masks are indexed by word length; the last row is for longer words.
_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 2, _KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)).view(
    np.uint64
)
_KEY_MASKS[-1] = 0
_KEY_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def clean_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets, start = to_utf8_buffers(texts)[1], 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF. It receives slices of complete, non-null texts and returns one value per text.

    Results are streamed per slice, so neither Python nor the JVM holds the results of a whole batch.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, max_bytes):
                yield func(texts[text_slice])

    udf = F.arrow_udf(apply, return_type)
    return lambda text: udf(clean_text(text))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, rebased to start at 0."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets, offset_dtype, len(texts) + 1, texts.offset * offset_dtype().itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. Text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def array(self) -> pa.Array:
        return from_utf8_buffers(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def chosen(self, indices: np.ndarray) -> pa.Array:
        """Return the words of :meth:`array` at ``indices``, which must be strictly increasing."""
        offsets = np.append(
            np.stack([self.starts[indices], self.ends[indices]], axis=1), len(self.data)
        )
        return from_utf8_buffers(self.data, offsets).take(2 * np.arange(len(indices)))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        joined = np.full(offsets[-1], 0x20, np.uint8)
        joined[is_word_byte] = self.data[self.inside]
        return joined, offsets


def split_words(
    texts: pa.Array, lower: bool = False, letters: Callable | None = None
) -> TokenizedTexts:
    """Tokenize ``texts``. ``lower`` lowercases ASCII letters; ``letters`` is an optional predicate for word bytes."""
    data, offsets = to_utf8_buffers(texts)
    if lower:
        data = np.frombuffer(data.tobytes().translate(_TO_LOWER), np.uint8)
    is_word_byte = letters(data) if letters else ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(
        is_word_byte[:-1], is_word_byte[1:], out=continues_word[1 : len(data)]
    )
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return TokenizedTexts(
        data, is_word_byte, starts, ends, np.searchsorted(starts, offsets)
    )


class ShortWordIndex:
    """Best-effort hash index over a vocabulary of distinct ``words`` that avoids creating a string per lookup.

    Lookups never return a wrong index, but miss words longer than 16 bytes and words whose slot collides with
    an earlier vocabulary entry. Put the most frequent words first, and use a fallback lookup for misses.
    """

    def __init__(self, words: pa.Array) -> None:
        data, offsets = to_utf8_buffers(words)
        keys = _keys(data, offsets[:-1], offsets[1:])
        n_bits = (4 * len(words) + 1).bit_length()
        short_word_idx = np.flatnonzero(keys[:, 0])
        # Empty slots point to a sentinel entry past the end of the vocabulary.
        self._keys = np.pad(keys, ((0, 1), (0, 0)))
        self._shift = np.uint64(64 - n_bits)
        self._places = np.full(1 << n_bits, len(words), np.int32)
        np.minimum.at(
            self._places,
            self._slots(keys[short_word_idx]),
            short_word_idx.astype(np.int32),
        )

    def places(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's vocabulary index, or -1 for a miss."""
        keys = _keys(words.data, words.starts, words.ends)
        indices = self._places.take(self._slots(keys))
        stored_keys = self._keys.take(indices, axis=0)
        indices[
            (stored_keys[:, 0] != keys[:, 0])
            | (stored_keys[:, 1] != keys[:, 1])
            | (keys[:, 0] == 0)
        ] = -1
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = (
            keys[:, 0] * _KEY_HASH_MULTIPLIERS[0]
            + keys[:, 1] * _KEY_HASH_MULTIPLIERS[1]
        )
        hashes ^= hashes >> np.uint64(32)
        return (hashes * _KEY_HASH_MULTIPLIERS[0] >> self._shift).view(np.int64)


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each short word into a unique pair of 64-bit integers. Words over ``_KEY_BYTES`` bytes map to (0, 0)."""
    # Words contain no spaces, so after XOR with 0x20 no word byte can be confused with zero padding.
    padded = np.zeros(len(data) + _KEY_BYTES, np.uint8)
    np.bitwise_xor(data, 0x20, out=padded[: len(data)])
    sliding_windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=1)
    keys = sliding_windows[starts].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(ends - starts, axis=0, mode="clip")
    return keys
