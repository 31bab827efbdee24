"""Generate candidate segments for the span tagger and hash their span-level features to 64 bits.

A candidate has up to ``MAX_TOKENS`` tokens of any length, at least one of which is an *anchor*: a token
that contains a digit, ``@`` or ``::``, spells out "dot", or is long enough to be a secret key. Every
entity type contains an anchor. Tokens too far from an anchor to be part of a candidate or its context
are skipped, which does not affect the results. Attributes are computed once per distinct token, and
feature extraction is vectorised across segments.
"""

from __future__ import annotations

import ipaddress
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skilltide.llm.pii_patterns import extract_digits, is_ip, luhn_sum
from skilltide.llm.texts import split_words, to_utf8_buffers

MAX_TOKENS = 11
# Number of tokens to look back for the word that precedes a segment.
PREFIX_TOKENS = 4
# Minimum length of a secret key, which must be a single ASCII token.
KEY_LENGTH = 16

_TOKEN = re.compile(
    r"\w++(?:(?:::|[.@%+/:-])\w++)*+|(?i:[(\[](?:at|dot)[)\]])|[^\x20\x09-\x0D]"
)
_RUNS = re.compile(r"(\b[0-9]+\b)|\w+")
# Articles get their own shape to distinguish "worked at the dot com" from an email address.
_ARTICLES = ("a", "an", "the")


class Token(NamedTuple):
    """A token from the text at index ``owner``.

    ``gap`` encodes the preceding whitespace: 0 for none, 1 for a single space and 2 otherwise.
    """

    owner: int
    start: int
    end: int
    gap: int
    text: str


# Sentinel emitted after every text or text window. Segments never cross it.
BOUNDARY_TOKEN = Token(-1, 0, 0, 2, "")


class _TokenAttributes(NamedTuple):
    """Feature inputs for one token, or for many tokens as arrays. Strings are stored as hashes."""

    shape: int
    exact_shape: int
    last_part: int
    is_word: bool = False
    can_start: bool = False
    has_letters: bool = False
    is_anchor: bool = False
    is_key: bool = False
    is_ip: bool = False
    n_digits: int = 0
    # The token's contribution to the Luhn checksum when followed by an even or odd number of digits.
    luhn_even: int = 0
    luhn_odd: int = 0


def iter_tokens(text: str, text_idx: int = 0, offset: int = 0) -> Iterator[Token]:
    """Yield the tokens of ``text``, followed by ``BOUNDARY_TOKEN``.

    ``offset`` is the position of ``text`` within its source text, in code points.
    """
    prev_end = 0
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        gap = 0 if start == prev_end else 1 if text[prev_end:start] == " " else 2
        yield Token(text_idx, offset + start, offset + end, gap, match[0])
        prev_end = end
    yield BOUNDARY_TOKEN


def anchored_tokens(texts: pa.Array) -> Iterator[Token]:
    """Yield the tokens close enough to an anchor to affect a candidate.

    Windows are measured in words, which is safe because every word contains at least one token.
    """
    words, (data, offsets) = split_words(texts, lower=True), to_utf8_buffers(texts)
    anchor_words = np.unique(
        np.searchsorted(words.starts, _anchor_bytes(texts, words.data), "right") - 1
    )
    text_indices = np.searchsorted(words.bounds, anchor_words, "right") - 1
    low = np.maximum(
        anchor_words - MAX_TOKENS - PREFIX_TOKENS, words.bounds[text_indices]
    )
    high = np.minimum(anchor_words + MAX_TOKENS, words.bounds[text_indices + 1] - 1)
    is_window_start = low > np.append(-1, high)[:-1]
    starts = words.starts[low[is_window_start]]
    ends = words.ends[high[np.roll(is_window_start, -1)]]
    prev_text_idx = byte_offset = char_offset = None
    for text_idx, start, end in zip(
        text_indices[is_window_start].tolist(), starts, ends
    ):
        if text_idx != prev_text_idx:
            prev_text_idx = text_idx
            byte_offset = offsets[text_idx]
            char_offset = 0
        char_offset = char_offset + len(data[byte_offset:start].tobytes().decode())
        byte_offset = start
        yield from iter_tokens(
            data[start:end].tobytes().decode(), text_idx, char_offset
        )


def build_candidate_segments(
    tokens: Sequence[Token], low: int, high: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(starts, ends, features)`` for the candidates that start in ``tokens[low:high]``, sorted by start."""
    # Pad with boundary tokens. Negative indices wrap around to the padding, so it covers both ends.
    tokens = [*tokens, *[BOUNDARY_TOKEN] * (MAX_TOKENS + PREFIX_TOKENS)]
    vocab: dict[str, int] = {}
    token_ids = [vocab.setdefault(token.text, len(vocab)) for token in tokens]
    attrs = _TokenAttributes(
        *np.array([_get_token_attributes(text) for text in vocab], np.int64)[
            token_ids
        ].T
    )
    gap = np.array([token.gap for token in tokens])
    is_boundary = np.equal(token_ids, vocab[""])

    first = low + np.flatnonzero(attrs.can_start[low:high])
    prev_word = has_separator = shape = exact_shape = n_digits = luhn_even = (
        luhn_odd
    ) = has_letters = has_anchor = has_boundary = np.zeros_like(first)
    for lookback in range(PREFIX_TOKENS, 0, -1):
        is_word = (attrs.is_word | is_boundary)[first - lookback] > 0
        prev_word = np.where(is_word, attrs.last_part[first - lookback], prev_word)
        has_separator = np.where(
            is_word,
            0,
            has_separator
            | np.isin(attrs.shape[first - lookback], [_hash("="), _hash(":")]),
        )

    candidates = []
    for length in range(1, MAX_TOKENS + 1):
        last, is_single = first + length - 1, length == 1
        inner_gap = gap[last] * (not is_single)
        shape = _combine_hashes(shape, inner_gap, attrs.shape[last])
        exact_shape = _combine_hashes(exact_shape, inner_gap, attrs.exact_shape[last])
        luhn_even, luhn_odd = np.where(
            attrs.n_digits[last] % 2, [luhn_odd, luhn_even], [luhn_even, luhn_odd]
        )
        luhn_even = luhn_even + attrs.luhn_even[last]
        luhn_odd = luhn_odd + attrs.luhn_odd[last]
        n_digits = n_digits + attrs.n_digits[last]
        has_letters = has_letters | attrs.has_letters[last]
        has_anchor = has_anchor | attrs.is_anchor[last]
        has_boundary = has_boundary | is_boundary[last]

        number_length = np.where(has_letters, -1, np.minimum(n_digits, 20))
        is_card = (13 <= number_length) & (number_length <= 19) & (luhn_even % 10 == 0)
        is_key = attrs.is_key[last] * is_single
        is_ip_address = attrs.is_ip[last] * is_single
        features = [
            [has_anchor],
            [shape],
            [exact_shape],
            [exact_shape, is_card],
            [number_length, is_card],
            [is_ip_address, is_key],
            [prev_word, has_separator, number_length >= 10, is_key],
            [attrs.shape[first - 1], gap[first] > 0],
            [attrs.shape[last + 1], gap[last + 1] > 0],
            [attrs.last_part[last] * has_letters],
        ]
        valid_indices = np.flatnonzero(attrs.is_word[last] & has_anchor & ~has_boundary)
        hashes = [
            _combine_hashes(*(column[valid_indices] for column in columns), i)
            for i, columns in enumerate(features)
        ]
        candidates.append(
            np.stack([first[valid_indices], last[valid_indices] + 1, *hashes], axis=1)
        )
    rows = np.concatenate(candidates)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    return rows[:, 0], rows[:, 1], rows[:, 2:]


def _anchor_bytes(texts: pa.Array, lowercased: np.ndarray) -> np.ndarray:
    """Return at least one byte offset within every anchor, with few false positives."""
    padded = np.pad(lowercased, (0, 2))
    is_dot = (
        (lowercased == ord("d")) & (padded[1:-1] == ord("o")) & (padded[2:] == ord("t"))
    )
    is_anchor_char = (lowercased - np.uint8(ord("0")) < 10) | (lowercased == ord("@"))
    is_anchor_char |= (lowercased == ord(":")) & (padded[1:-1] == ord(":"))
    ascii_runs = split_words(texts, letters=lambda data: (data > 0x20) & (data < 0x7F))
    return np.append(
        np.flatnonzero(is_dot | is_anchor_char),
        ascii_runs.starts[ascii_runs.ends - ascii_runs.starts >= KEY_LENGTH],
    )


def _get_token_attributes(token: str) -> _TokenAttributes:
    lowercased = token.lower()
    is_key = len(token) >= KEY_LENGTH and token.isascii()
    if (stripped := lowercased.strip("()[]")) in ("at", "dot"):
        return _TokenAttributes(
            _hash(stripped),
            _hash(lowercased),
            _hash(stripped),
            has_letters=True,
            is_anchor=stripped == "dot",
        )
    if token.isalpha():
        shape = _hash("the" if lowercased in _ARTICLES else "a")
        return _TokenAttributes(
            shape, shape, _hash(lowercased), True, True, True, is_key, is_key
        )
    if not (token[:1].isalnum() or token.startswith("_")):
        return _TokenAttributes(
            _hash(token),
            _hash(token),
            0,
            can_start=token in ("+", "("),
            is_anchor=token == "@",
        )

    digits = extract_digits(token)
    is_ip_address = _is_address(token)
    shape = (
        "ip"
        if is_ip_address
        else _RUNS.sub(lambda match: "9" if match[1] else "a", token)
    )
    exact_shape = (
        "ip"
        if is_ip_address
        else _RUNS.sub(
            lambda match: str(min(len(match[0]), 20)) if match[1] else "a", token
        )
    )
    is_key = is_key and "a" in shape and "@" not in token
    last_part = re.split(r"[._-]", lowercased[-KEY_LENGTH:])[-1]
    is_anchor = bool(digits) or is_key or is_ip_address or "@" in token
    luhn_digits = digits[-20:]
    flags = True, True, "a" in shape or is_ip_address, is_anchor, is_key, is_ip_address
    digit_stats = len(digits), luhn_sum(luhn_digits), luhn_sum(f"{luhn_digits}0")
    return _TokenAttributes(
        _hash(shape), _hash(exact_shape), _hash(last_part), *flags, *digit_stats
    )


def _is_address(token: str) -> bool:
    if "::" not in token and (token.count(":") != 7 or len(token) < KEY_LENGTH):
        return token.count(".") == 3 and is_ip(token)
    try:
        ipaddress.IPv6Address(token)
    except ValueError:
        return False
    return True


def _hash(text: str) -> int:
    return zlib.crc32(text.encode())


def _combine_hashes(*columns: np.ndarray | int) -> np.ndarray:
    state = np.ones(len(columns[0]), np.int64)
    for column in columns:
        state = (state ^ column) * 0x2545F4914F6CDD1D + 1
        state ^= state >> 29
    return state
