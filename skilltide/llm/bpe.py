"""Byte-level BPE encoding and decoding, from a vocabulary file in the format of the tokenizers library.

Each pre-tokenized piece starts as a doubly linked list of its bytes. A priority queue holds the
candidate merges of adjacent symbols, lowest rank first; stale entries are skipped.
Decoding concatenates the vocabulary's byte strings. Rows are processed independently, so duplicate
rows get identical results, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from skilltide.llm.texts import (
    is_space,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    from_utf8_buffers,
    text_udf,
    to_utf8_buffers,
)

DEFAULT_FILE = "byte_bpe_50k.json"
# Letters and numbers added in Unicode 16.0. Python 3.13 only supports Unicode 15.1.
_EXTRA_UNICODE_RANGES = {
    "L": """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
        11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0""",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
# Characters with the Unicode White_Space property.
_WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
# Maximum number of pieces whose token ids are cached per task (about 80 MB).
PIECE_CACHE_SIZE = 500_000

_SLICE_BYTES, _DECODED_ROWS = 4 << 20, 512
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Vocabulary(NamedTuple):
    """A BPE vocabulary. ``tokens`` holds byte strings by id; ``merges`` holds ``(left, right, merged)`` ids by rank."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    piece_pattern: str


def default_vocabulary_path() -> str:
    """Return the default vocabulary path, in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@cache
def piece_pattern() -> str:
    """Build the byte-level pre-tokenization regex. Merges never cross the pieces it matches.

    Letters and numbers are pinned to Unicode 16.0, as in the tokenizers library. A regex engine's built-in
    classes depend on the Unicode version it was built with and would split differently around newer characters.
    """

    def build_char_class(category: str) -> str:
        spans = (span.split("-") for span in _EXTRA_UNICODE_RANGES[category].split())
        extra_ranges = (
            range(int(span[0], 16), int(span[-1], 16) + 1) for span in spans
        )
        code_points = (
            ord(character)
            for character in alphanumeric
            if unicodedata.category(character)[0] == category
        )
        runs = groupby(
            enumerate(sorted(set(code_points).union(*extra_ranges))),
            lambda pair: pair[1] - pair[0],
        )
        return "".join(
            f"{chr(run[0][1])}-{chr(run[-1][1])}"
            for run in (list(run) for _, run in runs)
        )

    alphanumeric = list(filter(str.isalnum, map(chr, range(sys.maxunicode + 1))))
    letter = build_char_class("L")
    number = build_char_class("N")
    space = _WHITE_SPACE
    other = f"[^{space}{letter}{number}]"
    return f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?{other}+|[{space}]+(?![^{space}])|[{space}]+"


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary file, rejecting unsupported tokenizer settings. Executors do not need access to the file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported = [
        model["type"] != "BPE" or spec.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        any(
            model.get(name)
            for name in (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        any(re.search(r"\s", token["content"]) for token in added_tokens),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")

    ids = model["vocab"]
    special = {token["content"]: token["id"] for token in added_tokens}
    # The file stores a printable byte as itself, and the n-th non-printable byte as code point 256 + n.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    to_byte = {
        256 + n: byte for n, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    by_id = {
        token_id: token.translate(to_byte).encode("latin-1")
        for token, token_id in ids.items()
        if token not in special
    }
    by_id |= {token_id: token.encode() for token, token_id in special.items()}
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return Vocabulary(
        [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
        merges,
        special,
        piece_pattern(),
    )


class Encoder:
    """Encodes texts within one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.merges = vocabulary.merges
        self.special = vocabulary.special
        self.byte_ids = {
            token[0]: token_id
            for token_id, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        # Out-of-vocabulary sentinel id that marks both ends of a piece and symbols removed by a merge.
        self.nothing = len(vocabulary.tokens)
        self.ranks: list[dict[int, int]] = [{} for _ in range(self.nothing + 1)]
        for rank, (left, right, _) in enumerate(self.merges):
            self.ranks[left][right] = rank << _POSITION_BITS
        self.find_pieces = re.compile(vocabulary.piece_pattern).findall
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self.split_special = re.compile(f"({special_pattern or '(?!)'})").split
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids. Each distinct chunk (whitespace plus a word) is encoded once per call."""
        data, offsets = to_utf8_buffers(texts)
        split_points = _find_safe_split_points(data, offsets)
        chunks = pc.dictionary_encode(from_utf8_buffers(data, split_points))
        packed = [self._encode_chunk(chunk) for chunk in chunks.dictionary.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // ids.itemsize
        indices = chunks.indices.to_numpy()
        token_offsets = lengths_to_offsets(lengths[indices])[
            np.searchsorted(split_points, offsets)
        ]
        return to_list_array(
            ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])],
            token_offsets,
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece in O(n log n) and return its token ids. Ties go to the leftmost pair."""
        ranks = self.ranks
        merges = self.merges
        sentinel = self.nothing
        symbols = [*map(self.byte_ids.__getitem__, piece), sentinel]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        queue = [
            rank | pos
            for pos in range(len(piece) - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            pos = entry & _POSITION_MASK
            left, right, merged = merges[entry >> _POSITION_BITS]
            if symbols[pos] != left or symbols[right_pos := next_pos[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, sentinel
            successor = next_pos[pos] = next_pos[right_pos]
            prev_pos[successor] = pos
            if (rank := ranks[symbols[prev_pos[pos]]].get(merged)) is not None:
                heappush(queue, rank | prev_pos[pos])
            if (rank := ranks[merged].get(symbols[successor])) is not None:
                heappush(queue, rank | pos)
        return [symbol for symbol in symbols if symbol != sentinel]

    def _encode_chunk(self, chunk: str) -> bytes:
        if (ids := self.known.get(chunk)) is not None:
            return ids
        if chunk[0] == " " and chunk.isascii() and chunk[1:].isalpha():
            return self._encode_piece(chunk)
        parts = []
        for part in self.split_special(chunk):
            if part in self.special:
                parts.append(array("i", [self.special[part]]).tobytes())
            else:
                parts += [
                    self.known.get(piece) or self._encode_piece(piece)
                    for piece in self.find_pieces(part)
                ]
        return b"".join(parts)

    def _encode_piece(self, piece: str) -> bytes:
        if len(self.known) >= PIECE_CACHE_SIZE:
            self.known.clear()
        ids = array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= 64:
            self.known[piece] = ids
        return ids


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no piece crosses: text boundaries and unambiguous starts of whitespace runs."""
    space_mask = is_space(data)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1 : len(data)] = space_mask[1:] & ~space_mask[:-1]
    ambiguous = np.flatnonzero(is_split[2 : len(data)] & (data[1:-1] >= 0x80))
    is_split[ambiguous[np.isin(data[ambiguous], _MULTIBYTE_SPACE_BYTES)] + 2] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def make_lazy_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Wrap :meth:`Encoder.encode` for use in a task, building the encoder on the first call."""
    encoder_cache: list[Encoder] = []

    def encode_texts(texts: pa.Array) -> pa.Array:
        if not encoder_cache:
            encoder_cache.append(Encoder(vocabulary))
        return encoder_cache[0].encode(texts)

    return encode_texts


def _decode_lists(ids: pa.Array, tokens: list[bytes]) -> pa.Array:
    lookup = pa.array([*tokens, b""], pa.binary())
    ids = ids.fill_null([])
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens)
    )
    joined = pc.binary_join(
        to_list_array(
            lookup.take(flat_ids),
            lengths_to_offsets(pc.list_value_length(ids).to_numpy()),
        ),
        b"",
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def encode(text: Column | str, path: str | None = None) -> Column:
    """Encode the full text as token ids. Null or empty text produces an empty array.

    Special token strings in the text map to their ids; no special tokens are added. This is a row-wise
    map with no shuffle; the fixed-size vocabulary is serialized in the UDF closure.
    """
    return text_udf(
        make_lazy_encoder(load_vocabulary(path or default_vocabulary_path())),
        "array<int>",
        _SLICE_BYTES,
    )(text)


def decode(ids: Column | str, path: str | None = None) -> Column:
    """Decode token ids to text, including special tokens. A null array produces an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokens = load_vocabulary(path or default_vocabulary_path()).tokens

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODED_ROWS):
                yield _decode_lists(batch[start : start + _DECODED_ROWS], tokens)

    return F.arrow_udf(decode_batches, "string")(ids)


def round_trip(text: Column | str, path: str | None = None) -> Column:
    """Return a struct of :func:`encode`'s ``ids`` and their ``decoded`` text, computed in a single Python UDF."""
    vocabulary = load_vocabulary(path or default_vocabulary_path())
    encode_texts = make_lazy_encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_lists(ids, vocabulary.tokens)], ["ids", "decoded"]
        )

    return text_udf(
        encode_and_decode, "struct<ids: array<int>, decoded: string>", _SLICE_BYTES
    )(text)
