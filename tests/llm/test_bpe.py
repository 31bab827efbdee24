from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skilltide.llm import bpe, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u2028",
    "\u3000",
    "\u1680",
    "\u205f",
]
FRAGMENTS += [
    "'s",
    "'LL",
    "'",
    "the",
    "aaaa",
    "é",
    "À",
    "e\u0301",
    "漢",
    "😀",
    "12",
    "²",
    "!",
    "<|endoftext|>",
    "<|",
    "\0",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.load_vocabulary(bpe.default_vocabulary_path()))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
        ).map("".join)
    )
)
def test_token_ids_match_reference_tokenizer(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_pre_tokenization_and_encoding_match_reference_across_code_points(
    library, encoder
):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    # Placing each character next to a letter, a digit and an apostrophe distinguishes all four character classes.
    texts = [
        "".join(f"a{char}1{char}'s" for char in characters[start::2_000])
        for start in range(2_000)
    ]
    for text in texts:
        expected_pieces = [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert encoder.find_pieces(text) == expected_pieces
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts[::20], add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts[::20])).to_pylist() == expected


def test_edge_case_rows_round_trip_exactly(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|> b", " " * 5_000]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows)
    result_df = docs_df.select("doc_id", bpe.encode("text").alias("ids")).withColumn(
        "text", bpe.decode("ids")
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)
    assert queries.compute_token_digests(documents(spark, [])).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    partial_emoji_ids = library.encode("😀").ids[:1]
    ids_df = spark.createDataFrame(
        [([64, None, -1, 99_999, 65],), (None,), (partial_emoji_ids,)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(bpe.decode("ids")).collect()] == [
        "ab",
        "",
        library.decode(partial_emoji_ids),
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_query_matches_reference_tokenizer(spark, sample_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = queries.read_table(spark, sample_dir, "documents").collect()
    token_ids = [
        library.encode(row.text or "", add_special_tokens=False).ids for row in rows
    ]
    expected = [
        (
            row.doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for row, ids in zip(rows, token_ids)
    ]
    assert sorted_rows(
        queries.bpe_round_trip(spark, sample_dir).collect()
    ) == sorted_rows(expected)
