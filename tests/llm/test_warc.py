"""All pages and archives are synthetic test data; some deliberately contain fake records or are corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skilltide.llm import queries, warc, warc_boundaries
from skilltide.llm.warc_boundaries import Chunk, CorruptArchiveError, locate_records
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    sorted_rows,
    run_reference_sql,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, length: int | None = None) -> bytes:
    content_length = len(block) if length is None else length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (content_length, block)
    )


def read_records_sequentially(data: bytes) -> list[tuple[dict, bytes]]:
    """Parse WARC records sequentially from the first byte, as a reference implementation."""
    records = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and rest[length : length + 4] == b"\r\n\r\n"
        records.append((fields, rest[:length]))
        data = rest[length + 4 :]
    return records


# Payloads that embed whole archives, a fake record ending at the enclosing record's boundary, and one overrunning it.
FAKE_RECORD_PAYLOADS = [
    record(b"a") * 9,
    b"x\r\n\r\n" + record(b"b")[:-4],
    record(record(record(b"c"))),
    record(b"d", 700),
]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 9), min_size=1, max_size=40))
def test_pointer_jumping_matches_sequential_traversal(steps):
    offsets = 2 * np.arange(len(steps))
    successors = offsets + [
        step if step > 6 else 2 * ((step + 1) // 2) for step in steps
    ]
    exits = warc_boundaries.find_chain_exits(offsets, successors)
    successor_by_offset = dict(zip(offsets, successors))
    for entry, actual_exit in zip(offsets, exits):
        chain = [entry]
        while chain[-1] in successor_by_offset:
            chain.append(successor_by_offset[chain[-1]])
        assert [
            *offsets[
                warc_boundaries.compute_reachable_mask(offsets, successors, entry)
            ],
            actual_exit,
        ] == chain


@pytest.mark.parametrize("is_gzip", [False, True])
def test_each_candidate_is_found_once_regardless_of_chunk_size(is_gzip):
    encode = (lambda data: gzip.compress(data, 0)) if is_gzip else bytes
    file = pa.BufferReader(
        b"".join(
            encode(record(block))
            for block in (*FAKE_RECORD_PAYLOADS, encode(record(b"e")), b"f" * 20_000)
        )
    )
    expected = list(Chunk(file, 0, file.size()).candidates(is_gzip))
    assert len(expected) > len(FAKE_RECORD_PAYLOADS) + 2
    for chunk_bytes in (1, 2, 7, 100):
        chunks = (
            Chunk(file, start, chunk_bytes)
            for start in range(0, file.size(), chunk_bytes)
        )
        assert [
            candidate for chunk in chunks for candidate in chunk.candidates(is_gzip)
        ] == expected


@pytest.mark.parametrize("chunk_bytes", [150, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, chunk_bytes):
    blocks = random.Random(0).choices(
        [*FAKE_RECORD_PAYLOADS, b"", b"WARC/1.", gzip.compress(record(b"e")) * 3], k=30
    )
    parts_by_file = {
        "plain.warc": [record(block) for block in blocks],
        "nested/stored.warc.gz": [gzip.compress(record(block), 0) for block in blocks],
        "nested/empty.warc": [],
    }
    expected = [("one member.warc.gz", 0, block) for block in blocks]
    (tmp_path / "nested").mkdir()
    (tmp_path / "one member.warc.gz").write_bytes(
        gzip.compress(b"".join(parts_by_file["plain.warc"]))
    )
    for name, parts in parts_by_file.items():
        (tmp_path / name).write_bytes(b"".join(parts))
        expected += [
            (name, sum(map(len, parts[:i])), blocks[i]) for i in range(len(parts))
        ]
    records_df = warc.read_records(spark, str(tmp_path), chunk_bytes).select(
        "file", "offset", "payload"
    )
    assert sorted_rows(records_df.collect()) == sorted_rows(expected)


def test_corrupt_file_raises_if_strict_and_returns_valid_prefix_otherwise(
    spark, tmp_path
):
    valid_record = record(b"whole")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + record(record(b"inner") * 5)[:-30]
    )
    (tmp_path / "foreign.warc").write_bytes(b"junk\r\n\r\n" + valid_record)
    with pytest.raises(
        CorruptArchiveError,
        match=f"cut.warc at byte {len(valid_record)} of .*foreign.warc at byte 0",
    ):
        locate_records(spark, str(tmp_path))
    assert locate_records(spark, str(tmp_path), strict=False).collect() == [
        ("cut.warc", 0, len(valid_record))
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_and_parse_with_sequential_reader(
    spark, tmp_path, compress
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(block.decode() for block in FAKE_RECORD_PAYLOADS),
        "é" * 3_000_000,
        *["a hot payload"] * 30,
        "one",
        "one",
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        rows[5],
        (None, None, "a hot payload"),
        (-1, "http://a b\r\nContent-Length: 0", "x"),
    ]
    extra_cols = {
        name: F.lit("extra")
        for name in (
            *CONFLICTING_COLUMN_NAMES,
            "payload",
            "page",
            "original",
            "content",
            "record",
        )
    }
    pages_df = (
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2).withColumns(extra_cols)
    )
    warc.write_pages(
        pages_df,
        str(tmp_path),
        min_revisit_bytes=4,
        compress=compress,
        file_bytes=5_000,
    )

    expected_uris = {
        None: "about:blank",
        rows[-1][1]: "http://a%20b%0D%0AContent-Length:%200",
    }
    expected = [
        (page_id, expected_uris.get(url, url), (html or "").encode())
        for page_id, url, html in rows
    ]
    assert sorted_rows(
        warc.read_pages(spark, str(tmp_path), chunk_bytes=1 << 20).collect()
    ) == sorted_rows(expected)

    files = [
        path.read_bytes()
        for path in tmp_path.glob("*.warc.gz" if compress else "*.warc")
    ]
    records = [
        rec
        for data in files
        for rec in read_records_sequentially(
            gzip.decompress(data) if compress else data
        )
    ]
    responses = {
        rec[0]["WARC-Record-ID"]: rec
        for rec in records
        if rec[0]["WARC-Type"] == "response"
    }
    revisits = [fields for fields, _ in records if fields["WARC-Type"] == "revisit"]
    assert len(files) > 2 and len(records) == len(rows) and len(revisits) == 30
    assert {
        responses[fields["WARC-Refers-To"]][0]["WARC-Page-ID"] for fields in revisits
    } == {str(len(texts) - 3)}
    for fields, block in responses.values():
        digest = base64.b32encode(
            hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest()
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest.decode()}"


def test_failed_job_leaves_no_archive(spark, tmp_path):
    url = F.when(F.col("id") == 7, F.raise_error("lost")).otherwise("x").alias("url")
    pages_df = spark.range(8, numPartitions=4).select(
        F.col("id").alias("page_id"), url, F.lit("").alias("html")
    )
    with pytest.raises(PySparkException):
        warc.write_pages(pages_df, str(tmp_path), min_revisit_bytes=1)
    assert not list(tmp_path.glob("*.warc*"))


@pytest.mark.parametrize(
    "texts",
    [
        None,
        [],
        [
            *EDGE_CASE_TEXTS,
            "one",
            None,
            *(block.decode() for block in FAKE_RECORD_PAYLOADS * 2),
        ],
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, texts):
    data_dir = sample_dir if texts is None else str(tmp_path)
    if texts is not None:
        rows = [(page_id, None, text) for page_id, text in enumerate(texts)]
        spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
            f"{data_dir}/pages.parquet"
        )
    assert sorted_rows(
        queries.warc_round_trip(spark, data_dir).collect()
    ) == run_reference_sql(queries.warc_round_trip, data_dir)
