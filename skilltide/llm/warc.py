"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Records are serialised in the JVM. Each task writes its own files, which are committed together when the job
succeeds. Reads split files at arbitrary byte offsets: :mod:`skilltide.llm.warc_boundaries` locates the
records, and each is then fetched by offset. Tasks access the folder through Arrow's filesystem API.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm.steps import stored
from skilltide.llm.warc_boundaries import (
    BLANK_LINE,
    CHUNK_BYTES,
    GZIP_WBITS,
    CorruptArchiveError,
    locate_records,
)
from skilltide.sources.files import StoragePath
from skilltide.sources.staging import write_files_atomically

RESPONSE, REVISIT = "response", "revisit"
FILE_BYTES = 1 << 30
# Used when a page's capture time is unknown.
DEFAULT_CAPTURE_TIME = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base32 alphabets of Spark's conv and of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BUFFER_BYTES = 4 << 20
_RECORD_SCHEMA = "file string, offset long, headers map<string, string>, http_header string, payload binary"


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase base32, the conventional WARC digest format."""
    hex_digest = F.sha1(payload)
    groups = (
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: dt.datetime = DEFAULT_CAPTURE_TIME,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Add archives to ``folder`` with one record per ``(page_id, url, html)`` row; other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (then URL, nulls
    lowest) becomes the response and the rest become revisits. Duplicate rows produce identical records with
    the same record id. ``html`` may be string or binary, and null is treated as empty. A null URL is written as
    ``about:blank``, spaces, tabs and line breaks in URLs are percent-encoded, and a null id is omitted.
    Empty input produces no files.

    With ``compress``, each record is a separate gzip member. Files roll over once they reach ``file_bytes``.
    Payloads are shuffled only if the duplicate lookup is too large to broadcast; Spark then splits skewed keys.
    """
    records = _serialize_records(
        pages,
        min_revisit_bytes,
        f"{captured_at.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
    )

    def generate_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Iterator[bytes]]]:
        uncompressed = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        pending = (
            (zlib.compress(record, 1, GZIP_WBITS) for record in uncompressed)
            if compress
            else uncompressed
        )

        def iter_file_records(record: bytes | None) -> Iterator[bytes]:
            remaining_bytes = file_bytes
            while record:
                yield record
                remaining_bytes -= len(record)
                record = next(pending, None) if remaining_bytes > 0 else None

        for first_record in pending:
            yield f"{uuid.uuid4().hex}.warc{'.gz' * compress}", iter_file_records(
                first_record
            )

    write_files_atomically(
        records, StoragePath(pages.sparkSession, folder), generate_archives
    )


def read_records(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the archives under ``folder``; see :func:`locate_records` and :func:`fetch_records`."""
    return fetch_records(locate_records(spark, folder, chunk_bytes, strict), folder)


def fetch_records(locations: DataFrame, folder: str) -> DataFrame:
    """Read ``(file, offset, headers, http_header, payload)`` records at the ``(file, offset, length)`` ``locations``.

    Keys in ``headers`` are lowercased, and a repeated field keeps its first value. A non-HTTP block is returned
    in full as the payload, with a null ``http_header``. Each record must fit in a task's memory.
    """
    uri = StoragePath(locations.sparkSession, folder).arrow_uri()
    types = [
        pa.string(),
        pa.int64(),
        pa.map_(pa.string(), pa.string()),
        pa.string(),
        pa.binary(),
    ]
    schema = pa.struct(
        zip(("file", "offset", "headers", "http_header", "payload"), types)
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for file, offset, data in _read_ranges(uri, batches):
            stream = (
                gzip.GzipFile(fileobj=io.BytesIO(data))
                if file.endswith(".gz")
                else io.BytesIO(data)
            )
            for record in _parse_records(stream):
                rows.append((file, offset, *record))
                n_bytes += len(record[-1]) + 1024
                if n_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))

    return locations.select("file", "offset", "length").mapInArrow(
        fetch_partition, _RECORD_SCHEMA
    )


def extract_record_metadata(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the header metadata written by :func:`write_pages` as columns, followed by ``extra_cols``."""
    headers = F.col("headers")
    return records.select(
        headers["warc-page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
        *extra_cols,
    )


def resolve_revisits(metadata: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record that holds each row's payload.

    A non-revisit record is its own original; the struct is null if a revisit's target is not in ``metadata``.
    ``metadata`` comes from :func:`extract_record_metadata` and is read several times, so it should be
    materialised. Only revisits and the records they reference are joined.
    """
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    original = F.struct(*columns).alias("original")
    revisits = metadata.filter(is_revisit)
    non_revisits = metadata.filter(~is_revisit)
    targets = non_revisits.select(F.col("record_id").alias("refers_to"), original)
    targets = targets.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    return non_revisits.select("*", original).unionByName(
        revisits.join(stored(targets), "refers_to", "left")
    )


def read_pages(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read ``(page_id, url, payload)`` for every response and revisit; the inverse of :func:`write_pages`."""
    records = extract_record_metadata(
        read_records(spark, folder, chunk_bytes), "payload"
    )
    pages = stored(records.filter(F.col("record_type").isin(RESPONSE, REVISIT)))
    return resolve_revisits(pages, ["payload"]).select(
        "page_id", "url", "original.payload"
    )


def _serialize_records(
    pages: DataFrame, min_revisit_bytes: int, warc_date: str
) -> DataFrame:
    """Serialise each page to WARC format in a binary ``record`` column."""
    payload = F.col("payload")
    page = F.col("page")
    original = F.col("original")
    url = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    hashed_pages = pages.select(
        F.struct("page_id", "url", url.alias("uri")).alias("page"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.sha2(payload, 256))
    by_content = hashed_pages.filter(F.length(payload) >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(F.max(page).alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )

    def build_record_id(page_col: Column) -> Column:
        pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(
            F.md5(F.concat("content", F.to_json(page_col))),
            pattern,
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    is_revisit = F.coalesce(original != page, F.lit(False))
    http_header = F.format_string(_HTTP_HEADER, F.length(payload))
    body = F.when(is_revisit, b"").otherwise(payload)
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id.cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original.uri),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length(body)).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    record = F.concat(
        header.cast("binary"),
        F.lit(BLANK_LINE),
        http_header.cast("binary"),
        body,
        F.lit(BLANK_LINE),
    )
    return hashed_pages.join(stored(originals), "content", "left").select(
        record.alias("record")
    )


def _read_ranges(
    uri: str, locations: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, int, bytes]]:
    """Yield ``(file, offset, data)`` for each byte range. Nearby ranges share one buffered read."""
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    buffered_file, buffer_start, buffer = None, 0, b""
    for batch in locations:
        for file, offset, length in zip(*batch.to_pydict().values()):
            if (
                file != buffered_file
                or not buffer_start <= offset <= buffer_start + len(buffer) - length
            ):
                with filesystem.open_input_file(f"{base_path}/{file}") as source:
                    buffer = source.read_at(
                        min(max(length, _BUFFER_BYTES), source.size() - offset), offset
                    )
                buffered_file, buffer_start = file, offset
            yield file, offset, buffer[
                offset - buffer_start : offset - buffer_start + length
            ]


def _parse_records(
    stream: BinaryIO,
) -> Iterator[tuple[list[tuple[str, str]], str | None, bytes]]:
    """Yield the WARC headers, HTTP header and payload of each record in ``stream``; a gzip member may hold several."""
    while stream.readline():
        lines = []
        while line := stream.readline().removesuffix(b"\r\n"):
            is_continuation = line[0] in b" \t" and lines
            lines.append(
                lines.pop() + b" " + line.lstrip() if is_continuation else line
            )
        headers = {}
        for line in lines:
            name, _, value = line.decode(errors="replace").partition(":")
            headers.setdefault(name.lower(), value.strip(" \t"))
        length = headers.get("content-length", "")
        block = stream.read(int(length)) if length.isdecimal() else None
        if block is None or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptArchiveError(
                f"The record {headers.get('warc-record-id')} does not end where it says."
            )
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_header, _, payload = block.partition(BLANK_LINE)
            yield list(headers.items()), http_header.decode(errors="replace"), payload
        else:
            yield list(headers.items()), None, block
