"""Locate WARC records in parallel by validating the chain of record boundaries.

A task that starts mid-file cannot distinguish a record from identical bytes inside a payload, such as
a nested archive. Each task therefore emits every *candidate* in its chunk, along with the offset where
its successor would start. The real records are those reachable from the start of the file. Pointer
jumping finds them at two levels: within a chunk using arrays, and across chunks using a number of
joins logarithmic in the chunks per file.

In an uncompressed file, a candidate is a version line after a blank line. In a ``.gz`` file, it is a
gzip member whose decompressed data starts with a version line. Only offsets are shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm.steps import stored
from skilltide.sources.files import StoragePath
from skilltide.sources.listing import list_files

CHUNK_BYTES = 32 << 20
MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_PIECE_BYTES, _READ_BYTES = 8 << 10, 1 << 20
_LOCATION_KEY = ["file", "offset"]
_CHUNK_SCAN_SCHEMA = "file string, start long, offsets array<long>, successors array<long>, exits array<long>"


class CorruptArchiveError(ValueError):
    """Raised when a file's records do not form an unbroken chain from its first byte to its last."""


def locate_records(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Return ``(file, offset, length)`` for every record or gzip member in the files under ``folder``.

    Empty files and folders produce no rows. A truncated file or one containing non-WARC data raises
    :class:`CorruptArchiveError`; with ``strict=False``, the records before the corruption are returned.
    """
    root = StoragePath(spark, folder)
    uri = root.arrow_uri()
    files = stored(
        list_files(spark, root)
        .filter(F.col("size") > 0)
        .select(F.col("name").alias("file"), "size")
    )
    n_chunks, n_bytes = files.agg(
        F.sum(F.ceil(F.col("size") / chunk_bytes)), F.sum("size")
    ).first()
    n_partitions = min(
        n_chunks or 1,
        max((n_bytes or 0) // CHUNK_BYTES, 2 * spark.sparkContext.defaultParallelism),
    )

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            with filesystem.open_input_file(f"{base_path}/{chunk['file']}") as file:
                candidates = list(
                    Chunk(file, chunk["start"], chunk_bytes).candidates(
                        chunk["file"].endswith(".gz")
                    )
                )
            if candidates:
                offsets, successors = np.array(candidates).T
                arrays = {
                    "offsets": offsets,
                    "successors": successors,
                    "exits": find_chain_exits(offsets, successors),
                }
                yield pa.record_batch(
                    {name: [value] for name, value in (chunk | arrays).items()}
                )

    def filter_reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, entry_offset, *arrays in zip(
                *batch.select(["file", "entry", "offsets", "successors"]).columns
            ):
                offsets, successors = (values.values.to_numpy() for values in arrays)
                reachable = compute_reachable_mask(
                    offsets, successors, entry_offset.as_py()
                )
                columns = [
                    pa.repeat(file, np.count_nonzero(reachable)),
                    offsets[reachable],
                    (successors - offsets)[reachable],
                ]
                yield pa.record_batch(columns, ["file", "offset", "length"])

    starts = F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(chunk_bytes).cast("long")
    )
    chunks = files.select("file", F.explode(starts).alias("start")).repartition(
        n_partitions
    )
    chunks = stored(chunks.mapInArrow(scan_chunks, _CHUNK_SCAN_SCHEMA))
    entries = _find_chunk_entry_offsets(chunks)
    if strict:
        _validate_end_offsets(files, entries)
    start = (F.col("offset") - F.col("offset") % chunk_bytes).alias("start")
    reachable_chunks = chunks.join(
        entries.select("file", start, F.col("offset").alias("entry")), ["file", "start"]
    )
    return reachable_chunks.repartition(n_partitions).mapInArrow(
        filter_reachable, "file string, offset long, length long"
    )


class Chunk:
    """A byte range of an open file. A candidate belongs to the chunk it starts in, but may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, length: int) -> None:
        self.file, self.size = file, file.size()
        self.start, self.end = start, min(start + length, self.size)
        self.base = max(start - len(BLANK_LINE), 0)
        self.data = file.read_at(
            min(self.end + _PIECE_BYTES, self.size) - self.base, self.base
        )

    def candidates(self, is_gzip: bool) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offsets of each complete candidate record."""
        magic, get_length = (
            (GZIP_MAGIC, self._member_length)
            if is_gzip
            else (MAGIC, self._record_length)
        )
        pos = self.start - self.base
        while (
            pos := self.data.find(magic, pos, self.end - self.base + len(magic) - 1)
        ) >= 0:
            offset = self.base + pos
            if (length := get_length(offset)) and offset + length <= self.size:
                yield offset, offset + length
            pos += 1

    def _record_length(self, offset: int) -> int | None:
        pos = offset - self.base
        if not _RECORD_START.match(self.data, pos) or (
            offset and not self.data.endswith(BLANK_LINE, 0, pos)
        ):
            return None
        header = bytearray()
        for block in self._pieces(offset):
            search_start = max(len(header) - len(BLANK_LINE), 0)
            header += block
            if (header_end := header.find(BLANK_LINE, search_start)) >= 0:
                length_match = _CONTENT_LENGTH.search(header, 0, header_end + 2)
                return length_match and header_end + int(length_match[1]) + 2 * len(
                    BLANK_LINE
                )
        return None

    def _member_length(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        prefix = b""
        length = 0
        for block in self._pieces(offset):
            try:
                prefix += decompressor.decompress(block)[: len(MAGIC) - len(prefix)]
            except zlib.error:
                return None
            length += len(block)
            if decompressor.eof or not MAGIC.startswith(prefix):
                return (
                    length - len(decompressor.unused_data) if prefix == MAGIC else None
                )
        return None

    def _pieces(self, offset: int) -> Iterator[bytes]:
        """Yield the file's contents in small blocks, starting at ``offset``."""
        buffer, buffer_start = self.data, self.base
        while offset < self.size:
            if offset >= buffer_start + len(buffer):
                buffer = self.file.read_at(min(_READ_BYTES, self.size - offset), offset)
                buffer_start = offset
            yield buffer[offset - buffer_start : offset - buffer_start + _PIECE_BYTES]
            offset = min(offset + _PIECE_BYTES, buffer_start + len(buffer))


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not in ``offsets``, which must be sorted ascending."""
    pointers = _get_successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def compute_reachable_mask(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> np.ndarray:
    """Return a mask of candidates reachable from ``entry_offset``. Each step doubles the jump length and coverage."""
    pointers = _get_successor_indices(offsets, successors)
    reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return reachable


def _get_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor; the last candidate in a chain points to itself."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _find_chunk_entry_offsets(chunks: DataFrame) -> DataFrame:
    """Return ``(file, offset, jump)``: where the chain from byte 0 enters each chunk, and where that chain ends."""
    candidate_entries = chunks.select(
        "file", F.explode(F.array_distinct(F.array_append("exits", 0))).alias("offset")
    )
    edges = chunks.select(
        "file", F.inline(F.arrays_zip("offsets", "exits")).alias("offset", "jump")
    )
    nodes = stored(
        edges.join(candidate_entries, _LOCATION_KEY, "left_semi").withColumn(
            "reached", F.col("offset") == 0
        )
    )
    while True:
        targets = nodes.filter("reached").select(
            "file", F.col("jump").alias("offset"), F.col("reached").alias("hit")
        )
        marked = nodes.join(targets.distinct(), _LOCATION_KEY, "left")
        if marked.filter(F.col("hit") & ~F.col("reached")).isEmpty():
            return nodes.filter("reached").drop("reached")
        next_hops = nodes.select(
            "file", F.col("offset").alias("jump"), F.col("jump").alias("onward")
        )
        updated_nodes = marked.join(next_hops, ["file", "jump"], "left").select(
            *_LOCATION_KEY,
            F.coalesce("onward", "jump").alias("jump"),
            F.coalesce("hit", "reached").alias("reached"),
        )
        nodes = stored(updated_nodes)


def _validate_end_offsets(files: DataFrame, entries: DataFrame) -> None:
    end_offsets = files.join(
        entries.filter(F.col("offset") == 0), "file", "left"
    ).fillna(0, ["jump"])
    if (
        corrupt_files := end_offsets.filter(F.col("jump") != F.col("size"))
        .orderBy("file")
        .take(5)
    ):
        locations = ", ".join(
            f"{row.file} at byte {row.jump} of {row['size']}" for row in corrupt_files
        )
        raise CorruptArchiveError(f"No whole WARC record starts in {locations}.")
