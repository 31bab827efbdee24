"""The raw zone: JSON files in nested, date-partitioned directories, addressed by relative key.

Files are read with Spark's own reader. Spark cannot write a file with an exact name and omits
zero-byte files, so tasks use Arrow filesystems for those two cases.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_day
from skilltide.functions.keys import DEFAULT_PREFIX, parse_key_timestamp
from skilltide.sources.files import StoragePath, escape_glob
from skilltide.sources.listing import list_files
from skilltide.sources.staging import recover_commits, write_files_atomically

# File extensions from which Spark infers a compression codec.
_CODEC_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


class RawZone:
    """Read and write access to all non-hidden files under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = StoragePath(spark, root)
        self.root = str(self._folder)

    def write(self, files: DataFrame) -> None:
        """Write each ``(path, body)`` row as a UTF-8 file, overwriting only a file with the same key.

        The files are committed atomically: a failed job neither adds nor overwrites any of them.
        """

        def generate_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, list[pa.Buffer]]]:
            for batch in batches:
                yield from (
                    (name.as_py(), [body.as_buffer()])
                    for name, body in zip(*batch.columns)
                )

        write_files_atomically(
            files.select(_encode_file_name(F.col("path")).alias("name"), "body"),
            self._folder,
            generate_files,
        )

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read ``(path, split_start, line)`` rows, in file order within each split. Large files are split.

        If ``files`` (rows of a listing) is given, no other file or directory is opened. The file names
        are collected to the driver, as they are for any scan.
        """
        if files is None:
            return self._with_keys(
                self.spark.read.text(
                    self._committed().pattern(), recursiveFileLookup=True
                )
            )
        paths = [
            escape_glob(f"{self.root}/{name}")
            for (name,) in files.select("name").collect()
        ]
        return self._with_keys(self.spark.read.text(paths, recursiveFileLookup=True))

    def whole_files(self) -> DataFrame:
        """Return ``(path, body)`` for every file, including empty files."""
        text_df = self.spark.read.text(
            self._committed().pattern(), wholetext=True, recursiveFileLookup=True
        )
        # Strip the byte-order mark for consistency with the line reader, which skips it.
        body = F.regexp_replace("line", "\\A\ufeff", "")
        empty_files = (
            self.listing()
            .filter(F.col("size") == 0)
            .select("path", F.lit("").alias("body"))
        )
        return (
            self._with_keys(text_df)
            .select("path", body.alias("body"))
            .unionByName(empty_files)
        )

    def listing(self, skip: Callable[[str], bool] | None = None) -> DataFrame:
        """Return the :func:`list_files` metadata for each file, with its key as ``path``."""
        return list_files(self.spark, self._committed(), skip).withColumn(
            "path", _decode_file_name(F.col("name"))
        )

    def fetched_between(
        self, start_date: dt.date, end_date: dt.date, prefix: str = DEFAULT_PREFIX
    ) -> DataFrame:
        """Return the :meth:`listing` of files whose key timestamp is in the inclusive UTC date range or is missing.

        Year, month and day partitions under ``prefix`` that fall outside the range are pruned, so any file
        in one of them is excluded regardless of its own timestamp.
        """
        partition_pattern = re.compile(
            rf"(?:^|/){re.escape(prefix)}/(\d{{4}}(?:/\d\d){{0,2}})$"
        )
        low, high = (
            day.isoformat().replace("-", "/") for day in (start_date, end_date)
        )

        def is_out_of_range(folder: str) -> bool:
            match = partition_pattern.search(unquote(folder))
            return bool(match) and not low[: len(match[1])] <= match[1] <= high

        day = utc_day(parse_key_timestamp(F.col("path")))
        return self.listing(is_out_of_range).filter(
            day.isNull() | day.between(start_date, end_date)
        )

    def _committed(self) -> StoragePath:
        recover_commits(self.spark, self._folder)
        return self._folder

    def _with_keys(self, text_df: DataFrame) -> DataFrame:
        root_pattern = f"^[^:]+:(//[^/]*)?(/[^/]+){{{self._folder.depth()}}}/"
        name = _decode_file_name(
            F.regexp_replace("_metadata.file_path", root_pattern, "")
        )
        return text_df.select(
            _decode_file_name(name).alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line"),
        )


def _encode_file_name(key: Column) -> Column:
    """Percent-encode a key to prevent path traversal and keep Spark from treating the file as hidden or compressed.

    Date-partitioned keys are unchanged.
    """
    name = F.replace(
        F.replace(F.url_encode(key), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")
    )
    name = F.regexp_replace(
        F.regexp_replace(name, r"(?<=.)(?<!%2F)%2F(?=.)", "/"),
        _CODEC_SUFFIX_PATTERN,
        "%2E$1",
    )
    return F.regexp_replace(
        F.regexp_replace(name, r"(^|/)\.", "$1%2E"), "(^|/)_", "$1%5F"
    )


def _decode_file_name(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
