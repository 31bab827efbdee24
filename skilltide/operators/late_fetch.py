"""Deduplicate a file-backed table without shuffling its text columns.

The latest rows are selected using only IDs and versions. Their location hashes are written to the shared
directory, one small file per chunk of an input file. A second scan then filters to those rows in place,
with each task loading hashes only for the chunks it reads. Nothing is broadcast.

This shuffles about a tenth of the bytes, but reads the table twice and is slower on a single
machine. It is intended for clusters with limited network bandwidth or shuffle disk space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.dedupe import current_postings, drop_null_ids
from skilltide.scratch import new_scratch_path
from skilltide.sources.files import StoragePath

# A chunk spans 2**STRETCH_BITS rows, which bounds how much a task loads regardless of file size.
STRETCH_BITS = 20


def current_postings_in_place(copies: DataFrame) -> DataFrame:
    """Return the same rows as :func:`current_postings`. ``copies`` must come directly from a Parquet scan."""
    spark = copies.sparkSession
    path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    keys = {
        "_stretch": F.xxhash64(path, F.shiftright(row_index, STRETCH_BITS)),
        "_place": F.xxhash64(path, row_index),
    }
    keyed = drop_null_ids(copies).withColumns(keys)
    index_dir = new_scratch_path(spark, "winners")
    latest_keys = current_postings(keyed).select(
        F.col("_stretch").alias("stretch"), "_place"
    )
    latest_keys.repartition("stretch").write.partitionBy("stretch").parquet(index_dir)
    uri = StoragePath(spark, index_dir).arrow_uri()

    def is_latest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        @lru_cache(maxsize=2)
        def load_latest_keys(chunk_id: int) -> np.ndarray:
            # A chunk with no latest rows has no partition. Fail if the base path is missing, or all rows would be lost.
            partition_info, base_info = filesystem.get_file_info(
                [f"{base_path}/stretch={chunk_id}", base_path]
            )
            if base_info.type == fs.FileType.NotFound:
                raise FileNotFoundError(f"The executors cannot see {index_dir}.")
            if partition_info.type == fs.FileType.NotFound:
                return np.zeros(0, np.int64)
            return pq.read_table(partition_info.path, filesystem=filesystem)[
                "_place"
            ].to_numpy()

        for batch in batches:
            chunk_ids, row_keys = (column.to_numpy() for column in batch)
            mask = np.zeros(len(chunk_ids), bool)
            for chunk_id in np.unique(chunk_ids).tolist():
                mask[chunk_ids == chunk_id] = np.isin(
                    row_keys[chunk_ids == chunk_id], load_latest_keys(chunk_id)
                )
            yield pa.array(mask)

    return keyed.filter(F.arrow_udf(is_latest, "boolean")(*keys)).select(
        current_postings(copies).columns
    )
