"""Recursive file listing that runs in Spark tasks and returns a DataFrame."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from skilltide.sources.files import StoragePath

_ENTRY_SCHEMA = "name string, is_file boolean, size bigint, modified_ns bigint"


def list_files(
    spark: SparkSession, folder: StoragePath, skip: Callable[[str], bool] | None = None
) -> DataFrame:
    """Return ``(name, size, modified_ns)`` for every file Spark would read under ``folder``, plus empty files.

    Directories whose relative path satisfies ``skip`` are pruned. One task lists the top levels, then
    the remaining subtrees are listed in parallel. Files are emitted one directory at a time, so a task
    retains only its queue of pending directories.
    """
    uri = folder.arrow_uri()
    n_tasks = spark.sparkContext.defaultParallelism

    def should_include(entry: dict) -> bool:
        basename = entry["name"].rpartition("/")[2]
        is_hidden = basename.startswith(".") or (
            basename.startswith("_") and "=" not in basename
        )
        return not is_hidden and (
            entry["is_file"] or not (skip and skip(entry["name"]))
        )

    def walk(
        batches: Iterator[pa.RecordBatch], max_pending_dirs: float
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            pending_dirs = deque(
                entry for entry in batch.to_pylist() if not entry["is_file"]
            )
            while 0 < len(pending_dirs) < max_pending_dirs:
                infos = filesystem.get_file_info(
                    fs.FileSelector(
                        f"{base}/{pending_dirs.popleft()['name']}".rstrip("/")
                    )
                )
                metadata = (
                    (info.path[len(base) + 1 :], info.is_file, info.size, info.mtime_ns)
                    for info in infos
                )
                entries = filter(
                    should_include,
                    (dict(zip(batch.schema.names, values)) for values in metadata),
                )
                while chunk := list(islice(entries, 10_000)):
                    pending_dirs.extend(
                        entry for entry in chunk if not entry["is_file"]
                    )
                    yield pa.RecordBatch.from_pylist(
                        [entry for entry in chunk if entry["is_file"]], batch.schema
                    )
            yield pa.RecordBatch.from_pylist(list(pending_dirs), batch.schema)

    root = spark.sql(
        "SELECT '' AS name, false AS is_file, id AS size, id AS modified_ns FROM range(0, 1, 1, 1)"
    )
    top_entries = root.mapInArrow(
        lambda batches: walk(batches, 4 * n_tasks), _ENTRY_SCHEMA
    )
    entries = top_entries.repartition(n_tasks).mapInArrow(
        lambda batches: walk(batches, math.inf), _ENTRY_SCHEMA
    )
    return entries.filter("is_file").drop("is_file")
