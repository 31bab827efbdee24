"""Write files with exact names, using a single commit for the whole job.

Spark's built-in writers generate their own file names. Here, tasks stage files in a hidden directory
and emit a manifest row for each. Spark commits these rows for only one successful attempt per task::

    _staging/<job>/drafts/     staged files with random names
    _staging/<job>/plan/       manifest mapping each staged file to its final name
    _staging/<job>/COMMITTED   commit marker, written once every task has succeeded

Before the marker is written, nothing is visible and a failed job leaves no output. After that, the job is
committed and its staged files are moved into place. :func:`recover_commits` resumes an interrupted move.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from skilltide.sources.files import StoragePath

# Maps a task's record batches to its output files, as (relative path, byte chunks) pairs.
FileGenerator = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[str, Iterable[bytes]]]
]

_STAGING = "_staging"
_COMMITTED = "COMMITTED"
_PUBLISHED = "PUBLISHED"
_MANIFEST_SCHEMA = "draft string, name string"


def write_files_atomically(
    rows: DataFrame, output_dir: StoragePath, generate_files: FileGenerator
) -> None:
    """Atomically write the files generated from ``rows`` to ``output_dir``, overwriting any with the same name."""
    spark = rows.sparkSession
    job_dir = output_dir / _STAGING / uuid.uuid4().hex
    staging_uri = (job_dir / "drafts").arrow_uri()

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, staging_dir = fs.FileSystem.from_uri(staging_uri)
        manifest = []
        for name, chunks in generate_files(batches):
            manifest.append({"draft": uuid.uuid4().hex, "name": name})
            with filesystem.open_output_stream(
                f"{staging_dir}/{manifest[-1]['draft']}", None, 1 << 16
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)
        if manifest:
            yield pa.RecordBatch.from_pylist(manifest)

    recover_commits(spark, output_dir)
    (job_dir / "drafts").make_folder()
    try:
        rows.mapInArrow(stage_files, _MANIFEST_SCHEMA).write.json(str(job_dir / "plan"))
    except BaseException:
        job_dir.remove()
        raise
    (job_dir / _COMMITTED).create_text("")
    _publish(spark, job_dir, output_dir)
    job_dir.remove()


def recover_commits(spark: SparkSession, output_dir: StoragePath) -> None:
    """Publish the remaining staged files of any job that was interrupted after its commit."""
    for name in (output_dir / _STAGING).children():
        job_dir = output_dir / _STAGING / name
        if (job_dir / _COMMITTED).exists() and not (job_dir / _PUBLISHED).exists():
            _publish(spark, job_dir, output_dir)
            (job_dir / _PUBLISHED).create_text("")


def _publish(
    spark: SparkSession, job_dir: StoragePath, output_dir: StoragePath
) -> None:
    staging_uri = (job_dir / "drafts").arrow_uri()
    output_uri = output_dir.arrow_uri()

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, staging_dir), (_, base) = fs.FileSystem.from_uri(
            staging_uri
        ), fs.FileSystem.from_uri(output_uri)
        for batch in batches:
            for staged_name, name in zip(*batch.to_pydict().values()):
                filesystem.create_dir(f"{base}/{name}".rpartition("/")[0])
                try:
                    filesystem.move(f"{staging_dir}/{staged_name}", f"{base}/{name}")
                except FileNotFoundError:
                    # Another attempt may have already moved the staged file.
                    if not filesystem.get_file_info(f"{base}/{name}").is_file:
                        raise
            yield batch

    manifest = spark.read.schema(_MANIFEST_SCHEMA).json((job_dir / "plan").pattern())
    manifest.mapInArrow(move_files, _MANIFEST_SCHEMA).write.format("noop").mode(
        "append"
    ).save()
