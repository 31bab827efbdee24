"""Streaming source for landed Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skilltide.sources.files import StoragePath

DEFAULT_BATCH_BYTES = 256 << 30


def file_stream_options(max_files: int | None = None) -> dict[str, str]:
    """Return options that limit each micro-batch by bytes or ``max_files`` and never skip a file due to its age."""
    batch_limit = (
        {"maxFilesPerTrigger": str(max_files)}
        if max_files
        else {"maxBytesPerTrigger": str(DEFAULT_BATCH_BYTES)}
    )
    return {"maxFileAge": "36500d", **batch_limit}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet stream from ``path``, which may be a directory or a single file."""
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(max_files))
        .parquet(path)
    )
