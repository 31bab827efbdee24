"""Parse raw file lines into posting records.

A line containing one JSON object, or one array of objects, yields a record per object. Any other
non-blank line is treated as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skilltide.functions.json_text import document_objects, parse_typed_fields
from skilltide.functions.keys import parse_key_timestamp
from skilltide.schemas import POSTING


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def split_file_body(body: Column) -> Column:
    """Split a file's text into lines, using the same delimiters as Spark's line reader."""
    return F.split(body, r"\r\n|\r|\n")


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Explode ``(path, body)`` files into lines. A file that is one JSON document is treated as a single line."""
    body = F.col("body")
    lines = F.when(document_objects(body).isNotNull(), F.array(body)).otherwise(
        split_file_body(body)
    )
    return files.select(
        "path", F.lit(0).alias("split_start"), F.explode(lines).alias("line")
    )


def explode_records(lines: DataFrame) -> DataFrame:
    """Return one row per record (``record_json``) and one per malformed line (``bad_line``).

    Each row has the file's ``path`` and ``fetched_at``, and a ``place_in_file`` that orders records
    within a file even when several tasks read it. ``lines`` must come directly from the scan.
    """
    line = F.col("line")
    numbered = lines.filter(~is_blank(line)).select(
        "*",
        parse_key_timestamp(F.col("path")).alias("fetched_at"),
        F.monotonically_increasing_id().alias("line_order"),
    )
    # Discard the raw text of valid lines before exploding, to avoid copying it once per record.
    parsed = numbered.withColumn("objects", document_objects(line)).withColumn(
        "bad_line", F.when(F.col("objects").isNull(), line)
    )
    entries = F.coalesce("objects", F.array(F.lit(None).cast("string")))
    return parsed.select(
        "*", F.posexplode(entries).alias("element_no", "record_json")
    ).select(
        "path",
        "fetched_at",
        F.struct("split_start", "line_order", "element_no").alias("place_in_file"),
        "record_json",
        "bad_line",
    )


def parse_records(lines: DataFrame, schema: StructType | str = POSTING) -> DataFrame:
    """Parse records using ``schema``, keeping provenance columns. A malformed line yields a row with null fields."""
    posting = F.inline(F.array(parse_typed_fields(F.col("record_json"), schema)))
    return explode_records(lines).select("path", "fetched_at", "place_in_file", posting)
