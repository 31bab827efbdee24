"""Compact the raw zone's small files into a few large files per week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_week
from skilltide.functions.json_text import parse_typed_fields
from skilltide.functions.keys import parse_key_timestamp
from skilltide.operators.records import explode_records
from skilltide.sources.lake import Lake

RECORD, BAD_LINE = "record", "bad_line"


def compact_raw_zone(lake: Lake) -> DataFrame:
    """Compact the raw zone into ``raw_compacted`` and return weekly file, record, id and bad line counts.

    Records retain all their fields, as JSON, and their source path. The table is written in a single
    commit, partitioned by ``kind`` (``record``, or ``bad_line`` for malformed lines) and fetch week.
    The source files are not modified.
    """
    kind, record = F.col("kind"), F.col("record_json")
    entries = explode_records(lake.raw.lines()).select(
        "path",
        parse_typed_fields(record, "id string").id.alias("id"),
        record,
        "bad_line",
        F.when(record.isNull(), BAD_LINE).otherwise(RECORD).alias("kind"),
        utc_week("fetched_at").alias("fetch_week"),
    )
    table = lake.table("raw_compacted")
    # Rebalancing coalesces each week into a few files while splitting weeks that are too large for one task.
    table.overwrite(
        entries.hint("rebalance", "kind", "fetch_week"),
        partition_by=["kind", "fetch_week"],
    )

    files = lake.raw.listing().select(
        utc_week(parse_key_timestamp(F.col("path"))).alias("fetch_week"),
        F.lit("file").alias("kind"),
    )
    entries_and_files = (
        table.read()
        .select("fetch_week", "kind", "id")
        .unionByName(files, allowMissingColumns=True)
    )
    return entries_and_files.groupBy("fetch_week").agg(
        F.count_if(kind == "file").alias("n_files"),
        F.count_if(kind == RECORD).alias("n_records"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(kind == BAD_LINE).alias("n_bad_lines"),
    )
