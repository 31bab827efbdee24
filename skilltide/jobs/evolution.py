"""Schema evolution: backfill feed fields missing from the declared schema without retagging postings.

The raw zone retains every field. A single scan reads the new fields into a narrow table, which is
joined to bronze and silver. Subsequent rebuilds and refreshes also read these fields.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from skilltide.functions.text import fingerprint
from skilltide.operators.dedupe import drop_null_ids
from skilltide.operators.ranking import get_latest_per_key
from skilltide.operators.records import parse_records
from skilltide.schemas import POSTING, POSTING_FIELDS
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table

# Metadata, derived and temporary columns that the layers add to postings.
RESERVED_NAMES = frozenset(
    "path fetched_at record_id landed_at place_in_file skills seniority work_mode ingest_week".split()
    + "text rank action stored".split()
)
_RECORD_JOIN_KEYS = ["id", "path", "_declared"]


def add_fields(lake: Lake, fields: StructType | str) -> None:
    """Add ``fields``, such as ``"url string, pay struct<currency: string>"``, to bronze and silver.

    Each posting is backfilled from its own source record, never from another version. Values are null if
    they are missing or mistyped, or if the record is no longer in the raw zone. Existing rows and columns
    are preserved. Fields that already exist with the same type are skipped, so the job is safe to rerun.
    A field that conflicts with an existing column raises ``ValueError`` before anything is written.
    """
    fields = DataType.fromDDL(fields) if isinstance(fields, str) else fields
    _validate_field_names(fields)
    if "path" not in lake.bronze.read().columns:
        raise ValueError(
            "Bronze was not built from the raw zone, so its postings' records cannot be found there."
        )
    missing_in_bronze = _get_missing_fields(lake.bronze, fields)
    missing_in_silver = (
        _get_missing_fields(lake.silver, fields) if lake.silver.exists() else []
    )
    if not missing_in_bronze and not missing_in_silver:
        return

    field_values = save_and_reload(
        _read_raw_field_values(
            lake, [field for field in fields if field.name not in POSTING_FIELDS]
        )
    )
    bronze = lake.bronze.latest()
    silver = lake.silver.latest()
    if missing_in_bronze:
        lake.bronze.overwrite(
            _backfill_fields(lake.bronze.read(), field_values, missing_in_bronze),
            basis=bronze.basis,
        )
    if missing_in_silver:
        # If silver was behind bronze, keep its old basis so that the next merge brings it up to date.
        basis = (
            lake.bronze.latest().version
            if silver.basis == bronze.version
            else silver.basis
        )
        lake.silver.overwrite(
            _backfill_fields(lake.silver.read(), field_values, missing_in_silver),
            basis=basis,
            logic=silver.logic,
        )


def _validate_field_names(fields: StructType) -> None:
    names = [name.lower() for name in fields.names]
    for name in names:
        if (
            name in RESERVED_NAMES
            or names.count(name) > 1
            or not re.fullmatch(r"[a-z][a-z0-9_]*", name)
        ):
            raise ValueError(
                f"The field name {name!r} is reserved, repeated or not a plain column name."
            )


def _get_missing_fields(table: Table, fields: StructType) -> list[str]:
    existing_columns = {
        column.name.lower(): column.simpleString() for column in table.latest().schema
    }
    for field in fields:
        if (column := existing_columns.get(field.name.lower())) not in (
            None,
            field.simpleString(),
        ):
            raise ValueError(
                f"The field {field.simpleString()} clashes with the column {column} of {table.path}."
            )
    return [name for name in fields.names if name.lower() not in existing_columns]


def _read_raw_field_values(lake: Lake, fields: list[StructField]) -> DataFrame:
    """Read ``fields`` from the last record per id in each raw file, replacing the record's text with a digest."""
    records = drop_null_ids(
        parse_records(lake.raw.lines(), StructType([*POSTING.fields, *fields]))
    )
    projected = _with_digest(records).select(
        *_RECORD_JOIN_KEYS, "place_in_file", *(field.name for field in fields)
    )
    return get_latest_per_key(projected, ["id", "path"], ["place_in_file"]).drop(
        "place_in_file"
    )


def _backfill_fields(
    postings: DataFrame, field_values: DataFrame, field_names: list[str]
) -> DataFrame:
    joined = _with_digest(postings).join(
        field_values.select(*_RECORD_JOIN_KEYS, *field_names), _RECORD_JOIN_KEYS, "left"
    )
    return joined.select(*postings.columns, *field_names)


def _with_digest(postings: DataFrame) -> DataFrame:
    return postings.withColumn("_declared", fingerprint(*POSTING_FIELDS))
