"""Declared schemas. Nothing is inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_LONG = LongType()
_INSTANT = TimestampType()
_TEXT_ARRAY = ArrayType(_TEXT)

# Posting fields expected from the feed; any others are kept only in the raw zone.
POSTING = _struct(
    id=_TEXT,
    position=_TEXT,
    company=_TEXT,
    description=_TEXT,
    location=_TEXT,
    tags=_TEXT_ARRAY,
    date=_TEXT,
    salary_min=_LONG,
    salary_max=_LONG,
)
POSTING_FIELDS = tuple(POSTING.names)

# One row per posting per fetch. Rows with the same record_id are redeliveries.
LANDED_POSTING = StructType(
    _struct(record_id=_LONG, fetched_at=_INSTANT, landed_at=_INSTANT).fields
    + POSTING.fields
)

# One row per feed request. Rows with the same fetch_id are redeliveries.
FETCH = _struct(
    fetch_id=_LONG, fetched_at=_INSTANT, http_status=IntegerType(), payload=_TEXT
)

ARCHIVED_FILE = _struct(path=_TEXT, body=_TEXT)

# Weekly metrics for one skill, as passed to the report writer.
TREND = _struct(
    skill=_TEXT, job_count=_LONG, prev_week_count=_LONG, delta=_LONG, status=_TEXT
)

REPORT_REQUEST = _struct(request_id=_LONG, week_label=_TEXT, template=_TEXT, body=_TEXT)

REVIEW = _struct(
    review_id=_LONG,
    id=_TEXT,
    reviewed_at=_INSTANT,
    holdout=BooleanType(),
    seniority=_TEXT,
    work_mode=_TEXT,
    skills=_TEXT_ARRAY,
)

KNOWN_SKILL = _struct(term=_TEXT)
LABEL_RULE = _struct(rule_no=_LONG, attribute=_TEXT, label=_TEXT, phrase=_TEXT)
CATALOG_ENTRY = _struct(
    skill_id=_LONG, name=_TEXT, parent_id=_LONG, phrases=_TEXT_ARRAY
)
