"""Date, week and report time expressions. Weeks start on Monday; nothing depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Each week's report runs at this UTC hour on the following Monday.
REPORT_HOUR = 8


def parse_posting_date(published: str | Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a publication time, or return null if there is none.

    Time and offset are ignored, so a posting keeps its poster's local date.
    """
    date_prefix = F.substring(published, 1, 10)
    return F.when(
        date_prefix.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), date_prefix.try_cast("date")
    )


def parse_epoch_date(published: str | Column) -> Column:
    """Parse 9- or 10-digit Unix epoch seconds as a UTC date, or return null for any other format."""
    seconds = F.regexp_extract(published, r"\A[0-9]{9,10}\z", 0).try_cast("long")
    return utc_day(F.timestamp_seconds(seconds))


def parse_day_first_date(published: str | Column) -> Column:
    """Parse the leading ``dd/MM/yyyy`` date of a publication time, or return null if there is none."""
    parts = [
        F.regexp_extract(published, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})", group)
        for group in (3, 2, 1)
    ]
    return parse_posting_date(F.concat_ws("-", *parts))


def week_of(day: str | Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_label(day: str | Column) -> Column:
    """Return the Monday on or before ``day``, formatted as ``yyyy-MM-dd``."""
    return week_of(day).cast("string")


def utc_day(timestamp: str | Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: str | Column) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return week_of(utc_day(timestamp))


def weeks_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of weeks between two Mondays."""
    return (F.datediff(end, start) / 7).cast("int")


def week_start_sequence(start: str | Column, end: str | Column) -> Column:
    """Return an array of every Monday from ``start`` to ``end``, inclusive."""
    epoch_days = F.sequence(F.unix_date(start), F.unix_date(end), F.lit(7))
    return F.transform(epoch_days, lambda day: F.date_from_unix_date(day))


def first_reported_week(
    landed_at: str | Column, report_hour: int = REPORT_HOUR
) -> Column:
    """Return the earliest week whose report runs after ``landed_at`` and can therefore include the row."""
    return utc_week(
        F.timestamp_seconds(F.unix_seconds(landed_at) - report_hour * SECONDS_PER_HOUR)
    )
