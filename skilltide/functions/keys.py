"""Build date-partitioned storage keys for snapshots, and parse fetch timestamps from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skilltide.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day

DEFAULT_PREFIX = "raw/jobs"

_TIMESTAMPED_KEY_PATTERN = (
    r"(?s)^.*jobs_((?!0000)\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\.json\z"
)


def raw_key(fetched_at: str | Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Build the key ``<prefix>/yyyy/MM/dd/jobs_yyyyMMddTHHmmssZ.json`` in UTC, regardless of the session time zone."""
    day = utc_day(fetched_at).cast("string")
    second_of_day = F.pmod(F.unix_seconds(fetched_at), F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%s/%s/jobs_%sT%02d%02d%02dZ.json",
        F.lit(prefix),
        F.translate(day, "-", "/"),
        F.translate(day, "-", ""),
        F.floor(second_of_day / SECONDS_PER_HOUR),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )


def parse_key_timestamp(key: Column) -> Column:
    """Parse the fetch time from a key built by :func:`raw_key`, or return null if it has no valid timestamp."""
    iso_time = F.regexp_replace(key, _TIMESTAMPED_KEY_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return F.when(key.rlike(_TIMESTAMPED_KEY_PATTERN), iso_time.try_cast("timestamp"))
