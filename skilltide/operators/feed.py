"""Validate feed responses and extract their postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.json_text import (
    array_objects,
    has_key,
    to_single_line,
    parse_typed_fields,
)
from skilltide.functions.keys import DEFAULT_PREFIX, raw_key
from skilltide.operators.ranking import get_latest_per_key

HTTP_FAILED = "http_failed"
UNREADABLE = "unreadable"
FETCH_ORDER = ("fetched_at", "fetch_id")


def validate_fetches(fetches: DataFrame, strict: bool = False) -> DataFrame:
    """Add the rejection reason as ``problem``, and replace accepted payloads with their parsed ``elements``.

    A response is accepted if its status is below 400 and its payload is a single JSON array.
    ``elements`` has one entry per array element: the raw JSON of a posting (any object with an ``id``
    key), or null for anything else, such as the feed's legal notice. With ``strict``, a malformed
    payload with a successful status fails the job.
    """
    is_http_ok = F.coalesce(F.col("http_status") < 400, F.lit(False))
    objects = array_objects(F.col("payload"))
    if strict:
        error_message = F.format_string(
            "The payload of fetch %d is not one JSON array.", "fetch_id"
        )
        objects = F.coalesce(objects, F.raise_error(error_message))
    postings = F.transform(
        objects, lambda element: F.when(has_key(element, "id"), element)
    )
    # Wrapping in a generator (explode) ensures the payload is parsed once, regardless of downstream filters.
    parsed = fetches.withColumn(
        "elements", F.explode(F.array(F.when(is_http_ok, postings)))
    )
    is_rejected = F.col("elements").isNull()
    rejection_reason = F.when(~is_http_ok, HTTP_FAILED).when(is_rejected, UNREADABLE)
    return parsed.withColumns(
        {"problem": rejection_reason, "payload": F.when(is_rejected, F.col("payload"))}
    )


def n_postings() -> Column:
    """Return the number of postings in a validated response, or null if it was rejected."""
    return F.array_size(F.array_compact("elements"))


def rejected_fetches(validated_fetches: DataFrame) -> DataFrame:
    """Return rejected responses, deduplicated by ``fetch_id``, with their ``problem`` and original payload."""
    return (
        validated_fetches.filter(F.col("problem").isNotNull())
        .drop("elements")
        .dropDuplicates(["fetch_id"])
    )


def explode_postings(fetches: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(fetch_id, fetched_at, element_no, record_json)`` for each posting in the accepted responses."""
    accepted = validate_fetches(fetches.dropDuplicates(["fetch_id"]), strict).filter(
        F.col("problem").isNull()
    )
    elements = accepted.select(
        "fetch_id",
        "fetched_at",
        F.posexplode("elements").alias("element_no", "record_json"),
    )
    return elements.filter(F.col("record_json").isNotNull())


def split_payloads(fetches: DataFrame, strict: bool = False) -> DataFrame:
    """Return one record per posting with its id, field count and raw JSON."""
    record = F.col("record_json")
    return explode_postings(fetches, strict).select(
        "fetch_id",
        "element_no",
        parse_typed_fields(record, "id string").id.alias("id"),
        F.size(F.array_distinct(F.json_object_keys(record))).alias("n_fields"),
        record,
    )


def get_latest_fetches(keyed_fetches: DataFrame) -> DataFrame:
    """Return the latest accepted fetch per ``raw_key``. Keys have one-second precision, so fetches can share a key."""
    return get_latest_per_key(
        keyed_fetches.filter(F.col("problem").isNull()), ["raw_key"], FETCH_ORDER
    )


def snapshots(validated_fetches: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Build the ``body`` to store under each ``raw_key``: the latest fetch's raw postings as a single-line JSON array."""
    return get_latest_fetches(
        validated_fetches.withColumn("raw_key", raw_key("fetched_at", prefix))
    ).select(
        "raw_key",
        *FETCH_ORDER,
        n_postings().cast("bigint").alias("n_kept"),
        F.concat(
            F.lit("["), to_single_line(F.array_join("elements", ",")), F.lit("]")
        ).alias("body"),
    )
