"""Data quality reports for the feed, raw files and landed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import parse_posting_date, utc_week
from skilltide.functions.json_text import document_objects, field_types
from skilltide.functions.keys import parse_key_timestamp
from skilltide.operators import feed
from skilltide.operators.calendar import fill_missing_weeks
from skilltide.operators.records import is_blank, split_file_body
from skilltide.schemas import POSTING_FIELDS
from skilltide.scratch import checkpoint


def summarize_fetch_health(fetches: DataFrame) -> DataFrame:
    """Count fetches, failures by type and returned postings per week, including weeks with no fetches."""
    problem = F.col("problem")
    n_records = F.col("n_records")
    fetch_results = feed.validate_fetches(fetches).select(
        "fetch_id",
        utc_week("fetched_at").alias("fetch_week"),
        problem,
        feed.n_postings().alias("n_records"),
    )
    weekly_counts = (
        fetch_results.distinct()
        .groupBy("fetch_week")
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(problem == feed.HTTP_FAILED).alias("n_http_failed"),
            F.count_if(problem == feed.UNREADABLE).alias("n_unreadable"),
            F.count_if(n_records == 0).alias("n_empty"),
            F.sum(n_records).alias("n_records"),
        )
    )
    return fill_missing_weeks(checkpoint(weekly_counts), "fetch_week").withColumn(
        "missed", n_records == 0
    )


def detect_schema_drift(fetches: DataFrame) -> DataFrame:
    """List the feed's fields and JSON types, with first and last seen times and whether the field is in the schema."""
    return (
        feed.explode_postings(fetches)
        .select("fetched_at", F.inline(field_types(F.col("record_json"))))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("declared", F.col("field").isin(*POSTING_FIELDS))
    )


def audit_raw_files(files: DataFrame) -> DataFrame:
    """Compare the results of parsing each ``(path, body)`` file as JSON Lines and as a single JSON document.

    The ``verdict`` is empty, ok, multiline (parses only as a single document) or damaged.
    """
    lines = F.filter(split_file_body(F.col("body")), lambda line: ~is_blank(line))
    # Record count for each non-blank line, or null if the line is malformed.
    with_line_counts = files.withColumn(
        "per_line",
        F.transform(lines, lambda line: F.array_size(document_objects(line))),
    )
    per_line = F.col("per_line")
    line_records = F.col("line_records")
    bad_lines = F.col("bad_lines")
    n_document_records = F.when(F.size(per_line) == 1, per_line[0]).otherwise(
        F.array_size(document_objects(F.col("body")))
    )
    n_line_records = F.aggregate(
        F.array_compact(per_line), F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    file_stats = with_line_counts.select(
        "path",
        parse_key_timestamp(F.col("path")).alias("fetched_at"),
        n_line_records.alias("line_records"),
        F.size(F.filter(per_line, lambda n: n.isNull()))
        .cast("bigint")
        .alias("bad_lines"),
        n_document_records.cast("bigint").alias("whole_records"),
    )
    status = (
        F.when(line_records + bad_lines == 0, "empty")
        .when(bad_lines == 0, "ok")
        .when(F.col("whole_records").isNotNull(), "multiline")
        .otherwise("damaged")
    )
    return file_stats.withColumn("verdict", status)


def profile_records(landed: DataFrame) -> DataFrame:
    """Count rows, distinct records, distinct ids and records failing each data quality check, per fetch week."""
    salary_min = F.col("salary_min")
    salary_max = F.col("salary_max")
    posting_date = F.col("date")
    has_salary = F.coalesce((salary_min > 0) & (salary_max > 0), F.lit(False))
    checks: dict[str, Column] = {
        "n_null_id": F.col("id").isNull(),
        "n_no_text": F.concat_ws("", "position", "description") == "",
        "n_null_date": posting_date.isNull(),
        "n_bad_date": posting_date.isNotNull()
        & parse_posting_date(posting_date).isNull(),
        "n_no_salary": ~has_salary,
        "n_swapped_salary": has_salary & (salary_min > salary_max),
    }
    # Evaluate the checks before the shuffle, so their boolean results are shuffled instead of the source columns.
    records = landed.groupBy(
        "record_id",
        "id",
        utc_week("fetched_at").alias("fetch_week"),
        *(check.alias(name) for name, check in checks.items()),
    ).agg(F.count("*").alias("n_rows"))
    return records.groupBy("fetch_week").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_records"),
        F.count_distinct("id").alias("n_ids"),
        *(F.count_if(name).alias(name) for name in checks),
    )
