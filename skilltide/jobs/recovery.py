"""Recover data dropped by the weekly job: postings without a valid date and records in corrupt files."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import (
    parse_day_first_date,
    parse_epoch_date,
    parse_posting_date,
    utc_day,
    week_of,
)
from skilltide.functions.json_text import parse_typed_fields
from skilltide.operators.dedupe import current_postings, drop_null_ids
from skilltide.operators.records import explode_records
from skilltide.operators.tagging import explode_skills, with_skills
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake

SALVAGE_FOLDER = "salvaged/"
RECOVERED_SOURCES = ("epoch", "day_first", "first_fetch")


def recover_weeks(
    lake: Lake, raw_records: DataFrame, skills: Sequence[str]
) -> DataFrame:
    """Write each undated posting's week to ``recovered_weeks`` and return the counts gained per week and skill.

    The date is parsed as epoch seconds, then as dd/MM/yyyy, falling back to the posting's earliest
    fetch date. The table's ``source`` column records which was used.
    """
    dates_by_source = {
        "dated": parse_posting_date("date"),
        "epoch": parse_epoch_date("date"),
        "day_first": parse_day_first_date("date"),
    }
    source = F.coalesce(
        *(F.when(day.isNotNull(), name) for name, day in dates_by_source.items()),
        F.lit("first_fetch"),
    )
    tagged = with_skills(current_postings(raw_records), skills)
    tagged = save_and_reload(
        tagged.select(
            "id",
            "skills",
            F.coalesce(*dates_by_source.values()).alias("day"),
            source.alias("source"),
        )
    )

    is_dated = F.col("source") == "dated"
    first_fetches = (
        drop_null_ids(raw_records)
        .groupBy("id")
        .agg(utc_day(F.min("fetched_at")).alias("first_day"))
    )
    undated = tagged.filter(~is_dated).join(first_fetches, "id")
    table = lake.table("recovered_weeks")
    table.overwrite(
        undated.select(
            "id",
            "skills",
            week_of(F.coalesce("day", "first_day")).alias("ingest_week"),
            "source",
        )
    )

    all_postings = table.read().union(
        tagged.filter(is_dated).select("id", "skills", week_of("day"), "source")
    )
    counts_by_source = [
        F.count_if(F.col("source") == name).alias(f"n_{name}")
        for name in ("dated", *RECOVERED_SOURCES)
    ]
    totals = F.count_if(~is_dated).alias("gained"), F.count("*").alias("job_count")
    return (
        explode_skills(all_postings)
        .groupBy("ingest_week", "skill")
        .agg(*counts_by_source, *totals)
    )


def salvage_files(lake: Lake) -> DataFrame:
    """Recover JSON objects from raw files with no parseable lines, such as truncated or pretty-printed files.

    Objects are written to the same key under ``salvaged/``, so the bronze stage reads them with the original
    fetch time and a rerun simply overwrites them. The ``damaged_files`` table lists the files that remain
    partly or fully unreadable. Returns one row per object; ``unseen`` flags ids that do not appear in any
    readable record.
    """
    is_original = ~F.col("path").startswith(SALVAGE_FOLDER)
    record = F.col("record_json")
    posting_id = parse_typed_fields(record, "id string").id.alias("id")
    lines = explode_records(lake.raw.lines().filter(is_original))
    lines = save_and_reload(
        lines.select("path", posting_id, record.isNotNull().alias("readable"))
    )
    files = lines.groupBy("path").agg(
        F.max("readable").alias("any_readable"), F.min("readable").alias("all_readable")
    )
    files = save_and_reload(files)

    unreadable_files = (
        lake.raw.whole_files()
        .filter(is_original)
        .join(files.filter("any_readable"), "path", "left_anti")
    )
    salvaged = save_and_reload(
        unreadable_files.select(
            "path", _extract_leading_objects("body").alias("found")
        ).select("path", "found.*")
    )
    key = F.concat(F.lit(SALVAGE_FOLDER), "path")
    body = F.concat(F.lit("["), F.array_join("objects", ","), F.lit("]"))
    lake.raw.write(
        salvaged.filter(F.size("objects") > 0).select(
            key.alias("path"), body.alias("body")
        )
    )
    incomplete_files = salvaged.filter(~F.col("is_whole")).select(
        "path", F.size("objects").alias("n_recovered")
    )
    files_with_bad_lines = files.filter(
        F.col("any_readable") & ~F.col("all_readable")
    ).select("path", F.lit(0))
    lake.table("damaged_files").overwrite(incomplete_files.union(files_with_bad_lines))

    recovered = salvaged.select(
        "path", F.posexplode("objects").alias("element_no", "record_json")
    ).select("*", posting_id)
    seen_ids = drop_null_ids(lines).select("id", F.lit(True).alias("seen")).distinct()
    is_unseen = (F.col("id").isNotNull() & F.col("seen").isNull()).alias("unseen")
    return recovered.join(seen_ids, "id", "left").select(
        "path", "element_no", "id", is_unseen, "record_json"
    )


def _extract_leading_objects(body_column: str) -> Column:
    """Return a struct of the complete leading JSON ``objects``, each on one line, and ``is_whole`` (fully parsed)."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_objects(text: str) -> tuple[list[str], bool]:
        decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=reject_constant
        )
        text, objects, end = text.strip(" \t\r\n"), [], 0
        is_array = text.startswith("[")
        delimiter_pattern = re.compile(
            r"(?:\A\[|(?<=\})[ \t\r\n]*,)[ \t\r\n]*(?=\{)" if is_array else r"\A(?=\{)"
        )
        while delimiter := delimiter_pattern.match(text, end):
            try:
                end = decoder.raw_decode(text, delimiter.end())[1]
            except (ValueError, RecursionError):
                break
            objects.append(re.sub(r"[\r\n][ \t\r\n]*", "", text[delimiter.end() : end]))
        is_whole = (
            text[max(end, 1) :].lstrip(" \t\r\n") == "]"
            if is_array
            else end == len(text)
        )
        return objects if is_array or is_whole else [], is_whole

    def parse_batch(bodies: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"objects": pa.list_(pa.string()), "is_whole": pa.bool_()}
        )
        return pa.array([parse_objects(text.as_py()) for text in bodies], result_type)

    return F.arrow_udf(
        parse_batch, "struct<objects: array<string>, is_whole: boolean>"
    )(body_column)
