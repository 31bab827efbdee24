"""Full rebuild of the bronze, silver and gold layers from the raw zone.

Each stage reads only its persisted upstream layer and overwrites its own atomically. A vocabulary
change therefore does not require rescanning the raw files, and a run can restart from any stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skilltide.functions.keys import DEFAULT_PREFIX
from skilltide.jobs.expired import get_counted_postings
from skilltide.operators.dedupe import current_postings
from skilltide.operators.late_fetch import current_postings_in_place
from skilltide.operators.records import split_files_into_lines, parse_records
from skilltide.operators.tagging import enrich
from skilltide.operators.trends import compute_skill_trends
from skilltide.schemas import POSTING
from skilltide.sources.lake import Lake
from skilltide.vocabulary import Vocabulary

STAGES = ("bronze", "silver", "gold")


class LayerMismatchError(RuntimeError):
    """Raised when the stored layers do not reconcile with the ingested rows."""


def get_posting_schema(lake: Lake) -> StructType:
    """Return the schema for reading the raw zone: the declared fields plus any later added to bronze."""
    bronze = lake.bronze.latest()
    if bronze is None or "path" not in bronze.schema.names:
        return POSTING
    added_fields = [
        field
        for field in bronze.schema
        if field.name not in (*POSTING.names, "path", "fetched_at")
    ]
    return StructType([*POSTING.fields, *added_fields])


def read_raw_records(lake: Lake, multiline: bool = False) -> DataFrame:
    """Read all raw zone records. ``multiline`` also parses pretty-printed files, but makes files non-splittable."""
    lines = (
        split_files_into_lines(lake.raw.whole_files())
        if multiline
        else lake.raw.lines()
    )
    return parse_records(lines, get_posting_schema(lake))


def read_records_fetched_between(
    lake: Lake, start_date: dt.date, end_date: dt.date, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Read records from the UTC date range and from files with no timestamp, pruning other files and date folders."""
    return parse_records(
        lake.raw.lines(lake.raw.fetched_between(start_date, end_date, prefix)),
        get_posting_schema(lake),
    )


def build_bronze(
    lake: Lake,
    copies: DataFrame | None = None,
    late_text: bool = False,
    in_key_order: bool = False,
) -> None:
    """Overwrite bronze with the latest record per posting, from ``copies`` if given or else from the raw zone.

    With ``late_text``, ``copies`` must be a Parquet table and is scanned twice to avoid shuffling text.
    With ``in_key_order``, a large bronze table is sorted by id on write, which costs an extra shuffle.
    """
    if late_text and copies is None:
        raise ValueError(
            "Text can be fetched late only from a Parquet table of copies."
        )
    deduplicate = current_postings_in_place if late_text else current_postings
    overwrite = (
        lake.bronze.overwrite_in_key_order if in_key_order else lake.bronze.overwrite
    )
    overwrite(deduplicate(read_raw_records(lake) if copies is None else copies))


def build_silver(lake: Lake, vocabulary: Vocabulary = Vocabulary()) -> None:
    """Build silver by enriching bronze with skills, seniority, work mode and week, preserving its sort order."""
    tagged = enrich(lake.bronze.read(), vocabulary, one_pass=True)
    bronze = lake.bronze.latest()
    lake.silver.overwrite(
        tagged,
        basis=bronze.version,
        logic=vocabulary.digest(),
        is_sorted=bronze.is_sorted,
    )


def build_gold(lake: Lake) -> None:
    """Build gold from the weekly skill counts of silver and expired postings, comparing each with the previous one."""
    lake.gold.overwrite(
        compute_skill_trends(get_counted_postings(lake)),
        basis=lake.silver.latest().version,
    )


def rebuild(
    lake: Lake,
    vocabulary: Vocabulary = Vocabulary(),
    start: str = "bronze",
    copies: DataFrame | None = None,
    in_key_order: bool = False,
) -> None:
    """Run the stages in order, beginning with ``start``.

    Set ``in_key_order`` if a merge or an erasure will follow. Those jobs would sort bronze and silver separately,
    whereas here silver inherits bronze's sort order. There is no benefit if the next batch is over half the size
    of bronze, since that triggers compaction of both tables anyway.
    """
    if start not in STAGES:
        raise ValueError(f"Unknown stage {start!r}; choose from {STAGES}.")
    stages = STAGES[STAGES.index(start) :]
    if "bronze" in stages:
        build_bronze(lake, copies, in_key_order=in_key_order)
    if "silver" in stages:
        build_silver(lake, vocabulary)
    build_gold(lake)


def reconcile_layers(lake: Lake, copies: DataFrame) -> DataFrame:
    """Reconcile counts across ``copies`` and the stored layers, raising :class:`LayerMismatchError` on a mismatch.

    Expired postings are no longer in bronze, so they are reported as a mismatch.
    """
    posting_id = F.col("id")
    n_skills = F.size("skills")
    metrics_by_layer = [
        copies.agg(
            F.count("*").alias("raw_rows"),
            F.count_if(posting_id.isNull()).alias("null_id_rows"),
            (F.count(posting_id) - F.count_distinct(posting_id)).alias(
                "superseded_rows"
            ),
        ),
        lake.bronze.read().agg(F.count("*").alias("bronze_rows")),
        lake.silver.read().agg(
            F.count("*").alias("silver_rows"),
            F.count_if(n_skills == 0).alias("untagged"),
            F.count_if(F.col("ingest_week").isNull()).alias("undated"),
            F.sum(n_skills).alias("skill_mentions"),
        ),
        lake.gold.read().agg(
            F.count("*").alias("gold_rows"), F.sum("job_count").alias("gold_total")
        ),
    ]
    metrics = metrics_by_layer[0]
    for layer_metrics in metrics_by_layer[1:]:
        metrics = metrics.unionByName(layer_metrics, allowMissingColumns=True)
    table = lake.table("reconciliation")
    table.overwrite(
        metrics.agg(
            *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in metrics.columns)
        )
    )

    reconciliation = table.read()
    totals = reconciliation.first()
    checks = {
        "raw and bronze": totals.raw_rows
        == totals.null_id_rows + totals.superseded_rows + totals.bronze_rows,
        "bronze and silver": totals.bronze_rows == totals.silver_rows,
        "silver and gold": totals.skill_mentions == totals.gold_total,
    }
    failed_checks = [layers for layers, passed in checks.items() if not passed]
    if failed_checks:
        raise LayerMismatchError(
            f"{'; '.join(failed_checks)} do not add up: {totals.asDict()}"
        )
    return reconciliation
