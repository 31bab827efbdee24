"""Export and import layers as plain tables for use with other tools. Format names are passed through to Spark."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from skilltide.functions.dates import utc_day
from skilltide.jobs.layers import build_gold
from skilltide.jobs.report import prepare_report
from skilltide.operators.tagging import enrich
from skilltide.operators.trends import filter_latest_week, compute_skill_trends
from skilltide.schemas import POSTING, TREND
from skilltide.sources.files import StoragePath
from skilltide.sources.lake import Lake
from skilltide.vocabulary import Vocabulary

# Required input columns for each stage.
REQUIRED_COLUMNS = {
    "silver": POSTING.names,
    "gold": ["skills", "ingest_week"],
    "report": ["ingest_week", *TREND.names],
}


def export_layer(lake: Lake, layer: str, root: str, fmt: str = "parquet") -> str:
    """Export a layer as a plain table under ``root`` and return the output path.

    Each lake, layer and version gets its own directory, which fully supersedes the previous export;
    nothing is deleted. Re-exporting an unchanged layer returns the same path. For a stable name
    that points to the latest export, see :func:`skilltide.jobs.publishing.publish_layers`.
    """
    table = getattr(lake, layer)
    df, commit = table.read(), table.latest()
    for attempt in count(1):
        output_dir = (
            StoragePath(lake.spark, root)
            / f"{layer}-{commit.version:08d}-{commit.unique_id}.{attempt}.{fmt}"
        )
        if not output_dir.exists():
            df.write.format(fmt).save(str(output_dir))
            return str(output_dir)
        if (output_dir / "_SUCCESS").exists():
            return str(output_dir)


def compute_control_totals(exported: DataFrame) -> DataFrame:
    """Return one row of control totals for validating an export. A total is null if its source column is missing."""
    columns = set(exported.columns)
    mentions = F.size("skills") if "skills" in columns else F.col("job_count")
    metrics = {
        "n_chars": F.length("description") if "description" in columns else None,
        "n_mentions": mentions if columns & {"skills", "job_count"} else None,
        "n_undated": (
            F.col("ingest_week").isNull().cast("int")
            if "ingest_week" in columns
            else None
        ),
    }
    totals = {
        name: F.lit(None) if expr is None else F.coalesce(F.sum(expr), F.lit(0))
        for name, expr in metrics.items()
    }
    return exported.agg(
        F.count("*").alias("n_rows"),
        *(total.cast("long").alias(name) for name, total in totals.items()),
    )


def run_from_table(
    lake: Lake,
    stage: str,
    path: str,
    fmt: str = "parquet",
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Run ``stage`` and all downstream stages from the plain table at ``path``, without modifying it.

    Returns gold, or the reported week's rows for the report stage. ``ingest_week`` may be a date or
    the week's start timestamp in UTC. Missing columns raise ``ValueError`` before anything is written.
    """
    if stage not in REQUIRED_COLUMNS:
        raise ValueError(
            f"Unknown stage {stage!r}; choose from {tuple(REQUIRED_COLUMNS)}."
        )
    df = lake.spark.read.format(fmt).load(path)
    if missing := [name for name in REQUIRED_COLUMNS[stage] if name not in df.columns]:
        raise ValueError(
            f"The {stage} stage needs the columns {missing}, which {path} lacks."
        )
    if stage == "silver":
        lake.silver.overwrite(enrich(df, vocabulary, one_pass=True))
        build_gold(lake)
    elif stage == "gold":
        lake.gold.overwrite(compute_skill_trends(_with_week_as_date(df)))
    gold = (
        _with_week_as_date(df).select(REQUIRED_COLUMNS[stage])
        if stage == "report"
        else lake.gold.read()
    )
    prepare_report(lake, gold=gold)
    return filter_latest_week(gold) if stage == "report" else gold


def _with_week_as_date(df: DataFrame) -> DataFrame:
    is_timestamp = isinstance(df.schema["ingest_week"].dataType, TimestampType)
    return df.withColumn(
        "ingest_week",
        utc_day("ingest_week") if is_timestamp else F.col("ingest_week").cast("date"),
    )
