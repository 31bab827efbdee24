"""Jobs that write tables for manual analysis and review: posting history and labelling batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skilltide.analytics.history import build_posting_versions
from skilltide.operators.dedupe import with_posting_text
from skilltide.operators.reviews import sample_for_review
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake


def write_history(lake: Lake, raw_records: DataFrame) -> DataFrame:
    """Write every version of each posting to the ``posting_history`` table and return its rows."""
    table = lake.table("posting_history")
    table.overwrite(build_posting_versions(raw_records))
    return table.read()


def write_labelling_batch(
    lake: Lake,
    postings: DataFrame,
    reviews: DataFrame,
    per_week: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample unreviewed postings from each week and write them, with their text, to ``labelling_batch``."""
    # Sample on ids only, then join the text back for the few sampled rows.
    sampled = save_and_reload(sample_for_review(postings, reviews, per_week, seed))
    table = lake.table("labelling_batch")
    table.overwrite(with_posting_text(sampled, postings))
    return table.read()
