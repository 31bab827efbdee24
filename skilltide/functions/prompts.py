"""Prompt templates, with the placeholders ``{week}`` and ``{trends_json}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_TEMPLATE = "Trends for {week}: {trends_json}"

REPORT_TEMPLATE = """\
Below are the job-posting counts per skill for the week of {week}. Each entry has the count, the
previous count, their difference and a status; "new" marks a skill seen for the first time.

{trends_json}

Write this up for a chat channel, in Portuguese and in at most 200 words. Cover, in this order:
1. the top risers, three to five skills;
2. the top fallers;
3. any new skills;
4. a practical takeaway, in one short closing sentence.
Be plain and use no figures other than those above.
"""


def fill_template(
    template: Column, week: Column, trends_json: Column, default: str = PLAIN_TEMPLATE
) -> Column:
    """Replace every placeholder in ``template``, falling back to ``default`` if the template is null or empty.

    Substitution is not recursive. Returns null if ``trends_json`` is null.
    """
    resolved_template = F.coalesce(F.nullif(template, F.lit("")), F.lit(default))
    segments = F.transform(
        F.split(resolved_template, r"\{week\}"),
        lambda segment: F.replace(segment, F.lit("{trends_json}"), trends_json),
    )
    return F.when(
        trends_json.isNotNull(), F.call_function("array_join", segments, week)
    )
