"""Build the weekly report's top movers, digests and prompts from gold rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import week_label
from skilltide.functions.json_text import parse_object_array, parse_typed_fields
from skilltide.functions.prompts import PLAIN_TEMPLATE, fill_template
from skilltide.operators.ranking import top_k_per_group
from skilltide.operators.tagging import dated
from skilltide.schemas import TREND

# A digest lists at most this many new skills and counts the rest, to stay within 200 words.
MAX_LISTED_NEW_SKILLS = 40


class DigestTemplates(NamedTuple):
    """``printf``-style templates for the sentences of a digest."""

    heading: str
    risers: str
    fallers: str
    newcomers: str
    more: str
    nothing: str
    takeaway_riser: str
    takeaway_newcomer: str
    takeaway_quiet: str


ENGLISH = DigestTemplates(
    heading="Skill demand in the week of %s.",
    risers="Risers: %s.",
    fallers="Fallers: %s.",
    newcomers="Newcomers: %s.",
    more=" and %d more",
    nothing="none",
    takeaway_riser="Takeaway: %s has the most momentum.",
    takeaway_newcomer="Takeaway: keep an eye on %s.",
    takeaway_quiet="Takeaway: no skill gained ground.",
)

PORTUGUESE = DigestTemplates(
    heading="Procura por competências na semana de %s.",
    risers="Em alta: %s.",
    fallers="Em queda: %s.",
    newcomers="Estreias: %s.",
    more=" e mais %d",
    nothing="nenhuma",
    takeaway_riser="Conclusão: %s é a aposta da semana.",
    takeaway_newcomer="Conclusão: convém acompanhar %s.",
    takeaway_quiet="Conclusão: nenhuma competência ganhou espaço.",
)


def top_risers(gold: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` skills with the largest increase per week, excluding each skill's first week."""
    return _get_top_movers(gold, "up", F.desc("delta"), k)


def get_top_fallers(gold: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` skills with the largest decrease per week, among those observed that week."""
    return _get_top_movers(gold, "down", F.asc("delta"), k)


def new_skills(gold: DataFrame) -> DataFrame:
    """Return the skills first seen in each week, ranked by posting count within that week."""
    rank = F.row_number().over(
        Window.partitionBy("ingest_week").orderBy(F.desc("job_count"), "skill")
    )
    return (
        dated(gold)
        .filter(F.col("status") == "new")
        .select("skill", "ingest_week", "job_count", rank.alias("rank"))
    )


def digests(
    gold: DataFrame, k: int = 5, wording: DigestTemplates = ENGLISH
) -> DataFrame:
    """Return each week's ``risers``, ``fallers`` and ``newcomers``, with a short text summary in ``digest``."""

    def collect_sorted(status: str, sort_key: Column) -> Column:
        entry = F.struct(sort_key.alias("order"), "skill", "delta")
        return F.sort_array(F.collect_list(F.when(F.col("status") == status, entry)))

    weeks = (
        dated(gold)
        .groupBy("ingest_week")
        .agg(
            F.slice(collect_sorted("up", -F.col("delta")), 1, k).alias("up"),
            F.slice(collect_sorted("down", F.col("delta")), 1, k).alias("down"),
            collect_sorted("new", -F.col("job_count")).skill.alias("newcomers"),
        )
    )
    return weeks.select(
        "ingest_week",
        F.col("up.skill").alias("risers"),
        F.col("down.skill").alias("fallers"),
        "newcomers",
        _format_digest(F.col("up"), F.col("down"), F.col("newcomers"), wording).alias(
            "digest"
        ),
    )


def build_prompts(gold: DataFrame, template: str | None = None) -> DataFrame:
    """Return each week's ``week_label``, its rows as ``trends_json`` sorted by skill, and the rendered ``prompt``."""
    rows = F.sort_array(F.collect_list(F.struct(*TREND.names)))
    weeks = (
        dated(gold)
        .groupBy(week_label("ingest_week").alias("week_label"))
        .agg(_to_json(rows).alias("trends_json"))
    )
    prompt = fill_template(
        F.lit(template).cast("string"), F.col("week_label"), F.col("trends_json")
    )
    return weeks.withColumn("prompt", prompt)


def build_prompts_from_requests(
    requests: DataFrame, default_template: str = PLAIN_TEMPLATE
) -> DataFrame:
    """Render a prompt for each precomputed trend file, given as ``body``, ``week_label`` and ``template``.

    Rows keep their file order and nothing is recomputed. A body that is not a single JSON
    array of objects yields nulls, and a missing label defaults to "current".
    """
    rows = F.transform(
        parse_object_array(F.col("body")), lambda row: parse_typed_fields(row, TREND)
    )
    parsed = requests.withColumns(
        {"week": F.coalesce("week_label", F.lit("current")), "rows": rows}
    )
    encoded = parsed.withColumns(
        {
            "n_rows": F.array_size("rows").cast("bigint"),
            "trends_json": _to_json(F.col("rows")),
        }
    )
    prompt = fill_template(
        F.col("template"), F.col("week"), F.col("trends_json"), default_template
    )
    return encoded.withColumn("prompt", prompt).drop(
        "week_label", "template", "body", "rows"
    )


def _get_top_movers(
    gold: DataFrame, status: str, sort_key: Column, k: int
) -> DataFrame:
    movers = top_k_per_group(
        dated(gold).filter(F.col("status") == status),
        ["ingest_week"],
        [sort_key, "skill"],
        k,
    )
    return movers.select(
        "ingest_week", "rank", "skill", "job_count", "prev_week_count", "delta"
    )


def _to_json(rows: Column) -> Column:
    return F.to_json(rows, {"ignoreNullFields": "false"})


def _format_digest(
    risers: Column, fallers: Column, newcomers: Column, wording: DigestTemplates
) -> Column:
    def join_names(names: Column) -> Column:
        return F.when(F.size(names) > 0, F.array_join(names, ", ")).otherwise(
            wording.nothing
        )

    def format_movers(movers: Column) -> Column:
        return join_names(
            F.transform(
                movers,
                lambda mover: F.format_string("%s (%+d)", mover.skill, mover.delta),
            )
        )

    n_omitted = F.size(newcomers) - MAX_LISTED_NEW_SKILLS
    newcomers_text = F.concat_ws(
        "",
        join_names(F.slice(newcomers, 1, MAX_LISTED_NEW_SKILLS)),
        F.when(n_omitted > 0, F.format_string(wording.more, n_omitted)),
    )
    takeaway = (
        F.when(
            F.size(risers) > 0, F.format_string(wording.takeaway_riser, risers[0].skill)
        )
        .when(
            F.size(newcomers) > 0,
            F.format_string(wording.takeaway_newcomer, newcomers[0]),
        )
        .otherwise(wording.takeaway_quiet)
    )
    return F.concat_ws(
        "\n",
        F.format_string(wording.heading, week_label("ingest_week")),
        F.format_string(wording.risers, format_movers(risers)),
        F.format_string(wording.fallers, format_movers(fallers)),
        F.format_string(wording.newcomers, newcomers_text),
        takeaway,
    )
