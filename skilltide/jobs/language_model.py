"""Jobs that call a language model or deliver chat messages.

The library does not call external services directly. The caller supplies ``model``, a function that
maps a prompt to an answer and runs on the executors, and ``send``, which posts a message. Answers are
cached and deliveries are recorded, so reruns avoid duplicate model costs and duplicate messages.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import week_label
from skilltide.functions.text import fingerprint, normalize_tags, string_array
from skilltide.jobs.report import prepare_report
from skilltide.operators import report
from skilltide.operators.dedupe import with_posting_text
from skilltide.operators.ranking import top_k_overall
from skilltide.operators.tagging import with_skills
from skilltide.operators.trends import filter_latest_week
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake

logger = logging.getLogger(__name__)

ModelFn = Callable[[str], str]
SendFn = Callable[[str], object]

EXTRACTION_INSTRUCTIONS = (
    "List the technical skills that the job posting below asks for, by their usual names. "
    "Leave out any that it says are not needed. Answer with a JSON array of strings and nothing else.\n\n"
)


def with_model_answers(
    lake: Lake, requests: DataFrame, model: ModelFn | None, max_parallel_calls: int = 4
) -> DataFrame:
    """Add an ``answer`` for each ``prompt``, calling ``model`` only for prompts not cached in ``model_answers``.

    On a cache miss, the answer is null if no model is given or the call fails; the next run retries it.
    """
    cache_table = lake.table("model_answers", key=["prompt_id"])
    keyed_requests = requests.withColumn("prompt_id", F.hex(fingerprint("prompt")))

    def call_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = []
            for request in batch.to_pylist():
                try:
                    responses.append(
                        {
                            "prompt_id": request["prompt_id"],
                            "answer": model(request["prompt"]),
                        }
                    )
                except Exception:
                    logging.getLogger("skilltide").exception(
                        "The model gave no answer to %s", request["prompt_id"]
                    )
            yield pa.RecordBatch.from_pylist(
                responses, pa.schema({"prompt_id": pa.string(), "answer": pa.string()})
            )

    if model is not None:
        unanswered = keyed_requests.select("prompt_id", "prompt").distinct()
        if cache_table.exists():
            unanswered = unanswered.join(cache_table.read(), "prompt_id", "left_anti")
        answers = unanswered.repartition(max_parallel_calls).mapInArrow(
            call_model, "prompt_id string, answer string"
        )
        cache_table.upsert(answers.filter(F.col("answer").isNotNull()))
    if not cache_table.exists():
        return requests.withColumn("answer", F.lit(None).cast("string"))
    return keyed_requests.join(cache_table.read(), "prompt_id", "left").drop(
        "prompt_id"
    )


def write_narrative(
    lake: Lake,
    model: ModelFn | None = None,
    template: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Upsert the latest week's report, in Portuguese, into the ``outbox`` table and return it.

    Falls back to the weekly digest if the model does not answer, since the report must still be
    delivered. The ``writer`` column records which source was used.
    """
    digest = report.digests(
        filter_latest_week(lake.gold.read(), as_of), wording=report.PORTUGUESE
    )
    drafts = with_model_answers(
        lake, prepare_report(lake, template, as_of), model
    ).join(
        digest.select(week_label("ingest_week").alias("week_label"), "digest"),
        "week_label",
    )
    writer = F.when(F.col("answer").isNull(), "digest").otherwise("model")
    narrative = save_and_reload(
        drafts.select(
            "week_label",
            writer.alias("writer"),
            F.coalesce("answer", "digest").alias("text"),
        )
    )
    lake.table("outbox", key=["week_label"]).upsert(narrative)
    return narrative


def deliver_pending_reports(lake: Lake, send: SendFn) -> int:
    """Call ``send`` for each undelivered report in the outbox, oldest first, and return the number sent.

    Delivery is at-least-once: a report is marked as delivered only after it is sent, so a failure
    between the two steps causes it to be resent.
    """
    outbox = lake.table("outbox", key=["week_label"]).read()
    delivered = lake.table("delivered", key=["week_label"])
    pending = (
        outbox.join(delivered.read(), "week_label", "left_anti")
        if delivered.exists()
        else outbox
    )
    n_sent = 0
    for message in pending.orderBy("week_label").toLocalIterator():
        send(message.text)
        delivered.upsert(outbox.filter(F.col("week_label") == message.week_label))
        logger.info("Delivered the report for %s", message.week_label)
        n_sent += 1
    return n_sent


def extract_skills(
    lake: Lake,
    postings: DataFrame,
    skills: Sequence[str],
    model: ModelFn | None = None,
    budget: int = 200,
) -> DataFrame:
    """Extract skills from up to ``budget`` postings with the model and upsert the results into ``model_skills``.

    Postings with a description and the fewest matched skills take priority, as the vocabulary is most
    likely to have missed skills there. ``new_terms`` lists the extracted skills that are not in the
    vocabulary. The ``status`` is ``answered``, ``unreadable``, or ``pending`` if there is no answer yet.
    Each run skips postings that already have an answer and returns only the rows of its own batch.
    """
    table = lake.table("model_skills", key=["id"])
    candidates = with_skills(
        postings.filter(F.trim("description") != ""), skills
    ).select("id", "skills")
    if table.exists():
        candidates = candidates.join(
            table.read().filter(F.col("status") != "pending"), "id", "left_anti"
        )
    selected = save_and_reload(
        top_k_overall(candidates, [F.size("skills"), F.xxhash64("id"), "id"], budget)
    )
    prompt = F.concat(
        F.lit(EXTRACTION_INSTRUCTIONS), F.concat_ws("\n", "position", "description")
    )
    requests = save_and_reload(
        with_posting_text(selected, postings).select(
            "id", "rank", "skills", prompt.alias("prompt")
        )
    )

    # Models often wrap their JSON in prose or a code fence.
    parsed_skills = F.from_json(
        F.regexp_extract("answer", r"(?s)\[.*\]", 0), "array<string>"
    )
    normalized_skills = F.when(
        parsed_skills.isNotNull(), F.sort_array(normalize_tags(parsed_skills))
    )
    responses = with_model_answers(lake, requests, model).withColumn(
        "model_skills", normalized_skills
    )
    status = (
        F.when(F.col("answer").isNull(), "pending")
        .when(F.col("model_skills").isNull(), "unreadable")
        .otherwise("answered")
    )
    table.upsert(
        responses.select(
            "id",
            "rank",
            status.alias("status"),
            F.col("skills").alias("matched_skills"),
            "model_skills",
            F.array_except("model_skills", string_array(skills)).alias("new_terms"),
            "prompt",
        )
    )
    return table.lookup(selected)
