"""Purge postings from a lake, either by retention period or on a company's erasure request.

Deleting by key is only a soft delete, so both jobs rewrite each table without the purged rows. Neither deletes
files: each returns the directories of superseded versions, which no job needs and which the lake's owner must
delete to physically remove the rows. The owner must also delete exports and any intermediate results that
earlier jobs left in Spark's checkpoint directory. If the layers were published, republish them first.

Both jobs can be rerun after an interruption at any point, and write nothing if there is nothing to purge.
They first bring silver and gold up to date, which requires the ``vocabulary`` the lake is maintained with.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.jobs import merge
from skilltide.jobs.expired import get_counted_postings, to_expired_stubs
from skilltide.jobs.layers import build_gold
from skilltide.operators.trends import GOLD_KEY, compute_weekly_counts
from skilltide.scratch import is_auto_broadcast, save_and_reload
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table
from skilltide.vocabulary import Vocabulary

RETENTION_DAYS = 21


def expire_postings(
    lake: Lake,
    as_of: dt.datetime,
    keep_days: int = RETENTION_DAYS,
    vocabulary: Vocabulary = Vocabulary(),
) -> list[str]:
    """Remove postings last fetched over ``keep_days`` before ``as_of`` from bronze and silver, preserving gold counts.

    Later merges restore an expired posting from a newer copy and ignore all other copies. Postings with a
    null fetch time never expire. Returns the directories to delete.
    """
    if keep_days < 0 or as_of.tzinfo is None:
        raise ValueError("Give a time with its zone, and no negative number of days.")
    is_expired = F.col("fetched_at") < F.lit(
        as_of.astimezone(dt.timezone.utc) - dt.timedelta(days=keep_days)
    )
    _resume_interrupted_run(lake, vocabulary)
    stubs = to_expired_stubs(lake.silver.read().filter(is_expired))
    if not stubs.isEmpty():
        lake.expired.upsert(stubs)
        _rewrite_layers(
            lake,
            lambda df: df.filter(~is_expired | F.col("fetched_at").isNull()),
            keeps_order=True,
        )
        # Stubs preserve their postings' counts, so gold only needs to record the new silver version as its source.
        lake.gold.overwrite(lake.gold.read(), basis=lake.silver.latest().version)
    return _list_superseded_versions(lake)


def erase_company(
    lake: Lake, company: str, vocabulary: Vocabulary = Vocabulary()
) -> list[str]:
    """Erase all rows for ``company``, and any rows sharing their ids, from the landed table and all layers.

    Names are lowercased and trimmed before comparison. Expired postings, and those edited to remove the
    company, are found only if the lake has a landed table. A lake built from raw files is rejected,
    since the files would still contain the postings. Returns the directories to delete.
    """
    if not company.strip(" "):
        raise ValueError("Name the company to erase.")
    if "path" in lake.bronze.read().columns:
        raise ValueError(
            f"{lake.root} was built from raw files, from which nothing can be erased."
        )
    _resume_interrupted_run(lake, vocabulary)
    matches_company = F.lower(F.trim("company")).eqNullSafe(
        F.lower(F.trim(F.lit(company)))
    )
    id_company_pairs = lake.bronze.read().select("id", "company")
    if lake.landed.exists():
        id_company_pairs = id_company_pairs.unionByName(
            lake.landed.read().select("id", "company")
        )
    match_flags = id_company_pairs.groupBy("id").agg(
        F.bool_or(matches_company).alias("named"),
        F.bool_or(~matches_company).alias("renamed"),
    )
    ids_to_erase = save_and_reload(match_flags.filter("named").drop("named"))
    if ids_to_erase.isEmpty():
        return _list_superseded_versions(lake)
    # Only ids that also appear without the company name need an anti join; the name filter covers the rest.
    renamed_ids = save_and_reload(ids_to_erase.filter("renamed").select("id"))
    can_broadcast = is_auto_broadcast(renamed_ids)

    def exclude_company(df: DataFrame) -> DataFrame:
        return (
            df.filter(~matches_company)
            .join(renamed_ids, "id", "left_anti")
            .select(*df.columns)
        )

    if lake.expired.exists():
        lake.expired.overwrite(
            lake.expired.read().join(ids_to_erase, "id", "left_anti")
        )
    _rewrite_layers(lake, exclude_company, keeps_order=can_broadcast)
    build_gold(lake)
    # Rewrite the landed table last, since a restarted run reads the ids from it.
    if lake.landed.exists():
        landed = lake.landed.read()
        has_id = F.col("id").isNotNull()
        if can_broadcast:
            lake.landed.overwrite(exclude_company(landed))
        else:
            # Avoid skew: a shuffle join would send all null ids to one partition.
            lake.landed.overwrite(
                exclude_company(landed.filter(has_id)).unionByName(
                    landed.filter(~has_id & ~matches_company)
                )
            )
    return _list_superseded_versions(lake)


def split_gold_by_retention(lake: Lake) -> DataFrame:
    """Split each ``job_count`` in the gold table into expired postings and postings retained in silver."""
    postings = get_counted_postings(lake)
    gold = lake.gold.read().select(*GOLD_KEY, "job_count")
    if lake.expired.exists() and lake.silver.is_seen_by(lake.gold):
        # When gold is up to date, the expired count is gold minus silver, which avoids reading the stubs.
        counts = _join_counts(
            gold, compute_weekly_counts(postings.filter("NOT is_expired")), "n_kept"
        )
        return counts.select(
            *gold.columns,
            (F.col("job_count") - F.col("n_kept")).alias("n_expired"),
            "n_kept",
        )
    counts = _join_counts(
        gold, compute_weekly_counts(postings.filter("is_expired")), "n_expired"
    )
    return counts.withColumn("n_kept", F.col("job_count") - F.col("n_expired"))


def with_erased_counts(gold: DataFrame, previous_gold: DataFrame) -> DataFrame:
    """Add ``n_erased`` to each row of ``gold``: the decrease in its count since ``previous_gold``."""
    return _join_counts(gold, previous_gold, "n_erased").withColumn(
        "n_erased", F.col("n_erased") - F.col("job_count")
    )


def _join_counts(gold: DataFrame, counts: DataFrame, output_column: str) -> DataFrame:
    # A struct join key is null-safe, so rows with a null week still match.
    join_key = F.struct(*GOLD_KEY).alias("key")
    joined = gold.select(join_key, "*").join(
        counts.select(join_key, F.col("job_count").alias(output_column)), "key", "left"
    )
    return joined.drop("key").fillna(0, [output_column])


def _resume_interrupted_run(lake: Lake, vocabulary: Vocabulary) -> None:
    """Bring silver and gold up to date if a previous run was interrupted between layers."""
    silver_commit = lake.silver.latest()
    if silver_commit is None or not lake.bronze.is_seen_by(
        lake.silver, silver_commit.logic
    ):
        merge.merge_silver(lake, vocabulary)
    if not lake.silver.is_seen_by(lake.gold):
        merge.merge_gold(lake)


def _rewrite_layers(
    lake: Lake, filter_fn: Callable[[DataFrame], DataFrame], keeps_order: bool
) -> None:
    """Rewrite bronze and silver with the same filter, without rerunning text matching.

    ``keeps_order`` indicates that ``filter_fn`` does not shuffle, so a sorted layer need not be sorted again.
    """

    def rewrite(layer: Table, source_version: int | None) -> None:
        last_commit = layer.latest()
        layer.overwrite(
            filter_fn(layer.read()),
            basis=source_version,
            logic=last_commit.logic,
            is_sorted=keeps_order and last_commit.is_sorted,
        )
        layer.compact_if_due()

    rewrite(lake.bronze, lake.bronze.latest().basis)
    rewrite(lake.silver, lake.bronze.latest().version)


def _list_superseded_versions(lake: Lake) -> list[str]:
    return [folder for table in lake.posting_tables() for folder in table.superseded()]
