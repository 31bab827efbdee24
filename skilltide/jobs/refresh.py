"""Incrementally refresh the layers to match a full rebuild as raw files are added, overwritten or deleted.

A streaming file source processes each path once, so it would miss an overwritten file. This job instead
keeps two narrow tracking tables between the raw zone and bronze::

    raw_manifest   each file's last known size and modification time
    raw_contents   the posting ids in each file

Changed files are detected by diffing the raw zone listing against the manifest. Only postings that those
files contain or used to contain are deduplicated again, using just ids and paths, and full records are read
only from the files with the latest versions. Each table records the upstream version it was built from,
so the next run can resume after an interruption at any point.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from skilltide.functions.keys import parse_key_timestamp
from skilltide.jobs import merge
from skilltide.jobs.expired import with_is_outdated
from skilltide.jobs.layers import get_posting_schema, read_raw_records
from skilltide.operators.dedupe import (
    get_version_columns,
    current_postings,
    drop_null_ids,
)
from skilltide.operators.ranking import get_latest_per_key
from skilltide.operators.records import parse_records
from skilltide.scratch import save_and_reload
from skilltide.sources.lake import Lake
from skilltide.sources.table import Table
from skilltide.vocabulary import Vocabulary

_COPY_KEY_COLUMNS = ["id", "path"]


def refresh_from_raw_zone(lake: Lake, vocabulary: Vocabulary = Vocabulary()) -> None:
    """Sync bronze, silver and gold with the files currently in the raw zone.

    A posting removed from its file falls back to its latest remaining copy, or is deleted if there is none.
    Nothing is written if nothing has changed. The first run, and the first after a rebuild, reads every file.
    An overwritten file is missed only if both its size and modification time are unchanged.
    An expired posting keeps its existing counts until it appears in a newer file.
    """
    manifest = lake.table("raw_manifest", key=["path"])
    contents = lake.table("raw_contents", key=["path"])
    _update_manifest(lake, manifest)
    if not manifest.is_seen_by(contents):
        _update_contents(lake, manifest, contents)
    if not contents.is_seen_by(lake.bronze):
        _update_bronze(lake, manifest, contents)
    if not lake.bronze.is_seen_by(lake.silver, vocabulary.digest()):
        merge.merge_silver(lake, vocabulary)
    if not lake.silver.is_seen_by(lake.gold):
        merge.merge_gold(lake)


def _update_manifest(lake: Lake, manifest: Table) -> None:
    if not manifest.exists():
        manifest.upsert(lake.raw.listing())
        return
    files = save_and_reload(lake.raw.listing())
    symmetric_diff = (
        files.unionByName(manifest.read())
        .groupBy(*files.columns)
        .count()
        .filter(F.col("count") == 1)
    )
    changed_paths = save_and_reload(symmetric_diff.select("path"))
    if not changed_paths.isEmpty():
        manifest.upsert(
            files.join(changed_paths, "path", "left_semi"), delete=changed_paths
        )


def _update_contents(lake: Lake, manifest: Table, contents: Table) -> None:
    changes = manifest.unseen_by(contents)
    source_version = manifest.latest().version
    copy_keys = (
        drop_null_ids(
            parse_records(lake.raw.lines(changes and changes.added), "id string")
        )
        .select(*_COPY_KEY_COLUMNS)
        .distinct()
    )
    if changes is None:
        contents.overwrite(copy_keys, basis=source_version)
        contents.compact_if_due()
    else:
        contents.upsert(copy_keys, source_version, delete=changes.deleted)


def _update_bronze(lake: Lake, manifest: Table, contents: Table) -> None:
    changes = contents.unseen_by(lake.bronze)
    source_version = contents.latest().version
    if changes is None:
        lake.bronze.overwrite(
            current_postings(read_raw_records(lake)), basis=source_version
        )
        lake.bronze.compact_if_due()
        return

    # Flag whether each (id, path) from a changed file is still present in that file.
    changed_keys = changes.added.withColumn("is_held", F.lit(True)).unionByName(
        changes.removed, allowMissingColumns=True
    )
    changed_keys = save_and_reload(
        changed_keys.groupBy(*_COPY_KEY_COLUMNS).agg(
            (F.count("is_held") > 0).alias("is_held")
        )
    )
    existing = save_and_reload(
        lake.bronze.lookup(changed_keys)
        .select(*_COPY_KEY_COLUMNS)
        .join(changed_keys, _COPY_KEY_COLUMNS, "left")
    )
    unchanged = existing.filter(F.col("is_held").isNull())
    removed = existing.filter(~F.col("is_held"))

    candidates = changed_keys.filter("is_held").unionByName(unchanged)
    if not removed.isEmpty():
        fallback_copies = contents.read().join(removed, "id", "left_semi")
        candidates = candidates.unionByName(
            fallback_copies.withColumn("is_held", F.lit(True))
        )
    candidates = candidates.withColumn("fetched_at", parse_key_timestamp(F.col("path")))
    keys_to_load = save_and_reload(
        get_latest_per_key(candidates, ["id"], get_version_columns(candidates))
        .filter("is_held")
        .select(*_COPY_KEY_COLUMNS)
    )

    records = parse_records(
        lake.raw.lines(manifest.lookup(keys_to_load)), get_posting_schema(lake)
    )
    postings = with_is_outdated(
        lake,
        current_postings(records.join(keys_to_load, _COPY_KEY_COLUMNS, "left_semi")),
    )
    lake.bronze.upsert(
        postings.filter(~F.col("is_outdated")).drop("is_outdated"),
        source_version,
        delete=removed,
    )
