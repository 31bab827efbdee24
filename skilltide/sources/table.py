"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory in place deletes the old rows before the new ones exist. Instead, each
write goes to a new version directory and is committed only once its marker file exists::

    silver/00000001-snapshot/   the full table
    silver/00000002-changes/    upserts and deletes by key
    silver/00000003-compacted/  the full table with the changes merged in

Compaction sorts a table by key, so a lookup reads only the Parquet pages containing its keys. A
snapshot written in key order records that in its marker and needs no compaction to sort it.
Files are never deleted, so previously read DataFrames stay valid. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skilltide.scratch import estimate_size_bytes, is_auto_broadcast, save_and_reload
from skilltide.sources.files import StoragePath
from skilltide.sources.key_order import (
    build_pushdown_filter,
    small_page_writer,
    sorted_writer,
)

_FOLDER_NAME = re.compile(r"(\d+)-(snapshot|changes|compacted)")
_MARKER = "_COMMIT.json"
_VERSION, _DELETED = "_version", "_deleted"

# Compact once the changes reach this fraction of the table's size, which keeps the rewrite cost
# proportional to the changed data, or once there are too many directories to open quickly.
COMPACT_AT_SHARE = 0.5
COMPACT_AT_FOLDERS = 100
# Tables of at least this size are kept sorted by key. Scanning a smaller one is faster than planning a filter.
SORT_AT_BYTES = 16 << 20


class CommitInfo(NamedTuple):
    """Commit metadata. If set, ``basis`` is the source table version and ``logic`` identifies the transformation.

    ``is_sorted`` is true if the commit holds the full table in sorted runs, each covering a key range.
    """

    version: int
    kind: str
    folder: StoragePath
    schema: StructType
    basis: int | None
    logic: str | None
    unique_id: str
    is_sorted: bool
    may_delete: bool


class ChangeSet(NamedTuple):
    """The rows added, rows replaced and keys deleted by a sequence of upserts.

    ``removed`` is None if it was not requested. ``deleted`` is None if no upsert was given keys to delete.
    """

    added: DataFrame
    removed: DataFrame | None
    deleted: DataFrame | None


class Table:
    """A Parquet table under ``path``. Supports upserts if a ``key`` is given."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)

    def latest(self) -> CommitInfo | None:
        """Return the latest commit, or None if there are no commits."""
        return next(self._history(), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        base, changes = self._parts(version)
        return self._merged(base, changes, lambda rows: rows)

    def lookup(
        self, lookup_df: DataFrame, version: int | None = None, for_join: bool = False
    ) -> DataFrame:
        """Return the rows whose key is in ``lookup_df``, which is read twice and should be materialized.

        For a large table, only pages with those keys are read (see :func:`build_pushdown_filter` for large key sets).
        As long as Spark can broadcast the keys, no other rows are shuffled.
        Set ``for_join`` when joining the result to ``lookup_df``: unmatched rows remain if dropping them saves no work.
        """
        base, changes = self._parts(version)
        keys = lookup_df.select(
            *(F.col(name).cast(base.schema[name].dataType) for name in self.key)
        )
        use_pushdown = base.is_sorted and base.folder.size() >= SORT_AT_BYTES
        key_filter = (
            build_pushdown_filter(keys, self.key[0]) if use_pushdown else F.lit(True)
        )
        if for_join and not changes and not is_auto_broadcast(keys):
            return self.read(version).filter(key_filter)
        return self._merged(
            base,
            changes,
            lambda rows: rows.filter(key_filter).join(keys, self.key, "left_semi"),
        )

    def is_seen_by(self, derived: Table, logic: str | None = None) -> bool:
        """Return whether ``derived`` was built with ``logic`` from the current version of this table."""
        last_commit = derived.latest()
        return last_commit is not None and (last_commit.basis, last_commit.logic) == (
            self.latest().version,
            logic,
        )

    def unseen_by(
        self, derived: Table, logic: str | None = None, with_removed: bool = True
    ) -> ChangeSet | None:
        """Return this table's changes since ``derived`` was written, or None if it needs a full refresh.

        A full refresh is needed after an overwrite, if ``derived`` was built with different ``logic``,
        or if its source version has expired.
        A derived table records its ``basis`` in the same commit as its rows. If a run is interrupted
        between the two table writes, the next run catches up without applying any change twice.
        Finding the replaced rows requires a lookup, which runs only if ``with_removed`` is set.
        """
        last_commit = derived.latest()
        if (
            last_commit is None
            or last_commit.basis is None
            or last_commit.logic != logic
        ):
            return None
        new_commits = list(
            takewhile(
                lambda commit: commit.version > last_commit.basis, self._history()
            )
        )
        if any(commit.kind == "snapshot" for commit in new_commits):
            return None
        try:
            previous_df = self.read(last_commit.basis)
        except FileNotFoundError:
            return None
        changes = [commit for commit in new_commits if commit.kind == "changes"]
        if not changes:
            return ChangeSet(
                previous_df.limit(0),
                previous_df.limit(0) if with_removed else None,
                None,
            )
        changes_df = self._scan(changes)
        deleted = (
            changes_df.filter(_DELETED).select(*self.key)
            if any(commit.may_delete for commit in changes)
            else None
        )
        removed = self.lookup(changes_df, last_commit.basis) if with_removed else None
        return ChangeSet(self._standing(changes_df, changes), removed, deleted)

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        basis: int | None = None,
        logic: str | None = None,
        is_sorted: bool = False,
    ) -> None:
        """Overwrite the table. ``rows`` may be computed from the table itself.

        ``is_sorted`` indicates that the rows are in key order, as when read from a sorted table without a shuffle.
        It affects only lookup performance, never correctness.
        """
        self._commit(rows, "snapshot", partition_by, basis, logic, is_sorted)

    def overwrite_in_key_order(self, rows: DataFrame) -> None:
        """Overwrite the table, sorting it if its estimated size is large to avoid a compaction on the next upsert."""
        is_large = estimate_size_bytes(rows) >= SORT_AT_BYTES
        if is_large:
            rows = rows.repartitionByRange(*self.key).sortWithinPartitions(*self.key)
        self.overwrite(rows, is_sorted=is_large)

    def upsert(
        self,
        rows: DataFrame,
        basis: int | None = None,
        logic: str | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Atomically delete all existing rows whose key is in ``rows`` or ``delete``, and insert ``rows``."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert on.")
        if last_commit := self.latest():
            if set(rows.columns) != set(last_commit.schema.names):
                raise ValueError(
                    f"{self.path} has the columns {last_commit.schema.names}, not {rows.columns}."
                )
            rows = rows.select(*last_commit.schema.names)
            if delete is not None:
                rows = rows.unionByName(
                    delete.select(*self.key, F.lit(True).alias(_DELETED)),
                    allowMissingColumns=True,
                )
        self._commit(
            rows, "changes" if last_commit else "snapshot", basis=basis, logic=logic
        )
        self.compact_if_due()

    def compact_if_due(self) -> None:
        """Run :meth:`compact` if enough changes have accumulated, or if the table is large and not sorted by key."""
        base, changes = self._parts(None)
        base_bytes = base.folder.size()
        changed_bytes = sum(commit.folder.size() for commit in changes)
        is_large = base_bytes + changed_bytes >= SORT_AT_BYTES
        exceeds_ratio = changed_bytes > COMPACT_AT_SHARE * base_bytes
        needs_sort = is_large and (not base.is_sorted or exceeds_ratio)
        if (
            needs_sort
            or (exceeds_ratio and len(changes) > 1)
            or len(changes) >= COMPACT_AT_FOLDERS
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single directory of plain Parquet files, range-partitioned by key."""
        rows = self.read().repartitionByRange(*self.key)
        last_commit = self.latest()
        self._commit(
            rows, "compacted", basis=last_commit.basis, logic=last_commit.logic
        )

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert the ``rows`` whose key is not already in the table. This operation is idempotent."""
        if self.exists():
            rows = save_and_reload(rows)
            rows = rows.join(self.lookup(rows), self.key, "left_anti")
        self.upsert(rows)

    def superseded(self) -> list[str]:
        """Return the directories that the current version no longer depends on, for a retention policy to expire."""
        base, _ = self._parts(None)
        return [
            str(self._root / name)
            for version, _, name in self._folders()
            if version < base.version
        ]

    @cached_property
    def _root(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        partition_by: Sequence[str] = (),
        basis: int | None = None,
        logic: str | None = None,
        is_sorted: bool = False,
    ) -> None:
        version = (
            max((folder_version for folder_version, _, _ in self._folders()), default=0)
            + 1
        )
        folder = self._root / f"{version:08d}-{kind}"
        output_df = (
            rows.withColumn(_VERSION, F.lit(version)) if kind == "changes" else rows
        )
        if kind == "snapshot":
            writer = (
                small_page_writer(output_df) if is_sorted else output_df.write
            ).partitionBy(*partition_by)
        else:
            writer = sorted_writer(output_df, self.key)
        writer.parquet(str(folder))
        schema = StructType([field for field in rows.schema if field.name != _DELETED])
        metadata = {
            "schema": schema.jsonValue(),
            "basis": basis,
            "logic": logic,
            "id": uuid.uuid4().hex,
        }
        metadata |= {"sorted": is_sorted, "deletes": _DELETED in rows.columns}
        (folder / _MARKER).create_text(json.dumps(metadata))

    def _folders(self) -> list[tuple[int, str, str]]:
        matches = map(_FOLDER_NAME.fullmatch, self._root.children())
        return sorted(
            ((int(match[1]), match[2], match[0]) for match in matches if match),
            reverse=True,
        )

    def _history(self) -> Iterator[CommitInfo]:
        for version, kind, name in self._folders():
            folder = self._root / name
            if (folder / _MARKER).exists():
                metadata = json.loads((folder / _MARKER).read_text())
                schema = StructType.fromJson(metadata["schema"])
                unique_id = (
                    metadata.get("id")
                    or uuid.uuid5(uuid.NAMESPACE_URL, str(folder)).hex
                )
                basis = metadata["basis"]
                logic = metadata.get("logic")
                is_sorted = kind == "compacted" or metadata.get("sorted", False)
                may_delete = metadata.get("deletes", True)
                yield CommitInfo(
                    version,
                    kind,
                    folder,
                    schema,
                    basis,
                    logic,
                    unique_id,
                    is_sorted,
                    may_delete,
                )

    def _parts(self, version: int | None) -> tuple[CommitInfo, list[CommitInfo]]:
        changes = []
        for commit in self._history():
            if version is None or commit.version <= version:
                if commit.kind != "changes":
                    return commit, changes
                changes.append(commit)
        raise FileNotFoundError(
            f"No finished write in {self.path}; run the stage that makes it."
        )

    def _merged(
        self,
        base: CommitInfo,
        changes: list[CommitInfo],
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        rows = filter_rows(
            self.spark.read.schema(base.schema)
            .parquet(str(base.folder))
            .select(*base.schema.names)
        )
        if changes:
            # An anti-join avoids shuffling the base table as long as the changes are small.
            changes_df = filter_rows(self._scan(changes))
            rows = rows.join(changes_df, self.key, "left_anti").unionByName(
                self._standing(changes_df, changes)
            )
        return rows.select(*base.schema.names)

    def _scan(self, changes: list[CommitInfo]) -> DataFrame:
        schema = (
            StructType(list(changes[0].schema))
            .add(_VERSION, "integer")
            .add(_DELETED, "boolean")
        )
        return self.spark.read.schema(schema).parquet(
            *(str(commit.folder) for commit in changes)
        )

    def _standing(self, changes_df: DataFrame, changes: list[CommitInfo]) -> DataFrame:
        """Return the rows from the latest change to each key, excluding tombstones."""
        if len(changes) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc(_VERSION))
            changes_df = changes_df.withColumn(
                "_rank", F.rank().over(newest_first)
            ).filter(F.col("_rank") == 1)
        return changes_df.filter(F.col(_DELETED).isNull()).drop(
            _VERSION, _DELETED, "_rank"
        )
