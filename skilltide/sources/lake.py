"""Storage layout of the data lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from skilltide.scratch import new_scratch_path
from skilltide.sources.files import StoragePath
from skilltide.sources.raw_zone import RawZone
from skilltide.sources.table import Table


class Lake:
    """The raw zone, the bronze, silver and gold layers, and auxiliary tables under one ``root``.

    Pass ``raw_root`` to use an existing raw zone in another location.
    """

    def __init__(
        self, spark: SparkSession, root: str, raw_root: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawZone(spark, raw_root or f"{self.root}/landing")
        self.bronze = self.table("bronze", key=["id"])
        self.silver = self.table("silver", key=["id"])
        self.gold = self.table("gold")
        # Optional tables: typed records as they landed, and stubs of postings expired from bronze and silver.
        self.landed = self.table("landed")
        self.expired = self.table("expired", key=["id"])

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, f"{self.root}/{name}", key)

    def posting_tables(self) -> list[Table]:
        """Return the landed, bronze, silver, expired and gold tables that exist."""
        return [
            table
            for table in (
                self.landed,
                self.bronze,
                self.silver,
                self.expired,
                self.gold,
            )
            if table.exists()
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state, alongside its output tables."""
        return f"{self.root}/checkpoints/{stream_name}"


class DisposableLake(Lake):
    """A lake in a new scratch directory. Only this kind of lake deletes files, since the run owns all its contents."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "lake"))

    def delete_earlier_versions(self) -> None:
        """Delete superseded versions of the posting tables, invalidating any DataFrames read from them."""
        for table in self.posting_tables():
            for folder in table.superseded():
                StoragePath(self.spark, folder).remove()
