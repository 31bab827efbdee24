"""Readers for input tables, each stored as ``<name>.parquet`` (a file or a directory of files)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skilltide import schemas
from skilltide.sources.streams import read_parquet_stream
from skilltide.vocabulary import LabelRule, load_rules, load_skills

TABLE_SCHEMAS = {
    "raw_postings": schemas.LANDED_POSTING,
    "feed_fetches": schemas.FETCH,
    "raw_files": schemas.ARCHIVED_FILE,
    "report_requests": schemas.REPORT_REQUEST,
    "posting_reviews": schemas.REVIEW,
    "known_skills": schemas.KNOWN_SKILL,
    "label_rules": schemas.LABEL_RULE,
    "skill_catalog": schemas.CATALOG_ENTRY,
}


class Inputs:
    """The input tables in ``data_dir``, loaded on demand."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        return read_parquet_stream(self.spark, self._path(name), TABLE_SCHEMAS[name])

    @cached_property
    def skills(self) -> tuple[str, ...]:
        return load_skills(self.read("known_skills"))

    @cached_property
    def rules(self) -> tuple[LabelRule, ...]:
        return load_rules(self.read("label_rules"))

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
