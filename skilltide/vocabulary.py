"""Skill terms and ordered label rules used to tag job postings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

UNSPECIFIED = "unspecified"
ATTRIBUTES = ("seniority", "work_mode")


class LabelRule(NamedTuple):
    """A rule that sets ``attribute`` to ``label`` when ``phrase`` matches as a whole token."""

    attribute: str
    label: str
    phrase: str


# The skills tracked by default, as lower-case literals.
DEFAULT_SKILLS = tuple("""
    airflow angular aws azure c# c++ ci/cd databricks django docker fastapi flask gcp git go graphql
    java javascript kafka kubernetes mongodb mysql node.js pandas postgresql python pytorch react redis
    rest rust spark spring sql tensorflow terraform typescript vue
    """.split())

# The English and Portuguese phrases for each label, in order of precedence. "Pleno" is mid-level.
DEFAULT_RULES = tuple(
    LabelRule(attribute, label, phrase)
    for attribute, label, phrases in (
        ("seniority", "junior", ("junior", "jr")),
        ("seniority", "pleno", ("pleno", "mid-level", "mid level", "intermediate")),
        ("seniority", "senior", ("senior", "sr", "staff", "principal", "lead")),
        ("work_mode", "remote", ("remote", "remoto", "work from home", "wfh")),
        ("work_mode", "hybrid", ("hybrid", "hibrido", "híbrido")),
        (
            "work_mode",
            "onsite",
            ("onsite", "on-site", "presencial", "in-office", "in office"),
        ),
    )
    for phrase in phrases
)


@dataclass(frozen=True)
class Vocabulary:
    """Tagging configuration for the silver layer.

    When ``whole_tokens`` is False, skills match as substrings, so "django" also matches "go".
    Label rules always match whole tokens, and the first matching rule for each attribute applies.
    """

    skills: tuple[str, ...] = DEFAULT_SKILLS
    rules: tuple[LabelRule, ...] = DEFAULT_RULES
    whole_tokens: bool = False

    def digest(self) -> str:
        """Return a SHA-256 hash of the settings. Equal hashes guarantee identical tagging."""
        settings = (
            sorted(set(self.skills)),
            [tuple(rule) for rule in self.rules],
            self.whole_tokens,
        )
        return hashlib.sha256(repr(settings).encode()).hexdigest()


def load_skills(terms_df: DataFrame) -> tuple[str, ...]:
    """Collect the distinct non-null values of the ``term`` column, sorted by code point."""
    return tuple(
        sorted(
            {
                row.term
                for row in terms_df.select("term").collect()
                if row.term is not None
            }
        )
    )


def load_rules(rules_df: DataFrame) -> tuple[LabelRule, ...]:
    """Collect label rules from a DataFrame, sorted by ``rule_no``."""
    sorted_rows = sorted(rules_df.collect(), key=lambda row: row.rule_no)
    return tuple(LabelRule(row.attribute, row.label, row.phrase) for row in sorted_rows)


def create_skills_df(spark: SparkSession, skills: Iterable[str]) -> DataFrame:
    """Create a DataFrame of skill terms with a single ``skill`` column."""
    return spark.createDataFrame(
        pa.table({"skill": pa.array(list(skills), pa.string())})
    )


def create_rules_df(spark: SparkSession, rules: Iterable[LabelRule]) -> DataFrame:
    """Create a DataFrame of label rules, with ``rule_no`` assigned in order of precedence."""
    rows = [
        {"rule_no": rule_no, **rule._asdict()} for rule_no, rule in enumerate(rules)
    ]
    schema = pa.schema(
        {"rule_no": pa.int64(), **dict.fromkeys(LabelRule._fields, pa.string())}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
