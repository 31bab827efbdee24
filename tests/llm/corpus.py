"""Test data and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.plans.statements import get_sql_statement

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "size",
    "key",
    "rank",
    "position",
    "fingerprint",
    "group",
    "doc",
    "start",
    "word",
    "count",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï ÇÖDÉ\u00a0no-break\x0bvertical\x1cunit 😀",
    "x" * 50_000,
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, n_words: int, n_distinct: int = 5_000) -> str:
    """Generate a text of ``n_words`` words sampled from a synthetic vocabulary of size ``n_distinct``."""
    rng = random.Random(seed)
    return " ".join(synthetic_word(rng.randrange(n_distinct)) for _ in range(n_words))


def synthetic_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnst"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    Extra columns are added to test for name collisions with the operators' internal columns.
    """
    full_rows = [
        (
            row[0],
            row[1],
            None,
            row[2] if len(row) > 2 else None,
            row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    return (
        spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)
        .coalesce(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_reference_sql(query, data_dir: str) -> list[tuple]:
    """Run the reference SQL statement for ``query`` in DuckDB and return the sorted rows."""
    db = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        db.read_parquet(str(path / "*.parquet" if path.is_dir() else path)).create_view(
            path.stem
        )
    return sorted_rows(db.sql(get_sql_statement(query)).fetchall())
