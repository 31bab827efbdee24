"""Silver-layer enrichment of postings. All transformations are row-level and need no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.automaton import PhraseSearch, match_phrase_sets
from skilltide.functions.dates import parse_posting_date, week_of
from skilltide.functions.text import find_terms, first_matching_label, search_text
from skilltide.vocabulary import ATTRIBUTES, UNSPECIFIED, LabelRule, Vocabulary


def with_text(postings: DataFrame) -> DataFrame:
    """Add ``text``: the title and description, in lower case."""
    return postings.withColumn("text", search_text())


def with_week(postings: DataFrame) -> DataFrame:
    """Add ``ingest_week``: the Monday of the publication week, or null if the date is unknown."""
    return postings.withColumn("ingest_week", week_of(parse_posting_date("date")))


def with_skills(
    postings: DataFrame, skills: Iterable[str], whole_tokens: bool = False
) -> DataFrame:
    """Add ``skills``: the terms found in the text, deduplicated and sorted."""
    return (
        with_text(postings)
        .withColumn("skills", find_terms(F.col("text"), skills, whole_tokens))
        .drop("text")
    )


def with_labels(
    postings: DataFrame,
    rules: Sequence[LabelRule],
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Add one column per attribute, with the label of its first matching rule or "unspecified"."""
    labels = {
        attribute: first_matching_label(
            F.col("text"), [rule for rule in rules if rule.attribute == attribute]
        )
        for attribute in attributes
    }
    return with_text(postings).withColumns(labels).drop("text")


def enrich(
    postings: DataFrame, vocabulary: Vocabulary = Vocabulary(), one_pass: bool = False
) -> DataFrame:
    """Add ``skills``, ``seniority``, ``work_mode`` and ``ingest_week``, keeping every row and column.

    By default, the text is searched in the JVM once per term and rule, and Spark prunes unused columns. ``one_pass``
    returns the same rows from a single search in Python workers, which is faster when all columns are written.
    """
    if one_pass:
        return with_week(_with_skills_and_labels(postings, vocabulary))
    tagged = with_skills(postings, vocabulary.skills, vocabulary.whole_tokens)
    return with_week(with_labels(tagged, vocabulary.rules))


def _with_skills_and_labels(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    terms = sorted(set(vocabulary.skills))
    searches = {"skills": PhraseSearch(terms, terms, vocabulary.whole_tokens)}
    for attribute in ATTRIBUTES:
        rules = [rule for rule in vocabulary.rules if rule.attribute == attribute]
        searches[attribute] = PhraseSearch(
            [rule.phrase for rule in rules], [rule.label for rule in rules], True
        )
    matches = F.col("_found")
    labels = {
        attribute: F.coalesce(F.get(matches[attribute], 0), F.lit(UNSPECIFIED))
        for attribute in ATTRIBUTES
    }
    with_matches = with_text(postings).withColumn(
        "_found", match_phrase_sets(F.col("text"), searches)
    )
    return with_matches.withColumns({"skills": matches["skills"], **labels}).drop(
        "text", "_found"
    )


def dated(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``ingest_week``."""
    return df.filter(F.col("ingest_week").isNotNull())


def explode_skills(tagged: DataFrame) -> DataFrame:
    """Return one row per posting and ``skill``, dropping postings with no skills."""
    # With a plain explode, Spark infers a filter on the array size, which evaluates the text matching twice.
    return tagged.withColumn("skill", F.explode_outer("skills")).filter(
        F.col("skill").isNotNull()
    )


def explode_skills_and_total(tagged: DataFrame) -> DataFrame:
    """Like :func:`explode_skills`, plus one row per posting with a null ``skill``.

    Grouping by ``skill`` then produces per-skill aggregates and the overall total in a single pass.
    """
    return tagged.withColumn(
        "skill", F.explode(F.array_append("skills", F.lit(None).cast("string")))
    )
