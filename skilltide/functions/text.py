"""Column functions for matching literal terms and phrases in posting text."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skilltide.functions.automaton import match_phrases
from skilltide.vocabulary import UNSPECIFIED, LabelRule

# Maximum number of terms or rules to compile into generated code. Longer lists use an automaton.
MAX_COMPILED = 256

# Characters not allowed next to a whole token. Unlike \b, this also handles terms ending in a symbol (c++, c#).
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Java lookbehind operates on code points only if the pattern itself contains a non-BMP character.
_WORD_CHARACTER_BEHIND = "[\\p{L}\\p{N}_\U00010000]"

# The literal comes first so that the regex engine can skip ahead to it.
_WHOLE_TOKEN = f"%s(?!{WORD_CHARACTER})(?<!{_WORD_CHARACTER_BEHIND}%s)"

# Sentinel for an unmatched term. The searched text is lowercase, so this cannot collide with a match.
_MISSING_PLACEHOLDER = "N/A"


def search_text(columns: Sequence[str] = ("position", "description")) -> Column:
    """Concatenate and lowercase ``columns`` for matching, skipping nulls and preserving markup and accents."""
    return F.lower(F.concat_ws(" ", *columns))


def string_array(values: Iterable[str]) -> Column:
    """Return a constant ``array<string>`` column, which may be empty."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def token_pattern(phrase: str | Column) -> Column:
    """Build a regex that matches ``phrase`` with no adjacent letter, number or underscore."""
    if isinstance(phrase, str):
        return F.lit(_WHOLE_TOKEN % (re.escape(phrase), re.escape(phrase)))
    return F.format_string(_WHOLE_TOKEN, _escape(phrase), _escape(phrase))


def has_substring(text: Column, phrase: str | Column) -> Column:
    """Return whether ``phrase`` occurs anywhere in ``text``."""
    if isinstance(phrase, str):
        # Searching the UTF-8 bytes gives the same result and takes a third less time.
        return F.contains(text.cast("binary"), F.lit(phrase.encode()))
    return F.contains(text, phrase)


def has_token(text: Column, phrase: str | Column) -> Column:
    """Return whether ``phrase`` occurs in ``text`` as a whole token."""
    matches_regex = F.regexp(text, token_pattern(phrase))
    if isinstance(phrase, str):
        # The substring check is several times cheaper than the regex and rules out most rows.
        return has_substring(text, phrase) & matches_regex
    # A column-based pattern is recompiled for every row. Checking the first occurrence usually short-circuits it.
    position = F.position(phrase, text)
    adjacent_chars = F.concat(
        F.right(F.left(text, position - 1), F.lit(1)),
        F.substring(text, position + F.length(phrase), 1),
    )
    return has_substring(text, phrase) & (
        ~adjacent_chars.rlike(WORD_CHARACTER) | matches_regex
    )


def find_terms(
    text: Column, terms: Iterable[str], whole_tokens: bool = False
) -> Column:
    """Return the distinct ``terms`` found in lowercase ``text`` as a non-null array sorted by code point.

    Pass ``text`` as a named column rather than an expression: short term lists evaluate it once per term.
    """
    terms, sentinel, match_fn = (
        sorted(set(terms)),
        F.lit(_MISSING_PLACEHOLDER),
        has_token if whole_tokens else has_substring,
    )
    if len(terms) > MAX_COMPILED:
        return match_phrases(text, terms, terms, whole_tokens)
    matches = [F.nvl(F.when(match_fn(text, term), term), sentinel) for term in terms]
    # array_remove supports whole-stage codegen, unlike filter and array_compact.
    return F.array_remove(F.array(sentinel, *matches), sentinel)


def find_substring_only_terms(text: Column, terms: Iterable[str]) -> Column:
    """Like :func:`find_terms`, but return only the ``terms`` that occur in ``text`` and never as a whole token."""
    terms = set(terms)
    return F.array_except(
        find_terms(text, terms), find_terms(text, terms, whole_tokens=True)
    )


def first_matching_label(
    text: Column, rules: Sequence[LabelRule], default: str = UNSPECIFIED
) -> Column:
    """Return the label of the first rule whose phrase is a whole token in lowercase ``text``, or ``default``."""
    if len(rules) > MAX_COMPILED:
        _, labels, phrases = zip(*rules)
        return F.coalesce(
            F.get(match_phrases(text, phrases, labels, whole_tokens=True), 0),
            F.lit(default),
        )
    return F.coalesce(
        *(F.when(has_token(text, rule.phrase), rule.label) for rule in rules),
        F.lit(default),
    )


def words(text: Column, pattern: str = f"{WORD_CHARACTER}+") -> Column:
    """Extract all matches of ``pattern`` from ``text``, in order. The default matches runs of word characters."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def enclosing_words(text: Column, term: Column) -> Column:
    """Return the distinct occurrences of ``term``, each expanded to include the word characters on both sides."""
    pattern = f"(?<!{_WORD_CHARACTER_BEHIND})(?=({WORD_CHARACTER}*%s{WORD_CHARACTER}*))"
    return F.array_distinct(
        F.regexp_extract_all(text, F.format_string(pattern, _escape(term)), 1)
    )


def normalized(value: Column) -> Column:
    """Trim and lowercase ``value``, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def normalize_tags(tags: Column) -> Column:
    """Normalize and deduplicate ``tags``, dropping null and blank elements. The result is never null."""
    return F.coalesce(
        F.array_distinct(F.array_compact(F.transform(tags, normalized))),
        string_array([]),
    )


def fingerprint(*columns: str | Column) -> Column:
    """Return a SHA-256 digest of ``columns`` for equality comparisons that avoid shuffling long text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _escape(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
