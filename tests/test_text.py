from __future__ import annotations

import random
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skilltide import schemas
from skilltide.functions.text import (
    MAX_COMPILED,
    enclosing_words,
    find_terms,
    fingerprint,
    has_token,
    normalize_tags,
    search_text,
)
from skilltide.operators.tagging import enrich, with_skills
from skilltide.sources.inputs import Inputs
from skilltide.vocabulary import (
    DEFAULT_RULES,
    DEFAULT_SKILLS,
    LabelRule,
    Vocabulary,
    load_skills,
)
from tests.support import create_df, get_executed_plan

UNSPECIFIED = "unspecified"

# Each case is (text, substring skill matches, whole-token skill matches, seniority, work mode).
CASES = [
    (None, "", "", UNSPECIFIED, UNSPECIFIED),
    ("Senior Python Engineer", "python", "python", "senior", UNSPECIFIED),
    ("Jr. JavaScript dev, WFH", "java javascript", "javascript", "junior", "remote"),
    (
        "Django and PostgreSQL, mid level",
        "django go postgresql sql",
        "django postgresql",
        "pleno",
        UNSPECIFIED,
    ),
    (
        "trust, interest, laws, digital",
        "aws git rest rust",
        "",
        UNSPECIFIED,
        UNSPECIFIED,
    ),
    (
        "C++, C#, Node.js, CI/CD in-office",
        "c# c++ ci/cd node.js",
        "c# c++ ci/cd node.js",
        UNSPECIFIED,
        "onsite",
    ),
    ("c++20 and nodexjs", "c++", "", UNSPECIFIED, UNSPECIFIED),
    ("Senior, mentors junior staff", "", "", "junior", UNSPECIFIED),
    ("On-site only, no remote", "", "", UNSPECIFIED, "remote"),
    ("Dev Sênior, HÍBRIDO", "", "", UNSPECIFIED, "hybrid"),
    ("Leading team, remotely or on site", "", "", UNSPECIFIED, UNSPECIFIED),
    ("SQL sql Sql", "sql", "sql", UNSPECIFIED, UNSPECIFIED),
    ("élead remote_first", "", "", UNSPECIFIED, UNSPECIFIED),
    ("\U0001d400go lead²", "go", "", UNSPECIFIED, UNSPECIFIED),
    ("🚀go🚀 lead́", "go", "go", "senior", UNSPECIFIED),
]


def test_default_vocabulary_on_known_texts(spark):
    postings_df = create_df(
        spark,
        [{"id": str(i), "description": case[0]} for i, case in enumerate(CASES)],
        schemas.POSTING,
    )
    by_substring = {int(row.id): row for row in enrich(postings_df).collect()}
    by_token = {
        int(row.id): row
        for row in enrich(postings_df, Vocabulary(whole_tokens=True)).collect()
    }
    for i, (text, substrings, tokens, seniority, work_mode) in enumerate(CASES):
        actual = (
            by_substring[i].skills,
            by_token[i].skills,
            by_substring[i].seniority,
            by_substring[i].work_mode,
        )
        assert actual == (
            substrings.split(),
            tokens.split(),
            seniority,
            work_mode,
        ), text


def test_only_title_and_description_are_searched(spark):
    row = {
        "position": "Mid",
        "description": "level rust",
        "tags": ["python"],
        "location": "Remote",
        "company": "Go",
    }
    tagged = enrich(create_df(spark, [row], schemas.POSTING)).first()
    assert (tagged.skills, tagged.seniority, tagged.work_mode) == (
        ["rust"],
        "pleno",
        UNSPECIFIED,
    )


def test_matches_terms_at_end_of_long_text(spark):
    postings_df = create_df(
        spark, [{"description": "word " * 200_000 + "kafka, remote"}], schemas.POSTING
    )
    assert enrich(postings_df).select("skills", "work_mode").first() == (
        ["kafka"],
        "remote",
    )


def test_custom_vocabulary_and_rule_precedence(spark):
    rules = (
        LabelRule("seniority", "chief", "cto"),
        LabelRule("seniority", "trainee", "intern"),
    )
    postings_df = create_df(
        spark, [{"position": "Intern to the CTO, F# and PHP"}], schemas.POSTING
    )
    tagged = enrich(postings_df, Vocabulary(("php", "f#", "php"), rules)).first()
    assert (tagged.skills, tagged.seniority, tagged.work_mode) == (
        ["f#", "php"],
        "chief",
        UNSPECIFIED,
    )
    assert with_skills(postings_df, []).first().skills == []


def test_default_vocabulary_matches_sample_tables(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    assert (inputs.skills, inputs.rules) == (DEFAULT_SKILLS, DEFAULT_RULES)


@pytest.mark.parametrize("whole_tokens", [False, True])
def test_large_and_small_vocabularies_return_same_rows(spark, sample_dir, whole_tokens):
    postings_df = (
        Inputs(spark, sample_dir).read("raw_postings").filter("record_id % 10 = 0")
    )
    unused_terms = [f"term{i}x" for i in range(1_500)]
    skills = load_skills(
        spark.createDataFrame(
            [(term,) for term in (*unused_terms, *DEFAULT_SKILLS)], "term string"
        )
    )
    rules = (
        *(LabelRule("seniority", "unused", phrase) for phrase in unused_terms),
        *DEFAULT_RULES,
    )
    large_vocabulary = Vocabulary(skills, rules, whole_tokens)
    small_vocabulary = Vocabulary(whole_tokens=whole_tokens)
    assert len(skills) == 1_538
    assert (
        enrich(postings_df, large_vocabulary).collect()
        == enrich(postings_df, small_vocabulary).collect()
    )


@pytest.mark.parametrize("whole_tokens", [False, True])
def test_single_pass_tagging_matches_per_term_search(spark, whole_tokens):
    texts = [
        *(case[0] for case in CASES),
        "leads go²",
        "misleading lead",
        "🚀lead é go",
        "remote\u0301 sr_",
    ]
    postings_df = create_df(
        spark,
        [{"description": text, "date": "2026-01-07"} for text in texts],
        schemas.POSTING,
    )
    # "lead" is a skill, has a rule for each attribute and appears in a duplicate rule.
    overlapping_rules = (
        LabelRule("work_mode", "led", "lead"),
        *DEFAULT_RULES,
        LabelRule("seniority", "never", "lead"),
    )
    for skills, rules in (
        (("lead", "go", *DEFAULT_SKILLS), overlapping_rules),
        ((), ()),
    ):
        vocabulary = Vocabulary(skills, rules, whole_tokens)
        single_pass_df = enrich(postings_df, vocabulary, one_pass=True)
        per_term_df = enrich(postings_df, vocabulary)
        assert (single_pass_df.dtypes, single_pass_df.collect()) == (
            per_term_df.dtypes,
            per_term_df.collect(),
        )


def test_single_pass_search_matches_naive_search_for_ten_thousand_terms(
    spark, sample_dir
):
    texts_df = (
        Inputs(spark, sample_dir)
        .read("raw_postings")
        .select(search_text().alias("text"))
        .limit(300)
    )
    rng = random.Random(0)
    corpus = " ".join(row.text for row in texts_df.collect())
    terms = set()
    while len(terms) < 10_000:
        start = rng.randrange(len(corpus))
        terms.add(corpus[start : start + rng.randint(1, 14)])
    matches_df = texts_df.select(
        "text",
        find_terms(F.col("text"), terms),
        find_terms(F.col("text"), terms, whole_tokens=True),
    )
    assert "lambda" not in get_executed_plan(matches_df)
    sorted_terms = sorted(terms)
    for i, (text, substrings, tokens) in enumerate(matches_df.collect()):
        assert substrings == [term for term in sorted_terms if term in text]
        assert i % 10 or tokens == [
            term for term in substrings if term in _words_around(text, term)
        ]


@pytest.mark.parametrize("whole_tokens", [False, True])
def test_automaton_matches_codegen_for_edge_case_terms_and_new_unicode_letters(
    spark, whole_tokens
):
    # The last two suffix characters were added as letters in Unicode versions that not every JVM supports.
    texts = [
        None,
        "",
        "a",
        "a  b",
        *(f"go{suffix}" for suffix in "é²\u0301\u0870\U00011f04"),
    ]
    texts_df = create_df(spark, [{"term": text} for text in texts], schemas.KNOWN_SKILL)
    terms = ["", "go", "GO"]
    padded_terms = [*terms, *(f"unused{i}" for i in range(MAX_COMPILED))]
    matches_df = texts_df.select(
        *(
            find_terms(search_text(["term"]), term_list, whole_tokens)
            for term_list in (terms, padded_terms)
        )
    )
    assert all(
        codegen_matches == automaton_matches
        for codegen_matches, automaton_matches in matches_df.collect()
    )


def _is_word_char(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


def _words_around(text: str, term: str) -> set[str]:
    words = set()
    for start in (
        offset for offset in range(len(text)) if text.startswith(term, offset)
    ):
        end = start + len(term)
        while start > 0 and _is_word_char(text[start - 1]):
            start -= 1
        while end < len(text) and _is_word_char(text[end]):
            end += 1
        words.add(text[start:end])
    return words


_ALPHABET = "ab_1é²\U0001d41a \n.+\\$[%🚀́"


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(_ALPHABET, max_size=12), min_size=40, max_size=40),
    st.sets(st.text(_ALPHABET, min_size=1, max_size=2), min_size=8, max_size=8),
)
def test_term_matching_agrees_with_naive_search(spark, texts, terms):
    text_col, term_col = F.col("text"), F.col("term")
    padded_terms = [*terms, *(f"unused{i}" for i in range(MAX_COMPILED))]
    texts_df = create_df(
        spark, [{"term": value} for value in texts], schemas.KNOWN_SKILL
    ).toDF("text")
    matches_df = texts_df.withColumn("term", F.explode(F.lit(sorted(terms)))).select(
        text_col,
        term_col,
        find_terms(text_col, terms).alias("substrings"),
        find_terms(text_col, terms, whole_tokens=True).alias("tokens"),
        find_terms(text_col, padded_terms).alias("substrings_of_many"),
        find_terms(text_col, padded_terms, whole_tokens=True).alias("tokens_of_many"),
        has_token(text_col, term_col).alias("has_token"),
        enclosing_words(text_col, term_col).alias("words"),
    )
    for row in matches_df.collect():
        assert row.substrings == sorted(
            candidate for candidate in terms if candidate in row.text
        )
        assert row.tokens == sorted(
            candidate
            for candidate in terms
            if candidate in _words_around(row.text, candidate)
        )
        assert (row.substrings_of_many, row.tokens_of_many) == (
            row.substrings,
            row.tokens,
        )
        assert row.has_token == (row.term in row.tokens)
        assert set(row.words) == _words_around(row.text, row.term)


def test_tags_are_normalized(spark):
    df = create_df(
        spark,
        [{"tags": [" Go ", "go", None, "", " ", "\tSQL"]}, {"tags": None}],
        schemas.POSTING,
    )
    assert [row[0] for row in df.select(normalize_tags(F.col("tags"))).collect()] == [
        ["go", "\tsql"],
        [],
    ]


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", None),
        (None, "abc"),
        ("abc", ""),
        (None, None),
    ]
    df = create_df(
        spark, [{"company": a, "description": b} for a, b in pairs * 2], schemas.POSTING
    )
    assert df.select(fingerprint("company", "description")).distinct().count() == len(
        pairs
    )
