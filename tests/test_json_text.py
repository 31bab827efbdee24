"""Test the JSON column expressions against Python's parser. The malformed documents are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from skilltide import schemas
from skilltide.functions.json_text import (
    array_objects,
    document_objects,
    field_types,
    parse_typed_fields,
)
from tests.support import create_df, parse_strict_json

DOCUMENTS = [
    *(
        "[]",
        " [ ]\n",
        "{}",
        ' {"a": 1} ',
        '[{"a": [1, {"b": null}]}, {"a": 1, "a": 2}]',
        '[{"a": "é 🚀 \\" \\\\"}]',
    ),
    *(
        '[1, null, "x", [], {}]',
        '["{}"]',
        '["\\u007b}", {"a": "{"}]',
        '[{"{": "\\"{"}]',
        '[" {}"]',
    ),
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"[]"',
        "[",
        "[{}",
        "[{},]",
        "[] x",
        "[][]",
        "[],[]",
        "[]]",
        "{},{}",
        "{}],[{}",
    ),
    *(
        "[{'a': 1}]",
        "[{a: 1}]",
        "[NaN]",
        "[01]",
        '[{"a": "\t"}]',
        '[{"a": "\\x"}]',
        "[] // note",
        "<html>",
    ),
    *(
        "[{1.5: 2}]",
        '[{"a": 1.5.5}]',
        '[{"a": -01}]',
        '[{"a": 1.}]',
        '[{"a": 2e}]',
        '[1.5, {"a": "x: 1.5"}]',
    ),
    '[{"id":"m"}],["end of the wrapped document"]] junk',
    *(
        "]",
        ",{}]",
        "[,{}]",
        "[{} {}]",
        "[{,}]",
        '[{"a": 1,}]',
        '[{"a"}]',
        '["a": 1]',
        "[{]}",
        "[[1,]]",
        "[truefalse]",
    ),
]
# Repeat each case with nesting beyond the grammar's depth limit.
DOCUMENTS += [
    f'[{{"a": {"[" * depth}{inner}{"]" * depth}}}]'
    for inner in DOCUMENTS
    for depth in (2, 3, 40)
]


def _apply(spark, documents, column_fn):
    df = create_df(spark, [{"body": body} for body in documents], schemas.ARCHIVED_FILE)
    return dict(df.select("body", column_fn(F.col("body"))).collect())


def _parse_entries(entries):
    return entries and [entry and json.loads(entry) for entry in entries]


def test_array_objects(spark):
    for document, entries in _apply(spark, DOCUMENTS, array_objects).items():
        value = parse_strict_json(document)
        expected = (
            [item if isinstance(item, dict) else None for item in value]
            if isinstance(value, list)
            else None
        )
        assert _parse_entries(entries) == expected, document


def test_array_objects_matches_python_parser_on_fuzzed_documents(spark):
    valid_json = '[{"a": [1.5e3, -0, {"b": [true, {}]}], "c\\u00e9\\"": "]"}, null, [[[[[{"d": 1}]]]]]]'
    rng, documents = random.Random(0), set()
    for text in [valid_json, valid_json.replace(', [[[[[{"d": 1}]]]]]', "")] * 1_500:
        offset = rng.randrange(len(text))
        documents.add(
            text[:offset]
            + rng.choice(["", *'[]{}",:\\ 0-.e\n'])
            + text[offset + rng.randrange(3) :]
        )
    for document, entries in _apply(spark, documents, array_objects).items():
        value = parse_strict_json(document)
        expected = (
            [item if isinstance(item, dict) else None for item in value]
            if isinstance(value, list)
            else None
        )
        assert _parse_entries(entries) == expected, document


def test_array_objects_extracts_elements_verbatim_regardless_of_length(spark):
    records = [
        '{ "a" :\n[1.0 , "\\u00e9\\/"] }',
        json.dumps({"a": '"\n' * 200_000, "b": [[0]] * 200_000}),
    ]
    assert list(
        _apply(spark, [f" [ {' , '.join(records)} ] "], array_objects).values()
    ) == [records]


def test_document_objects(spark):
    for document, entries in _apply(spark, DOCUMENTS, document_objects).items():
        value = parse_strict_json(document)
        items = value if isinstance(value, list) else [value]
        assert _parse_entries(entries) == (
            items if all(isinstance(item, dict) for item in items) else None
        ), document


def test_type_mismatch_nulls_only_the_affected_field(spark):
    record = '{"id": 7, "tags": "a", "salary_min": "5", "salary_max": 1.5, "company": {"a": [1]}, "x": 1, "date": "d"}'
    (posting,) = _apply(
        spark, [record], lambda body: parse_typed_fields(body, schemas.POSTING)
    ).values()
    assert {name: value for name, value in posting.asDict().items() if value} == {
        "id": "7",
        "company": '{"a":[1]}',
        "date": "d",
    }


def test_numeric_literals_are_preserved_verbatim(spark):
    record = '{"id":1.50,"a":[1e400,-0,-0.0,7],"b":"x\\":1.50","c":0.1234567890123456789012345,"d":{"e":12345678.5E-1}}'
    assert list(_apply(spark, [f"[2.5, {record}]"], array_objects).values()) == [
        [None, record]
    ]
    assert dict(*_apply(spark, ['{"a":1e400}'], field_types).values()) == {
        "a": "decimal"
    }

    record = '{"id": 12345678.5, "position": 1.50, "company": {"a": 1.0}, "tags": [2.50, "x"],'
    record += ' "salary_min": 3, "salary_max": 4.0}'
    (posting,) = _apply(
        spark, [record], lambda body: parse_typed_fields(body, schemas.POSTING)
    ).values()
    assert [value for value in posting if value] == [
        "12345678.5",
        "1.50",
        '{"a":1.0}',
        ["2.50", "x"],
        3,
    ]


def test_numeric_literal_is_preserved_with_escaped_key(spark):
    (posting,) = _apply(
        spark,
        ['{"\\u0069d": 1.50}'],
        lambda body: parse_typed_fields(body, "id string"),
    ).values()
    assert posting.id == "1.50"


def test_field_types_are_inferred_from_json_syntax(spark):
    record = (
        '{"a": "5", "A": -0, "b": 1.0, "c": 1e3, "d": 123456789012345678901234567890, "e": "true",'
        ' "f": true, "g": null, "h": ["x"], "i": {"j": 1}, "": "", "k\\"\\\\": "\'", "twice": 1, "twice": "last"}'
    )
    (fields,) = _apply(spark, [record], field_types).values()
    assert sorted(map(tuple, fields)) == sorted(
        {
            **dict.fromkeys(["a", "e", "", 'k"\\', "twice"], "string"),
            **{"A": "integer", "d": "integer", "b": "decimal", "c": "decimal"},
            **{"f": "boolean", "g": "null", "h": "array", "i": "object"},
        }.items()
    )
