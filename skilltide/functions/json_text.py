"""Strict parsing of JSON whose schema is not known in advance.

``from_json`` alone is too lenient to validate a payload: it accepts single quotes, stops after
the first value and rewrites every number that is not a plain integer. Arrays are therefore parsed
with one regular expression that encodes the JSON grammar. In a single pass it validates the text
and extracts each element verbatim.

The regex supports a limited nesting depth. Deeper documents fall back to ``from_json``, with
sentinels to detect trailing text and with numbers wrapped in strings to preserve their formatting.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from skilltide.functions.binding import let

# Maximum nesting depth the grammar supports within an element. Each level doubles the pattern length.
MAX_GRAMMAR_DEPTH = 4

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Resumes at the previous match, skips strings and plain integers, and captures the next number of any other form.
_NEXT_DECIMAL = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)
_MAY_HAVE_DECIMAL = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# Matches the start of a value with no number for from_json to rewrite: a plain scalar or an array of strings.
_SAFE_VALUE = rf'["tfn]|(?!-0)-?\d++(?![.eE])|\[(?:[\s,]|null|{_STRING})*+\]'

# JSON tokens, as defined in RFC 8259.
_WHITESPACE = r"[ \t\r\n]*+"
_STRICT_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = rf"{_STRICT_STRING}|-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null"


def _value_pattern(depth: int) -> str:
    if not depth:
        return _SCALAR
    inner = f"(?:{_value_pattern(depth - 1)}){_WHITESPACE}"
    members = rf'(?:{_STRICT_STRING}{_WHITESPACE}:{_WHITESPACE}{inner}(?:,{_WHITESPACE}(?=")|(?=\}})))*+'
    items = rf"(?:{inner}(?:,{_WHITESPACE}(?!\])|(?=\])))*+"
    return rf"{_SCALAR}|\{{{_WHITESPACE}{members}\}}|\[{_WHITESPACE}{items}\]"


# Each match resumes where the previous one ended and captures an element or the document's closing bracket.
_BEFORE_ELEMENT = (
    rf"\G(?:\A{_WHITESPACE}\[{_WHITESPACE}|(?!\A)(?:,{_WHITESPACE}(?!\])|(?=\])))"
)
_NEXT_ELEMENT = rf"{_BEFORE_ELEMENT}({_value_pattern(MAX_GRAMMAR_DEPTH)}|\](?={_WHITESPACE}\z)){_WHITESPACE}"
_MAY_EXCEED_DEPTH = (
    rf"(?s)\A\s*+\[(?=.*+(?<=[\]\s]))(?:[^\[{{]*+.){{{MAX_GRAMMAR_DEPTH + 1}}}"
)


def array_objects(text: Column) -> Column:
    """Return one entry per element if ``text`` is exactly one JSON array, otherwise null.

    Each entry is the element's JSON text if it is an object, and null for any other type.
    """

    def nullify_non_objects(elements: Column) -> Column:
        return F.transform(
            elements, lambda element: F.when(element.startswith("{"), element)
        )

    def parse_deeply_nested(sentinel: Column) -> Column:
        # A string that starts with a brace would be mistaken for an object. Parsing a copy with those strings padded
        # distinguishes the two; it also validates the text, which the copy with wrapped numbers cannot do.
        padded = F.regexp_replace(text, r'"(?=\{|\\u007)', '" ')
        parsed_variants = F.transform(
            F.array(padded, _wrap_decimals(text, sentinel)),
            lambda variant: _array_elements(variant, sentinel),
        )
        unwrap_decimals = _make_decimal_unwrapper(sentinel)

        def restore_object(padded_element: Column, wrapped_element: Column) -> Column:
            return F.when(
                padded_element.startswith("{"), unwrap_decimals(wrapped_element)
            )

        return let(
            parsed_variants, lambda pair: F.zip_with(pair[0], pair[1], restore_object)
        )

    def extract_with_fallback(matches: Column) -> Column:
        n_elements = F.size(matches) - 1
        regex_result = F.when(
            F.get(matches, n_elements) == "]",
            nullify_non_objects(F.slice(matches, 1, n_elements)),
        )
        return regex_result.when(
            text.rlike(_MAY_EXCEED_DEPTH),
            let(_make_sentinel(text), parse_deeply_nested),
        )

    return let(
        F.regexp_extract_all(text, F.lit(_NEXT_ELEMENT), 1), extract_with_fallback
    )


def parse_object_array(text: Column) -> Column:
    """Return the objects in ``text`` if it is exactly one JSON array containing only objects, otherwise null."""
    return let(
        array_objects(text),
        lambda objects: F.when(
            F.forall(objects, lambda entry: entry.isNotNull()), objects
        ),
    )


def document_objects(text: Column) -> Column:
    """Return the objects in ``text`` if it is exactly one JSON object or array of objects, otherwise null."""
    is_object = F.btrim(text, F.lit(" \t\r\n")).startswith("{")
    as_array = F.when(is_object, F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return let(
        parse_object_array(as_array),
        lambda objects: F.when(~is_object | (F.size(objects) == 1), objects),
    )


def has_key(json_object: Column, key: str) -> Column:
    """Check whether the object has ``key`` at its top level, even with a null value."""
    contains_key = F.array_contains(F.json_object_keys(json_object), key)
    return F.coalesce(json_object.startswith(f'{{"{key}"') | contains_key, F.lit(False))


def to_single_line(json_text: Column) -> Column:
    """Remove line breaks from JSON text. This is safe because they can only occur between tokens."""
    return F.replace(F.replace(json_text, F.lit("\n")), F.lit("\r"))


def parse_typed_fields(json_object: Column, schema: StructType | str) -> Column:
    """Parse the object into a struct. A type mismatch yields null, or the value's JSON text for a string field.

    An object is parsed a second time only if a string field may hold a decimal number, to preserve its exact digits.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema

    def parse_preserving_decimals(sentinel: Column) -> Column:
        def restore_decimals(
            plain: Column, wrapped: Column, data_type: DataType
        ) -> Column:
            if isinstance(data_type, StructType):
                fields = {
                    name: restore_decimals(
                        plain[name], wrapped[name], data_type[name].dataType
                    )
                    for name in data_type.names
                }
                return F.when(
                    plain.isNotNull(),
                    F.struct(*(value.alias(name) for name, value in fields.items())),
                )
            if isinstance(data_type, ArrayType):
                return F.zip_with(
                    plain,
                    wrapped,
                    lambda left, right: restore_decimals(
                        left, right, data_type.elementType
                    ),
                )
            return (
                unwrap_decimals(wrapped) if isinstance(data_type, StringType) else plain
            )

        unwrap_decimals = _make_decimal_unwrapper(sentinel)
        parsed_variants = F.array(
            parsed,
            F.from_json(
                _wrap_decimals(json_object, sentinel), schema, _STRICT_JSON_OPTIONS
            ),
        )
        return let(
            parsed_variants, lambda pair: restore_decimals(pair[0], pair[1], schema)
        )

    parsed = F.from_json(json_object, schema, _STRICT_JSON_OPTIONS)
    string_keys = "|".join(
        _key_pattern(field.name)
        for field in schema
        if "string" in field.dataType.simpleString()
    )
    needs_reparse = json_object.rlike(
        rf'"(?:{string_keys})"\s*+:\s*+(?!{_SAFE_VALUE})'
    ) & json_object.rlike(_MAY_HAVE_DECIMAL)
    return F.when(
        needs_reparse, let(_make_sentinel(json_object), parse_preserving_decimals)
    ).otherwise(parsed)


def field_types(json_object: Column) -> Column:
    """Return a ``(field, json_type)`` struct for each distinct top-level key of the object."""
    # Values are parsed as text, so prefix strings with a marker first to distinguish "5" from 5.
    marked = F.regexp_replace(json_object, _STRING, '"\'$1"')
    entries = F.map_entries(
        F.from_json(marked, "map<string,string>", _STRICT_JSON_OPTIONS)
    )

    def describe_field(entry: Column) -> Column:
        return F.struct(
            F.substr(entry.key, F.lit(2)).alias("field"),
            _json_type(entry.value).alias("json_type"),
        )

    def keep_last_per_key(fields: Column) -> Column:
        names = F.reverse(fields.field)
        return F.filter(
            F.reverse(fields),
            lambda field, index: F.array_position(names, field.field) == index + 1,
        )

    return let(F.transform(entries, describe_field), keep_last_per_key)


def _json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith("'"), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )


def _key_pattern(name: str) -> str:
    """Build a regex that matches ``name``, allowing any character to be Unicode-escaped."""
    return "".join(
        rf"(?:{re.escape(character)}|\\u(?i:{ord(character):04x}))"
        for character in name
    )


def _make_sentinel(text: Column) -> Column:
    """Return the SHA-256 digest of ``text``, a sentinel that even adversarial input cannot contain."""
    return F.sha2(text, 256)


def _wrap_decimals(text: Column, sentinel: Column) -> Column:
    return F.regexp_replace(
        text, F.lit(_NEXT_DECIMAL), F.format_string('$1"#%1$s$2#%1$s"', sentinel)
    )


def _make_decimal_unwrapper(sentinel: Column) -> Callable[[Column], Column]:
    """Return a function that reverses :func:`_wrap_decimals`, in JSON text or in a parsed wrapper string."""
    pattern, replacement = F.format_string('"#%1$s|#%1$s"?', sentinel), F.lit("")
    return lambda text: F.regexp_replace(text, pattern, replacement)


def _array_elements(text: Column, sentinel: Column) -> Column:
    # The sentinel is parsed as the second item only if the text before it is a single array.
    with_sentinel = F.format_string('[%s,["%s"]]', text, sentinel)
    return let(
        F.from_json(with_sentinel, "array<array<string>>", _STRICT_JSON_OPTIONS),
        lambda items: F.when(
            (F.size(items) == 2) & (F.get(items, 1) == F.array(sentinel)),
            F.get(items, 0),
        ),
    )
