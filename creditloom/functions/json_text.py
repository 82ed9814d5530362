"""Strict JSON parsing with Spark's built-in parser.

``from_json`` is lenient in two ways that cannot be disabled: in a string field it treats the
number 990 the same as "990", and it ignores trailing content after the first value. Both are
handled by first inserting a marker, a space, after every quote. Outside strings this is just
whitespace, while every string and object key now starts with a space, which distinguishes it
from all other JSON values.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = " "
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def mark_strings(json: Column) -> Column:
    """Prefix each string with the marker. The result is valid JSON if and only if ``json`` is."""
    # Convert escaped backslashes and quotes to Unicode escapes so only delimiting quotes remain.
    escaped = json
    for char in '\\"':
        escaped = F.replace(escaped, F.lit("\\" + char), F.lit(f"\\u{ord(char):04x}"))
    normalised = F.when(json.contains("\\"), escaped).otherwise(json)
    return F.replace(normalised, F.lit('"'), F.lit('"' + _STRING_MARKER))


def is_single_json_value(marked_json: Column) -> Column:
    """Check whether ``marked_json`` is exactly one JSON value."""
    return _parse_single_value(
        marked_json, "string", '"end"', lambda x: x == "end"
    ).isNotNull()


def parse_object_array(marked_json: Column, key: str, fields: Iterable[str]) -> Column:
    """Parse the array of objects at ``key`` in a marked JSON object; return null for other shapes.

    Use the ``*_sql`` functions to access ``fields``. For duplicate keys, the last value is used.
    """
    marked_key = _STRING_MARKER + key
    array_type = f"array<struct<{', '.join(f'`{_STRING_MARKER}{field}`: string' for field in fields)}>>"

    def parse_member(json: Column, data_type: str) -> Column:
        schema = f"struct<`{marked_key}`: {data_type}, end: boolean>"
        return _parse_single_value(json, schema, '{"end":true}', lambda x: x["end"])[0][
            marked_key
        ]

    # Fallback: direct parsing fails if an earlier duplicate key has a value of a different type.
    def reparse_member(text: Column) -> Column:
        wrapped_json = F.concat(F.lit(f'{{"{marked_key}":'), text, F.lit("}"))
        return F.when(text.startswith("["), parse_member(wrapped_json, array_type))

    parsed = F.coalesce(
        parse_member(marked_json, array_type),
        _evaluate_once(parse_member(marked_json, "string"), reparse_member),
    )
    return _evaluate_once(
        parsed, lambda items: F.when(F.forall(items, F.isnotnull), items)
    )


def value_sql(item: str, field: str) -> str:
    """Return SQL for a field of ``item`` with its marker intact; null if missing or null."""
    return f"{item}.`{_STRING_MARKER}{field}`"


def string_sql(item: str, field: str) -> str:
    """Return SQL for the field's string value; null for other JSON types."""
    value = value_sql(item, field)
    return f"IF(startswith({value}, '{_STRING_MARKER}'), substr({value}, 2), NULL)"


def text_sql(item: str, field: str) -> str:
    """Return SQL for the field's string value, falling back to its JSON text for other types."""
    return f"coalesce({string_sql(item, field)}, {value_sql(item, field)})"


def _parse_single_value(
    json: Column, data_type: str, sentinel: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return an array starting with the parsed value, or null unless ``json`` is a single value.

    The input is parsed inside an array, followed by ``sentinel``. The sentinel contains an unmarked
    string, which marked input cannot forge, so it is second if and only if the input is one value.
    """
    wrapped_json = F.concat(F.lit('{"values":['), json, F.lit(f",{sentinel}]}}"))

    def extract_if_valid(parsed: Column) -> Column:
        values = parsed["values"]
        return F.when(
            parsed["damaged"].isNull() & is_sentinel(F.get(values, 1)), values
        )

    schema = f"values array<{data_type}>, damaged string"
    return _evaluate_once(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_if_valid
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
