"""Column expressions for parsing potentially malformed JSON from devices.

Keys are case-sensitive, duplicate keys resolve to the last value, and a number or boolean in a
string field is read as its JSON text. None of these expressions raise on invalid input.
"""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    explode,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

ARRAY, OBJECT = "[", "{"

_CORRUPT_RECORD_COLUMN = "_defect"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_TAG = "s"
_DIGITS = r"-?(?:0|[1-9][0-9]*+)"
# Spark round-trips these numbers through a double or an integer, which reformats them.
_REFORMATTED_NUMBER = rf"{_DIGITS}(?=[.eE])(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|-0"
_EXTREME_NUMBER = rf"{_DIGITS}(?:\.[0-9]++)?[eE][-+]?[0-9]{{3,}}+"


def evaluate_once(parsed: Column) -> Column:
    """Wrap a parse expression for ``select`` so that it is evaluated only once per row.

    The optimizer inlines a plain column expression into every downstream filter, but does not
    inline through a generator.
    """
    return explode(array(parsed))


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object with a DDL schema. Check the result with :func:`is_valid_object`."""
    return from_json(
        text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def preserve_number_text(
    value: Column, text: Column, schema: str, *path: str
) -> Column:
    """Return the string parsed from ``path``, restoring its original text if it was a number.

    The JSON is reparsed only if the value looks like a number that Spark reformatted.
    """
    needs_reparse = _may_contain_double(value) | (value == "0")
    return when(needs_reparse, _extract_verbatim(text, schema, *path)).otherwise(value)


def preserve_array_number_text(
    items: Column, text: Column, schema: str, *path: str
) -> Column:
    """Like :func:`preserve_number_text`, for an array of strings."""
    needs_reparse = _may_contain_double(array_join(items, "")) | array_contains(
        items, "0"
    )
    return when(needs_reparse, _extract_verbatim(text, schema, *path)).otherwise(items)


def is_valid_object(parsed: Column) -> Column:
    """Check whether :func:`parse_object` parsed a well-formed object that matches its schema."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_if_container_at(
    text: Column, schema: str, container: str, *path: str
) -> Column:
    """Return ``[parsed]`` if ``path`` holds the given ``ARRAY`` or ``OBJECT`` type, else ``[]``.

    A corrupt record can still yield partial results. Only those records are reparsed, to
    distinguish malformed JSON from a duplicate key whose last value is valid.
    """

    def has_container(parsed: Column) -> Column:
        found = reduce(getitem, path, parsed).isNotNull()
        return found & (
            is_valid_object(parsed)
            | _extract_tagged_value(text, *path).startswith(container)
        )

    return F.filter(array(parse_object(text, schema)), has_container)


def parse_raw_map(text: Column) -> Column:
    """Parse a JSON object as a string map, keeping nulls and duplicate keys; null if invalid."""
    return from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS)


def quote_extreme_numbers(text: Column) -> Column:
    """Quote JSON numbers that may not fit in a double, so that parsing preserves them."""
    has_large_exponent = text.rlike(r"[eE][-+]?[0-9]{3,}+\s*+[,\]}]")
    return when(has_large_exponent, _quote_numbers(text, _EXTREME_NUMBER)).otherwise(
        text
    )


def deduplicate_map_entries(raw_map: Column) -> Column:
    """Return the entries of a raw parsed map, keeping only the last entry for each key."""
    keys = map_keys(raw_map)
    entries = map_entries(raw_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def clean_string_map(raw_map: Column) -> Column:
    """Deduplicate the keys of a raw parsed map, then drop entries with null values."""
    entries = F.filter(
        deduplicate_map_entries(raw_map), lambda entry: entry["value"].isNotNull()
    )
    return map_from_entries(entries)


def infer_member_types(text: Column) -> Column:
    """Return an array of ``(member_name, json_type)`` for a JSON object; null for other input."""

    def describe_member(entry: Column) -> Column:
        return struct(
            substr(entry["key"], lit(len(_STRING_TAG) + 1)).alias("member_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        )

    # The one-element array binds the parsed map to a lambda variable, so it is parsed only once.
    parsed = array(parse_raw_map(_tag_strings(text)))
    return transform(
        parsed,
        lambda raw_map: transform(deduplicate_map_entries(raw_map), describe_member),
    )[0]


def normalize_json_values(text: Column) -> Column:
    """Normalize valid JSON by emptying string values and truncating numbers to one digit.

    Keys and types are preserved, so messages with the same format reduce to a few templates.
    """
    key_pattern = rf'("{_STRING_BODY}"\s*+:)'
    string_pattern = f'("){_STRING_BODY}"'
    number_pattern = r"-?(\d)[-+.\deE]*+"
    return regexp_replace(
        text, f"{key_pattern}|{string_pattern}|{number_pattern}", "$1$2$2$3"
    )


def _may_contain_double(parsed: Column) -> Column:
    """Check for a double: Spark writes finite ones with a decimal point and quotes infinities."""
    return parsed.contains(".") | parsed.contains('"')


def _extract_verbatim(text: Column, schema: str, *path: str) -> Column:
    return reduce(
        getitem, path, parse_object(_quote_numbers(text, _REFORMATTED_NUMBER), schema)
    )


def _quote_numbers(text: Column, number_pattern: str) -> Column:
    """Quote the numeric values that match ``number_pattern``."""
    value_pattern = rf"(?<=[:,\[\s])({number_pattern})(?=\s*+[,\]}}])"
    return regexp_replace(text, f'"({_STRING_BODY})"|{value_pattern}', '"$1$2"')


def _extract_tagged_value(text: Column, *path: str) -> Column:
    """Return the tagged value at ``path``, or null if the input is not a valid JSON object."""
    value = _tag_strings(text)
    for key in path:
        tagged_key = _STRING_TAG + key
        value = parse_object(value, f"`{tagged_key}` string")[tagged_key]
    return when(is_valid_object(parse_object(text, f"`{path[0]}` string")), value)


def _tag_strings(text: Column) -> Column:
    """Prefix every string with a tag, so that ``"1"`` and ``1`` stay distinct after parsing."""
    return regexp_replace(text, f'"({_STRING_BODY})"', f'"{_STRING_TAG}$1"')


def _infer_json_type(tagged_value: Column) -> Column:
    first_char = substring(tagged_value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == OBJECT, "object")
        .when(first_char == ARRAY, "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
